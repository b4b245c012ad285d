"""Query segmentation by demand, CTR and rank using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from searchperf.functions.measures import (
    click_rate,
    is_plausible,
    sum_columns,
    weighted_position,
)
from searchperf.schemas import SITE_QUERY
from searchperf.session import materialize
from searchperf.sources.warehouse import Warehouse

SCALING = "segment_scaling"
CENTROIDS = "segment_centres"

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12

# Grid cell width in standard deviations. Segments are roughly twenty times as wide.
_CELL_WIDTH = 0.1


def _features() -> dict[str, Column]:
    return {
        "demand": F.log("impressions"),
        "click_rate": F.col("ctr"),
        "rank": F.log("position"),
    }


def _standardise_features(scaling_stats: Row) -> dict[str, Column]:
    def standardise(feature: Column, mean: float, stddev: float | None) -> Column:
        return (feature - mean) / stddev if (stddev or 0) > _MIN_STDDEV else F.lit(0.0)

    return {
        name: standardise(feature, *scaling_stats[name])
        for name, feature in _features().items()
    }


def segment_queries(
    warehouse: Warehouse, facts: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Assign a segment to each site-query pair, and save the scaling statistics and segment centroids and sizes."""
    queries = (
        facts.filter(F.col("query").isNotNull() & is_plausible())
        .groupBy(SITE_QUERY)
        .agg(
            *sum_columns("impressions", "clicks"), weighted_position().alias("position")
        )
        .select(*SITE_QUERY, "impressions", click_rate().alias("ctr"), "position")
    )
    queries = materialize(queries, "query-profiles")
    moments = [
        F.struct(
            F.avg(feature).alias("mean"), F.stddev_pop(feature).alias("deviation")
        ).alias(name)
        for name, feature in _features().items()
    ]
    with warehouse.transaction():
        scaling_stats = warehouse.replace(
            SCALING, queries.agg(F.count("*").alias("queries"), *moments)
        ).first()
        scaled_features = _standardise_features(scaling_stats)
        if scaling_stats.queries:
            segmented = _cluster_queries(
                queries, list(scaled_features.values()), num_segments, seed
            )
        else:
            segmented = queries.withColumn("segment", F.lit(0))
        centroid_cols = [
            F.avg(feature).alias(name) for name, feature in scaled_features.items()
        ]
        warehouse.replace(
            CENTROIDS,
            segmented.groupBy("segment").agg(
                F.count("*").alias("queries"), *centroid_cols
            ),
        )
    return segmented


def _cluster_queries(
    queries: DataFrame, features: list[Column], num_segments: int, seed: int
) -> DataFrame:
    """Cluster queries, fitting k-means on count-weighted grid cells so iteration cost doesn't grow with query count."""
    cell = F.array(
        *(F.rint(feature / _CELL_WIDTH) * _CELL_WIDTH for feature in features)
    ).alias("point")
    cells = materialize(queries.groupBy(cell).count().orderBy("point"), "segment-cells")
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        tol=0.01,
        featuresCol="point",
        weightCol="count",
        predictionCol="segment",
    )
    # The default block solver fails when there are fewer distinct points than segments.
    model = k_means.setSolver("row").fit(
        cells.withColumn("point", array_to_vector("point"))
    )
    return model.transform(
        queries.withColumn("point", array_to_vector(F.array(*features)))
    ).drop("point")
