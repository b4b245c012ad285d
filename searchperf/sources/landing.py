"""The landing directory: successful API responses stored as JSON pages, partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchperf.functions.clock import iso_date
from searchperf.functions.strict_json import parse_object
from searchperf.schemas import PAGE, REQUEST, RESPONSE
from searchperf.sources import files

# Spark's default format truncates landed_at to milliseconds, which can lose the order of two fetches.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def parse_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate and parse API calls, adding an `outcome`: 'ok', 'bad_request', 'http_error' or 'bad_body'.

    Successful calls have a parsed `response`; failed calls keep their raw `request` and `body` instead.
    """
    is_http_ok = F.col("http_status").eqNullSafe(200)
    parsed = calls.dropDuplicates(["site_id", "call_id"]).withColumns(
        {
            "asked": parse_object(F.col("request"), REQUEST),
            "response": F.when(is_http_ok, parse_object(F.col("body"), RESPONSE)),
        }
    )
    data_date = iso_date(F.col("asked.startDate"))
    start_row = F.col("asked.startRow")
    row_limit = F.col("asked.rowLimit")
    is_valid_request = (
        data_date.isNotNull() & start_row.isNotNull() & row_limit.isNotNull()
    )
    is_ok = is_valid_request & F.col("response").isNotNull()
    outcome = (
        F.when(is_ok, "ok")
        .when(~is_valid_request, "bad_request")
        .when(~is_http_ok, "http_error")
    )
    return parsed.select(
        "call_id",
        "site_id",
        "called_at",
        "http_status",
        outcome.otherwise("bad_body").alias("outcome"),
        F.when(is_valid_request, data_date).alias("data_date"),
        F.when(is_valid_request, start_row).alias("start_row"),
        F.when(is_valid_request, row_limit).alias("row_limit"),
        F.when(is_ok, F.col("response")).alias("response"),
        F.when(~is_ok, F.col("request")).alias("request"),
        F.when(~is_ok, F.col("body")).alias("body"),
    )


def calls_to_pages(parsed_calls: DataFrame) -> DataFrame:
    """Convert successful calls to landed pages, reusing each call's ID and timestamp."""
    successful = parsed_calls.filter(F.col("outcome") == "ok")
    return successful.withColumnsRenamed(
        {"call_id": "page_id", "called_at": "landed_at"}
    ).select(PAGE.names)


def write_pages(pages: DataFrame, path: str) -> None:
    """Append pages to a landing directory. A page written twice is a duplicate delivery, ignored downstream."""
    files.write_partitioned(
        pages, path, ["data_date"], format="json", mode="append", **_JSON_OPTIONS
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages in a landing directory."""
    with files.batched_listing(spark):
        return spark.read.json(path, PAGE).select(PAGE.names)


def stream_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages in a landing directory as a stream."""
    # Spark puts the partition column last, even in a stream that started before the first partition existed.
    schema = StructType(sorted(PAGE, key=lambda field: field.name == "data_date"))
    return (
        spark.readStream.options(**files.batch_limit_options(spark))
        .json(path, schema)
        .select(PAGE.names)
    )
