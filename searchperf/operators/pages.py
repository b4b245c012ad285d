"""Operators on landed pages: header extraction, record flattening and pagination.

A page holds up to 25,000 records, so pages are always selected using their small headers. Records are
only read once the required pages are known.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.functions.clock import is_in_dates
from searchperf.functions.ids import deterministic_id
from searchperf.functions.measures import all_not_null, zero_if_null
from searchperf.operators.membership import bloom_filter_join
from searchperf.operators.ordered import with_preceding
from searchperf.schemas import OFFSET_KEY, PAGE, PAGE_KEY, SITE_DAY, SITE_DEFAULTS

# row_no is unique, so each bucket holds at most 2**16 rows.
_ROW_NO_BUCKET_BITS = 16


def record_count() -> Column:
    """Count a page's records, including invalid ones. Counting a single field avoids reading the string columns."""
    return zero_if_null(F.array_size("response.rows.clicks")).cast("long")


def next_row() -> Column:
    """Compute the next page's start offset from a page header."""
    return F.col("start_row") + F.col("record_count")


def saved_position() -> Column:
    """Compute the progress log position from a page header: the next offset, or 0 for an empty page."""
    return F.when(F.col("record_count") > 0, next_row()).otherwise(0)


def is_closing() -> Column:
    """Check whether a header describes a closing page: one that is not full and therefore ends its site-day."""
    return F.col("record_count") < F.col("row_limit")


def has_required_keys() -> Column:
    """Check that a record or fact row has a non-null query and URL. Empty strings are valid."""
    return all_not_null("query", "url")


def prune_to_dates(pages: DataFrame, days: DataFrame) -> DataFrame:
    """Filter pages to the dates in `days`, so that partition pruning skips all other dates."""
    dates = days.select(F.col("data_date").cast("string")).distinct().collect()
    return pages.filter(is_in_dates("data_date", (row.data_date for row in dates)))


def extract_page_headers(pages: DataFrame) -> DataFrame:
    """Replace the records of each page delivery with their `record_count`."""
    return pages.withColumn("record_count", record_count()).drop("response")


def get_latest_fetches(headers: DataFrame) -> DataFrame:
    """Return the latest header per offset by landing time, breaking ties by highest page_id."""
    return (
        headers.groupBy(OFFSET_KEY)
        .agg(F.max(_fetch_sort_key()).alias("fetch"))
        .select(*OFFSET_KEY, "fetch.*")
    )


def get_first_fetches(headers: DataFrame) -> DataFrame:
    """Return the earliest header per offset by landing time, breaking ties by lowest page_id."""
    return (
        headers.groupBy(OFFSET_KEY)
        .agg(F.min(_fetch_sort_key()).alias("fetch"))
        .select(*OFFSET_KEY, "fetch.*")
    )


def _fetch_sort_key() -> Column:
    return F.struct("landed_at", "page_id", "row_limit", "record_count")


def with_progress(headers: DataFrame, updated_at: Column) -> DataFrame:
    """Add the progress log columns to write once each page is stored."""
    return headers.withColumns(
        {
            "record_position": saved_position(),
            "is_date_completed": is_closing(),
            "updated_at": updated_at,
        }
    )


def deduplicate_pages(
    pages: DataFrame, selected_headers: DataFrame | None = None
) -> DataFrame:
    """Keep one delivery per page. If `selected_headers` is given, filter out all other pages at scan time."""
    if selected_headers is not None:
        pages = bloom_filter_join(pages, selected_headers, PAGE_KEY, "left_semi")
    return pages.dropDuplicates(PAGE_KEY)


def page_records(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode pages into one row per record with its source offset. Null records and null values are preserved."""
    records = pages.select("*", F.posexplode("response.rows").alias("place", "record"))
    return records.select(
        "page_id",
        (F.col("start_row") + F.col("place")).alias("source_row"),
        *OFFSET_KEY,
        *page_columns,
        F.get("record.keys", 0).alias("query"),
        F.get("record.keys", 1).alias("url"),
        "record.clicks",
        "record.impressions",
        "record.position",
    )


def paginate(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Number each site-day's exported records by row_no and assign them to pages using the site's batch size."""
    numbered = with_preceding(
        records,
        SITE_DAY,
        bucket=F.shiftright("row_no", _ROW_NO_BUCKET_BITS),
        order=["row_no"],
        sums={"source_row": F.lit(1)},
        totals={"day_records": F.lit(1)},
        look_up=lambda summaries: summaries.join(
            sites.select("site_id", "batch_size"), "site_id", "left"
        ),
    )
    row_limit = F.coalesce("batch_size", F.lit(SITE_DEFAULTS["batch_size"]))
    start_row = F.col("source_row") - F.col("source_row") % row_limit
    page_record_count = F.least(row_limit, F.col("day_records") - start_row)
    return numbered.select(
        *records.columns,
        "source_row",
        row_limit.alias("row_limit"),
        start_row.alias("start_row"),
        page_record_count.alias("page_records"),
        (page_record_count < row_limit).alias("is_closing"),
        "day_records",
    )


def build_landed_pages(paginated: DataFrame, landed_at: datetime) -> DataFrame:
    """Convert `paginate` output to landed pages, adding an empty closing page if a site-day's last page is full."""
    record = F.struct(
        F.array("query", "url").alias("keys"), "clicks", "impressions", "position"
    )
    # The collected list is bounded by the page size.
    sorted_records = F.sort_array(
        F.collect_list(F.struct("source_row", record.alias("record")))
    )
    data_pages = paginated.groupBy(*OFFSET_KEY, "row_limit", "day_records").agg(
        sorted_records["record"].alias("rows")
    )

    def build_page(start_row: Column, rows: Column) -> Column:
        return F.struct(
            start_row.alias("start_row"), F.struct(rows.alias("rows")).alias("response")
        )

    end_offset = F.col("start_row") + F.col("row_limit")
    closing_page = F.when(
        end_offset == F.col("day_records"),
        build_page(end_offset, F.slice("rows", 1, 0)),
    )
    page_structs = F.array_compact(
        F.array(build_page(F.col("start_row"), F.col("rows")), closing_page)
    )
    pages = data_pages.select(
        *SITE_DAY,
        "row_limit",
        F.lit(landed_at).alias("landed_at"),
        F.inline(page_structs),
    )
    return pages.withColumn(
        "page_id", deterministic_id(*OFFSET_KEY, "landed_at")
    ).select(PAGE.names)


def slice_records(
    records: DataFrame,
    sites: DataFrame,
    site_id: int,
    data_date: date,
    offset: int,
    limit: int,
) -> DataFrame:
    """Return a deterministic slice of up to `limit` records from a site-day, starting at `offset`."""
    day_records = records.filter(
        (F.col("site_id") == site_id) & (F.col("data_date") == data_date)
    )
    return paginate(day_records, sites).filter(
        F.col("source_row").between(offset, offset + limit - 1)
    )
