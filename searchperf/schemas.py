"""Explicit schemas for all input tables. The library never relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_BOOLEAN = BooleanType()
_TIMESTAMP_NTZ = TimestampNTZType()
_DATE = DateType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SITES = _struct(
    site_id=_LONG,
    site_url=_STRING,
    start_date=_DATE,
    batch_size=_LONG,
    daily_api_limit=_LONG,
    initial_run=_BOOLEAN,
    initial_fetch_days=_INT,
    daily_fetch_days=_INT,
)

# Default site settings. The batch size is also the source API's maximum page size.
SITE_DEFAULTS = {
    "batch_size": 25_000,
    "daily_api_limit": 200,
    "initial_run": True,
    "initial_fetch_days": 365,
    "daily_fetch_days": 3,
}

# One record of an API response; its keys are [query, raw url].
RECORD = _struct(
    keys=ArrayType(_STRING), clicks=_LONG, impressions=_LONG, position=_DOUBLE
)
RESPONSE = _struct(rows=ArrayType(RECORD))
REQUEST = _struct(startDate=_STRING, startRow=_LONG, rowLimit=_LONG)

PAGE = _struct(
    page_id=_LONG,
    site_id=_LONG,
    data_date=_DATE,
    start_row=_LONG,
    row_limit=_LONG,
    landed_at=_TIMESTAMP,
    response=RESPONSE,
)

API_CALL = _struct(
    call_id=_LONG,
    site_id=_LONG,
    called_at=_TIMESTAMP,
    request=_STRING,
    http_status=_INT,
    body=_STRING,
)

# The API response to each attempt of a request, recorded so that a run can be replayed.
SOURCE_REPLY = _struct(
    reply_id=_LONG,
    site_id=_LONG,
    data_date=_DATE,
    start_row=_LONG,
    attempt=_INT,
    http_status=_INT,
    body=_STRING,
)

RAW_RECORD = _struct(
    row_no=_LONG,
    site_id=_LONG,
    data_date=_DATE,
    query=_STRING,
    url=_STRING,
    clicks=_LONG,
    impressions=_LONG,
    position=_DOUBLE,
)

FACT = _struct(
    site_id=_LONG,
    data_date=_DATE,
    url=_STRING,
    query=_STRING,
    impressions=_LONG,
    clicks=_LONG,
    avg_position=_DOUBLE,
    insert_time_japan=_TIMESTAMP_NTZ,
)

PROGRESS = _struct(
    site_id=_LONG,
    data_date=_DATE,
    record_position=_LONG,
    is_date_completed=_BOOLEAN,
    updated_at=_TIMESTAMP_NTZ,
)

ERROR = _struct(
    error_id=_LONG,
    site_id=_LONG,
    occurred_at=_TIMESTAMP,
    error_type=_STRING,
    error_message=_STRING,
    traceback=_STRING,
    context=ArrayType(_struct(name=_STRING, value=_STRING)),
)

RUN_REQUEST = _struct(
    run_id=_LONG,
    site_id=_LONG,
    requested_at=_TIMESTAMP,
    initial_run=_BOOLEAN,
    start_date=_STRING,
    end_date=_STRING,
)

TABLES = {
    "sites": SITES,
    "landed_pages": PAGE,
    "api_calls": API_CALL,
    "search_raw": RAW_RECORD,
    "search_fact": FACT,
    "search_fact_v2": FACT,
    "progress_log": PROGRESS,
    "progress_v2": PROGRESS,
    "error_log": ERROR,
    "run_requests": RUN_REQUEST,
    "source_replies": SOURCE_REPLY,
}

# The subset of columns that streams read from tables with large text columns.
STREAMED_COLUMNS = {
    "api_calls": ["call_id", "site_id", "called_at", "http_status"],
    "error_log": ["error_id", "site_id", "occurred_at"],
}

# Keys for the unit of loading, an offset within it, a single page fetch, and the grain of the daily aggregate.
SITE_DAY = ["site_id", "data_date"]
OFFSET_KEY = [*SITE_DAY, "start_row"]
PAGE_KEY = [*SITE_DAY, "page_id"]
FACT_KEY = [*SITE_DAY, "url", "query"]

# Keys for a site's search query and a site's URL, across all dates.
SITE_QUERY = ["site_id", "query"]
SITE_PAGE = ["site_id", "url"]
