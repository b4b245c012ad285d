"""Date and timestamp helpers for Tokyo local time.

Tables store instants as `timestamp` and Tokyo local time as `timestamp_ntz`; in Python, a run time is a
naive `datetime` in Tokyo time. Several Spark functions (`date_format`, `date_trunc`, `timestamp_diff`)
convert local times through the session time zone, where they can fall into a daylight-saving gap. These
helpers avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKYO = "Asia/Tokyo"

# The source publishes each date's data two days later.
SOURCE_LAG_DAYS = 2


def now_in_tokyo() -> datetime:
    """Return the current Tokyo time as a naive datetime, truncated to seconds."""
    return datetime.now(ZoneInfo(TOKYO)).replace(tzinfo=None, microsecond=0)


def as_utc(run_time: datetime) -> datetime:
    """Convert a naive Tokyo datetime to a timezone-aware UTC datetime."""
    return run_time.replace(tzinfo=ZoneInfo(TOKYO)).astimezone(timezone.utc)


def latest_available_date(run_time: datetime) -> date:
    """Return the latest date the source has published as of `run_time`."""
    return run_time.date() - timedelta(days=SOURCE_LAG_DAYS)


def civil(local_time: datetime) -> Column:
    """Return a naive datetime as a `timestamp_ntz` literal."""
    return F.lit(local_time.isoformat(sep=" ")).cast("timestamp_ntz")


def tokyo_time(timestamp: Column) -> Column:
    """Convert a timestamp to Tokyo local time, truncated to seconds."""
    utc_time = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), civil(datetime(1970, 1, 1))
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(TOKYO), utc_time)


def tokyo_date(timestamp: Column) -> Column:
    """Return the date of a timestamp in the Tokyo time zone."""
    return tokyo_time(timestamp).cast("date")


def tokyo_date_sql(timestamp_column: str) -> str:
    """Return the SQL equivalent of `tokyo_date` for a column."""
    utc_time_sql = f"timestampadd(SECOND, unix_seconds({timestamp_column}), TIMESTAMP_NTZ'1970-01-01')"
    return f"date(convert_timezone('UTC', '{TOKYO}', {utc_time_sql}))"


def floor_to(timestamp_column: str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval`, measured in whole seconds."""
    epoch_seconds = F.unix_seconds(timestamp_column)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(interval // timedelta(seconds=1)))
    )


def dates_between(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end`, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two `timestamp_ntz` columns."""
    return (end - start).cast("long")


def is_in_dates(date_sql: str, iso_dates: Iterable[str]) -> Column:
    """Check whether a date is in `iso_dates` (false for null). Uses a literal IN list to enable partition pruning."""
    date_literals = ", ".join(f"DATE'{text}'" for text in sorted(iso_dates))
    return (
        F.expr(f"{date_sql} IS NOT NULL AND {date_sql} IN ({date_literals})")
        if date_literals
        else F.lit(False)
    )


def iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for anything else."""
    return _parse_date_if_matches(text, r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def typed_date(text: Column) -> Column:
    """Parse a date like `iso_date`, but allow the month and day to omit their leading zero."""
    return _parse_date_if_matches(text, r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def _parse_date_if_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A(?!0000){pattern}\z"), text.try_cast("date"))
