"""ID generation for rows created by jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_id(*columns: Column | str) -> Column:
    """Hash `columns` into a non-negative 63-bit ID that is stable across task retries and reruns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)
