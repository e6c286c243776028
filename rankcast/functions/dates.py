"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
