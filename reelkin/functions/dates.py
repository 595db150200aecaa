"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400).cast("int"))


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of a timestamp column's UTC month."""
    return trunc(utc_day(timestamp_col), "month")
