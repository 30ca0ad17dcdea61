"""Convert timestamps to UTC dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, trunc

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def utc_day_number(timestamp_column: str) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    micros = f"unix_micros({timestamp_column})"
    return expr(f"int(({micros} - pmod({micros}, {DAY_MICROS})) DIV {DAY_MICROS})")


def utc_day(timestamp_column: str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(utc_day_number(timestamp_column))


def utc_week_start(timestamp_column: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp_column), "week")
