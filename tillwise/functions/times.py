"""Arithmetic and formatting for UTC timestamps stored as ``timestamp_ntz``.

``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def timestamp_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def to_iso_string(timestamp: Column) -> Column:
    """Format a timestamp or date as ``2019-12-03T08:15:09``, adding six-digit microseconds only if nonzero."""
    text = F.translate(timestamp.cast("timestamp_ntz").cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def hour_id(timestamp: Column) -> Column:
    """Return the timestamp's hour as an integer key in yyyyMMddHH format."""
    day_id = (
        F.year(timestamp).cast("long") * 10_000
        + F.month(timestamp) * 100
        + F.dayofmonth(timestamp)
    )
    return day_id * 100 + F.hour(timestamp)


def sunday_week(day: Column) -> Column:
    """Return the two-digit week of the year. Week 01 starts on the first Sunday; earlier days are in week 00."""
    return F.lpad(
        F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("string"), 2, "0"
    )
