"""UTC calendar parts of timestamps, whatever the session time zone.

Timestamps are instants; Spark's date functions read them in the session
time zone. Arrival days, hours and months are defined in UTC, so they are
computed from epoch seconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def utc_hour(ts: str) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def utc_month(ts: str) -> Column:
    """The first day of the UTC month holding ``ts``."""
    return F.trunc(utc_date(ts), "month")


MICROS_PER_DAY = 86_400_000_000


def micros_between(later: str, earlier: str) -> Column:
    """Exact difference of two timestamps in microseconds."""
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def whole_days(micros: Column) -> Column:
    """Whole days in a microsecond difference, rounded down."""
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")
