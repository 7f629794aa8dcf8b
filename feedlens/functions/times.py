"""Timestamp rules that do not depend on the session time zone.

Raw times are local date-time texts meant as UTC wall-clock times. Spark's own
string-to-timestamp cast reads them in ``spark.sql.session.timeZone``; these
helpers instead build the UTC instant explicitly, so a job gives the same
instants on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local date-time: a date, optionally followed by a time after a space
# or 'T' (hours and minutes, optional seconds, optional fraction of a second).
LOCAL_DATETIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"
)

MICROS_PER_DAY = 86_400_000_000


def utc_wall_clock(ts: Column) -> Column:
    """The UTC date and time of an instant, without a zone, whatever the session's zone is."""
    seconds = (F.unix_micros(ts).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_instant(local: Column) -> Column:
    """TIMESTAMP instant whose UTC wall-clock equals a TIMESTAMP_NTZ value."""
    return F.make_timestamp(
        F.year(local),
        F.month(local),
        F.dayofmonth(local),
        F.hour(local),
        F.minute(local),
        F.extract(F.lit("SECOND"), local),
        F.lit("UTC"),
    )


def wall_micros(local: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ value, as a clock without changes counts them."""
    return F.unix_micros(utc_instant(local))


def parse_utc_timestamp(text: Column) -> Column:
    """Local date-time text read as UTC; NULL for any other text or an invalid date."""
    local = F.when(text.rlike(LOCAL_DATETIME_TEXT), text.try_cast("timestamp_ntz"))
    return utc_instant(local)


def utc_date(ts: Column) -> Column:
    """Calendar date of a TIMESTAMP instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    """Calendar year of a TIMESTAMP instant in UTC."""
    return F.year(utc_date(ts))


def year_start(year: int) -> Column:
    """Literal instant of 1 January of ``year``, 00:00 UTC."""
    return F.make_timestamp(
        F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def in_utc_years(ts: Column, first: int | None = None, last: int | None = None) -> Column:
    """Predicate: the instant falls in UTC calendar years ``first`` to ``last`` inclusive.

    Written as a half-open range on the timestamp itself, so that on stored
    tables the bounds reach the Parquet scan as pushed filters. NULL times fail.
    """
    cond = ts.isNotNull()
    if first is not None:
        cond = cond & (ts >= year_start(first))
    if last is not None:
        cond = cond & (ts < year_start(last + 1))
    return cond
