"""Time columns and the chart time label format.

Chart labels print the time of day followed by the whole milliseconds, left-padded to at
least two digits: 5 ms is ``.05``, 50 ms ``.50`` and 123 ms ``.123``. Spark's own ``SS``
pattern prints hundredths instead, so the fraction is formatted by hand.

Days, hours, labels and folder names are in UTC whatever the session time zone is: day and
hour boundaries come from epoch arithmetic, and text is rendered from the UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down for times before 1970."""
    return F.unix_millis(ts)


def from_epoch_millis(ms: Column) -> Column:
    """Timestamp from epoch milliseconds."""
    return F.timestamp_millis(ms)


_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_text(ts: Column, pattern: str) -> Column:
    """A timestamp formatted with ``pattern`` on the UTC wall clock.

    The wall clock is counted from the epoch, because a session zone's own clock shows one
    hour twice when summer time ends.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    zero = F.lit(0)
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)
    return F.date_format(utc, pattern)


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def utc_day_start(ts: Column) -> Column:
    """A timestamp truncated to the start of its UTC day."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)) * F.lit(_DAY_US))


def chart_time_label(ms: Column) -> Column:
    """Label ``yyyy-MM-dd HH:mm:ss.<ms>`` (UTC) from epoch milliseconds."""
    whole = F.timestamp_millis(ms)
    return F.concat(
        utc_text(whole, "yyyy-MM-dd HH:mm:ss."),
        F.format_string("%02d", F.pmod(ms, F.lit(1000))),
    )


def hour_bucket(ts: Column) -> Column:
    """Archive folder name ``yyyy-MM-dd--HH`` of a timestamp, in UTC."""
    return utc_text(ts, "yyyy-MM-dd--HH")
