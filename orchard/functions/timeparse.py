"""Time parsing and time-of-day features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted reading-time layouts: "yyyy-MM-dd HH:mm:ss" and "yyyy-MM-ddTHH:mm:ss".
READING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
# Characters removed from both ends of the raw text: space, tab, line breaks, form feed.
WHITESPACE = " \t\n\r\f\u000b"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(text, F.lit(WHITESPACE))


def parse_reading_time(text: Column) -> Column:
    """Parse raw reading-time text to ``timestamp_ntz``; null when it is not a real time.

    After trimming, the text must match one of the two fixed-width layouts (one regular
    expression test); the parts are then cut at fixed positions and validated by
    ``try_make_timestamp_ntz`` (impossible dates give null). Seconds of 60, which Spark
    would roll into the next minute, are rejected explicitly.
    """
    s = strip_space(text)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(s.rlike(READING_TIME_PATTERN) & (part(18, 2) < 60), ts)


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def awake_flag(hours: Column) -> Column:
    """1 for hour 0 and hours 6..23, 0 for hours 1..5 (the whole of hour 0 counts as awake)."""
    return F.when(hours.between(1, 5), F.lit(0)).otherwise(F.lit(1)).cast("int")


def run_name(prefix: str, ts: Column) -> Column:
    """Run key of a metric log: ``prefix`` followed by the time as yyyyMMdd-HHmmss."""
    return F.concat(F.lit(prefix), F.date_format(ts, "yyyyMMdd-HHmmss"))
