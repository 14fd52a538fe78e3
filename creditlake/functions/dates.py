"""Date expressions: transaction dates, yyyyMMdd keys, feed timestamps, month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlake.functions.text import ColumnOrName, _col

# Layout of the feeds' LAST_UPDATED stamps, e.g. 2021-01-10T18:51:28.000-05:00.
FEED_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# Three-letter month names, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def real_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """The calendar date year-month-day, or null when a part is null or the date is not real.

    February 30, April 31 and day 0 give null instead of raising under ANSI mode.
    """
    ts = F.try_make_timestamp_ntz(
        _col(year), _col(month), _col(day), F.lit(0), F.lit(0), F.lit(0)
    )
    return ts.cast("date")


def date_key(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """The zero-padded ``yyyyMMdd`` key of a real date, null when the date is not real."""
    return F.date_format(real_date(year, month, day), "yyyyMMdd")


def parse_date_key(c: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` key into a date; malformed keys give null."""
    return F.try_to_date(_col(c), "yyyyMMdd")


def parse_instant(c: ColumnOrName, pattern: str = FEED_INSTANT_PATTERN) -> Column:
    """Read a local time with UTC offset as an instant; null or unreadable text gives null."""
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def month_label(month: ColumnOrName) -> Column:
    """Map 1-12 to ``Jan``-``Dec``; other values give null."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.when(_col(month).between(1, 12), F.try_element_at(names, _col(month).cast("int")))
