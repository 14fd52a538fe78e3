"""Validation rules as boolean Columns that are never null (null input fails)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlake.functions.text import ColumnOrName, _col


def digits_exactly(c: ColumnOrName, n: int) -> Column:
    """True when the text is exactly ``n`` ASCII digits, with nothing before or after.

    ``\\A`` and ``\\z`` anchor the whole value, so a trailing newline fails too.
    """
    return F.coalesce(_col(c).cast("string").rlike(rf"\A[0-9]{{{n}}}\z"), F.lit(False))


def in_range(c: ColumnOrName, low, high) -> Column:
    """True when the value lies between ``low`` and ``high`` inclusive."""
    return F.coalesce(_col(c).between(low, high), F.lit(False))
