"""Split a table into ranges of a numeric key that hold about equally many rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, functions as F

PIECES = 64


def key_range(df: DataFrame, key: str, rows_per_range: int) -> Column:
    """A number that grows with ``key`` and is shared by about ``rows_per_range`` neighbouring rows.

    The key's quantiles cut its values into pieces, and each piece is cut evenly, so
    gaps and clusters do little harm. A null key has number -1.
    """
    steps = [k / PIECES for k in range(PIECES + 1)]
    found = df.agg(F.count(key).alias("n"), F.percentile_approx(key, steps, 10_000).alias("cuts")).first()
    cuts = sorted(set(found["cuts"] or [0]))
    parts = max(1, ceil(found["n"] / rows_per_range / PIECES))

    def number(first: int, last: int) -> Column:
        """For keys of the pieces first to last - 1, by halving."""
        if last - first > 1:
            middle = (first + last) // 2
            return F.when(F.col(key) < cuts[middle], number(first, middle)).otherwise(number(middle, last))
        low, width = cuts[first], (cuts[first + 1] if first + 1 < len(cuts) else cuts[first] + 1) - cuts[first]
        part = F.floor((F.col(key) - low).cast("double") / float(width) * parts)
        return F.greatest(F.lit(0), F.least(part, F.lit(parts - 1))) + first * parts

    return F.when(F.col(key).isNull(), -1).otherwise(number(0, len(cuts))).cast("long")
