"""Exact quantiles of columns of any size.

Spark's exact percentile keeps all different values of a group in one task. Here a value of a given
rank is found by narrowing the range that it can lie in: a sketch proposes two bounds close around it,
and one pass counts the rows on either side of them. A pass leaves about one row in a thousand, so a
handful of passes leaves few enough to sort at once. Bounds that miss cost a pass, never the right result.
"""

from __future__ import annotations

from math import floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SORTED_AT_ONCE = 10_000
_SKETCH_ACCURACY = 10_000


def value_of_rank(values: DataFrame, value: str, rank: int, sorted_at_once: int = SORTED_AT_ONCE) -> float:
    """The value that ``rank`` others precede when the non-null values are in order, as a double.

    ``values`` is read several times, so pass stored or checkpointed rows.
    """
    v = F.col("v")
    rest = values.select(F.col(value).cast("double").alias("v")).where("v is not null")
    left = rest.count()
    while left > sorted_at_once:
        shares = [min(max((rank + 0.5) / left + step / _SKETCH_ACCURACY, 0.0), 1.0) for step in (-3, 3)]
        low, high = rest.agg(F.percentile_approx(v, shares, _SKETCH_ACCURACY)).first()[0]
        edges = [F.count_if(v < low), F.count_if(v <= low), F.count_if(v < high), F.count_if(v <= high)]
        below_low, to_low, below_high, to_high = rest.agg(*edges).first()
        if below_low <= rank < to_low:
            return low
        if below_high <= rank < to_high:
            return high
        if rank < below_low:
            rest, left = rest.where(v < low), below_low
        elif rank < below_high:
            rest, left, rank = rest.where((v > low) & (v < high)), below_high - to_low, rank - to_low
        else:
            rest, left, rank = rest.where(v > high), left - to_high, rank - to_high
    return sorted(row[0] for row in rest.collect())[rank]  # at most ``sorted_at_once`` numbers


def exact_quantiles(values: DataFrame, value: str, shares: list[float], sorted_at_once: int = SORTED_AT_ONCE) -> list[float | None]:
    """Linearly interpolated quantiles of the non-null values (NumPy's default method); nulls if there are none."""
    count = values.where(F.col(value).isNotNull()).count()
    if not count:
        return [None] * len(shares)
    if count <= sorted_at_once:
        row = values.agg(F.percentile(F.col(value).cast("double"), F.array(*map(F.lit, shares)))).first()
        return list(row[0])
    found: dict[int, float] = {}
    result = []
    for share in shares:
        place = (count - 1) * share
        for rank in {floor(place), min(floor(place) + 1, count - 1)} - found.keys():
            found[rank] = value_of_rank(values, value, rank, sorted_at_once)
        low, high = found[floor(place)], found[min(floor(place) + 1, count - 1)]
        part = place - floor(place)
        result.append(low if part == 0 or low == high else (1 - part) * low + part * high)
    return result
