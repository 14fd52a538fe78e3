"""Bounded samples of labelled rows, for training a model on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, functions as F

_STEPS = 1 << 30


def bounded_sample(df: DataFrame, max_rows: int, key: str = "doc_id") -> list[Row]:
    """All rows of ``df`` if they number at most ``max_rows``, else a hash sample of about that many.

    The sample depends on the key only, so it is the same on every run. Rows come
    back ordered by key. A sample never exceeds twice ``max_rows``.
    """
    total = df.count()
    if total > max_rows:
        spread = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_STEPS))
        df = df.where(spread < int(_STEPS * max_rows / total)).limit(2 * max_rows)
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))
