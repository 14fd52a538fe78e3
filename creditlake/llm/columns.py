"""Names for helper columns that cannot clash with a table's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, with as many underscores added as it takes for no column of ``df`` to have the name."""
    taken = {name.lower() for name in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
