"""Money amounts and display labels for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlake.functions.text import ColumnOrName, _col

AMOUNT_TYPE = "decimal(18,2)"


def to_amount(c: ColumnOrName) -> Column:
    """A dollar value as an exact two-decimal amount, so sums are exact."""
    return _col(c).cast(AMOUNT_TYPE)


def status_label(c: ColumnOrName, labels: dict[str, str] | None = None) -> Column:
    """Decode a loan status letter: ``Y`` Approved and ``N`` Rejected by default."""
    labels = labels or {"Y": "Approved", "N": "Rejected"}
    pairs = []
    for code, text in labels.items():
        pairs += [F.lit(code), F.lit(text)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def measure_label(c: ColumnOrName, style: str) -> Column:
    """Format a measure for display, rounding half up.

    ``percent``: one decimal and ``%``; ``thousands``: divided by 1000, three
    decimals and ``K`` (1234567.89 gives ``1234.568K``); ``dollars``: ``$`` and
    two decimals. No digit grouping.
    """
    v = _col(c).cast("decimal(38,6)")
    if style == "percent":
        return F.concat(F.round(v, 1).cast("decimal(38,1)").cast("string"), F.lit("%"))
    if style == "thousands":
        return F.concat(F.round(v / F.lit(1000), 3).cast("decimal(38,3)").cast("string"), F.lit("K"))
    if style == "dollars":
        return F.concat(F.lit("$"), F.round(v, 2).cast("decimal(38,2)").cast("string"))
    raise ValueError(f"unknown label style {style!r}")
