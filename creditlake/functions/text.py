"""Text expressions: name case, street address, phone layout and ZIP codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest.

    Only a space starts a word, so ``o'NEIL`` becomes ``O'neil`` and
    ``mARY-ann`` becomes ``Mary-ann``. Spaces are kept as they are; null stays null.
    """
    return F.initcap(_col(c))


def lower_case(c: ColumnOrName) -> Column:
    """Lower-case text; null stays null."""
    return F.lower(_col(c))


def street_address(street: ColumnOrName, apt: ColumnOrName) -> Column:
    """Street and apartment joined by a comma with no space, skipping null parts.

    Two null parts give the empty string.
    """
    return F.concat_ws(",", _col(street), _col(apt))


def format_phone(c: ColumnOrName) -> Column:
    """Lay a phone number out as ``(XXX)-XXX-XXXX``.

    Uses characters 1-3, 4-6 and 7-10 of the value's text and only the characters
    that exist, so a seven-digit ``5550123`` gives ``(555)-012-3``; no digit is
    invented. Null stays null.
    """
    s = _col(c).cast("string")
    return F.concat(
        F.lit("("),
        F.substring(s, 1, 3),
        F.lit(")-"),
        F.substring(s, 4, 3),
        F.lit("-"),
        F.substring(s, 7, 4),
    )


def fill_default(c: ColumnOrName, default) -> Column:
    """Replace null with a sentinel value."""
    return F.coalesce(_col(c), F.lit(default))


def zip_text(c: ColumnOrName, default: str = "99999") -> Column:
    """A numeric ZIP written in decimal and left-padded with zeros to five characters.

    Null becomes ``default``. Longer values are kept whole rather than truncated.
    """
    s = _col(c).cast("string")
    padded = F.when(F.length(s) >= 5, s).otherwise(F.lpad(s, 5, "0"))
    return F.coalesce(padded, F.lit(default))
