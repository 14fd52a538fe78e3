"""Customer change requests: apply a log of edits in order, and report those that failed.

An edit says: in every row whose ``match_column``, written as text, equals
``match_value``, set ``set_column`` to ``new_value``. Edits apply one after
another in request order (``requested_at``, then ``edit_id``), each seeing the
rows left by the ones before.

Each row evolves on its own: whether an edit touches a row depends only on
that row. So the work splits by row and never needs all edits in one place:

1. Candidates. A row can only meet an edit whose (column, value) equals one of
   the row's values, either as first stored or as set by an earlier candidate
   edit of the same row. An equi-join of the rows' (column, value) pairs with
   the edits finds the first candidates; joining the values those candidates
   set finds the next ones, until no new candidate appears. Each round is a
   distributed join whose result is checkpointed to the shared checkpoint folder.
2. Fold. Rows with candidates are shuffled by row and sorted by request order
   within partitions; one streaming pass applies each row's candidates in
   order, checking every match against the row's current values. Memory holds
   one row at a time, however many edits a row has.

Rows without candidates pass through untouched.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions import parse_instant, street_address
from creditlake.operators.cleaning import CUSTOMER_COLUMNS

# Field names of the customer feed; edits name columns by these, ignoring case.
CUSTOMER_FEED_FIELDS = [
    "SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CREDIT_CARD_NO", "STREET_NAME", "APT_NO",
    "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL", "LAST_UPDATED",
]

# Text layout of last_updated when an edit compares or sets it.
STAMP_TEXT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

_TEXT_COLUMNS = [f.lower() for f in CUSTOMER_FEED_FIELDS]


def _as_text(df: DataFrame) -> DataFrame:
    """Customer rows with every edit-addressable column as text, plus the row key."""
    cols = []
    for name in _TEXT_COLUMNS:
        if name == "ssn":
            cols.append(F.col("ssn").cast("string").alias("ssn"))
        elif name == "last_updated":
            cols.append(F.date_format("last_updated", STAMP_TEXT_PATTERN).alias("last_updated"))
        else:
            cols.append(F.col(name))
    return df.select(F.col("ssn").alias("_row"), *cols)


def _from_text(df: DataFrame) -> DataFrame:
    """Back to the customers table's types, with the address rebuilt from its parts."""
    out = []
    for name in CUSTOMER_COLUMNS:
        if name == "ssn":
            out.append(F.col("ssn").try_cast("bigint").alias("ssn"))
        elif name == "last_updated":
            out.append(parse_instant(F.col("last_updated"), STAMP_TEXT_PATTERN).alias("last_updated"))
        elif name == "full_street_address":
            out.append(street_address("street_name", "apt_no").alias("full_street_address"))
        else:
            out.append(F.col(name))
    return df.select(*out)


def prepared_edits(edits: DataFrame) -> DataFrame:
    """Edits once per id, with upper-cased column names, SSNs as whole numbers and a validity flag."""
    fields = F.array(*[F.lit(f) for f in CUSTOMER_FEED_FIELDS])
    once = edits.dropDuplicates(["edit_id"])
    m = F.upper("match_column")
    s = F.upper("set_column")
    new_value = F.when(s == "SSN", F.col("new_value").try_cast("bigint").cast("string")).otherwise(F.col("new_value"))
    return once.select(
        "edit_id", "requested_at", "match_value", new_value.alias("new_value"),
        m.alias("m_col"), s.alias("s_col"),
        (F.array_contains(fields, m) & F.array_contains(fields, s)).alias("valid"),
    )


def _candidates(rows_text: DataFrame, edits: DataFrame) -> DataFrame:
    """(row, edit) pairs where the edit might meet the row, closed under chains of edits."""
    valid = edits.where("valid").select("edit_id", "requested_at", "m_col", "match_value", "s_col", "new_value")
    match_cols = {r[0] for r in valid.select("m_col").distinct().collect()}
    pairs = rows_text.select(
        "_row",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("col"), F.col(f.lower()).alias("val"))
            for f in CUSTOMER_FEED_FIELDS if f in match_cols
        ] or [F.struct(F.lit(None).cast("string").alias("col"), F.lit(None).cast("string").alias("val"))])).alias("p"),
    ).select("_row", "p.col", "p.val")
    keyed = valid.withColumnRenamed("m_col", "col").withColumnRenamed("match_value", "val")
    found = pairs.join(keyed, ["col", "val"]).select("_row", "edit_id", "requested_at", "s_col", "new_value")
    found = found.dropDuplicates(["_row", "edit_id"]).checkpoint()
    frontier = found
    while True:  # each round finds pairs not met before, so it ends
        later = frontier.select(
            "_row",
            F.col("s_col").alias("col"),
            F.col("new_value").alias("val"),
            F.col("requested_at").alias("after_at"),
            F.col("edit_id").alias("after_id"),
        ).where(F.col("val").isNotNull())
        step = (
            later.join(keyed, ["col", "val"])
            .where(F.struct("requested_at", "edit_id") > F.struct("after_at", "after_id"))
            .select("_row", "edit_id", "requested_at", "s_col", "new_value")
            .dropDuplicates(["_row", "edit_id"])
            .join(found.select("_row", "edit_id"), ["_row", "edit_id"], "left_anti")
            .checkpoint()
        )
        if step.isEmpty():
            break
        found = found.unionByName(step).checkpoint()
        frontier = step
    return found


_FOLD_SCHEMA = (
    "kind string, row_key bigint, edit_id bigint, "
    + ", ".join(f"{c} string" for c in _TEXT_COLUMNS)
)


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply each row's candidate edits in order; rows arrive sorted by row, then order.

    Emits one 'row' line with the final values per row and one 'edit' line per
    edit that met the row at its turn.
    """
    current_row = None
    state: dict[str, object] = {}
    out: list[dict] = []

    def flush():
        if current_row is not None:
            out.append({"kind": "row", "row_key": current_row, "edit_id": None, **state})

    for pdf in batches:
        for rec in pdf.itertuples(index=False):
            row = rec.row_key
            if row != current_row:
                flush()
                current_row = row
                state = {c: getattr(rec, c) for c in _TEXT_COLUMNS}
            key = rec.m_col.lower()
            if state.get(key) is not None and state[key] == rec.match_value:
                state[rec.s_col.lower()] = rec.new_value
                out.append({"kind": "edit", "row_key": row, "edit_id": rec.edit_id,
                            **{c: None for c in _TEXT_COLUMNS}})
        if len(out) >= 10000:
            yield pd.DataFrame(out, columns=["kind", "row_key", "edit_id", *_TEXT_COLUMNS])
            out = []
    flush()
    if out:
        yield pd.DataFrame(out, columns=["kind", "row_key", "edit_id", *_TEXT_COLUMNS])


def _apply(customers: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Ship the fold to the Python workers by value, so executors need no
    # installed copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows_text = _as_text(customers)
    cand = _candidates(rows_text, edits)
    detail = edits.select("edit_id", "m_col", "match_value")
    events = (
        cand.join(detail, "edit_id")
        .join(rows_text, "_row")
        .select(F.col("_row").alias("row_key"), "edit_id", "requested_at", "m_col", "match_value",
                "s_col", "new_value", *_TEXT_COLUMNS)
        .repartition("row_key")
        .sortWithinPartitions("row_key", "requested_at", "edit_id")
    )
    folded = events.mapInPandas(_fold, _FOLD_SCHEMA).checkpoint()
    touched = folded.where(F.col("kind") == "row").select(F.col("row_key").alias("_row"), *_TEXT_COLUMNS)
    untouched = rows_text.join(touched.select("_row"), "_row", "left_anti")
    final = _from_text(untouched.unionByName(touched).drop("_row"))
    met = folded.where(F.col("kind") == "edit").select("edit_id").distinct()
    return final, met


def apply_account_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """The customers table after every valid edit, in request order; same row count.

    ``customers`` has one row per SSN (as from merging the customer feed).
    """
    final, _ = _apply(customers, prepared_edits(edits))
    return final


def invalid_account_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits that changed nothing, with reason 'unknown_column' or 'no_match'."""
    prepared = prepared_edits(edits)
    _, met = _apply(customers, prepared)
    unknown = prepared.where(~F.col("valid")).select("edit_id", F.lit("unknown_column").alias("reason"))
    unmatched = (
        prepared.where("valid").select("edit_id")
        .join(met, "edit_id", "left_anti")
        .select("edit_id", F.lit("no_match").alias("reason"))
    )
    return unknown.unionByName(unmatched)


def edit_outcomes(customers: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both results from one pass: the updated customers and the rejected edits."""
    prepared = prepared_edits(edits)
    final, met = _apply(customers, prepared)
    unknown = prepared.where(~F.col("valid")).select("edit_id", F.lit("unknown_column").alias("reason"))
    unmatched = (
        prepared.where("valid").select("edit_id")
        .join(met, "edit_id", "left_anti")
        .select("edit_id", F.lit("no_match").alias("reason"))
    )
    return final, unknown.unionByName(unmatched)
