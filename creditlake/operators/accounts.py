"""Account operations: transaction reports, account lookup and update, bills.

Inputs are the cleaned ``transactions`` and ``customers`` tables (see
``operators.cleaning``); transactions may still hold repeated messages. Each
operator filters first, keeps only the columns it needs and only then removes
repeated messages, so the shuffle that deduplicates carries the selection only.
Parameters may be Python values or Columns (for example a scalar subquery).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from creditlake.operators.cleaning import TRANSACTION_COLUMNS
from creditlake.operators.dedupe import distinct_transactions
from creditlake.operators.expected_views import CUSTOMERS, TX, with_views

# Columns of a transaction as received, with the exact two-decimal amount.
FEED_TRANSACTION_COLUMNS = [
    "transaction_id", "credit_card_no", "cust_ssn", "branch_code", "transaction_type",
    "transaction_value", "year", "month", "day",
]

BILL_COLUMNS = ["transaction_id", "day", "month", "year", "transaction_type", "transaction_value"]


def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def transaction_summary(tx: DataFrame) -> DataFrame:
    """One row: number of distinct transactions and exact total of their non-null values.

    Empty input gives 0 and null.
    """
    return (
        distinct_transactions(tx.select("transaction_id", "transaction_value"))
        .agg(
            F.count("transaction_id").alias("transaction_count"),
            F.sum("transaction_value").alias("transaction_total"),
        )
    )


def transactions_by_zip_month(tx: DataFrame, customers: DataFrame, zip_code, year, month) -> DataFrame:
    """One month's transactions by customers who have any version living in a ZIP, by day.

    Residents are found first (a small, filtered set of SSNs) and semi-joined to
    the month's transactions, whose year and month filters reach the scan.
    """
    residents = customers.where(F.col("cust_zip") == _value(zip_code)).select("ssn")
    month_tx = tx.where(
        (F.col("year") == _value(year))
        & (F.col("month") == _value(month))
        & F.col("cust_ssn").isNotNull()
    ).select(*FEED_TRANSACTION_COLUMNS)
    selected = month_tx.join(residents, month_tx.cust_ssn == residents.ssn, "left_semi")
    return distinct_transactions(selected).orderBy("day", "transaction_id")


def totals_for_type(tx: DataFrame, transaction_type) -> DataFrame:
    """Count and total of the transactions of one exact type (case and spaces matter)."""
    return transaction_summary(tx.where(F.col("transaction_type") == _value(transaction_type)))


def branch_totals_by_state(tx: DataFrame, branches: DataFrame, state) -> DataFrame:
    """Number and total value of transactions per branch of one state.

    Branches without transactions are absent. The branch side is small and is
    broadcast by the optimizer from its size estimate.
    """
    in_state = branches.where(F.col("branch_state") == _value(state)).select("branch_code")
    selected = tx.select("transaction_id", "branch_code", "transaction_value").join(
        in_state, "branch_code", "left_semi"
    )
    return (
        distinct_transactions(selected)
        .groupBy("branch_code")
        .agg(
            F.count("transaction_id").alias("transaction_count"),
            F.sum("transaction_value").alias("transaction_total"),
        )
    )


def totals_by_type(tx: DataFrame) -> DataFrame:
    """Count and total of distinct transactions for every exact type at once (null type dropped)."""
    typed = tx.where(F.col("transaction_type").isNotNull()).select(
        "transaction_id", "transaction_type", "transaction_value"
    )
    return (
        distinct_transactions(typed)
        .groupBy("transaction_type")
        .agg(
            F.count("transaction_id").alias("transaction_count"),
            F.sum("transaction_value").alias("transaction_total"),
        )
    )


def state_branch_totals(tx: DataFrame, branches: DataFrame) -> DataFrame:
    """Count and total per branch for every state at once, labelled with the branch's state.

    Transactions are aggregated per branch code first, so the join to the
    branches table sees one row per code.
    """
    per_branch = (
        distinct_transactions(tx.where(F.col("branch_code").isNotNull())
                              .select("transaction_id", "branch_code", "transaction_value"))
        .groupBy("branch_code")
        .agg(
            F.count("transaction_id").alias("transaction_count"),
            F.sum("transaction_value").alias("transaction_total"),
        )
    )
    located = branches.where(F.col("branch_state").isNotNull()).select("branch_state", "branch_code")
    return located.join(per_branch, "branch_code").select(
        "branch_state", "branch_code", "transaction_count", "transaction_total"
    )


def _resolve_column(df: DataFrame, name: str) -> tuple[str, DataType]:
    """Find a column by name (ignoring case) or raise with the available names."""
    for field in df.schema.fields:
        if field.name.lower() == name.lower():
            return field.name, field.dataType
    raise ValueError(f"unknown column {name!r}; the table has {df.columns}")


def _typed(value, data_type: DataType) -> Column:
    """The value in the column's type, null if it has no such form, so that it matches nothing."""
    v = _value(value)
    return v.cast(data_type) if isinstance(data_type, StringType) else v.try_cast(data_type)


def account_lookup(customers: DataFrame, column: str, value) -> DataFrame:
    """Every customer row whose column equals the value converted to the column's type.

    Text compares exactly and a null never matches. An unknown column raises.
    """
    name, data_type = _resolve_column(customers, column)
    return customers.where(F.col(name) == _typed(value, data_type))


def conditional_update(df: DataFrame, match_column: str, match_value, set_column: str, new_value) -> DataFrame:
    """Set one column to a constant in every row whose match column equals a value.

    The two columns may be the same; null never matches; the new value is cast to
    the set column's type and taken literally. Row count and schema are kept.
    """
    match_name, match_type = _resolve_column(df, match_column)
    set_name, set_type = _resolve_column(df, set_column)
    matches = F.col(match_name) == _typed(match_value, match_type)
    new = _value(new_value).cast(set_type)
    updated = F.when(F.coalesce(matches, F.lit(False)), new).otherwise(F.col(set_name))
    return df.withColumn(set_name, updated)


def monthly_bill(tx: DataFrame, card, year, month) -> DataFrame:
    """One card's transactions in one month; the card number must match exactly as text."""
    selected = tx.where(
        (F.col("credit_card_no") == _value(card))
        & (F.col("year") == _value(year))
        & (F.col("month") == _value(month))
    ).select(*BILL_COLUMNS)
    return distinct_transactions(selected)


def monthly_bill_summary(tx: DataFrame, card, year, month) -> DataFrame:
    """The count and total that close one card's monthly bill."""
    return transaction_summary(monthly_bill(tx, card, year, month))


def monthly_bill_with_summary(tx: DataFrame, card, year, month) -> DataFrame:
    """One card's monthly bill followed by a closing row with its count and total.

    The closing row comes last and has nulls in the bill's own columns. Without a
    transaction it stands alone, with 0 and null.
    """
    bill = monthly_bill(tx, card, year, month)
    lines = bill.withColumns({
        "transaction_count": F.lit(None).cast("bigint"), "transaction_total": F.lit(None).cast("decimal(28,2)"),
    })
    closing = transaction_summary(bill)
    return lines.unionByName(closing, allowMissingColumns=True).orderBy(F.col("transaction_count").isNotNull())


def _as_date(d) -> Column:
    if isinstance(d, Column):
        return d.cast("date")
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def card_transactions_between(tx: DataFrame, card, start, end) -> DataFrame:
    """One card's transactions dated from start to end, both inclusive.

    A transaction without a real date never matches; a reversed range is empty.
    When the bounds are Python dates, a redundant year range is added so the
    filter also prunes by the stored year.
    """
    cond = (F.col("credit_card_no") == _value(card)) & F.col("transaction_date").between(
        _as_date(start), _as_date(end)
    )
    if not isinstance(start, Column) and not isinstance(end, Column):
        s = dt.date.fromisoformat(start) if isinstance(start, str) else start
        e = dt.date.fromisoformat(end) if isinstance(end, str) else end
        cond = cond & F.col("year").between(s.year, e.year)
    return distinct_transactions(tx.where(cond).select(*TRANSACTION_COLUMNS))


def card_range_summary(tx: DataFrame, card, start, end) -> DataFrame:
    """The count and total of one card's transactions between two dates, both inclusive."""
    return transaction_summary(card_transactions_between(tx, card, start, end))


# Expected-result SQL (DuckDB, over the raw feeds) for the default parameters of the
# report jobs; tests compare the operators with it.


_SUMMARY = ("SELECT CAST(count(transaction_id) AS BIGINT) AS transaction_count, "
            "CAST(sum(transaction_value) AS DECIMAL(28,2)) AS transaction_total FROM ")

TRANSACTION_SUMMARY_SQL = with_views(TX) + _SUMMARY + "tx"

HEALTHCARE_TOTALS_SQL = with_views(TX) + _SUMMARY + "tx WHERE transaction_type = 'Healthcare'"

NY_BRANCH_TOTALS_SQL = with_views(TX) + """
SELECT branch_code, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(transaction_value) AS DECIMAL(28,2)) AS transaction_total
FROM tx WHERE branch_code IN (SELECT BRANCH_CODE FROM branch_feed WHERE BRANCH_STATE = 'NY')
GROUP BY branch_code"""

SAMPLE_ZIP_MONTH_TRANSACTIONS_SQL = with_views(TX) + """
SELECT transaction_id, credit_card_no, cust_ssn, branch_code, transaction_type, transaction_value, year, month, day
FROM tx
WHERE year = 2022 AND month = 8 AND cust_ssn IN (SELECT SSN FROM customer_feed WHERE CUST_ZIP = '15972')
ORDER BY day NULLS FIRST, transaction_id"""

NY_CUSTOMER_LOOKUP_SQL = with_views(CUSTOMERS) + "SELECT * FROM cust WHERE cust_state = 'NY'"

NY_CITY_UPDATE_SQL = with_views(CUSTOMERS) + """
SELECT * REPLACE (CASE WHEN cust_state = 'NY' THEN 'Saint John''s' ELSE cust_city END AS cust_city) FROM cust"""

_CARD_BILL = "FROM tx WHERE credit_card_no = '4250123376751187' AND year = 2022 AND month = 8"

SAMPLE_CARD_BILL_SQL = with_views(TX) + (
    "SELECT transaction_id, day, month, year, transaction_type, transaction_value " + _CARD_BILL)

SAMPLE_CARD_BILL_SUMMARY_SQL = with_views(TX) + (
    "SELECT CAST(count(*) AS BIGINT) AS transaction_count, "
    "CAST(sum(transaction_value) AS DECIMAL(28,2)) AS transaction_total " + _CARD_BILL)

CARD_BILL_WITH_SUMMARY_SQL = with_views(TX) + (
    "SELECT transaction_id, day, month, year, transaction_type, transaction_value, "
    "CAST(NULL AS BIGINT) AS transaction_count, CAST(NULL AS DECIMAL(28,2)) AS transaction_total " + _CARD_BILL
    + " UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, NULL, count(*), CAST(sum(transaction_value) AS DECIMAL(28,2)) "
    + _CARD_BILL)

_CARD_RANGE = ("FROM tx WHERE credit_card_no = '4250123376751187' "
              "AND transaction_date BETWEEN DATE '2022-07-01' AND DATE '2022-09-30'")

SAMPLE_CARD_RANGE_SQL = with_views(TX) + "SELECT * " + _CARD_RANGE

SAMPLE_CARD_RANGE_SUMMARY_SQL = with_views(TX) + (
    "SELECT CAST(count(*) AS BIGINT) AS transaction_count, "
    "CAST(sum(transaction_value) AS DECIMAL(28,2)) AS transaction_total " + _CARD_RANGE)

TOTALS_BY_TYPE_SQL = with_views(TX) + """
SELECT transaction_type, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(transaction_value) AS DECIMAL(28,2)) AS transaction_total
FROM tx WHERE transaction_type IS NOT NULL GROUP BY transaction_type"""

STATE_BRANCH_TOTALS_SQL = with_views(TX) + """
SELECT b.BRANCH_STATE AS branch_state, t.branch_code, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(t.transaction_value) AS DECIMAL(28,2)) AS transaction_total
FROM tx t JOIN branch_feed b ON b.BRANCH_CODE = t.branch_code
WHERE b.BRANCH_STATE IS NOT NULL
GROUP BY b.BRANCH_STATE, t.branch_code"""
