"""Spending reports over card transactions.

Every figure counts a transaction once, however often its message was
delivered. Reports that join to customers aggregate transactions per customer
first, so the join sees one partial row per customer and group instead of every
transaction, and a customer with a large share of all transactions costs no
more in the join than any other.

Monthly reports group by calendar month (pooling years unless stated), so they
hold at most twelve rows per measure; their rankings use windows over those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions import measure_label, month_label
from creditlake.operators.accounts import FEED_TRANSACTION_COLUMNS
from creditlake.operators.dedupe import distinct_transactions
from creditlake.operators.expected_views import BRANCHES, CUSTOMERS, TX, with_views

TOTAL_TYPE = "decimal(28,2)"


def _total(c: str = "transaction_value") -> Column:
    """Exact sum of non-null values, 0 when there is none."""
    return F.coalesce(F.sum(c), F.lit(0).cast(TOTAL_TYPE))


def transaction_counts_by_type(tx: DataFrame) -> DataFrame:
    """Distinct transactions per exact type, largest first, ties by type."""
    typed = tx.where(F.col("transaction_type").isNotNull()).select("transaction_id", "transaction_type")
    return (
        distinct_transactions(typed)
        .groupBy("transaction_type")
        .agg(F.count("transaction_id").alias("transaction_count"))
        .orderBy(F.desc("transaction_count"), "transaction_type")
    )


def customer_counts_by_state(current_customers: DataFrame) -> DataFrame:
    """Customers per state of their latest version, largest first, ties by state.

    ``current_customers`` holds one row per SSN (see ``customers.current_customers``).
    """
    return (
        current_customers.where(F.col("cust_state").isNotNull())
        .groupBy("cust_state")
        .agg(F.count("ssn").alias("customer_count"))
        .orderBy(F.desc("customer_count"), "cust_state")
    )


def spend_by_customer(tx: DataFrame) -> DataFrame:
    """Exact total spending per non-null card holder SSN (0 when all values are null)."""
    held = tx.where(F.col("cust_ssn").isNotNull()).select("transaction_id", "cust_ssn", "transaction_value")
    return (
        distinct_transactions(held)
        .groupBy("cust_ssn")
        .agg(_total().alias("total_spend"))
    )


def top_customers(tx: DataFrame, n: int = 10) -> DataFrame:
    """The n highest spenders, ties by SSN, with the SSN as text and a 1-based position.

    The limit runs as a distributed top-k: each partition keeps its n best rows.
    """
    top = spend_by_customer(tx).orderBy(F.desc("total_spend"), "cust_ssn").limit(n)
    order = Window.orderBy(F.desc("total_spend"), "cust_ssn")
    return top.select(
        F.row_number().over(order).alias("position"),
        F.col("cust_ssn").cast("string").alias("cust_ssn"),
        "total_spend",
    )


def largest_transactions(tx: DataFrame) -> DataFrame:
    """All transactions whose value equals the overall maximum; none when all are null.

    The maximum is a scalar subquery, so the table is filtered in one plan.
    """
    peak = tx.select(F.max("transaction_value")).scalar()
    cols = FEED_TRANSACTION_COLUMNS + ["received_at"]
    return distinct_transactions(tx.where(F.col("transaction_value") == peak).select(*cols))


def monthly_measures(tx: DataFrame, by_year: bool = False) -> DataFrame:
    """Distinct transaction count and exact total per calendar month (and year if asked)."""
    keys = ["year", "month"] if by_year else ["month"]
    cond = F.col("month").isNotNull()
    if by_year:
        cond = cond & F.col("year").isNotNull()
    dated = tx.where(cond).select("transaction_id", *keys, "transaction_value")
    return (
        distinct_transactions(dated)
        .groupBy(*keys)
        .agg(
            F.count("transaction_id").alias("transaction_count"),
            _total().alias("transaction_total"),
        )
    )


def monthly_counts(tx: DataFrame) -> DataFrame:
    """Distinct transactions per calendar month, pooling years."""
    return monthly_measures(tx).select("month", "transaction_count")


def monthly_totals(tx: DataFrame) -> DataFrame:
    """Exact total value per calendar month, pooling years."""
    return monthly_measures(tx).select("month", "transaction_total")


def monthly_counts_by_year(tx: DataFrame) -> DataFrame:
    """Count and total per year and month."""
    return monthly_measures(tx, by_year=True)


def monthly_long(tx: DataFrame) -> DataFrame:
    """Monthly measures as rows of (measure, month, value): measure 'count' or 'total'."""
    m = monthly_measures(tx)
    return m.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.lit("count").alias("measure"),
                         F.col("transaction_count").cast(TOTAL_TYPE).alias("value")),
                F.struct(F.lit("total").alias("measure"),
                         F.col("transaction_total").cast(TOTAL_TYPE).alias("value")),
            )
        ).alias("m"),
    ).select("m.measure", "month", "m.value")


def top_months(tx: DataFrame, n: int = 3) -> DataFrame:
    """Per measure, the n largest months, ties won by the earlier month."""
    order = Window.partitionBy("measure").orderBy(F.desc("value"), "month")
    return (
        monthly_long(tx)
        .withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= n)
        .select("measure", "position", "month", "value")
    )


def rank_months(tx: DataFrame, n: int = 3) -> DataFrame:
    """Every month with its shared place per measure; exactly the first n are flagged."""
    by_value = Window.partitionBy("measure").orderBy(F.desc("value"))
    by_value_then_month = Window.partitionBy("measure").orderBy(F.desc("value"), "month")
    return monthly_long(tx).select(
        "measure",
        "month",
        month_label("month").alias("month_label"),
        "value",
        F.rank().over(by_value).alias("place"),
        (F.row_number().over(by_value_then_month) <= n).alias("flagged"),
    )


def flag_top_months(tx: DataFrame, n: int = 5) -> DataFrame:
    """Every month, flagged when fewer than n months have a strictly larger value."""
    by_value = Window.partitionBy("measure").orderBy(F.desc("value"))
    return monthly_long(tx).select(
        "measure", "month", "value", (F.rank().over(by_value) <= n).alias("flagged")
    )


def monthly_spend_report(tx: DataFrame) -> DataFrame:
    """Calendar-month report: labels, shared count places, top-three counts, top-five totals."""
    by_count = Window.orderBy(F.desc("transaction_count"))
    by_count_then_month = Window.orderBy(F.desc("transaction_count"), "month")
    by_total = Window.orderBy(F.desc("transaction_total"))
    return monthly_measures(tx).select(
        "month",
        month_label("month").alias("month_label"),
        "transaction_count",
        "transaction_total",
        measure_label("transaction_total", "thousands").alias("total_label"),
        F.rank().over(by_count).alias("count_place"),
        (F.row_number().over(by_count_then_month) <= 3).alias("count_top3"),
        (F.rank().over(by_total) <= 5).alias("total_top5"),
    )


def monthly_statements(tx: DataFrame) -> DataFrame:
    """Count and exact total per card (exact text), year and month."""
    cond = F.col("credit_card_no").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    billed = tx.where(cond).select("transaction_id", "credit_card_no", "year", "month", "transaction_value")
    return (
        distinct_transactions(billed)
        .groupBy("credit_card_no", "year", "month")
        .agg(
            F.count("transaction_id").alias("transaction_count"),
            _total().alias("transaction_total"),
        )
    )


def _per_customer(tx: DataFrame, keys: list[str], cond: Column) -> DataFrame:
    """Partial count and total per (cust_ssn, keys) over distinct transactions."""
    cols = ["transaction_id", "cust_ssn", *keys, "transaction_value"]
    selected = tx.where(F.col("cust_ssn").isNotNull() & cond).select(*cols)
    return (
        distinct_transactions(selected)
        .groupBy("cust_ssn", *keys)
        .agg(F.count("transaction_id").alias("n"), F.sum("transaction_value").alias("s"))
    )


def _by_customer_attribute(tx: DataFrame, current_customers: DataFrame, attribute: str,
                           keys: list[str], cond: Column) -> DataFrame:
    partial = _per_customer(tx, keys, cond)
    homes = current_customers.where(F.col(attribute).isNotNull()).select(
        F.col("ssn").alias("cust_ssn"), attribute
    )
    return (
        partial.join(homes, "cust_ssn")
        .groupBy(attribute, *keys)
        .agg(
            F.sum("n").alias("transaction_count"),
            F.coalesce(F.sum("s"), F.lit(0)).cast(TOTAL_TYPE).alias("transaction_total"),
        )
    )


def state_type_spend(tx: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Count and total per customer home state (latest version) and transaction type."""
    return _by_customer_attribute(
        tx, current_customers, "cust_state", ["transaction_type"],
        F.col("transaction_type").isNotNull(),
    )


def zip_month_activity(tx: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Count and total per customer home ZIP (latest version), year and month."""
    return _by_customer_attribute(
        tx, current_customers, "cust_zip", ["year", "month"],
        F.col("year").isNotNull() & F.col("month").isNotNull(),
    )


def branch_scorecard(tx: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch: city, state, transaction count and total, distinct cards and customers.

    Distinct transactions are first reduced per (branch, card, customer), in one pass
    over the feed; the figures of a branch come from those partial rows.
    Every branch is reported, with zeros when it has no transactions.
    """
    booked = tx.where(F.col("branch_code").isNotNull()).select(
        "transaction_id", "branch_code", "transaction_value", "credit_card_no", "cust_ssn"
    )
    partial = (
        distinct_transactions(booked)
        .groupBy("branch_code", "credit_card_no", "cust_ssn")
        .agg(F.count("*").alias("n"), F.sum("transaction_value").alias("s"))
    )
    totals = partial.groupBy("branch_code").agg(
        F.sum("n").alias("transaction_count"),
        F.sum("s").cast(TOTAL_TYPE).alias("transaction_total"),
        F.count_distinct("credit_card_no").alias("distinct_cards"),
        F.count_distinct("cust_ssn").alias("distinct_customers"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        branches.select("branch_code", "branch_city", "branch_state")
        .join(totals, "branch_code", "left")
        .select(
            "branch_code",
            "branch_city",
            "branch_state",
            F.coalesce("transaction_count", zero).alias("transaction_count"),
            F.coalesce("transaction_total", F.lit(0).cast(TOTAL_TYPE)).alias("transaction_total"),
            F.coalesce("distinct_cards", zero).alias("distinct_cards"),
            F.coalesce("distinct_customers", zero).alias("distinct_customers"),
        )
    )


def customer_spend_profile(current_customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Per current customer: name, state, count, spending, first and last date, top type.

    The top type is the most frequent non-null type, ties won by the smallest text.
    Customers without transactions are kept with zero count and spending.
    Transactions are deduplicated once and reduced to partials per (customer,
    type); the per-customer figures and the top type both come from those.
    """
    held = tx.where(F.col("cust_ssn").isNotNull()).select(
        "transaction_id", "cust_ssn", "transaction_type", "transaction_value", "transaction_date"
    )
    per_type = (
        distinct_transactions(held)
        .groupBy("cust_ssn", "transaction_type")
        .agg(
            F.count("*").alias("n"),
            F.sum("transaction_value").alias("s"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    per_customer = per_type.groupBy("cust_ssn").agg(
        F.sum("n").alias("transaction_count"),
        F.coalesce(F.sum("s"), F.lit(0)).cast(TOTAL_TYPE).alias("total_spend"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min_by(
            "transaction_type",
            F.when(F.col("transaction_type").isNotNull(), F.struct(-F.col("n"), F.col("transaction_type"))),
        ).alias("top_type"),
    )
    people = current_customers.select(
        F.col("ssn").alias("cust_ssn"), "first_name", "last_name", "cust_state"
    )
    return (
        people.join(per_customer, "cust_ssn", "left")
        .select(
            F.col("cust_ssn").alias("ssn"),
            "first_name",
            "last_name",
            "cust_state",
            F.coalesce("transaction_count", F.lit(0).cast("bigint")).alias("transaction_count"),
            F.coalesce("total_spend", F.lit(0).cast(TOTAL_TYPE)).alias("total_spend"),
            "first_date",
            "last_date",
            "top_type",
        )
    )


# Expected-result SQL (DuckDB, over the raw feeds); tests compare the operators with it.


TRANSACTION_COUNTS_BY_TYPE_SQL = with_views(TX) + """
SELECT transaction_type, CAST(count(*) AS BIGINT) AS transaction_count
FROM tx WHERE transaction_type IS NOT NULL GROUP BY transaction_type
ORDER BY transaction_count DESC, transaction_type"""

CUSTOMER_COUNTS_BY_STATE_SQL = with_views(CUSTOMERS) + """
SELECT cust_state, CAST(count(*) AS BIGINT) AS customer_count
FROM cur WHERE cust_state IS NOT NULL GROUP BY cust_state ORDER BY customer_count DESC, cust_state"""

_SPEND = """spend AS (
  SELECT cust_ssn, CAST(coalesce(sum(transaction_value), 0) AS DECIMAL(28,2)) AS total_spend
  FROM tx WHERE cust_ssn IS NOT NULL GROUP BY cust_ssn)"""

SPEND_BY_CUSTOMER_SQL = with_views(TX, _SPEND) + "SELECT * FROM spend"

TOP_TEN_CUSTOMERS_SQL = with_views(TX, _SPEND) + """
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, cust_ssn) AS INTEGER) AS position,
       CAST(cust_ssn AS VARCHAR) AS cust_ssn, total_spend
FROM spend ORDER BY total_spend DESC, spend.cust_ssn LIMIT 10"""

TOP_HUNDRED_SPENDERS_SQL = with_views(TX, _SPEND) + """
SELECT cust_ssn, CAST(total_spend AS DOUBLE) AS estimated_total
FROM spend ORDER BY total_spend DESC, cust_ssn LIMIT 100"""

LARGEST_TRANSACTIONS_SQL = with_views(TX) + """
SELECT transaction_id, credit_card_no, cust_ssn, branch_code, transaction_type, transaction_value,
       year, month, day, received_at
FROM tx WHERE transaction_value = (SELECT max(transaction_value) FROM tx)"""

_MONTHS = """m AS (
  SELECT month, CAST(count(*) AS BIGINT) AS transaction_count,
         CAST(coalesce(sum(transaction_value), 0) AS DECIMAL(28,2)) AS transaction_total
  FROM tx WHERE month IS NOT NULL GROUP BY month),
long AS (
  SELECT 'count' AS measure, month, CAST(transaction_count AS DECIMAL(28,2)) AS value FROM m
  UNION ALL SELECT 'total', month, transaction_total FROM m)"""

MONTHLY_COUNTS_SQL = with_views(TX, _MONTHS) + "SELECT month, transaction_count FROM m"

MONTHLY_TOTALS_SQL = with_views(TX, _MONTHS) + "SELECT month, transaction_total FROM m"

MONTHLY_COUNTS_BY_YEAR_SQL = with_views(TX) + """
SELECT year, month, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(coalesce(sum(transaction_value), 0) AS DECIMAL(28,2)) AS transaction_total
FROM tx WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month"""

_LABEL = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month]"

TOP_THREE_MONTHS_SQL = with_views(TX, _MONTHS) + """
SELECT measure, CAST(position AS INTEGER) AS position, month, value FROM (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value DESC, month) AS position FROM long)
WHERE position <= 3"""

RANKED_MONTHS_SQL = with_views(TX, _MONTHS) + f"""
SELECT measure, month, {_LABEL} AS month_label, value,
       CAST(rank() OVER (PARTITION BY measure ORDER BY value DESC) AS INTEGER) AS place,
       row_number() OVER (PARTITION BY measure ORDER BY value DESC, month) <= 3 AS flagged
FROM long"""

TOP_FIVE_MONTH_FLAGS_SQL = with_views(TX, _MONTHS) + """
SELECT measure, month, value, rank() OVER (PARTITION BY measure ORDER BY value DESC) <= 5 AS flagged
FROM long"""

MONTHLY_SPEND_REPORT_SQL = with_views(TX, _MONTHS) + f"""
SELECT month, {_LABEL} AS month_label, transaction_count, transaction_total,
       printf('%.3f', CAST(round(transaction_total, 0) AS DOUBLE) / 1000.0) || 'K' AS total_label,
       CAST(rank() OVER (ORDER BY transaction_count DESC) AS INTEGER) AS count_place,
       row_number() OVER (ORDER BY transaction_count DESC, month) <= 3 AS count_top3,
       rank() OVER (ORDER BY transaction_total DESC) <= 5 AS total_top5
FROM m"""

MONTHLY_STATEMENTS_SQL = with_views(TX) + """
SELECT credit_card_no, year, month, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(coalesce(sum(transaction_value), 0) AS DECIMAL(28,2)) AS transaction_total
FROM tx WHERE credit_card_no IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY credit_card_no, year, month"""

STATE_TYPE_SPEND_SQL = with_views(TX, CUSTOMERS) + """
SELECT c.cust_state, t.transaction_type, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(coalesce(sum(t.transaction_value), 0) AS DECIMAL(28,2)) AS transaction_total
FROM tx t JOIN cur c ON t.cust_ssn = c.ssn
WHERE c.cust_state IS NOT NULL AND t.transaction_type IS NOT NULL
GROUP BY c.cust_state, t.transaction_type"""

ZIP_MONTH_ACTIVITY_SQL = with_views(TX, CUSTOMERS) + """
SELECT c.cust_zip, t.year, t.month, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(coalesce(sum(t.transaction_value), 0) AS DECIMAL(28,2)) AS transaction_total
FROM tx t JOIN cur c ON t.cust_ssn = c.ssn
WHERE c.cust_zip IS NOT NULL AND t.year IS NOT NULL AND t.month IS NOT NULL
GROUP BY c.cust_zip, t.year, t.month"""

BRANCH_SCORECARD_SQL = with_views(TX, BRANCHES) + """
, s AS (
  SELECT branch_code, count(*) AS n, sum(transaction_value) AS total,
         count(DISTINCT credit_card_no) AS cards, count(DISTINCT cust_ssn) AS holders
  FROM tx GROUP BY branch_code)
SELECT b.branch_code, b.branch_city, b.branch_state,
       CAST(coalesce(s.n, 0) AS BIGINT) AS transaction_count,
       CAST(coalesce(s.total, 0) AS DECIMAL(28,2)) AS transaction_total,
       CAST(coalesce(s.cards, 0) AS BIGINT) AS distinct_cards,
       CAST(coalesce(s.holders, 0) AS BIGINT) AS distinct_customers
FROM br b LEFT JOIN s ON s.branch_code = b.branch_code"""

CUSTOMER_SPEND_PROFILE_SQL = with_views(TX, CUSTOMERS) + """
, agg AS (
  SELECT cust_ssn, count(*) AS n, sum(transaction_value) AS total,
         min(transaction_date) AS first_date, max(transaction_date) AS last_date
  FROM tx GROUP BY cust_ssn),
types AS (
  SELECT cust_ssn, transaction_type,
         row_number() OVER (PARTITION BY cust_ssn ORDER BY count(*) DESC, transaction_type) AS r
  FROM tx WHERE transaction_type IS NOT NULL GROUP BY cust_ssn, transaction_type)
SELECT c.ssn, c.first_name, c.last_name, c.cust_state,
       CAST(coalesce(a.n, 0) AS BIGINT) AS transaction_count,
       CAST(coalesce(a.total, 0) AS DECIMAL(28,2)) AS total_spend,
       a.first_date, a.last_date, t.transaction_type AS top_type
FROM cur c LEFT JOIN agg a ON a.cust_ssn = c.ssn
LEFT JOIN types t ON t.cust_ssn = c.ssn AND t.r = 1"""


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first n rows in the given order: a distributed top-k, not a sort of everything."""
    if not order_by:
        raise ValueError("a preview needs an order; give at least one column")
    return df.orderBy(*order_by).limit(n)
