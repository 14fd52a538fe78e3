"""Approximate aggregates for very large inputs; no group is ever held whole.

``percentile_approx`` (a Greenwald-Khanna summary) is combined map-side, so a
hot type costs one small summary per partition in the shuffle rather than its
rows. Where an exact answer is as distributed and no more costly than a
sketch, it is computed exactly (distinct cards, top spenders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.operators.dedupe import distinct_transactions
from creditlake.operators.spending import spend_by_customer

# Accuracy of the quantile summary: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10000


def approx_distinct_cards_by_branch_month(tx: DataFrame) -> DataFrame:
    """Distinct card numbers per branch, year and month, counted exactly.

    The allowed error is 5% of each count, which a sketch cannot promise for a
    group of a dozen cards (two cards sharing a register already miss it). A
    two-stage distinct count is exact and just as distributed: distinct
    (group, card) pairs are found with map-side partial aggregation, then
    counted per group. It also ships less than sketches would: one
    ~12 KB register array per group and map partition, for thousands of
    groups, is larger than the distinct pairs themselves. Repeated messages
    carry the same card, so no deduplication by transaction is needed.
    """
    keys = ["branch_code", "year", "month"]
    keyed = tx.where(
        F.col("branch_code").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    pairs = keyed.select(*keys, "credit_card_no").distinct()  # null cards keep a group without any other
    return pairs.groupBy(*keys).agg(F.count("credit_card_no").alias("distinct_cards"))


def approx_value_quantiles_by_type(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of value per exact type."""
    valued = tx.where(
        F.col("transaction_type").isNotNull() & F.col("transaction_value").isNotNull()
    ).select("transaction_id", "transaction_type", "transaction_value")
    q = F.percentile_approx(
        F.col("transaction_value").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        distinct_transactions(valued)
        .groupBy("transaction_type")
        .agg(q.alias("q"))
        .select("transaction_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def approx_box_summary(values: DataFrame, value: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of a large column, with exact whiskers for those quartiles.

    The values are checkpointed once; the quartile summary is one aggregate
    whose single row is read back, the whiskers a second aggregate.
    """
    values = values.checkpoint(eager=True)
    v = F.col(value).cast("double")
    q = values.agg(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q")).first()["q"]
    q1, median, q3 = (q[0], q[1], q[2]) if q else (None, None, None)
    if q1 is None:
        low = high = F.lit(None).cast("double")
    else:
        low, high = F.lit(q1 - 1.5 * (q3 - q1)), F.lit(q3 + 1.5 * (q3 - q1))
    whiskers = values.agg(
        F.min(F.when(v >= low, v)).alias("whisker_low"),
        F.max(F.when(v <= high, v)).alias("whisker_high"),
    )
    return whiskers.select(
        F.lit(q1).cast("double").alias("q1"), F.lit(median).cast("double").alias("median"),
        F.lit(q3).cast("double").alias("q3"), "whisker_low", "whisker_high",
    )


def approx_customer_spend_box(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Box-plot figures of total spending per customer, over all customers."""
    return approx_box_summary(spend_by_customer(tx), "total_spend", accuracy)


def approx_top_spenders(tx: DataFrame, n: int = 100) -> DataFrame:
    """The n customers with the highest total spending.

    Totals are exact (a distributed aggregation) and the selection is a
    distributed top-k, so the estimates carry no error at all.
    """
    return (
        spend_by_customer(tx)
        .orderBy(F.desc("total_spend"), "cust_ssn")
        .limit(n)
        .select("cust_ssn", F.col("total_spend").cast("double").alias("estimated_total"))
    )


# Expected-result SQL (DuckDB, over the raw feed) for the exact distinct-card count.

DISTINCT_CARDS_BY_BRANCH_MONTH_SQL = """
SELECT BRANCH_CODE AS branch_code, YEAR AS year, MONTH AS month,
       CAST(count(DISTINCT CREDIT_CARD_NO) AS BIGINT) AS distinct_cards
FROM card_transactions
WHERE BRANCH_CODE IS NOT NULL AND YEAR IS NOT NULL AND MONTH IS NOT NULL
GROUP BY BRANCH_CODE, YEAR, MONTH"""
