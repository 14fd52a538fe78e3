"""Distribution statistics of per-branch spending on one transaction type.

The figures work on totals of any number of rows: quantiles are exact and found
without collecting the values in one task. Figures that need a first pass (whiskers and outliers need
the quartiles, bins need the bounds) checkpoint the totals once, compute the
one-row figures in a single aggregate, read that row back and apply it as
literals: no join of the totals against the figures, and the feed is scanned
once however many figures follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.operators.dedupe import distinct_transactions
from creditlake.operators.expected_views import TX, with_views
from creditlake.operators.selection import exact_quantiles
from creditlake.operators.spending import TOTAL_TYPE, spend_by_customer


def category_spend_by_branch(tx: DataFrame, transaction_type: str = "Healthcare") -> DataFrame:
    """Exact total of one exact transaction type per non-null branch code (0 if all null)."""
    selected = tx.where(
        (F.col("transaction_type") == F.lit(transaction_type)) & F.col("branch_code").isNotNull()
    ).select("transaction_id", "branch_code", "transaction_value")
    return (
        distinct_transactions(selected)
        .groupBy("branch_code")
        .agg(F.coalesce(F.sum("transaction_value"), F.lit(0).cast(TOTAL_TYPE)).alias("total"))
    )


def attach_branch_city(totals: DataFrame, branches: DataFrame) -> DataFrame:
    """Label per-branch rows with the city of the same branch code (null when unknown).

    Branches sharing a city stay separate rows.
    """
    cities = branches.select("branch_code", "branch_city")
    return totals.join(cities, "branch_code", "left").select("branch_code", "branch_city", "total")


def branch_spend_stats(totals: DataFrame) -> DataFrame:
    """Count, minimum, exact median and maximum of per-branch totals."""
    values = once(totals)
    (median,) = exact_quantiles(values, "total", [0.5])
    v = F.col("total").cast("double")
    return values.agg(
        F.count("total").alias("branch_count"),
        F.min(v).alias("min_total"),
        F.lit(median).cast("double").alias("median_total"),
        F.max(v).alias("max_total"),
    )


def top_branch(totals: DataFrame, branches: DataFrame) -> DataFrame:
    """The branch with the largest total, lowest code on a tie, with its city."""
    best = totals.orderBy(F.desc("total"), "branch_code").limit(1)
    return attach_branch_city(best, branches)


def quartiles(values: DataFrame, value: str = "total") -> dict[str, float | None]:
    """Linearly interpolated q1, median and q3 (NumPy's default method) of stored or checkpointed values."""
    return dict(zip(("q1", "median", "q3"), exact_quantiles(values, value, [0.25, 0.5, 0.75])))


def once(values: DataFrame) -> DataFrame:
    """Compute a small intermediate result once and cut its lineage.

    Two-pass figures (quartiles, then whiskers; bounds, then bins) read their
    input twice; the checkpoint in the shared checkpoint folder makes the
    second pass read the stored rows instead of recomputing them from the feed.
    """
    return values.checkpoint(eager=True)


def box_figures(values: DataFrame, quarts: dict[str, float | None], value: str = "total") -> DataFrame:
    """Quartiles (given) plus whiskers at the furthest values within 1.5 IQR."""
    q1, median, q3 = quarts["q1"], quarts["median"], quarts["q3"]
    v = F.col(value).cast("double")
    if q1 is None:
        low = high = F.lit(None).cast("double")
    else:
        low, high = F.lit(q1 - 1.5 * (q3 - q1)), F.lit(q3 + 1.5 * (q3 - q1))
    whiskers = values.agg(
        F.min(F.when(v >= low, v)).alias("whisker_low"),
        F.max(F.when(v <= high, v)).alias("whisker_high"),
    )
    return whiskers.select(
        F.lit(q1).cast("double").alias("q1"),
        F.lit(median).cast("double").alias("median"),
        F.lit(q3).cast("double").alias("q3"),
        "whisker_low",
        "whisker_high",
    )


def box_summary(totals: DataFrame, value: str = "total") -> DataFrame:
    """The numbers behind a box plot: quartiles and whiskers (matplotlib's defaults).

    The quartiles are found first; the whiskers are an aggregate over the same,
    checkpointed, values.
    """
    values = once(totals)
    return box_figures(values, quartiles(values, value), value)


def customer_spend_box(tx: DataFrame) -> DataFrame:
    """Exact box-plot figures of total spending per customer, over all customers."""
    return box_summary(spend_by_customer(tx), "total_spend")


def box_outliers(totals: DataFrame, value: str = "total") -> DataFrame:
    """The rows whose value lies beyond the box-plot whiskers."""
    values = once(totals)
    box = box_figures(values, quartiles(values, value), value).first()
    v = F.col(value).cast("double")
    if box["whisker_low"] is None:
        return values.where(F.lit(False))
    return values.where((v < F.lit(box["whisker_low"])) | (v > F.lit(box["whisker_high"])))


def histogram(totals: DataFrame, bins: int = 10, value: str = "total") -> DataFrame:
    """Equal-width bins from minimum to maximum, empty bins included.

    Bins are half-open except the last, which also holds the maximum. Equal
    bounds widen to lo - 0.5 .. hi + 0.5. A value's bin is found arithmetically
    and then corrected against the bin edges, so floating-point rounding never
    puts a value on the wrong side of an edge. The bounds are one aggregate
    whose single row is read back.
    """
    values = once(totals)
    v = F.col(value).cast("double")
    b = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    spark = totals.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if b["lo"] is None:
        return frame.select("bin", F.lit(None).cast("double").alias("bin_low"),
                            F.lit(None).cast("double").alias("bin_high"), F.lit(0).cast("bigint").alias("branch_count"))
    lo_v, hi_v = (b["lo"] - 0.5, b["hi"] + 0.5) if b["lo"] == b["hi"] else (b["lo"], b["hi"])
    lo, hi = F.lit(lo_v), F.lit(hi_v)
    width = F.lit((hi_v - lo_v) / bins)

    def edge(k):
        return F.when(k >= bins, hi).otherwise(lo + k * width)

    guess = F.least(F.greatest(F.floor((v - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    down = F.when(v < edge(guess), guess - 1).otherwise(guess)
    fixed = F.when((down < bins - 1) & (v >= edge(down + 1)), down + 1).otherwise(down)
    counts = (
        values.where(F.col(value).isNotNull())
        .select(fixed.alias("bin"))
        .groupBy("bin")
        .agg(F.count("*").alias("branch_count"))
    )
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("bin_low"),
            edge(F.col("bin") + 1).alias("bin_high"),
            F.coalesce("branch_count", F.lit(0).cast("bigint")).alias("branch_count"),
        )
        .orderBy("bin")
    )


# Expected-result SQL (DuckDB, over the raw feeds) for Healthcare, the jobs' default type.

_HEALTHCARE = """totals AS (
  SELECT branch_code, CAST(coalesce(sum(transaction_value), 0) AS DECIMAL(28,2)) AS total
  FROM tx WHERE transaction_type = 'Healthcare' AND branch_code IS NOT NULL GROUP BY branch_code)"""

_QUARTILES = """q AS (
  SELECT quantile_cont(CAST(total AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total AS DOUBLE), 0.5) AS median,
         quantile_cont(CAST(total AS DOUBLE), 0.75) AS q3 FROM totals),
box AS (
  SELECT q1, median, q3,
         (SELECT min(CAST(total AS DOUBLE)) FROM totals WHERE CAST(total AS DOUBLE) >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         (SELECT max(CAST(total AS DOUBLE)) FROM totals WHERE CAST(total AS DOUBLE) <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM q)"""

HEALTHCARE_BY_BRANCH_SQL = with_views(TX, _HEALTHCARE) + "SELECT * FROM totals"

HEALTHCARE_BY_BRANCH_CITY_SQL = with_views(TX, _HEALTHCARE) + """
SELECT t.branch_code, b.BRANCH_CITY AS branch_city, t.total
FROM totals t LEFT JOIN branch_feed b ON b.BRANCH_CODE = t.branch_code"""

HEALTHCARE_BRANCH_STATS_SQL = with_views(TX, _HEALTHCARE) + """
SELECT CAST(count(total) AS BIGINT) AS branch_count, CAST(min(total) AS DOUBLE) AS min_total,
       median(CAST(total AS DOUBLE)) AS median_total, CAST(max(total) AS DOUBLE) AS max_total FROM totals"""

TOP_HEALTHCARE_BRANCH_SQL = with_views(TX, _HEALTHCARE) + """
SELECT t.branch_code, b.BRANCH_CITY AS branch_city, t.total
FROM (SELECT * FROM totals ORDER BY total DESC, branch_code LIMIT 1) t
LEFT JOIN branch_feed b ON b.BRANCH_CODE = t.branch_code"""

HEALTHCARE_BOX_SQL = with_views(TX, _HEALTHCARE, _QUARTILES) + "SELECT * FROM box"

CUSTOMER_SPEND_BOX_SQL = with_views(TX, """totals AS (
  SELECT coalesce(sum(transaction_value), 0) AS total FROM tx WHERE cust_ssn IS NOT NULL GROUP BY cust_ssn)""", _QUARTILES) + "SELECT * FROM box"

HEALTHCARE_BOX_OUTLIERS_SQL = with_views(TX, _HEALTHCARE, _QUARTILES) + """
SELECT branch_code, total FROM totals
WHERE CAST(total AS DOUBLE) < (SELECT whisker_low FROM box) OR CAST(total AS DOUBLE) > (SELECT whisker_high FROM box)"""

HEALTHCARE_HISTOGRAM_SQL = with_views(TX, _HEALTHCARE) + """
, b AS (
  SELECT CASE WHEN min(total) = max(total) THEN CAST(min(total) AS DOUBLE) - 0.5 ELSE CAST(min(total) AS DOUBLE) END AS lo,
         CASE WHEN min(total) = max(total) THEN CAST(max(total) AS DOUBLE) + 0.5 ELSE CAST(max(total) AS DOUBLE) END AS hi
  FROM totals),
w AS (SELECT lo, hi, (hi - lo) / 10 AS width FROM b),
binned AS (
  SELECT least(9, (SELECT count(*) FROM range(1, 10) r(k), w
                   WHERE CAST(t.total AS DOUBLE) >= w.lo + r.k * w.width)) AS bin
  FROM totals t)
SELECT CAST(r.k AS INTEGER) AS bin, w.lo + r.k * w.width AS bin_low,
       CASE WHEN r.k = 9 THEN w.hi ELSE w.lo + (r.k + 1) * w.width END AS bin_high,
       CAST(count(binned.bin) AS BIGINT) AS branch_count
FROM range(0, 10) r(k) CROSS JOIN w LEFT JOIN binned ON binned.bin = r.k
GROUP BY r.k, w.lo, w.hi, w.width ORDER BY r.k"""
