"""Box-plot figures, outliers, medians and histograms against NumPy on small inputs."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlake.operators.distribution import box_outliers, box_summary, branch_spend_stats, histogram
from creditlake.operators.selection import exact_quantiles


def totals(spark, values):
    return spark.createDataFrame(
        [(i + 1, Decimal(str(v))) for i, v in enumerate(values)], "branch_code long, total decimal(28,2)"
    )


def test_box_summary_example(spark):
    row = box_summary(totals(spark, [1, 2, 3, 4, 100])).first()
    assert (row.q1, row.median, row.q3, row.whisker_low, row.whisker_high) == (2.0, 3.0, 4.0, 1.0, 4.0)


def test_box_outliers_example(spark):
    out = [r.total for r in box_outliers(totals(spark, [1, 2, 3, 4, 100])).collect()]
    assert [float(v) for v in out] == [100.0]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_quartiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    values = [round(float(v), 2) for v in rng.normal(1000, 400, size=37)]
    row = box_summary(totals(spark, values)).first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert row.q1 == pytest.approx(q1) and row.median == pytest.approx(med) and row.q3 == pytest.approx(q3)
    iqr = q3 - q1
    inside = [v for v in values if q1 - 1.5 * iqr <= v <= q3 + 1.5 * iqr]
    assert row.whisker_low == pytest.approx(min(inside)) and row.whisker_high == pytest.approx(max(inside))


def test_median_of_even_count_is_mean_of_middle(spark):
    row = branch_spend_stats(totals(spark, [4, 1, 3, 2])).first()
    assert (row.branch_count, row.min_total, row.median_total, row.max_total) == (4, 1.0, 2.5, 4.0)


def test_stats_of_no_totals_are_null(spark):
    row = branch_spend_stats(totals(spark, [])).first()
    assert row.branch_count == 0 and row.median_total is None and row.max_total is None


@pytest.mark.parametrize("values", [
    [1, 2, 3, 4, 100],
    [5, 5, 5],
    [-10.5, 0, 0.1, 0.2, 9.99, 10.0, 33.33, 77.7, 100.0],
    [round(x * 0.37, 2) for x in range(200)],
])
def test_histogram_matches_numpy(spark, values):
    rows = histogram(totals(spark, values)).collect()
    counts, edges = np.histogram(values, bins=10)
    assert [r.bin for r in rows] == list(range(10))
    assert [r.branch_count for r in rows] == list(counts)
    assert sum(r.branch_count for r in rows) == len(values)
    assert [r.bin_low for r in rows] == pytest.approx(list(edges[:-1]))
    assert rows[-1].bin_high == pytest.approx(edges[-1])


@pytest.mark.parametrize("count,column", [
    (2_000_000, "exp(10 * rand(7))"), (50_000, "floor(4 * rand(8))"), (50_000, "if(id % 3 = 0, null, id)"), (50_000, "if(id < 45000, 5, id)"),
])
def test_quantiles_of_many_values_match_numpy(spark, tmp_path, count, column):
    """Mostly different values, few different ones, nulls and one very frequent value."""
    spark.range(count).select(F.expr(column).cast("double").alias("v")).write.parquet(f"{tmp_path}/values")
    values = spark.read.parquet(f"{tmp_path}/values")
    shares = [0.25, 0.999]
    numbers = values.where("v is not null").toPandas()["v"]
    assert exact_quantiles(values, "v", shares) == pytest.approx(list(np.quantile(numbers, shares)), rel=1e-12)


def test_small_ranges_are_sorted_at_once(spark):
    values = spark.createDataFrame([(float(x),) for x in [3, 1, 2, 2, 2, 9, 7, 7, 0, 5]], "v double")
    for share in np.linspace(0, 1, 11):
        assert exact_quantiles(values, "v", [float(share)], sorted_at_once=1) == pytest.approx([np.quantile([3, 1, 2, 2, 2, 9, 7, 7, 0, 5], share)])
