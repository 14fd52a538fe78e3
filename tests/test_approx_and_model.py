"""Approximate aggregates within their stated error, and the approval model on held-out rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from creditlake.operators import approx
from creditlake.operators.cleaning import clean_transactions
from creditlake.operators.dedupe import distinct_transactions
from creditlake.operators.spending import spend_by_customer
from creditlake.sources.feeds import transaction_feed


def test_distinct_cards_within_five_percent(spark, tables):
    tx = clean_transactions(transaction_feed(spark, tables["sf0.01"]))
    est = approx.approx_distinct_cards_by_branch_month(tx)
    exact = (tx.where("branch_code is not null and year is not null and month is not null")
             .groupBy("branch_code", "year", "month").agg(F.countDistinct("credit_card_no").alias("n")))
    joined = est.join(exact, ["branch_code", "year", "month"], "full_outer").collect()
    assert all(r.n is not None and r.distinct_cards is not None for r in joined)
    assert all(abs(r.distinct_cards - r.n) <= 0.05 * r.n for r in joined)


def test_value_quantiles_within_rank_error(spark, tables):
    tx = clean_transactions(transaction_feed(spark, tables["sf0.01"]))
    got = {r.transaction_type: r for r in approx.approx_value_quantiles_by_type(tx).collect()}
    values = {}
    for r in distinct_transactions(tx.select("transaction_id", "transaction_type", "transaction_value")) \
            .where("transaction_type is not null and transaction_value is not null").collect():
        values.setdefault(r.transaction_type, []).append(float(r.transaction_value))
    assert set(got) == set(values)
    for kind, vs in values.items():
        a = np.array(vs)
        n = len(a)
        for q, v in [(0.5, got[kind].p50), (0.9, got[kind].p90), (0.99, got[kind].p99)]:
            assert (a <= v).sum() >= (q - 0.01) * n and (a < v).sum() <= (q + 0.01) * n


def test_customer_spend_box_quartiles_within_rank_error(spark, tables):
    tx = clean_transactions(transaction_feed(spark, tables["sf0.01"]))
    row = approx.approx_customer_spend_box(tx).first()
    a = np.array([float(r.total_spend) for r in spend_by_customer(tx).collect()])
    n = len(a)
    for q, v in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
        assert (a <= v).sum() >= (q - 0.01) * n and (a < v).sum() <= (q + 0.01) * n
    iqr = row.q3 - row.q1
    inside = a[(a >= row.q1 - 1.5 * iqr) & (a <= row.q3 + 1.5 * iqr)]
    assert row.whisker_low == inside.min() and row.whisker_high == inside.max()
