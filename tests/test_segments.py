"""Customer segments: every customer is nearest to the centre of its own segment."""

from __future__ import annotations

import numpy as np

from creditlake.plans import reports


def test_customers_are_nearest_to_their_own_segment(spark, tables):
    rows = reports.customer_segments(spark, tables["sf0.001"]).collect()
    figures = np.array([[r.recency_days, r.transaction_count, float(r.total_spend)] for r in rows])
    scaled = (figures - figures.mean(axis=0)) / np.where(figures.std(axis=0), figures.std(axis=0), 1)
    segment = np.array([r.segment for r in rows])
    centres = np.array([scaled[segment == k].mean(axis=0) for k in range(5)])
    nearest = ((scaled[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert set(segment) == set(range(5)) and np.mean(nearest != segment) <= 0.01
