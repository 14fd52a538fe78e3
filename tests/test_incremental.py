"""Monthly incremental loads: stops, restarts and a growing feed give the same table."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import functions as F

from support import norm
from creditlake.operators.cleaning import TRANSACTION_COLUMNS, clean_transactions
from creditlake.operators.dedupe import distinct_transactions
from creditlake.plans.incremental import read_loaded, recorded_months, run_incremental_load
from creditlake.plans.storage import run_folder
from creditlake.sources.feeds import transaction_feed


def _bag(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def _wanted(feed):
    return _bag(distinct_transactions(clean_transactions(feed).select(*TRANSACTION_COLUMNS)))


def test_stops_and_restarts_do_not_change_the_result(spark, tables):
    feed = transaction_feed(spark, tables["odd"])
    base = run_folder(spark, "incremental_test")
    target, progress = f"{base}/t", f"{base}/p"
    # A run that wrote its rows but stopped before recording its progress.
    run_incremental_load(spark, feed, target, f"{base}/lost-progress", "2022-02")
    made = run_incremental_load(spark, feed, target, progress, "2022-03")
    assert made[-1] == "2022-03" and recorded_months(spark, progress) == made
    run_incremental_load(spark, feed, target, progress)
    assert _bag(read_loaded(spark, target)) == _wanted(feed)
    assert len(run_incremental_load(spark, feed, target, progress)) == 1  # the last month stays open
    assert _bag(read_loaded(spark, target)) == _wanted(feed)


def test_messages_that_arrive_later_in_an_open_month_are_loaded(spark, tables):
    feed = transaction_feed(spark, tables["sf0.001"])
    base = run_folder(spark, "incremental_growth_test")
    for day in (dt.datetime(2022, 5, 11), dt.datetime(2022, 5, 20), dt.datetime(2022, 7, 1), dt.datetime(2030, 1, 1)):
        seen = feed.where(F.col("RECEIVED_AT") < F.lit(day))
        run_incremental_load(spark, seen, f"{base}/t", f"{base}/p")
        assert _bag(read_loaded(spark, f"{base}/t")) == _wanted(seen)
