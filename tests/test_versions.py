"""Customer version merges and history on the feeds and on made-up versions."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from support import norm
from creditlake.operators.customers import customer_version_history, merge_customer_versions
from creditlake.sources.feeds import CUSTOMER_FEED_SCHEMA, customer_feed


def _bag(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_merge_is_independent_of_batches_order_and_repeats(spark, tables):
    feed = customer_feed(spark, tables["odd"])
    whole = merge_customer_versions(None, feed)
    parts = [feed.where(F.pmod(F.xxhash64("LAST_UPDATED", "CUST_CITY"), F.lit(3)) == k) for k in range(3)]
    stored = None
    for part in reversed(parts):
        stored = merge_customer_versions(stored, part).checkpoint()
    assert _bag(stored) == _bag(whole)
    assert _bag(merge_customer_versions(whole, feed)) == _bag(whole)


def _version(ssn, stamp, city):
    # Made-up customer versions for the test.
    return (ssn, "ann", None, "doe", "4000000000000001", "Elm", None, city, "NY", "US", "12345",
            "5550001111", None, stamp)


def test_same_instant_different_text_and_null_stamps(spark):
    rows = [
        _version(1, "2022-01-01T10:00:00.000-05:00", "A"),
        _version(1, "2022-01-01T11:00:00.000-04:00", "B"),
        _version(1, None, "C"),
        _version(1, "garbage", "D"),
        _version(2, None, "E"),
    ]
    feed = spark.createDataFrame(rows, CUSTOMER_FEED_SCHEMA)
    latest = {r.ssn: r.cust_city for r in merge_customer_versions(None, feed).collect()}
    assert latest == {1: "B", 2: "E"}
    hist = customer_version_history(feed).orderBy("ssn", "version").collect()
    assert [(r.ssn, r.version, r.cust_city, r.is_current) for r in hist] == [
        (1, 1, "C", False), (1, 2, "D", False), (1, 3, "A", False), (1, 4, "B", True), (2, 1, "E", True),
    ]
    assert hist[2].valid_to == hist[3].valid_from
    assert hist[0].valid_from is None and hist[3].valid_to is None


def test_a_customer_with_many_versions_is_numbered_across_partitions(spark):
    import datetime as dt

    base = dt.datetime(2020, 1, 1)
    hot = [_version(7, (base + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M:%S.000-00:00"), f"C{i}")
           for i in range(3000)]
    others = [_version(100 + i, "2021-01-01T00:00:00.000-05:00", "X") for i in range(50)]
    feed = spark.createDataFrame(hot + others, CUSTOMER_FEED_SCHEMA)
    # Keep the small range partitions apart, as they would be at full size, so the
    # customer's versions really are spread over several partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        hist = customer_version_history(feed)
        rows = {(r.ssn, r.version): r for r in hist.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(rows) == 3050
    assert [rows[(7, v)].cust_city for v in range(1, 3001)] == [f"C{i}" for i in range(3000)]
    assert all(rows[(7, v)].valid_to == rows[(7, v + 1)].valid_from for v in range(1, 3000))
    assert [v for v in range(1, 3001) if rows[(7, v)].is_current] == [3000]
    assert all(rows[(100 + i, 1)].is_current for i in range(50))
