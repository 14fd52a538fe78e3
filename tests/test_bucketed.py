"""Transactions stored by id or by card: same report results, without a shuffle or with few rows read."""

from __future__ import annotations

import urllib.parse

import pyarrow.parquet as pq

from support import rows

from creditlake.operators import accounts, spending
from creditlake.plans.feeds import Feeds
from creditlake.plans.warehouse import store_transactions_by_card, store_transactions_by_id


def _exchanges_on_id(df) -> int:
    text = df._jdf.queryExecution().executedPlan().toString()
    return sum(1 for line in text.splitlines() if "Exchange hashpartitioning(transaction_id" in line)


def test_reports_on_bucketed_transactions(spark, tables):
    stored = store_transactions_by_id(spark, tables["odd"], "bucket_test.transactions_by_id", buckets=8)
    assert stored.count() == stored.select("transaction_id").distinct().count()
    raw = spending.spend_by_customer(Feeds(spark, tables["odd"]).transactions)
    bucketed = spending.spend_by_customer(Feeds(spark, tables["odd"], "bucket_test.transactions_by_id").transactions)
    assert rows(bucketed.collect()) == rows(raw.collect())
    assert _exchanges_on_id(raw) >= 1
    assert _exchanges_on_id(bucketed) == 0


def _row_groups(table, column, value) -> tuple[int, int]:
    """The row groups of a table's files, and those whose smallest and largest value leave room for ``value``."""
    every, possible = 0, 0
    for file in table.inputFiles():
        metadata = pq.ParquetFile(urllib.parse.urlparse(file).path).metadata
        place = metadata.schema.names.index(column)
        for number in range(metadata.num_row_groups):
            found = metadata.row_group(number).column(place).statistics
            every += 1
            possible += found.has_min_max and found.min <= value <= found.max
    return every, possible


def test_one_card_reads_few_row_groups(spark, tables):
    stored = store_transactions_by_card(spark, tables["sf0.01"], "card_test", row_group_bytes=64 << 10)
    card = stored.groupBy("credit_card_no").count().where("credit_card_no is not null").orderBy("count").first()[0]
    tx = Feeds(spark, tables["sf0.01"], "card_test.transactions_by_card").transactions
    bill = accounts.card_transactions_between(tx, card, "2022-01-01", "2023-12-31")
    plain = accounts.card_transactions_between(Feeds(spark, tables["sf0.01"]).transactions, card, "2022-01-01", "2023-12-31")
    assert rows(bill.collect()) == rows(plain.collect())
    every, possible = _row_groups(stored, "credit_card_no", card)
    assert every >= 20 and 1 <= possible <= 2
    assert "PushedFilters: [IsNotNull(credit_card_no)" in bill._jdf.queryExecution().executedPlan().toString()
