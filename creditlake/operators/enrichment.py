"""Transactions with the branch's location and the customer's home as it was on the transaction date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.operators.asof import as_of_join
from creditlake.operators.customers import CUSTOMER_VERSION_HISTORY_SQL
from creditlake.operators.dedupe import distinct_transactions
from creditlake.operators.expected_views import BRANCHES, TX, with_views

ENRICHED_COLUMNS = [
    "transaction_id", "transaction_date", "transaction_type", "transaction_value", "cust_ssn",
    "customer_version", "cust_city", "cust_state", "cust_zip", "branch_code", "branch_city", "branch_state",
]


def enriched_transactions(tx: DataFrame, history: DataFrame, branches: DataFrame) -> DataFrame:
    """Each transaction once, with the customer version in force when its date ended and its branch's location.

    ``history`` is a customer version history. A version is in force from its instant on, and the first
    version also before that. So a later change of address leaves earlier transactions as they are.
    Customer columns are null if the customer is unknown or the date is, branch columns if the branch is unknown.
    """
    once = distinct_transactions(tx.select(
        "transaction_id", "transaction_date", "transaction_type", "transaction_value", F.col("cust_ssn").alias("ssn"), "branch_code"
    ))
    next_day = F.timestamp_seconds((F.unix_date("transaction_date") + 1).cast("long") * 86_400)
    began = F.when(F.col("version") > 1, F.col("valid_from"))
    versions = history.select("ssn", "version", "valid_from", F.col("version").alias("customer_version"), "cust_city", "cust_state", "cust_zip")
    homes = as_of_join(once, versions, "ssn", next_day, began, F.col("version"), ["customer_version", "cust_city", "cust_state", "cust_zip"])
    places = branches.select("branch_code", "branch_city", "branch_state")
    return homes.withColumnRenamed("ssn", "cust_ssn").join(places, "branch_code", "left").select(*ENRICHED_COLUMNS)


# Expected-result SQL (DuckDB, over the raw feeds).
ENRICHED_TRANSACTIONS_SQL = with_views(TX, BRANCHES, f"history AS ({CUSTOMER_VERSION_HISTORY_SQL})", """
in_force AS (
  SELECT transaction_id, coalesce(max(h.version) FILTER (h.valid_from IS NULL OR h.valid_from < tx.transaction_date + 1), 1) AS version
  FROM tx JOIN history h ON h.ssn = tx.cust_ssn WHERE tx.transaction_date IS NOT NULL GROUP BY transaction_id)""") + """
SELECT transaction_id, transaction_date, transaction_type, transaction_value, cust_ssn, f.version AS customer_version,
       h.cust_city, h.cust_state, h.cust_zip, tx.branch_code, br.branch_city, br.branch_state
FROM tx LEFT JOIN in_force f USING (transaction_id) LEFT JOIN history h ON h.ssn = tx.cust_ssn AND h.version = f.version
LEFT JOIN br ON br.branch_code = tx.branch_code"""
