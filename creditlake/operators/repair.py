"""Repair of card transactions from the customer feed, and the reason why a row stays unusable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions import digits_exactly
from creditlake.operators.dedupe import distinct_transactions
from creditlake.operators.expected_views import TX, digits, with_views
from creditlake.operators.quality import flag_orphans
from creditlake.plans.storage import stored

REPAIRED_COLUMNS = [
    "transaction_id", "credit_card_no", "cust_ssn", "branch_code", "transaction_type", "transaction_value",
    "transaction_date", "problem",
]


def _only(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """The value of each key that has exactly one."""
    found = pairs.groupBy(key).agg(F.min(value).alias("low"), F.max(value).alias("high"))
    return found.where("low = high").select(key, F.col("low").alias(value))


def repair_transactions(tx: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Each transaction once, with standard type text, card number and customer filled in from the customer feed.

    A malformed card number is replaced by the customer's only card on file, and a missing
    customer by the only holder of the card. ``problem`` names the first thing still wrong: date,
    value, type, card, customer or branch. Only rows with a gap are looked up. The transactions are
    stored once each first, so ``tx`` is read once.
    """
    card = F.replace("credit_card_no", F.lit(" "), F.lit(""))
    kind = F.trim("transaction_type")
    rows = stored(distinct_transactions(tx.select(*REPAIRED_COLUMNS[:-1]))).withColumns({
        "credit_card_no": F.when(digits_exactly(card, 16), card),
        "transaction_type": F.concat(F.upper(F.substring(kind, 1, 1)), F.lower(F.substring(kind, 2, 1 << 30))),
    })
    on_file = customers.where(digits_exactly("credit_card_no", 16)).select(F.col("ssn").alias("cust_ssn"), "credit_card_no").distinct()
    no_card = F.col("credit_card_no").isNull() & F.col("cust_ssn").isNotNull()
    no_customer = F.col("cust_ssn").isNull() & F.col("credit_card_no").isNotNull()
    carded = rows.where(no_card).drop("credit_card_no").join(_only(on_file, "cust_ssn", "credit_card_no"), "cust_ssn", "left")
    held = rows.where(no_customer).drop("cust_ssn").join(_only(on_file, "credit_card_no", "cust_ssn"), "credit_card_no", "left")
    repaired = rows.where(~no_card & ~no_customer).unionByName(carded).unionByName(held)
    flagged = flag_orphans(repaired, branches, customers)
    problems = {
        "date": F.col("transaction_date").isNull(),
        "value": F.col("transaction_value").isNull(),
        "type": F.col("transaction_type").isNull(),
        "card": F.col("credit_card_no").isNull(),
        "customer": F.col("missing_customer"),
        "branch": F.col("missing_branch"),
    }
    problem = F.coalesce(*[F.when(wrong, F.lit(name)) for name, wrong in problems.items()])
    return flagged.withColumn("problem", problem).select(*REPAIRED_COLUMNS)


# Expected-result SQL (DuckDB, over the raw feeds).
REPAIRED_TRANSACTIONS_SQL = with_views(TX, f"""
onfile AS (SELECT DISTINCT SSN, CREDIT_CARD_NO AS card FROM customer_feed WHERE {digits('CREDIT_CARD_NO', 16)}),
bare AS (SELECT *, replace(credit_card_no, ' ', '') AS card FROM tx),
r AS (
  SELECT transaction_id,
         CASE WHEN {digits('card', 16)} THEN card
              ELSE (SELECT min(o.card) FROM onfile o WHERE o.SSN = cust_ssn HAVING count(*) = 1) END AS credit_card_no,
         coalesce(cust_ssn, (SELECT min(o.SSN) FROM onfile o WHERE o.card = bare.card HAVING count(*) = 1)) AS cust_ssn,
         branch_code, upper(trim(transaction_type)[1]) || lower(trim(transaction_type)[2:]) AS transaction_type,
         transaction_value, transaction_date
  FROM bare)""") + """
SELECT *, CASE WHEN transaction_date IS NULL THEN 'date' WHEN transaction_value IS NULL THEN 'value'
               WHEN transaction_type IS NULL THEN 'type' WHEN credit_card_no IS NULL THEN 'card'
               WHEN cust_ssn IS NULL OR cust_ssn NOT IN (SELECT SSN FROM customer_feed) THEN 'customer'
               WHEN branch_code IS NULL OR branch_code NOT IN (SELECT BRANCH_CODE FROM branch_feed) THEN 'branch' END AS problem
FROM r"""
