"""Data-quality checks over the raw feeds: field rules, orphans, repeats and lateness.

Rules are boolean Columns that are never null (a null value fails). Keys are looked
up in another feed once per distinct key, not per message, so a busy customer or
branch costs no more than any other; the few unknown keys are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions import digits_exactly, in_range, real_date, utc_date
from creditlake.operators.cleaning import RAW_TRANSACTION_COLUMNS, raw_transactions
from creditlake.operators.dedupe import distinct_transactions
from creditlake.operators.expected_views import REAL_DATE, TX, digits, with_views
from creditlake.plans.storage import stored


def transaction_field_checks(tx: DataFrame) -> DataFrame:
    """Per distinct transaction: 16-digit card, year 1000-9999, month 1-12, real date."""
    once = distinct_transactions(tx.select("transaction_id", "credit_card_no", "year", "month", "day"))
    return once.select(
        "transaction_id",
        digits_exactly("credit_card_no", 16).alias("card_ok"),
        in_range("year", 1000, 9999).alias("year_ok"),
        in_range("month", 1, 12).alias("month_ok"),
        real_date("year", "month", "day").isNotNull().alias("date_ok"),
    )


def customer_field_checks(customer_feed: DataFrame) -> DataFrame:
    """Per distinct customer version (SSN, raw stamp): five-digit ZIP, ten-digit phone, 16-digit card."""
    once = customer_feed.select("SSN", "LAST_UPDATED", "CUST_ZIP", "CUST_PHONE", "CREDIT_CARD_NO") \
        .dropDuplicates(["SSN", "LAST_UPDATED"])
    return once.select(
        F.col("SSN").alias("ssn"),
        F.col("LAST_UPDATED").alias("last_updated"),
        digits_exactly("CUST_ZIP", 5).alias("zip_ok"),
        digits_exactly("CUST_PHONE", 10).alias("phone_ok"),
        digits_exactly("CREDIT_CARD_NO", 16).alias("card_ok"),
    )


def branch_field_checks(branch_feed: DataFrame) -> DataFrame:
    """Per branch: raw ZIP has five digits (unpadded) and phone has exactly ten digits."""
    return branch_feed.select(
        F.col("BRANCH_CODE").alias("branch_code"),
        digits_exactly(F.col("BRANCH_ZIP").cast("string"), 5).alias("zip_ok"),
        digits_exactly("BRANCH_PHONE", 10).alias("phone_ok"),
    )


def _unknown(df: DataFrame, keys: list[str], known: DataFrame) -> DataFrame:
    """The distinct combinations of ``keys`` in ``df`` that ``known`` lacks: few in a sound feed."""
    return stored(df.select(*keys).distinct().join(known.select(*keys).distinct(), keys, "left_anti"))


def _flag_unknown(df: DataFrame, key: str, known: DataFrame, flag: str) -> DataFrame:
    unknown = _unknown(df.where(F.col(key).isNotNull()), [key], known).withColumn("_unknown", F.lit(True))
    return (
        df.join(unknown, key, "left")
        .withColumn(flag, F.col(key).isNull() | F.col("_unknown").isNotNull())
        .drop("_unknown")
    )


def flag_orphans(tx: DataFrame, branches: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``missing_branch`` and ``missing_customer`` flags to transaction rows.

    Each key is looked up once, and only the unknown ones are joined back.
    """
    flagged = _flag_unknown(tx, "branch_code", branches, "missing_branch")
    return _flag_unknown(flagged, "cust_ssn", customers.select(F.col("ssn").alias("cust_ssn")), "missing_customer")


def orphan_transactions(tx: DataFrame, branches: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct transactions whose branch or customer is null or unknown to its feed."""
    flagged = flag_orphans(tx.select("transaction_id", "branch_code", "cust_ssn"), branches, customers)
    orphans = flagged.where(F.col("missing_branch") | F.col("missing_customer"))
    return distinct_transactions(orphans.select("transaction_id", "missing_branch", "missing_customer"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """A column's distinct values exactly as stored, null included."""
    return df.select(column).distinct()


def card_customer_mismatch(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions of known customers whose card is null or none of that SSN's cards on file."""
    on_file = customers.select(F.col("ssn").alias("cust_ssn"), "credit_card_no")
    used = tx.where(F.col("cust_ssn").isNotNull()).select("transaction_id", "cust_ssn", "credit_card_no")
    pairs = used.select("cust_ssn", "credit_card_no").distinct().join(on_file.select("cust_ssn").distinct(), "cust_ssn", "left_semi")
    wrong = _unknown(pairs, ["cust_ssn", "credit_card_no"], on_file)
    same = (used.cust_ssn == wrong.cust_ssn) & used.credit_card_no.eqNullSafe(wrong.credit_card_no)
    return distinct_transactions(used.join(wrong, same, "left_semi"))


def customers_without_transactions(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Distinct customer SSNs that no transaction names as card holder."""
    holders = tx.where(F.col("cust_ssn").isNotNull()).select(F.col("cust_ssn").alias("ssn")).distinct()
    return customers.select("ssn").distinct().join(holders, "ssn", "left_anti")


def branches_without_transactions(branches: DataFrame, tx: DataFrame) -> DataFrame:
    """Branches where no transaction was booked, with city and state."""
    booked = tx.where(F.col("branch_code").isNotNull()).select("branch_code").distinct()
    return branches.select("branch_code", "branch_city", "branch_state").join(booked, "branch_code", "left_anti")


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, with their copies and first arrival."""
    return (
        tx.groupBy("transaction_id")
        .agg(F.count("*").alias("copies"), F.min("received_at").alias("first_received"))
        .where(F.col("copies") > 1)
    )


def dedupe_transactions(feed: DataFrame) -> DataFrame:
    """Each transaction message once, feed columns under lower-case names, values unchanged."""
    return distinct_transactions(raw_transactions(feed)).select(*RAW_TRANSACTION_COLUMNS)


def late_arrivals(tx: DataFrame, lag_days: int = 3) -> DataFrame:
    """Distinct transactions received more than ``lag_days`` calendar days (UTC) after their date."""
    delay = F.datediff(utc_date("received_at"), F.col("transaction_date"))
    late = (
        tx.where(F.col("transaction_date").isNotNull())
        .select("transaction_id", "transaction_date", "received_at", delay.alias("delay_days"))
        .where(F.col("delay_days") > lag_days)
    )
    return distinct_transactions(late)


def _rows_of_unknown(df: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    """One row: how many rows of ``df`` have a null key or one that ``known`` lacks."""
    per_key = df.groupBy(F.col(key).alias("k")).agg(F.count("*").alias("n"))
    return (
        per_key.join(known.select(F.col(known_key).alias("k")), "k", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    )


def unusual_transactions(tx: DataFrame) -> DataFrame:
    """Transactions above their customer's usual limit: the third quartile plus 1.5 times the quartile range.

    Quartiles are exact and interpolated. They are taken over whole cents, of which
    there are few different ones, so a customer with very many transactions has a small
    summary. Each customer's limit is then joined to the transactions.
    """
    valued = distinct_transactions(
        tx.where("cust_ssn is not null and transaction_value is not null")
        .select("transaction_id", "cust_ssn", "transaction_value")
    )
    cents = F.col("transaction_value") * 100
    limits = valued.groupBy("cust_ssn").agg(F.percentile(cents.cast("bigint"), [0.25, 0.75]).alias("q")).select(
        "cust_ssn", (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("limit_cents")
    )
    above = valued.join(limits, "cust_ssn").where(cents.cast("double") > F.col("limit_cents"))
    return above.select("transaction_id", "cust_ssn", "transaction_value", (F.col("limit_cents") / 100).alias("usual_limit"))


def data_quality_report(tx_feed: DataFrame, customer_feed: DataFrame, branch_feed: DataFrame) -> DataFrame:
    """Failing-row counts per feed and rule, every rule always present, with table sizes.

    Row rules are one aggregate of conditional counts per feed. Unknown branches and customers
    are looked up once per key, not per message, so a busy one costs no more than
    another. Repeated rows are counted by grouping on the id or the whole row.
    """
    tx_rules = tx_feed.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("TRANSACTION_VALUE").isNull()).alias("null_value"),
        F.count_if(real_date("YEAR", "MONTH", "DAY").isNull()).alias("invalid_date"),
        F.count_if(~digits_exactly("CREDIT_CARD_NO", 16)).alias("bad_card"),
    )
    tx_rules = tx_rules.select(
        "*",
        _rows_of_unknown(tx_feed, "BRANCH_CODE", branch_feed, "BRANCH_CODE").scalar().alias("unknown_branch"),
        _rows_of_unknown(tx_feed, "CUST_SSN", customer_feed, "SSN").scalar().alias("unknown_customer"),
    )
    tx_repeats = (
        tx_feed.groupBy("TRANSACTION_ID").agg(F.count("*").alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_message"))
    )
    cust_rules = customer_feed.agg(
        F.count("*").alias("total"),
        F.count_if(~digits_exactly("CUST_ZIP", 5)).alias("bad_zip"),
        F.count_if(~digits_exactly("CUST_PHONE", 10)).alias("bad_phone"),
        F.count_if(F.col("LAST_UPDATED").isNull()).alias("missing_last_updated"),
    )
    cust_repeats = (
        customer_feed.groupBy(*customer_feed.columns).agg(F.count("*").alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_row"))
    )
    branch_rules = branch_feed.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("BRANCH_ZIP").isNull()).alias("null_zip"),
        F.count_if(~digits_exactly("BRANCH_PHONE", 10)).alias("bad_phone"),
    )

    def rows(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
        return counts.select(
            F.lit(table).alias("table_name"),
            F.explode(F.array(*[
                F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("failing")) for r in rules
            ])).alias("r"),
            F.col("total").cast("bigint").alias("total"),
        ).select("table_name", "r.rule", "r.failing", "total")

    tx_counts = tx_rules.select("*", tx_repeats.select("duplicate_message").scalar().alias("duplicate_message"))
    cust_counts = cust_rules.select("*", cust_repeats.select("duplicate_row").scalar().alias("duplicate_row"))
    return (
        rows("card_transactions", tx_counts, ["duplicate_message", "null_value", "invalid_date",
                                              "unknown_branch", "unknown_customer", "bad_card"])
        .unionByName(rows("customer_feed", cust_counts, ["duplicate_row", "bad_zip", "bad_phone",
                                                         "missing_last_updated"]))
        .unionByName(rows("branch_feed", branch_rules, ["null_zip", "bad_phone"]))
    )


# Expected-result SQL (DuckDB, over the raw feeds); tests compare the operators with it.

TRANSACTION_FIELD_CHECKS_SQL = with_views(TX) + f"""
SELECT transaction_id, {digits('credit_card_no', 16)} AS card_ok,
       coalesce(year BETWEEN 1000 AND 9999, false) AS year_ok,
       coalesce(month BETWEEN 1 AND 12, false) AS month_ok,
       transaction_date IS NOT NULL AS date_ok
FROM tx"""

CUSTOMER_FIELD_CHECKS_SQL = f"""
SELECT SSN AS ssn, LAST_UPDATED AS last_updated, {digits('CUST_ZIP', 5)} AS zip_ok,
       {digits('CUST_PHONE', 10)} AS phone_ok, {digits('CREDIT_CARD_NO', 16)} AS card_ok
FROM (SELECT DISTINCT ON (SSN, LAST_UPDATED) * FROM customer_feed)"""

BRANCH_FIELD_CHECKS_SQL = f"""
SELECT BRANCH_CODE AS branch_code, {digits('BRANCH_ZIP', 5)} AS zip_ok, {digits('BRANCH_PHONE', 10)} AS phone_ok
FROM branch_feed"""

ORPHAN_TRANSACTIONS_SQL = with_views(TX) + """
SELECT * FROM (
  SELECT transaction_id,
         branch_code IS NULL OR branch_code NOT IN (SELECT BRANCH_CODE FROM branch_feed) AS missing_branch,
         cust_ssn IS NULL OR cust_ssn NOT IN (SELECT SSN FROM customer_feed) AS missing_customer
  FROM tx)
WHERE missing_branch OR missing_customer"""

DISTINCT_TRANSACTION_TYPES_SQL = "SELECT DISTINCT TRANSACTION_TYPE AS transaction_type FROM card_transactions"

DISTINCT_CUSTOMER_STATES_SQL = "SELECT DISTINCT CUST_STATE AS cust_state FROM customer_feed"

CARD_CUSTOMER_MISMATCH_SQL = with_views(TX) + """
SELECT transaction_id, cust_ssn, credit_card_no FROM tx t
WHERE t.cust_ssn IN (SELECT SSN FROM customer_feed)
  AND (t.credit_card_no IS NULL OR NOT EXISTS (
       SELECT 1 FROM customer_feed c WHERE c.SSN = t.cust_ssn AND c.CREDIT_CARD_NO = t.credit_card_no))"""

CUSTOMERS_WITHOUT_TRANSACTIONS_SQL = """
SELECT DISTINCT SSN AS ssn FROM customer_feed
WHERE SSN NOT IN (SELECT CUST_SSN FROM card_transactions WHERE CUST_SSN IS NOT NULL)"""

BRANCHES_WITHOUT_TRANSACTIONS_SQL = """
SELECT BRANCH_CODE AS branch_code, BRANCH_CITY AS branch_city, BRANCH_STATE AS branch_state FROM branch_feed
WHERE BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM card_transactions WHERE BRANCH_CODE IS NOT NULL)"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT TRANSACTION_ID AS transaction_id, CAST(count(*) AS BIGINT) AS copies,
       timezone('UTC', min(RECEIVED_AT)) AS first_received
FROM card_transactions GROUP BY TRANSACTION_ID HAVING count(*) > 1"""

DEDUPED_TRANSACTIONS_SQL = """
SELECT DISTINCT TRANSACTION_ID AS transaction_id, CREDIT_CARD_NO AS credit_card_no, CUST_SSN AS cust_ssn,
       BRANCH_CODE AS branch_code, TRANSACTION_TYPE AS transaction_type, TRANSACTION_VALUE AS transaction_value,
       YEAR AS year, MONTH AS month, DAY AS day, timezone('UTC', RECEIVED_AT) AS received_at
FROM card_transactions"""

LATE_ARRIVALS_SQL = with_views(TX) + """
SELECT transaction_id, transaction_date, received_at,
       CAST(CAST(received_at AS DATE) - transaction_date AS INTEGER) AS delay_days
FROM tx WHERE transaction_date IS NOT NULL AND CAST(received_at AS DATE) - transaction_date > 3"""

UNUSUAL_TRANSACTIONS_SQL = with_views(TX, """
v AS (SELECT transaction_id, cust_ssn, transaction_value, CAST(transaction_value * 100 AS DOUBLE) AS c
      FROM tx WHERE cust_ssn IS NOT NULL AND transaction_value IS NOT NULL),
q AS (SELECT cust_ssn, quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.75) AS q3 FROM v GROUP BY cust_ssn)""") + """
SELECT transaction_id, cust_ssn, transaction_value, (q3 + 1.5 * (q3 - q1)) / 100 AS usual_limit
FROM v JOIN q USING (cust_ssn) WHERE c > q3 + 1.5 * (q3 - q1)"""

DATA_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT *, {REAL_DATE} AS d FROM card_transactions),
tc AS (SELECT count(*) AS total FROM card_transactions),
cc AS (SELECT count(*) AS total FROM customer_feed),
bc AS (SELECT count(*) AS total FROM branch_feed),
rows AS (
  SELECT 'card_transactions' AS table_name, 'duplicate_message' AS rule,
         (SELECT count(*) - count(DISTINCT TRANSACTION_ID) FROM card_transactions) AS failing, (SELECT total FROM tc) AS total
  UNION ALL SELECT 'card_transactions', 'null_value', (SELECT count(*) FROM t WHERE TRANSACTION_VALUE IS NULL), (SELECT total FROM tc)
  UNION ALL SELECT 'card_transactions', 'invalid_date', (SELECT count(*) FROM t WHERE d IS NULL), (SELECT total FROM tc)
  UNION ALL SELECT 'card_transactions', 'unknown_branch',
         (SELECT count(*) FROM t WHERE BRANCH_CODE IS NULL OR BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM branch_feed)),
         (SELECT total FROM tc)
  UNION ALL SELECT 'card_transactions', 'unknown_customer',
         (SELECT count(*) FROM t WHERE CUST_SSN IS NULL OR CUST_SSN NOT IN (SELECT SSN FROM customer_feed)),
         (SELECT total FROM tc)
  UNION ALL SELECT 'card_transactions', 'bad_card', (SELECT count(*) FROM t WHERE NOT {digits('CREDIT_CARD_NO', 16)}), (SELECT total FROM tc)
  UNION ALL SELECT 'customer_feed', 'duplicate_row',
         (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_feed)) FROM customer_feed), (SELECT total FROM cc)
  UNION ALL SELECT 'customer_feed', 'bad_zip', (SELECT count(*) FROM customer_feed WHERE NOT {digits('CUST_ZIP', 5)}), (SELECT total FROM cc)
  UNION ALL SELECT 'customer_feed', 'bad_phone', (SELECT count(*) FROM customer_feed WHERE NOT {digits('CUST_PHONE', 10)}), (SELECT total FROM cc)
  UNION ALL SELECT 'customer_feed', 'missing_last_updated', (SELECT count(*) FROM customer_feed WHERE LAST_UPDATED IS NULL), (SELECT total FROM cc)
  UNION ALL SELECT 'branch_feed', 'null_zip', (SELECT count(*) FROM branch_feed WHERE BRANCH_ZIP IS NULL), (SELECT total FROM bc)
  UNION ALL SELECT 'branch_feed', 'bad_phone', (SELECT count(*) FROM branch_feed WHERE NOT {digits('BRANCH_PHONE', 10)}), (SELECT total FROM bc))
SELECT table_name, rule, CAST(failing AS BIGINT) AS failing, CAST(total AS BIGINT) AS total FROM rows"""


# General checks ---------------------------------------------------------------

# Named field rules for validate_fields: each maps a column to a never-null boolean.
FIELD_RULES = {
    "five_digit_zip": lambda c: digits_exactly(c, 5),
    "ten_digit_phone": lambda c: digits_exactly(c, 10),
    "sixteen_digit_card": lambda c: digits_exactly(c, 16),
    "month": lambda c: in_range(c, 1, 12),
    "year": lambda c: in_range(c, 1000, 9999),
    "iso_date": lambda c: F.coalesce(F.try_to_date(F.col(c).cast("string"), "yyyy-MM-dd").isNotNull()
                                     & F.col(c).cast("string").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                                     F.lit(False)),
}


def validate_fields(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add one boolean column ``<column>_ok`` per (column, rule name) pair; null fails.

    Rule names are the keys of ``FIELD_RULES``.
    """
    unknown = sorted(set(rules.values()) - set(FIELD_RULES))
    if unknown:
        raise ValueError(f"unknown rules {unknown}; known rules are {sorted(FIELD_RULES)}")
    return df.withColumns({f"{column}_ok": FIELD_RULES[rule](column) for column, rule in rules.items()})


def domain_check(df: DataFrame, column: str, domain: DataFrame, domain_column: str | None = None,
                 keep: bool = True) -> DataFrame:
    """Rows whose value is (``keep=True``) or is not (``keep=False``) in another table's column.

    A semi or anti join: the domain's distinct values are shuffled (or broadcast
    when small), never collected.
    """
    values = domain.select(F.col(domain_column or column).alias("_domain_value")).distinct()
    return df.join(values, df[column] == values["_domain_value"], "left_semi" if keep else "left_anti")
