"""DuckDB views of the feeds, shared by the expected-result SQL that tests compare the queries with.

Each expected-result query states a result independently of the Spark code: it is
plain SQL over the raw feed tables (``branch_feed``, ``customer_feed``,
``card_transactions``, ``loan_responses``, ``account_edits``). These helpers
give the common steps: repeated transaction messages removed, cleaned
customers and branches, each customer's latest version, and loan records.
Timestamps are returned as UTC wall-clock values.
"""

from __future__ import annotations

# strptime layout of the feeds' LAST_UPDATED stamps.
STAMP = "%Y-%m-%dT%H:%M:%S.%g%z"


def instant(col: str) -> str:
    return f"timezone('UTC', try_strptime({col}, '{STAMP}'))"


def title(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split(lower({col}), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END")


def phone(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE '(' || substr(CAST({col} AS VARCHAR), 1, 3) || ')-' "
            f"|| substr(CAST({col} AS VARCHAR), 4, 3) || '-' || substr(CAST({col} AS VARCHAR), 7, 4) END")


def digits(col: str, n: int) -> str:
    return f"COALESCE(regexp_full_match(CAST({col} AS VARCHAR), '[0-9]{{{n}}}'), false)"


REAL_DATE = ("CASE WHEN YEAR IS NOT NULL AND MONTH IS NOT NULL AND DAY IS NOT NULL "
             "THEN TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) END")

# Every message, cleaned (``tx_all``), and each transaction once (``tx``).
TX = f"""tx_all AS (
  SELECT TRANSACTION_ID AS transaction_id, CREDIT_CARD_NO AS credit_card_no, CUST_SSN AS cust_ssn,
         BRANCH_CODE AS branch_code, TRANSACTION_TYPE AS transaction_type,
         CAST(TRANSACTION_VALUE AS DECIMAL(18,2)) AS transaction_value,
         YEAR AS year, MONTH AS month, DAY AS day,
         strftime({REAL_DATE}, '%Y%m%d') AS timeid,
         {REAL_DATE} AS transaction_date,
         timezone('UTC', RECEIVED_AT) AS received_at
  FROM card_transactions),
tx AS (SELECT DISTINCT * FROM tx_all)"""


def cleaned_customers(source: str, name: str) -> str:
    return f"""{name} AS (
  SELECT SSN AS ssn, {title('FIRST_NAME')} AS first_name, lower(MIDDLE_NAME) AS middle_name,
         {title('LAST_NAME')} AS last_name, CREDIT_CARD_NO AS credit_card_no,
         STREET_NAME AS street_name, APT_NO AS apt_no,
         concat_ws(',', STREET_NAME, APT_NO) AS full_street_address,
         CUST_CITY AS cust_city, CUST_STATE AS cust_state, CUST_COUNTRY AS cust_country,
         CUST_ZIP AS cust_zip, {phone('CUST_PHONE')} AS cust_phone, CUST_EMAIL AS cust_email,
         {instant('LAST_UPDATED')} AS last_updated
  FROM {source})"""


# Latest version per SSN, raw (``latest``) and cleaned (``cur``); all rows cleaned (``cust``).
CUSTOMERS = f"""latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY SSN ORDER BY try_strptime(LAST_UPDATED, '{STAMP}') DESC NULLS LAST,
                                 LAST_UPDATED DESC NULLS LAST) AS rn
    FROM customer_feed) WHERE rn = 1),
{cleaned_customers('customer_feed', 'cust')},
{cleaned_customers('latest', 'cur')}"""

BRANCHES = f"""br AS (
  SELECT BRANCH_CODE AS branch_code, BRANCH_NAME AS branch_name, BRANCH_STREET AS branch_street,
         BRANCH_CITY AS branch_city, BRANCH_STATE AS branch_state,
         CASE WHEN BRANCH_ZIP IS NULL THEN '99999'
              WHEN length(CAST(BRANCH_ZIP AS VARCHAR)) >= 5 THEN CAST(BRANCH_ZIP AS VARCHAR)
              ELSE lpad(CAST(BRANCH_ZIP AS VARCHAR), 5, '0') END AS branch_zip,
         {phone('BRANCH_PHONE')} AS branch_phone, {instant('LAST_UPDATED')} AS last_updated
  FROM branch_feed)"""


def _whole(expr: str) -> str:
    return f"TRY_CAST(replace(trim({expr}), ',', '') AS BIGINT)"


# Records of usable responses (``loan_rows``, with response_id) and distinct records (``apps``).
LOANS = f"""loan_recs AS (
  SELECT response_id, unnest(from_json(body, '["JSON"]')) AS r
  FROM loan_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
loan_rows AS (
  SELECT response_id, r->>'Application_ID' AS application_id, r->>'Gender' AS gender,
         r->>'Married' AS married, r->>'Dependents' AS dependents, r->>'Education' AS education,
         r->>'Self_Employed' AS self_employed, {_whole("r->>'Credit_History'")} AS credit_history,
         r->>'Property_Area' AS property_area, {_whole("r->>'Income'")} AS income,
         {_whole("r->>'Loan_Amount'")} AS loan_amount, r->>'Application_Status' AS application_status
  FROM loan_recs),
apps AS (SELECT DISTINCT * EXCLUDE (response_id) FROM loan_rows)"""


def with_views(*views: str) -> str:
    return "WITH " + ",\n".join(views) + "\n"
