"""Loan applications: typed records from service responses, and approval statistics.

Response bodies are parsed on the executors with ``from_json`` into an array of
records and flattened with ``inline``; nothing passes through the driver.
Fields of uncertain type are read as text and converted afterwards, because a
quoted number read straight into a numeric field would silently become null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from creditlake.functions import measure_label, status_label
from creditlake.operators.expected_views import LOANS, with_views

# Fields of one application record, by their exact names in the JSON body.
RECORD_FIELDS = [
    "Application_ID", "Gender", "Married", "Dependents", "Education", "Self_Employed",
    "Credit_History", "Property_Area", "Income", "Loan_Amount", "Application_Status",
]

RECORD_SCHEMA = ArrayType(StructType([StructField(f, StringType(), True) for f in RECORD_FIELDS]))

APPLICATION_COLUMNS = [
    "application_id", "gender", "married", "dependents", "education", "self_employed",
    "credit_history", "property_area", "income", "loan_amount", "application_status",
]

# Applicant attributes reported by approval_rate_by_segment, in report order.
SEGMENT_COLUMNS = [
    "Gender", "Married", "Dependents", "Education", "Self_Employed", "Credit_History", "Property_Area",
]


def _whole_number(c):
    """Text of a whole number, thousands commas allowed ('4,500'), as a bigint; else null."""
    return F.regexp_replace(F.trim(c), ",", "").try_cast("bigint")


def json_records_to_rows(responses: DataFrame, body_col: str = "body",
                         keep: Sequence[str] = ("response_id",)) -> DataFrame:
    """One row per element of each body's JSON array of records, typed, after the columns ``keep``.

    An empty array gives no rows; a body that is not an array gives none either.
    Text fields are kept unchanged; Credit_History, Income and Loan_Amount become
    integers. Missing fields are null and unknown fields are ignored.
    """
    records = responses.select(*keep, F.inline(F.from_json(F.col(body_col), RECORD_SCHEMA)))
    return records.select(
        *keep,
        F.col("Application_ID").alias("application_id"),
        F.col("Gender").alias("gender"),
        F.col("Married").alias("married"),
        F.col("Dependents").alias("dependents"),
        F.col("Education").alias("education"),
        F.col("Self_Employed").alias("self_employed"),
        _whole_number(F.col("Credit_History")).alias("credit_history"),
        F.col("Property_Area").alias("property_area"),
        _whole_number(F.col("Income")).alias("income"),
        _whole_number(F.col("Loan_Amount")).alias("loan_amount"),
        F.col("Application_Status").alias("application_status"),
    )


def usable_response(status_col: str = "status", body_col: str = "body"):
    """Status 200 with a body that is a JSON array (an empty array counts).

    The array test matters: ``from_json`` would read a lone JSON object as a
    one-element array.
    """
    return (F.col(status_col) == 200) & F.json_array_length(F.col(body_col)).isNotNull()


def loan_application_rows(responses: DataFrame) -> DataFrame:
    """Typed application rows from usable responses, one per record occurrence."""
    return json_records_to_rows(responses.where(usable_response()))


def applications(responses: DataFrame) -> DataFrame:
    """Distinct application records (a record on two pages counts once)."""
    return loan_application_rows(responses).drop("response_id").distinct()


def failed_fetches(responses: DataFrame) -> DataFrame:
    """Every url that never answered with status 200, with its sorted distinct statuses.

    A url has at most a handful of distinct statuses, so the set stays small.
    """
    return (
        responses.groupBy("url")
        .agg(
            F.count_if(F.col("status") == 200).alias("ok"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
            F.count("*").alias("attempts"),
        )
        .where(F.col("ok") == 0)
        .select("url", "statuses", "attempts")
    )


def segment_filter(df: DataFrame, equals: dict[str, object], columns: list[str] | None = None) -> DataFrame:
    """Rows matching every case-sensitive equality, optionally projected."""
    out = df
    for name, value in equals.items():
        out = out.where(F.col(name) == F.lit(value))
    return out.select(*columns) if columns else out


def _pct(part, whole):
    return F.try_divide(F.lit(100.0) * part, whole.cast("double"))


def self_employed_approval(apps: DataFrame) -> DataFrame:
    """Approved and rejected counts and shares among applicants with Self_Employed 'Yes'.

    The denominator is approved plus rejected; other and null statuses are left out.
    """
    counts = segment_filter(apps, {"self_employed": "Yes"}).agg(
        F.count_if(F.col("application_status") == "Y").alias("approved"),
        F.count_if(F.col("application_status") == "N").alias("rejected"),
    )
    decided = F.col("approved") + F.col("rejected")
    return counts.select(
        "approved",
        "rejected",
        _pct(F.col("approved"), decided).alias("approved_pct"),
        _pct(F.col("rejected"), decided).alias("rejected_pct"),
    )


def status_share_by_marital(apps: DataFrame, gender: str = "Male") -> DataFrame:
    """Share of each non-null status among married and among unmarried applicants of a gender."""
    grouped = (
        apps.where(
            (F.col("gender") == F.lit(gender))
            & F.col("married").isin("Yes", "No")
            & F.col("application_status").isNotNull()
        )
        .groupBy("married", "application_status")
        .agg(F.count("*").alias("applications"))
    )
    group_size = F.sum("applications").over(Window.partitionBy("married"))
    return grouped.select(
        "married", "application_status", "applications",
        _pct(F.col("applications"), group_size).alias("share_pct"),
    )


def approval_report(apps: DataFrame) -> DataFrame:
    """Six labelled outcomes: of self-employed applicants, and of married and unmarried male ones.

    Shares of the self-employed are taken over decided applications, the others over
    all with a status. A label is null where there is none.
    """
    male = F.col("gender") == "Male"
    status = F.col("application_status")
    decided = {"Y": "Approved", "N": "Rejected"}
    groups = [
        ("Self-employed", F.col("self_employed") == "Yes", status.isin(*decided), decided),
        ("Married", male & (F.col("married") == "Yes"), status.isNotNull(), {"Y": "Approved", "N": "Declined"}),
        ("Unmarried", male & (F.col("married") == "No"), status.isNotNull(), {"Y": "Approved", "N": "Declined"}),
    ]
    counts, lines = {}, []
    for k, (name, member, counted, outcomes) in enumerate(groups):
        counts[f"all_{k}"] = F.count_if(member & counted)
        for code in outcomes:
            counts[f"{code}_{k}"] = F.count_if(member & (status == code))
            lines.append(F.struct(
                F.lit(name).alias("applicants"), status_label(F.lit(code), outcomes).alias("outcome"),
                F.col(f"{code}_{k}").alias("applications"), F.col(f"all_{k}").alias("total"),
            ))
    rows = apps.agg(*[c.alias(name) for name, c in counts.items()]).select(F.inline(F.array(*lines)))
    # Tenths of a percent as a whole number, rounded half up, so that no binary fraction is involved.
    tenths = F.floor((F.col("applications") * 2000 + F.col("total")) / F.nullif(F.col("total") * 2, F.lit(0)))
    share = measure_label(tenths.cast("decimal(20,1)") / 10, "percent")
    text = F.concat("outcome", F.lit(": "), "applications", F.lit(" ("), share, F.lit(")"))
    label = F.when(F.col("applicants") == "Self-employed", text).otherwise(share)
    return rows.select("applicants", "outcome", "applications", label.alias("label"))


def approval_matrix(apps: DataFrame, gender: str = "Male") -> DataFrame:
    """Approved and declined shares as exactly two rows, Married and Unmarried.

    A status absent from a group gives 0; a group with no status gives null.
    """
    counts = (
        apps.where((F.col("gender") == F.lit(gender)) & F.col("married").isin("Yes", "No"))
        .groupBy("married")
        .agg(
            F.count("application_status").alias("n"),
            F.count_if(F.col("application_status") == "Y").alias("y"),
            F.count_if(F.col("application_status") == "N").alias("no"),
        )
    )
    groups = apps.sparkSession.createDataFrame(
        [("Married", "Yes"), ("Unmarried", "No")], "marital string, married string"
    )
    return groups.join(counts, "married", "left").select(
        "marital",
        _pct(F.col("y"), F.col("n")).alias("approved_pct"),
        _pct(F.col("no"), F.col("n")).alias("declined_pct"),
    )


def approval_rate_by_segment(apps: DataFrame) -> DataFrame:
    """Approval counts and rate for every value of each applicant attribute (null included)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("segment_column"),
                 F.col(name.lower()).cast("string").alias("segment_value"))
        for name in SEGMENT_COLUMNS
    ])).alias("s")
    long = apps.select(pairs, "application_status").select("s.*", "application_status")
    counts = long.groupBy("segment_column", "segment_value").agg(
        F.count("*").alias("applications"),
        F.count_if(F.col("application_status") == "Y").alias("approved"),
        F.count_if(F.col("application_status") == "N").alias("rejected"),
    )
    return counts.select(
        "*", _pct(F.col("approved"), F.col("approved") + F.col("rejected")).alias("approval_pct")
    )


def preview_loans(apps: DataFrame, n: int = 5) -> DataFrame:
    """The first n applications by id (character order, null last), ties by the other fields."""
    order = [F.col("application_id").asc_nulls_last()] + [
        F.col(c).cast("string").asc_nulls_last() for c in APPLICATION_COLUMNS[1:]
    ]
    first = apps.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *APPLICATION_COLUMNS)


def loan_payload_errors(responses: DataFrame) -> DataFrame:
    """Responses with no usable records, and whether the same url later gave usable ones.

    Usable means status 200 with a body that is a JSON array (an empty array counts).
    """
    usable = usable_response()
    marked = responses.select("response_id", "url", "status", "fetched_at", usable.alias("usable"))
    last_good = (
        marked.where("usable").groupBy("url").agg(F.max("fetched_at").alias("last_usable_at"))
    )
    return (
        marked.where(~F.col("usable"))
        .join(last_good, "url", "left")
        .select(
            "response_id",
            "url",
            "status",
            F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("body")).alias("reason"),
            F.coalesce(F.col("last_usable_at") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
        )
    )


# Expected-result SQL (DuckDB, over the raw responses); tests compare the operators with it.

LOAN_APPLICATION_ROWS_SQL = with_views(LOANS) + "SELECT * FROM loan_rows"

_PCT = "CAST(100.0 * {a} / nullif({b}, 0) AS DOUBLE)"

SELF_EMPLOYED_APPROVAL_SQL = with_views(LOANS) + """
, c AS (
  SELECT CAST(count(*) FILTER (WHERE application_status = 'Y') AS BIGINT) AS approved,
         CAST(count(*) FILTER (WHERE application_status = 'N') AS BIGINT) AS rejected
  FROM apps WHERE self_employed = 'Yes')
SELECT approved, rejected, """ + _PCT.format(a="approved", b="approved + rejected") + """ AS approved_pct,
       """ + _PCT.format(a="rejected", b="approved + rejected") + """ AS rejected_pct FROM c"""

MALE_STATUS_SHARE_SQL = with_views(LOANS) + """
SELECT married, application_status, CAST(count(*) AS BIGINT) AS applications,
       CAST(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY married) AS DOUBLE) AS share_pct
FROM apps WHERE gender = 'Male' AND married IN ('Yes', 'No') AND application_status IS NOT NULL
GROUP BY married, application_status"""

MALE_APPROVAL_MATRIX_SQL = with_views(LOANS) + """
, c AS (
  SELECT married, count(application_status) AS n,
         count(*) FILTER (WHERE application_status = 'Y') AS y,
         count(*) FILTER (WHERE application_status = 'N') AS no
  FROM apps WHERE gender = 'Male' AND married IN ('Yes', 'No') GROUP BY married),
g AS (SELECT * FROM (VALUES ('Married', 'Yes'), ('Unmarried', 'No')) v(marital, married))
SELECT g.marital, """ + _PCT.format(a="c.y", b="c.n") + """ AS approved_pct,
       """ + _PCT.format(a="c.no", b="c.n") + """ AS declined_pct
FROM g LEFT JOIN c ON c.married = g.married"""

APPROVAL_RATE_BY_SEGMENT_SQL = with_views(LOANS) + """
, long AS (
  SELECT 'Gender' AS segment_column, gender AS segment_value, application_status FROM apps
  UNION ALL SELECT 'Married', married, application_status FROM apps
  UNION ALL SELECT 'Dependents', dependents, application_status FROM apps
  UNION ALL SELECT 'Education', education, application_status FROM apps
  UNION ALL SELECT 'Self_Employed', self_employed, application_status FROM apps
  UNION ALL SELECT 'Credit_History', CAST(credit_history AS VARCHAR), application_status FROM apps
  UNION ALL SELECT 'Property_Area', property_area, application_status FROM apps),
c AS (
  SELECT segment_column, segment_value, CAST(count(*) AS BIGINT) AS applications,
         CAST(count(*) FILTER (WHERE application_status = 'Y') AS BIGINT) AS approved,
         CAST(count(*) FILTER (WHERE application_status = 'N') AS BIGINT) AS rejected
  FROM long GROUP BY segment_column, segment_value)
SELECT *, """ + _PCT.format(a="approved", b="approved + rejected") + """ AS approval_pct FROM c"""

FIRST_FIVE_LOANS_SQL = with_views(LOANS) + """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, * FROM (
  SELECT * FROM apps ORDER BY application_id NULLS LAST, gender NULLS LAST, married NULLS LAST,
    dependents NULLS LAST, education NULLS LAST, self_employed NULLS LAST,
    CAST(credit_history AS VARCHAR) NULLS LAST, property_area NULLS LAST, CAST(income AS VARCHAR) NULLS LAST,
    CAST(loan_amount AS VARCHAR) NULLS LAST, application_status NULLS LAST
  LIMIT 5)"""

LOAN_PAYLOAD_ERRORS_SQL = """
WITH m AS (
  SELECT response_id, url, status, fetched_at,
         coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS usable
  FROM loan_responses)
SELECT response_id, url, status, CASE WHEN status <> 200 THEN 'status' ELSE 'body' END AS reason,
       coalesce((SELECT max(m2.fetched_at) FROM m m2 WHERE m2.url = m.url AND m2.usable) > m.fetched_at, false) AS recovered
FROM m WHERE NOT usable"""

APPROVAL_REPORT_SQL = with_views(LOANS, """
g AS (SELECT 'Self-employed' AS applicants, 'Approved' AS outcome, 'Y' AS code UNION ALL SELECT 'Self-employed', 'Rejected', 'N'
      UNION ALL SELECT 'Married', 'Approved', 'Y' UNION ALL SELECT 'Married', 'Declined', 'N'
      UNION ALL SELECT 'Unmarried', 'Approved', 'Y' UNION ALL SELECT 'Unmarried', 'Declined', 'N'),
c AS (SELECT g.*, count(*) FILTER (application_status = code) AS applications,
             count(*) FILTER (application_status IN ('Y', 'N') OR applicants <> 'Self-employed' AND application_status IS NOT NULL) AS n
      FROM g LEFT JOIN apps ON CASE applicants WHEN 'Self-employed' THEN self_employed = 'Yes'
           WHEN 'Married' THEN gender = 'Male' AND married = 'Yes' ELSE gender = 'Male' AND married = 'No' END
      GROUP BY ALL),
p AS (SELECT *, printf('%.1f%%', CAST((applications * 2000 + n) // (n * 2) AS DOUBLE) / 10) AS pct FROM c)""") + """
SELECT applicants, outcome, CAST(applications AS BIGINT) AS applications,
       CASE WHEN n = 0 THEN NULL WHEN applicants = 'Self-employed' THEN outcome || ': ' || applications || ' (' || pct || ')'
            ELSE pct END AS label FROM p"""
