"""Loan records and approval figures on made-up service responses."""

from __future__ import annotations

import json

import pytest

from creditlake.operators import loans

SCHEMA = "response_id long, url string, status int, fetched_at timestamp, content_type string, body string"


def record(i, status, gender="Male", married="Yes", self_employed="Yes", **extra):
    r = {"Application_ID": f"A{i:03d}", "Gender": gender, "Married": married, "Dependents": "0",
         "Education": "Graduate", "Self_Employed": self_employed, "Credit_History": 1,
         "Property_Area": "Urban", "Income": 3000 + i, "Loan_Amount": 100, "Application_Status": status}
    r.update(extra)
    return r


def responses(spark, pages):
    import datetime as dt
    base = dt.datetime(2024, 1, 1)
    rows = [(i + 1, f"u{i}", status, base + dt.timedelta(hours=i), "application/json", body)
            for i, (status, body) in enumerate(pages)]
    return spark.createDataFrame(rows, SCHEMA)


def test_records_are_typed_and_thousands_commas_read(spark):
    body = json.dumps([record(1, "Y", Income="4,500", Channel="web"), {"Application_ID": "A002"}])
    rows = loans.loan_application_rows(responses(spark, [(200, body)])).orderBy("application_id").collect()
    assert rows[0].income == 4500 and rows[0].credit_history == 1 and rows[0].application_status == "Y"
    assert rows[1].gender is None and rows[1].income is None


def test_only_arrays_of_successful_responses_count(spark):
    pages = [(200, "[]"), (200, json.dumps(record(1, "Y"))), (503, json.dumps([record(2, "Y")])),
             (200, None), (200, "<html>oops</html>"), (200, json.dumps([record(3, "N")]))]
    rows = loans.loan_application_rows(responses(spark, pages)).collect()
    assert [r.application_id for r in rows] == ["A003"]


def test_self_employed_denominator_is_decided_only(spark):
    recs = [record(1, "Y"), record(2, "Y"), record(3, "N"), record(4, "P"), record(5, None),
            record(6, "Y", self_employed="yes"), record(7, "N", self_employed=None)]
    apps = loans.applications(responses(spark, [(200, json.dumps(recs))]))
    row = loans.self_employed_approval(apps).first()
    assert (row.approved, row.rejected) == (2, 1)
    assert row.approved_pct == pytest.approx(200 / 3) and row.rejected_pct == pytest.approx(100 / 3)


def test_repeated_records_count_once(spark):
    page = json.dumps([record(1, "Y"), record(2, "N")])
    apps = loans.applications(responses(spark, [(200, page), (200, page)]))
    assert apps.count() == 2


def test_status_shares_use_every_non_null_status(spark):
    recs = [record(1, "Y"), record(2, "Y"), record(3, "N"), record(4, "P"), record(5, None),
            record(6, "Y", gender="male")]
    apps = loans.applications(responses(spark, [(200, json.dumps(recs))]))
    shares = {r.application_status: r.share_pct for r in loans.status_share_by_marital(apps).collect()}
    assert shares == {"Y": pytest.approx(50.0), "N": pytest.approx(25.0), "P": pytest.approx(25.0)}


def test_approval_matrix_always_two_rows(spark):
    recs = [record(1, "Y", married="Yes"), record(2, None, married="No")]
    apps = loans.applications(responses(spark, [(200, json.dumps(recs))]))
    m = {r.marital: (r.approved_pct, r.declined_pct) for r in loans.approval_matrix(apps).collect()}
    assert m == {"Married": (100.0, 0.0), "Unmarried": (None, None)}


def test_payload_errors_note_later_recovery(spark):
    pages = [(503, '{"error": 1}'), (200, "[]"), (404, None), (200, "not json")]
    df = responses(spark, pages).selectExpr("response_id", "case when response_id <= 2 then 'a' else 'b' end as url",
                                            "status", "fetched_at", "content_type", "body")
    got = {r.response_id: (r.reason, r.recovered) for r in loans.loan_payload_errors(df).collect()}
    assert got == {1: ("status", True), 3: ("status", False), 4: ("body", False)}


def test_failed_urls_are_reported_with_their_statuses(spark):
    pages = [(503, None), (200, "[]"), (404, None), (500, None)]
    df = responses(spark, pages).selectExpr(
        "response_id", "case when response_id <= 2 then 'a' else 'b' end as url",
        "status", "fetched_at", "content_type", "body")
    got = {r.url: (list(r.statuses), r.attempts) for r in loans.failed_fetches(df).collect()}
    assert got == {"b": ([404, 500], 2)}
