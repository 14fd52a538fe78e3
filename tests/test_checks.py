"""Field rules, domain checks and previews, each with passing and failing made-up rows."""

from __future__ import annotations

import pytest

from creditlake.operators.quality import domain_check, validate_fields
from creditlake.operators.spending import preview


def test_each_rule_passes_and_fails(spark):
    df = spark.createDataFrame(
        [("02374", "5550001111", "4000000000000001", 12, 2023, "2024-02-29"),
         ("2374", "555000111", "4000 0000 0000 0001", 13, 999, "2023-02-29"),
         (None, None, None, None, None, None)],
        "zip string, phone string, card string, month long, year long, day string",
    )
    rules = {"zip": "five_digit_zip", "phone": "ten_digit_phone", "card": "sixteen_digit_card",
             "month": "month", "year": "year", "day": "iso_date"}
    rows = validate_fields(df, rules).collect()
    flags = [tuple(r[f"{c}_ok"] for c in rules) for r in rows]
    assert flags == [(True,) * 6, (False,) * 6, (False,) * 6]
    with pytest.raises(ValueError):
        validate_fields(df, {"zip": "no_such_rule"})


def test_domain_check_keeps_or_drops(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "code long")
    domain = spark.createDataFrame([(2,), (2,), (3,)], "branch_code long")
    assert [r.code for r in domain_check(df, "code", domain, "branch_code").collect()] == [2]
    assert sorted(r.code for r in domain_check(df, "code", domain, "branch_code", keep=False).collect()
                  if r.code is not None) == [1]


def test_preview_needs_an_order(spark):
    df = spark.range(10)
    assert [r.id for r in preview(df, ["id"], 3).collect()] == [0, 1, 2]
    with pytest.raises(ValueError):
        preview(df, [])
