"""Account lookups and updates compare values in the column's type."""

from __future__ import annotations

import pytest

from creditlake.functions import month_label
from creditlake.operators.accounts import account_lookup, conditional_update


@pytest.fixture
def customers(spark):
    # Made-up customers whose ZIP codes are equal as numbers only.
    rows = [(1, "2374", "Ann"), (2, "02374", "Bob"), (3, "2374 ", "Cyd"), (4, None, None)]
    return spark.createDataFrame(rows, "ssn bigint, cust_zip string, last_name string")


def test_text_compares_exactly_even_with_a_number(customers):
    assert [r.ssn for r in account_lookup(customers, "cust_zip", 2374).collect()] == [1]
    assert account_lookup(customers, "last_name", 7).collect() == []
    changed = conditional_update(customers, "cust_zip", 2374, "last_name", "X").collect()
    assert [r.last_name for r in sorted(changed)] == ["X", "Bob", "Cyd", None]


def test_a_value_without_a_form_in_the_column_type_matches_nothing(customers):
    assert account_lookup(customers, "ssn", "abc").collect() == []
    assert [r.cust_zip for r in account_lookup(customers, "SSN", "2").collect()] == ["02374"]


def test_months_outside_the_year_have_no_label(spark):
    months = spark.createDataFrame([(0,), (-1,), (1,), (12,), (13,), (None,)], "m bigint")
    assert [r[0] for r in months.select(month_label("m")).collect()] == [None, None, "Jan", "Dec", None, None]
