"""Column functions on small made-up rows, including nulls and malformed values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from creditlake.functions import (
    date_key,
    digits_exactly,
    format_phone,
    in_range,
    measure_label,
    month_label,
    parse_instant,
    real_date,
    street_address,
    title_case,
    utc_date,
    zip_text,
)


def one(spark, expr, schema, *values):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("x")).first().x


def test_title_case_only_spaces_start_words(spark):
    assert one(spark, title_case("n"), "n string", "o'NEIL") == "O'neil"
    assert one(spark, title_case("n"), "n string", "mARY-ann") == "Mary-ann"
    assert one(spark, title_case("n"), "n string", "  zoË  van") == "  Zoë  Van"
    assert one(spark, title_case("n"), "n string", None) is None


def test_phone_layout_never_invents_digits(spark):
    assert one(spark, format_phone("p"), "p string", "5550123456") == "(555)-012-3456"
    assert one(spark, format_phone("p"), "p string", "5550123") == "(555)-012-3"
    assert one(spark, format_phone("p"), "p string", None) is None


def test_street_address_skips_null_parts(spark):
    assert one(spark, street_address("s", "a"), "s string, a string", "Elm St", "12") == "Elm St,12"
    assert one(spark, street_address("s", "a"), "s string, a string", "Elm St", None) == "Elm St"
    assert one(spark, street_address("s", "a"), "s string, a string", None, None) == ""


def test_zip_padding_and_default(spark):
    assert one(spark, zip_text("z"), "z long", 2509) == "02509"
    assert one(spark, zip_text("z"), "z long", 16355) == "16355"
    assert one(spark, zip_text("z"), "z long", None) == "99999"
    assert one(spark, zip_text("z"), "z long", 1234567) == "1234567"


def test_real_dates_and_keys(spark):
    schema = "y long, m long, d long"
    assert one(spark, real_date("y", "m", "d"), schema, 2024, 2, 29) == dt.date(2024, 2, 29)
    for bad in [(2023, 2, 29), (2022, 2, 30), (2022, 4, 31), (2022, 1, 0), (2022, 13, 1), (None, 1, 1)]:
        assert one(spark, real_date("y", "m", "d"), schema, *bad) is None
        assert one(spark, date_key("y", "m", "d"), schema, *bad) is None
    assert one(spark, date_key("y", "m", "d"), schema, 2022, 3, 4) == "20220304"


def test_instants_honour_offsets(spark):
    got = one(spark, parse_instant("t"), "t string", "2021-01-10T18:51:28.000-05:00")
    assert got == dt.datetime(2021, 1, 10, 23, 51, 28)
    assert one(spark, parse_instant("t"), "t string", "not a time") is None
    assert one(spark, parse_instant("t"), "t string", None) is None


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2022-01-01T23:30:00.000-05:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(utc_date(parse_instant("t")).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2022, 1, 2)


def test_month_labels(spark):
    assert one(spark, month_label("m"), "m long", 1) == "Jan"
    assert one(spark, month_label("m"), "m long", 12) == "Dec"
    assert one(spark, month_label("m"), "m long", 13) is None


def test_labels_round_half_up(spark):
    assert one(spark, measure_label("v", "thousands"), "v decimal(28,2)", Decimal("1234567.89")) == "1234.568K"
    assert one(spark, measure_label("v", "thousands"), "v decimal(28,2)", Decimal("1500.00")) == "1.500K"
    assert one(spark, measure_label("v", "percent"), "v double", 6.25) == "6.3%"
    assert one(spark, measure_label("v", "dollars"), "v decimal(28,2)", Decimal("12.5")) == "$12.50"


def test_digit_rules_are_strict_and_never_null(spark):
    schema = "c string"
    assert one(spark, digits_exactly("c", 5), schema, "02374") is True
    for bad in ["2374", "02374 ", " 02374", "02374\n", "0237a", "٠١٢٣٤", None]:
        assert one(spark, digits_exactly("c", 5), schema, bad) is False
    assert one(spark, in_range("c", 1, 12), "c long", None) is False
    assert one(spark, in_range(F.col("c"), 1, 12), "c long", 12) is True


def test_status_labels_and_defaults(spark):
    from creditlake.functions import fill_default, parse_date_key, status_label

    assert one(spark, status_label("s"), "s string", "Y") == "Approved"
    assert one(spark, status_label("s", {"Y": "Approved", "N": "Declined"}), "s string", "N") == "Declined"
    assert one(spark, status_label("s"), "s string", "P") is None
    assert one(spark, fill_default("z", 99999), "z long", None) == 99999
    assert one(spark, parse_date_key("k"), "k string", "20220304") == dt.date(2022, 3, 4)
    assert one(spark, parse_date_key("k"), "k string", "20220230") is None
