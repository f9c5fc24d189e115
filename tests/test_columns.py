"""Scalar rules: prices, URLs, names, titles and ids."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricetrail.functions.columns import (
    is_valid_url,
    parse_price,
    product_name,
    review_name,
    run_start,
    strict_bigint,
    title_label,
)


def one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1 299,99", Decimal("1299.99")),
        ("1299.99", Decimal("1299.99")),
        ("12", Decimal("12.00")),
        ("-5,00", Decimal("-5.00")),
        ("1,299", Decimal("1.30")),
        ("  7,5\t", Decimal("7.50")),
        ("0.005", Decimal("0.01")),
        ("1.299,99", None),
        ("99,99 zł", None),
        ("1\u00a0299,99", None),
        ("", None),
        ("nan", None),
        ("1e3", None),
        ("99999999999,00", None),
        (None, None),
    ],
)
def test_parse_price(spark, text, expected):
    assert one(spark, parse_price, text) == expected


@pytest.mark.parametrize(
    "url, ok",
    [
        ("https://porownaj.example/123", True),
        ("http://a.b", True),
        ("not a url", False),
        ("a.example/1", False),
        ("http://localhost/x", False),
        ("ftp://a.example/x", False),
        ("", False),
        (None, False),
    ],
)
def test_valid_url(spark, url, ok):
    assert one(spark, is_valid_url, url) is ok


@pytest.mark.parametrize("raw, name", [("a/b/c", "b"), ("a", "a"), ("a/", ""), ("1/ x \t", " x \t")])
def test_product_name(spark, raw, name):
    assert one(spark, product_name, raw) == name


@pytest.mark.parametrize("raw, label", [("Wi-Fi - Shop", "Wi"), ("\tKarty \n- x", "Karty"), ("Bez", "Bez")])
def test_title_label(spark, raw, label):
    assert one(spark, title_label, raw) == label


def test_review_name(spark):
    assert one(spark, review_name, "Opinie o X o Y") == "Y"
    assert one(spark, review_name, "Plain") == "Plain"


@pytest.mark.parametrize("raw, value", [("12", 12), (" 7 ", 7), ("007", 7), ("x1", None), ("1.5", None), (None, None)])
def test_strict_bigint(spark, raw, value):
    assert one(spark, strict_bigint, raw) == value


def test_run_start(spark):
    import datetime as dt

    assert one(spark, run_start, "2026_03_02_07_00_00") == dt.datetime(2026, 3, 2, 7)
    assert one(spark, run_start, "2026_02_30_00_00_00") is None
    assert one(spark, run_start, "yesterday") is None
