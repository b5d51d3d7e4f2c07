"""Cell-level parsing rules of the clean event table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketflow.functions.parsing import json_field, parse_price, parse_stock, parse_timestamp
from basketflow.operators import cleaning
from basketflow.schemas import RAW_SCHEMA


def _one(spark, value, fn):
    return spark.createDataFrame([(value,)], "v string").select(fn(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-10-01 01:32:17", dt.datetime(2025, 10, 1, 1, 32, 17)),
        ("2025-10-01T01:32:17Z", dt.datetime(2025, 10, 1, 1, 32, 17)),
        ("2025-10-01 01:53:17.643", dt.datetime(2025, 10, 1, 1, 53, 17, 643000)),
        ("2025-10-01T01:32:17+02:00", dt.datetime(2025, 9, 30, 23, 32, 17)),
        ("2025-10-01T01:32:17-0130", dt.datetime(2025, 10, 1, 3, 2, 17)),
        ("2025-10-01", dt.datetime(2025, 10, 1)),
        ("2025-10-01T01:32", dt.datetime(2025, 10, 1, 1, 32)),
        ("01/10/2025 10:22:30", None),
        ("not-a-time", None),
        ("2025-13-01 00:00:00", None),
        (None, None),
    ],
)
def test_timestamps(spark, text, expected):
    assert _one(spark, text, parse_timestamp) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("10.00", 10.0), (" 10.00 ", 10.0), ("-1", -1.0), ("0", 0.0), ("1.1e+01", 11.0), ("1,299.00", None),
     ("n/a", None), ("", None), ("NaN", None), ("Infinity", None), (".5", 0.5)],
)
def test_prices(spark, text, expected):
    assert _one(spark, text, parse_price) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("371", 371), ("361.5", 361), ("-4", -4), ("-3.7", -3), ("7", 7), ("2147483647", 2147483647),
     ("2147483648", None), ("-2147483649", None), ("99999999999", None), ("abc", None), ("true", None)],
)
def test_stock(spark, text, expected):
    assert _one(spark, text, parse_stock) == expected


@pytest.mark.parametrize(
    "cell,expected",
    [
        ('{"category":"Home","category":"Toys"}', "Home"),
        ('{"category":"Home","brand":"x"', None),
        ('{"category":null}', None),
        ('{"category":null,"category":"Toys"}', None),
        ('{"category":"Home"} {"a":1}', None),
        ('{"category":"Home"},{"a":1}', None),
        ('{"category":"Home"} x}', None),
        ("{'category':'Home'}", None),
        ('{"category":"a\tb"}', None),
        ("null", None),
        ("{}", None),
        ('{"category":{"a": 1}}', '{"a":1}'),
        ('{"category":"\\u00e9t\\u00e9"}', "été"),
        ('{"Category":"Home"}', None),
        ('{ "category" : " Home" }', " Home"),
    ],
)
def test_json_fields(spark, cell, expected):
    assert _one(spark, cell, lambda c: json_field(c, "category")) == expected


def test_log_audits_and_cleaning_read_a_cell_alike(spark):
    # Made-up cells: a repeated key, text after the object, single quotes, a raw tab, and a good one.
    cells = ['{"category":null,"category":"Toys"}', '{"category":"Toys"} {}', "{'category':'Toys'}", '{"category":"a\tb"}', '{"category":"Toys"}']
    raw = spark.createDataFrame([(None, "s", "u", "view", "i", None, None, None, c) for c in cells], RAW_SCHEMA)
    assert [r.category for r in cleaning.clean_logs(raw).collect()] == [None, None, None, None, "Toys"]
    counts = {r.value: r["count"] for r in cleaning.inspect_raw_log(raw).where("dimension = 'category'").collect()}
    assert counts == {None: 4, "Toys": 1}
    audit = {r.field: tuple(r)[1:] for r in cleaning.metadata_field_audit(raw).collect()}
    assert audit["product_metadata.category"] == (0, 3, 0, 1, 1)
