"""Column functions at their edges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rowsmith import functions as RF


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_threshold_and_rounding(spark):
    expr = RF.classify_threshold(F.col("x"), 15, "warm", "cold")
    assert [_one(spark, expr, v, "x double") for v in (15.0, 15.01, None)] == ["cold", "warm", None]
    k = RF.kelvin_to_celsius(F.col("x"))
    assert _one(spark, k, Decimal("275.825"), "x decimal(10,3)") == Decimal("2.68")
    assert _one(spark, k, Decimal("273.15"), "x decimal(10,3)") == Decimal("0.00")
    assert _one(spark, RF.to_numeric(F.col("x")), "NaN") is None
    assert _one(spark, RF.hours_between(F.lit(0), F.col("x")), 5400, "x long") == 1.5


def test_payload_numbers(spark):
    # payloads made up for the test
    expr = RF.extract_json(F.col("x"), "$.a.b")
    assert _one(spark, expr, '{"a":{"b":1.25}}') == Decimal("1.25")
    assert _one(spark, expr, '{"a":{"b":"1.25"}}') is None
    assert _one(spark, expr, '{"a":{"c":1}}') is None
    assert _one(spark, expr, '{"a":') is None
    assert _one(spark, expr, None) is None
