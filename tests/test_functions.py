"""Scalar and table functions, semi-structured readers and text builders."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from granary.functions import scalar, text

D = decimal.Decimal


def test_winsorize_law_and_edges(spark):
    scalar.register_winsorize(spark)
    assert spark.sql("SELECT winsorize(12.0, 11.0, 4.0) AS w").first().w == D(11)
    # Inverted bounds: the upper test comes first.
    assert spark.sql("SELECT winsorize(5, 3, 10) AS w").first().w == D(3)
    assert spark.sql("SELECT winsorize(NULL, 3, 10) AS w").first().w is None
    # Arguments are whole numbers: 4.5 rounds half away from zero to 5.
    assert spark.sql("SELECT winsorize(4.5, 15, 4) AS w").first().w == D(5)
    assert spark.sql("SELECT winsorize(-2.5, 15, -10) AS w").first().w == D(-3)


def test_winsorize_forms_agree(spark):
    rows = [(D("12.5"),), (D("3.4999"),), (None,), (D("15.0"),), (D("4"),), (D("100"),)]
    df = spark.createDataFrame(rows, "v decimal(38,4)")
    whole = F.col("v").cast("decimal(38,0)")
    out = df.select(
        scalar.winsorize(F.col("v"), F.lit(15), F.lit(4)).alias("expr"),
        scalar.winsorize_batch(whole, F.lit(15).cast("decimal(38,0)"),
                               F.lit(4).cast("decimal(38,0)")).alias("udf")).collect()
    assert all(r.expr == r.udf for r in out)


def test_price_functions_round_and_overflow(spark):
    spark.createDataFrame([(D("2.345"),), (D("999.994"),), (None,)],
                          "sale_price_usd decimal(38,4)").createOrReplaceTempView("price_probe")
    scalar.register_price_functions(spark, "price_probe")
    row = spark.sql("SELECT max_menu_price() AS hi, min_menu_price() AS lo").collect()
    assert row[0].hi == D("999.99") and row[0].lo == D("2.35")
    spark.createDataFrame([(D("19.9950"),)], "sale_price_usd decimal(38,4)") \
        .createOrReplaceTempView("price_probe")
    # 1.35 * 19.995 = 26.99325, rounded to cents.
    assert spark.sql("SELECT max_menu_price_converted(1.35) AS c").first().c == D("26.99")
    spark.createDataFrame([(D("1000.00"),)], "sale_price_usd decimal(38,4)") \
        .createOrReplaceTempView("price_probe")
    with pytest.raises(Exception):
        spark.sql("SELECT max_menu_price() AS hi").collect()


def test_table_functions_bounds_are_strict(spark):
    spark.createDataFrame(
        [("a", D("9.5")), ("b", D("10")), ("c", D("10.4999")), ("d", None), ("e", D("2.5"))],
        "menu_item_name string, sale_price_usd decimal(38,4)").createOrReplaceTempView("tf_probe")
    scalar.register_price_table_functions(spark, "tf_probe")
    below = spark.sql("SELECT item, price FROM menu_prices_below(10) ORDER BY price DESC").collect()
    assert [(r.item, r.price) for r in below] == [("a", D(10)), ("e", D(3))]
    above = spark.sql("SELECT item FROM menu_prices_above(10)").collect()
    assert [r.item for r in above] == ["c"]


def test_prompt_and_messages(spark):
    df = spark.createDataFrame([("Taco",), (None,)], "name string")
    got = [r.p for r in df.select(text.prompt(F.col("name")).alias("p")).collect()]
    assert got == ["Tell me why this food is tasty: Taco", None]
    opts = spark.range(1).select(text.empty_options().alias("o")).first().o
    assert opts == {}


def test_price_overflow_fails_without_ansi_mode(spark):
    spark.createDataFrame([(D("999.995"),)], "sale_price_usd decimal(38,4)") \
        .createOrReplaceTempView("price_probe_lax")
    scalar.register_price_functions(spark, "price_probe_lax")
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            spark.sql("SELECT max_menu_price() AS hi").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_truck_age_defaults_to_the_current_year(spark):
    import datetime

    from granary.plans.trucks import truck_ages
    trucks = spark.createDataFrame([(1, 2000, "m", "x"), (2, None, "m", "y")],
                                   "truck_id bigint, year bigint, make string, model string")
    ages = {r.truck_id: r.truck_age for r in truck_ages(trucks).collect()}
    assert ages == {1: datetime.date.today().year - 2000, 2: None}
