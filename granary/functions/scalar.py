"""User-defined scalar and table functions.

Functions that read a table are SQL functions (``CREATE FUNCTION ... RETURN``):
Spark inlines their bodies into the calling query, so they are optimised and
run in the JVM like any other expression.  ``winsorize`` exists as a column
expression, as a SQL function, and as an Arrow-batched pandas UDF for users
who bring their own Python handler.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE = DecimalType(38, 0)

# The pandas UDF travels to the Python workers by value, so workers need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fit_5_2(value: str) -> str:
    """SQL casting ``value`` to DECIMAL(5,2), failing (whatever the session's
    ANSI setting) when the rounded value does not fit."""
    rounded = f"round({value}, 2)"
    return (f"CASE WHEN abs({rounded}) >= 1000 "
            f"THEN CAST(raise_error(concat('value does not fit DECIMAL(5,2): ', "
            f"CAST({rounded} AS STRING))) AS DECIMAL(5,2)) "
            f"ELSE CAST({rounded} AS DECIMAL(5,2)) END")


def register_price_functions(spark: SparkSession, menu: str = "menu") -> None:
    """``max_menu_price()``, ``min_menu_price()`` and
    ``max_menu_price_converted(rate)``, all reading ``menu`` and returning
    DECIMAL(5,2), rounded half away from zero; 1000 or more does not fit
    and fails the query."""
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION max_menu_price()
        RETURNS DECIMAL(5,2)
        RETURN SELECT {_fit_5_2("max(sale_price_usd)")} FROM {menu}""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION min_menu_price()
        RETURNS DECIMAL(5,2)
        RETURN SELECT {_fit_5_2("min(sale_price_usd)")} FROM {menu}""")
    # The rate keeps its fraction; the product is exact before the final rounding.
    product = (f"rate * (SELECT CAST(max(sale_price_usd) AS DECIMAL(20,4)) FROM {menu})")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION max_menu_price_converted(
            rate DECIMAL(16,6))
        RETURNS DECIMAL(5,2)
        RETURN {_fit_5_2(product)}""")


def register_price_table_functions(spark: SparkSession, menu: str = "menu") -> None:
    """Table functions ``menu_prices_below(ceiling)`` and
    ``menu_prices_above(floor)``: (item, price) for prices strictly beyond the
    bound, dearest first; price is declared a whole number, so it is rounded
    half away from zero on the way out."""
    for name, op in (("menu_prices_below", "<"), ("menu_prices_above", ">")):
        spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(bound DECIMAL(38,4))
            RETURNS TABLE (item STRING, price DECIMAL(38,0))
            RETURN SELECT menu_item_name AS item,
                          CAST(sale_price_usd AS DECIMAL(38,0)) AS price
                   FROM {menu}
                   WHERE sale_price_usd {op} bound
                   ORDER BY sale_price_usd DESC""")


def winsorize(value: Column, up_bound: Column, low_bound: Column) -> Column:
    """Clamp ``value`` to [low_bound, up_bound], testing the upper bound first.

    Arguments are whole numbers, so each is first rounded half away from
    zero; a null value gives null.
    """
    v, up, low = (c.cast(WHOLE) for c in (value, up_bound, low_bound))
    return F.when(v > up, up).when(v < low, low).otherwise(v)


def register_winsorize(spark: SparkSession) -> None:
    """``winsorize(val, up_bound, low_bound)`` as a SQL function."""
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION winsorize(
            val DECIMAL(38,0), up_bound DECIMAL(38,0), low_bound DECIMAL(38,0))
        RETURNS DECIMAL(38,0)
        RETURN CASE WHEN val > up_bound THEN up_bound
                    WHEN val < low_bound THEN low_bound
                    ELSE val END""")


@F.pandas_udf(WHOLE)
def winsorize_batch(value: pd.Series, up_bound: pd.Series, low_bound: pd.Series) -> pd.Series:
    """The same rule over Arrow batches, for registering a Python handler."""
    def exceeds(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = ~(pd.isna(a) | pd.isna(b))
        out[out] = a[out] > b[out]
        return out
    v, up, low = (x.to_numpy(dtype=object) for x in (value, up_bound, low_bound))
    return pd.Series(np.where(exceeds(v, up), up, np.where(exceeds(low, v), low, v)), dtype=object)
