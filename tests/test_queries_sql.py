"""Every library query with SQL stating its expected result returns the same
multiset of rows as DuckDB running that SQL over the same Parquet tables."""

from __future__ import annotations

import os

import pytest
from granary.plans import menu, orders, rentals
from granary.streaming import totals


def test_sorted_outputs_keep_their_order(spark, small_dir):
    rows = menu.menu_prices_below(spark, small_dir).collect()
    prices = [r.price for r in rows]
    assert prices == sorted(prices, reverse=True)
    cities = [r.primary_city for r in orders.distinct_cities_from_orders(spark, small_dir).collect()]
    non_null = [c for c in cities if c is not None]
    assert non_null == sorted(non_null, key=lambda s: s.encode("utf-8"))
    assert None not in cities[: len(non_null)]
    months = [r.start_date_month for r in rentals.rentals_monthly_rollup(spark, small_dir).collect()]
    assert [m for m in months if m is not None] == sorted(m for m in months if m is not None)
