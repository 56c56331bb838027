"""Physical plans: what the order marts shuffle, broadcast and read."""

from __future__ import annotations

import re

import pytest

from granary.operators import joins
from granary.plans import orders, rentals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_auto_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("view", [orders.harmonized_orders_view, orders.analytics_orders_view])
def test_order_shuffles_carry_no_truck_texts(spark, small_dir, view):
    lines = view(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(re.match(r"[\s:+-]*", line)[0]) for line in lines]
    dealt = [i for i, line in enumerate(lines) if "RepartitionByExpression" in line]
    assert len(dealt) == 3
    for i in dealt:
        end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
        assert "primary_city" not in "".join(lines[i:end])


@pytest.mark.parametrize("view", [orders.harmonized_orders_view, orders.analytics_orders_view])
def test_members_are_found_by_order_ids_alone(spark, small_dir, no_auto_broadcast, view):
    plan = _plan(view(spark, small_dir))
    # The joins by customer and what lies below them: no order values, only ids.
    joins_by_customer = re.findall(r"SortMergeJoin \[(?:coalesce\()?customer_id.*?ReadSchema: struct<([^>]*)>", plan, re.S)
    assert joins_by_customer == ["order_id:bigint,customer_id:bigint"]


def test_narrow_views_read_only_needed_columns(spark, small_dir):
    plan = _plan(orders.distinct_cities_from_orders(spark, small_dir))
    header_scan = [s for s in re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
                   if "order_ts" in s or "location_id:double" in s]
    assert header_scan and all("order_tax_amount" not in s for s in header_scan)
    rollup = _plan(rentals.rentals_monthly_rollup(spark, small_dir))
    assert "ReadSchema: struct<start_date_month:date,start_date:date>" in rollup


def test_published_view_reads_only_what_a_query_needs(spark, small_dir):
    cities = orders.analytics_orders_view(spark, small_dir).select("primary_city").distinct()
    read = re.findall(r"ReadSchema: struct<([^>]*)>", _plan(cities))
    columns = {field.split(":")[0] for schema in read for field in schema.split(",")}
    assert columns == {"order_detail_id", "order_id", "menu_item_id", "truck_id", "location_id",
                       "customer_id", "primary_city", "franchise_id"}


@pytest.mark.parametrize("query", [
    orders.brand_monthly_sales,
    orders.order_total_reconcile,
    orders.member_brand_loyalty,
    orders.truck_daily_sales,
    orders.truck_location_daily_reach,
])
def test_larger_order_tables_are_dealt_into_more_parts(spark, small_dir, monkeypatch, query):
    monkeypatch.setattr(joins, "ROWS_PER_PART", 100)
    rows = sum(spark.read.parquet(f"{small_dir}/{t}.parquet").count() for t in ("order_header", "order_detail"))
    parts = re.findall(r"hashpartitioning\(order_id#\d+L?, (\d+)\), REPARTITION_BY", _plan(query(spark, small_dir)))
    assert set(parts) == {str(-(-rows // 100))}
