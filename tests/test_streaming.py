"""Pipes: files landing before, during and after a pause load exactly once."""

from __future__ import annotations
from decimal import Decimal
from granary.sources import catalog

SCHEMA = "food string, taste bigint"


def test_hourly_sales_take_late_and_repeated_orders_once(spark, scratch):
    """Three deliveries of orders, invented for the test: the second repeats an
    order and brings a late one, and the stream stops between deliveries."""
    import datetime

    from granary.streaming.totals import HourlySales

    schema = "order_id bigint, truck_id bigint, order_ts timestamp_ntz, order_total decimal(38,4)"

    def order(key, truck, day, hour, total):
        return key, truck, datetime.datetime(2024, 3, day, hour, 20), Decimal(total)

    deliveries = [[order(1, 5, 2, 9, 10), order(2, 5, 2, 9, 4)],
                  [order(1, 5, 2, 9, 10), order(3, 5, 1, 7, 8), order(3, 5, 1, 7, 8)],
                  [order(4, 6, 2, 9, 1), order(2, 5, 2, 9, 4)]]
    for rows in deliveries:
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/orders")
        HourlySales(spark, f"{scratch}/sales").catch_up(f"{scratch}/orders", df.schema)
    got = {(r.truck_id, r.sales_hour.day, r.sales_hour.hour, r.nb_orders, int(r.sales))
           for r in HourlySales(spark, f"{scratch}/sales").current().collect()}
    assert got == {(5, 2, 9, 2, 14), (5, 1, 7, 1, 8), (6, 2, 9, 1, 1)}
