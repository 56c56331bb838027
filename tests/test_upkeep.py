"""Updates, deletes, copies and materialized refreshes."""

from __future__ import annotations

import os
import pytest
from pyspark.sql import functions as F

from granary.operators import upkeep
from granary.session import run_token
from granary.sources import catalog


@pytest.fixture()
def ns(spark, scratch):
    return catalog.create_namespace(spark, f"u_{run_token()}", f"{scratch}/u.db")


def test_update_and_delete(spark, ns):
    t = f"{ns}.t"
    catalog.save_table(spark.createDataFrame([(1, 2008), (2, None), (3, 2020)],
                                             "id bigint, year bigint"), t)
    upkeep.update_rows(spark, t, {"year": F.lit(2025).cast("decimal(38,0)") / F.col("year")})
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [(1, 1), (2, None), (3, 1)]
    upkeep.delete_rows(spark, t, F.col("year") == 1)
    assert [tuple(r) for r in spark.table(t).collect()] == [(2, None)]


def test_copy_is_independent(spark, ns, scratch):
    src, dst = f"{ns}.src", f"{ns}.dst"
    catalog.save_table(spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string"), src)
    upkeep.copy_table(spark, src, dst)
    upkeep.delete_rows(spark, dst, F.col("id") == 1)
    spark.createDataFrame([(3, "c")], "id bigint, v string").write.insertInto(src)
    assert sorted(r.id for r in spark.table(src).collect()) == [1, 2, 3]
    assert sorted(r.id for r in spark.table(dst).collect()) == [2]
    tmp = upkeep.copy_table(spark, src, f"tmp_{run_token()}", temporary=True,
                            location=f"{scratch}/tmpcopy")
    assert tmp.count() == 3


def test_materialized_refresh_equals_recompute(spark, ns):
    src = f"{ns}.src"
    rows = [(i, "m" if i % 3 else None, f"b{i % 4}") for i in range(30)]
    df = spark.createDataFrame(rows, "id bigint, make string, brand string")
    catalog.save_table(df.where("id < 10"), src)
    flt, dst = f"{ns}.flt", f"{ns}.dst"
    upkeep.create_materialized(spark, flt, src, where=F.col("make") == "m")
    upkeep.create_materialized(spark, dst, src, columns=["brand", "make"], distinct=True)
    for lo, hi in ((10, 20), (20, 30)):
        df.where(f"id >= {lo} AND id < {hi}").write.insertInto(src)
        upkeep.refresh_materialized(spark, flt, src, where=F.col("make") == "m")
        upkeep.refresh_materialized(spark, dst, src, columns=["brand", "make"], distinct=True)
    upkeep.refresh_materialized(spark, dst, src, columns=["brand", "make"], distinct=True)
    full = spark.table(src)
    assert sorted(tuple(r) for r in upkeep.materialized(spark, flt).collect()) == \
        sorted(tuple(r) for r in full.where("make = 'm'").collect())
    stored = [tuple(r) for r in upkeep.materialized(spark, dst).collect()]
    assert len(stored) == len(set(stored))
    assert set(stored) == set(tuple(r) for r in full.select("brand", "make").distinct().collect())


def test_storage_report(spark, ns):
    for name in ("orders_a", "Order_b", "menu"):
        catalog.save_table(spark.range(10).repartition(2), f"{ns}.{name}")
    rows = {r.table_name: r for r in upkeep.storage_report(spark, ns, "order%").collect()}
    assert set(rows) == {"orders_a", "order_b"}
    assert all(r.row_count == 10 and r.file_count >= 1 and r.bytes > 0 for r in rows.values())


def test_storage_report_of_an_empty_table(spark, ns):
    catalog.save_table(spark.range(0), f"{ns}.nothing")
    row = upkeep.storage_report(spark, ns, "nothing").first()
    assert row.row_count == 0 and row.file_count >= 1 and row.bytes > 0


def test_refresh_reads_files_that_share_a_name(spark, ns, scratch):
    import shutil
    for day in (1, 2):
        spark.createDataFrame([(day,)], "a bigint").coalesce(1).write.parquet(f"{scratch}/made/{day}")
    (first,), (second,) = ([f for f in os.listdir(f"{scratch}/made/{d}") if f.endswith(".parquet")]
                           for d in (1, 2))
    os.makedirs(f"{scratch}/t/d=1")
    shutil.copy(f"{scratch}/made/1/{first}", f"{scratch}/t/d=1/data.parquet")
    spark.sql(f"CREATE TABLE {ns}.days (a BIGINT, d INT) USING parquet PARTITIONED BY (d) "
              f"LOCATION '{scratch}/t'")
    spark.sql(f"MSCK REPAIR TABLE {ns}.days")
    upkeep.create_materialized(spark, f"{ns}.kept", f"{ns}.days", ["a"])
    os.makedirs(f"{scratch}/t/d=2")
    shutil.copy(f"{scratch}/made/2/{second}", f"{scratch}/t/d=2/data.parquet")
    spark.sql(f"MSCK REPAIR TABLE {ns}.days")
    got = upkeep.refresh_materialized(spark, f"{ns}.kept", f"{ns}.days", ["a"])
    assert sorted(r.a for r in got.collect()) == [1, 2]


def test_filtered_refresh_after_a_crash_adds_no_duplicates(spark, ns):
    src, flt = f"{ns}.src2", f"{ns}.flt2"
    catalog.save_table(spark.createDataFrame([(1, "m")], "id bigint, make string"), src)
    upkeep.create_materialized(spark, flt, src, where=F.col("make") == "m")
    spark.createDataFrame([(2, "m"), (3, "x")], "id bigint, make string").write.insertInto(src)
    # A refresh appended the new rows, then stopped before logging their file.
    spark.catalog.refreshTable(src)
    new = (spark.table(src).withColumn("_source_file", upkeep.source_file())
           .where("id = 2"))
    new.write.insertInto(flt)
    upkeep.refresh_materialized(spark, flt, src, where=F.col("make") == "m")
    assert sorted(r.id for r in upkeep.materialized(spark, flt).collect()) == [1, 2]


def test_retention_delete_keeps_the_cutoff_row_and_null_times(spark, ns):
    import datetime

    from granary.plans.orders import delete_old_orders
    newest = datetime.datetime(2024, 6, 30, 12, 0, 0)
    cutoff = newest - datetime.timedelta(days=180)
    rows = [(1, newest), (2, cutoff), (3, cutoff - datetime.timedelta(microseconds=1)), (4, None)]
    t = f"{ns}.orders"
    catalog.save_table(spark.createDataFrame(rows, "order_id bigint, order_ts timestamp_ntz"), t)
    delete_old_orders(spark, t)
    assert sorted(r.order_id for r in spark.table(t).collect()) == [1, 2, 4]
    delete_old_orders(spark, t)
    assert spark.table(t).count() == 3
