"""The range-partitioned previous-row operator against a brute-force lag,
with one key holding two thirds of the rows (rows made up for the test)."""

from __future__ import annotations

import datetime
import random

import pytest

from granary.operators.windows import previous_row


def _brute_force(rows):
    expected, by_key = {}, {}
    for k, i, ts in rows:
        by_key.setdefault(k, []).append((ts, i))
    for items in by_key.values():
        prev = (None, None)
        for ts, i in sorted(items):
            expected[i] = prev
            prev = (ts, i)
    return expected


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_previous_row_matches_lag(spark, partitions):
    rng = random.Random(partitions)
    start = datetime.datetime(2024, 1, 1)
    rows = [(1 if i % 3 else rng.randrange(2, 40), i,
             start + datetime.timedelta(minutes=rng.randrange(0, 3000)))
            for i in range(1500)]
    df = spark.createDataFrame(rows, "k bigint, id bigint, ts timestamp_ntz")
    out = previous_row(df, "k", ["ts", "id"], ["ts", "id"], partitions=partitions)
    got = {r.id: (r.previous_ts, r.previous_id) for r in out.collect()}
    assert got == _brute_force(rows)


def test_previous_row_with_more_ranges_than_rows(spark):
    start = datetime.datetime(2024, 1, 1)
    rows = [(1, i, start + datetime.timedelta(minutes=i)) for i in range(4)] + [(2, 9, start)]
    df = spark.createDataFrame(rows, "k bigint, id bigint, ts timestamp_ntz")
    out = previous_row(df, "k", ["ts", "id"], ["id"], partitions=16)
    assert sorted((r.id, r.previous_id) for r in out.collect()) == \
        [(0, None), (1, 0), (2, 1), (3, 2), (9, None)]


def test_previous_row_with_many_rows_and_another_column(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 50).otherwise(1).alias("k"),
        F.xxhash64("id").alias("ts"), "id", F.repeat(F.col("id").cast("string"), 5).alias("note"))
    out = previous_row(df, "k", ["ts", "id"], ["id"], partitions=16)
    lag = F.lag("id").over(Window.partitionBy("k").orderBy("ts", "id"))
    both = out.select("id", "previous_id").join(df.select("id", lag.alias("expected")), "id")
    assert both.count() == 300_000
    assert both.where("not (previous_id <=> expected)").isEmpty()
