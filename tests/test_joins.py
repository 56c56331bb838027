"""Join helpers: null keys never match, whatever the spreading."""

from __future__ import annotations

from granary.operators.joins import (broadcast_if_small, broadcastable, left_join_nullable, shuffle_parts,
                                     small_ones)


def test_left_join_with_null_keys_spread(spark):
    # Orders and members made up for the test; ids collide on purpose with
    # the spreading column (order 7 has no member, member 7 exists).
    orders = spark.createDataFrame([(1, 7), (2, None), (7, None), (3, 9)],
                                   "order_id bigint, customer_id bigint")
    members = spark.createDataFrame([(7, "a"), (8, "b")], "member_id bigint, name string")
    joined = left_join_nullable(orders, members, "customer_id", "member_id", spread="order_id")
    got = sorted((r.order_id, r.name) for r in joined.collect())
    assert got == [(1, "a"), (2, None), (3, None), (7, None)]
    anti = left_join_nullable(orders, members, "customer_id", "member_id", spread="order_id",
                              how="left_anti")
    assert sorted(r.order_id for r in anti.collect()) == [2, 3, 7]


def test_size_checks(spark):
    small, big = spark.range(10), spark.range(1000)
    assert broadcastable(small, 10) and not broadcastable(big, 10)
    assert small_ones({"small": small, "big": big}, 10) == frozenset({"small"})
    assert broadcast_if_small(big, 10) is big


def test_parts_are_set_as_soon_as_one_per_core_is_too_few(spark, monkeypatch):
    monkeypatch.setattr("granary.operators.joins.ROWS_PER_PART", 100)
    assert spark.sparkContext.defaultParallelism == 4 and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert shuffle_parts(spark.range(400)) == ()
    assert shuffle_parts(spark.range(300), spark.range(300)) == (6,)
