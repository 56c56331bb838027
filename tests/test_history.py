"""Row history: built snapshot by snapshot, it must give back every snapshot
when read at that snapshot's time, and honour retention."""

from __future__ import annotations

import datetime
import random

import pytest

from granary.operators import history
from granary.session import run_token
from granary.sources import catalog

T = [datetime.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
SCHEMA = "k bigint, a string, n bigint"


def _random_snapshots(seed: int):
    rng = random.Random(seed)
    snaps = []
    current = {k: (rng.choice(["x", "y", None]), rng.choice([1, 2, None])) for k in range(12)}
    for _ in T:
        snaps.append(sorted((k, a, n) for k, (a, n) in current.items()))
        nxt = {}
        for k, (a, n) in current.items():
            r = rng.random()
            if r < 0.2:
                continue  # deleted
            if r < 0.5:
                a, n = rng.choice(["x", "y", "z", None]), rng.choice([1, 2, 3, None])
            nxt[k] = (a, n)
        for k in rng.sample(range(12, 20), 2):
            nxt[k] = ("new", k)
        current = nxt
    return snaps


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_history_reproduces_each_snapshot(spark, seed):
    snaps = _random_snapshots(seed)
    h = history.start_history(spark.createDataFrame(snaps[0], SCHEMA), T[0])
    for at, rows in zip(T[1:], snaps[1:]):
        h = history.apply_snapshot(h, spark.createDataFrame(rows, SCHEMA), at, ["k"])
    h = h.cache()
    for at, rows in zip(T, snaps):
        got = sorted(tuple(r) for r in history.as_of(h, at).collect())
        assert got == rows
        just_before = at - datetime.timedelta(microseconds=1)
        if at != T[0]:
            prev = snaps[T.index(at) - 1]
            assert sorted(tuple(r) for r in history.as_of(h, just_before).collect()) == prev
    # Versions of one key never overlap, and unchanged rows stay one version.
    rows = h.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.k, []).append((r.valid_from, r.valid_to))
    for spans in by_key.values():
        spans.sort()
        for (f1, t1), (f2, _) in zip(spans, spans[1:]):
            assert t1 is not None and t1 <= f2


def test_null_columns_compare_equal(spark):
    rows = [(1, None, None)]
    h = history.start_history(spark.createDataFrame(rows, SCHEMA), T[0])
    h = history.apply_snapshot(h, spark.createDataFrame(rows, SCHEMA), T[1], ["k"])
    assert h.count() == 1 and h.first().valid_to is None


def test_before_change_and_offset(spark):
    s1 = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA)
    s2 = spark.createDataFrame([(1, "a", 9)], SCHEMA)
    h = history.apply_snapshot(history.start_history(s1, T[0]), s2, T[1], ["k"])
    marks = spark.createDataFrame([("change", T[1]), ("noop", T[0])],
                                  "change_id string, changed_at timestamp_ntz")
    before = sorted(tuple(r) for r in history.before_change(h, marks, "change").collect())
    assert before == [(1, "a", 1), (2, "b", 2)]
    assert history.before_change(h, marks, "noop").count() == 0
    at = sorted(tuple(r) for r in history.at_offset(h, T[2], -86400).collect())
    assert at == [(1, "a", 9)]


def test_retention_trims_and_refuses_old_reads(spark, scratch):
    ns = catalog.create_namespace(spark, f"h_{run_token()}", f"{scratch}/h.db")
    name = f"{ns}.hist"
    history.record_snapshot(spark, name, spark.createDataFrame([(1, "a", 1)], SCHEMA), T[0], ["k"])
    history.record_snapshot(spark, name, spark.createDataFrame([(1, "b", 1)], SCHEMA), T[1], ["k"])
    history.record_snapshot(spark, name, spark.createDataFrame([(1, "c", 1)], SCHEMA), T[2], ["k"])
    kept = history.retain(spark, name, T[3], 1)
    assert sorted(r.a for r in kept.collect()) == ["b", "c"]
    assert history.read_as_of(spark, name, T[3]).first().a == "c"
    with pytest.raises(history.HistoryRetentionError):
        history.read_as_of(spark, name, T[1])
    with pytest.raises(history.HistoryRetentionError):
        history.read_at_offset(spark, name, T[3], int((T[1] - T[3]).total_seconds()))
    marks = spark.createDataFrame([("early", T[1]), ("late", T[3])], "change_id string, changed_at timestamp_ntz")
    with pytest.raises(history.HistoryRetentionError):
        history.read_before_change(spark, name, marks, "early")
    assert history.read_before_change(spark, name, marks, "late").count() == 1


def test_instant_with_offset_is_utc(spark):
    got = spark.range(1).select(history.instant("2024-01-01 16:59:59 -0700").alias("t")).first().t
    assert got == datetime.datetime(2024, 1, 1, 23, 59, 59)


def test_retried_snapshot_does_not_repeat_closed_versions(spark, scratch):
    ns = catalog.create_namespace(spark, f"h_{run_token()}", f"{scratch}/h2.db")
    name = f"{ns}.hist"
    s1 = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA)
    s2 = spark.createDataFrame([(1, "z", 1)], SCHEMA)
    history.record_snapshot(spark, name, s1, T[0], ["k"])
    # A first attempt at S2 appended its closed versions, then stopped.
    versions = history.apply_snapshot(spark.table(f"{name}__current"), s2, T[1], ["k"])
    versions.where("valid_to IS NOT NULL").write.insertInto(f"{name}__closed")
    history.record_snapshot(spark, name, s2, T[1], ["k"])
    rows = sorted((r.k, r.a, r.valid_from, r.valid_to) for r in spark.table(name).collect())
    assert rows == [(1, "a", T[0], T[1]), (1, "z", T[1], None), (2, "b", T[0], T[1])]
