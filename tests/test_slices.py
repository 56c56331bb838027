"""Changes to sliced tables touch only the files they concern."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from granary.operators.slices import SlicedTable
from granary.session import run_dir, run_token
from granary.sources import catalog

SCHEMA = "id long, at timestamp_ntz, total int, _old string"


def _rows(ids, month=None):
    return [(i, None if i % 50 == 7 else datetime.datetime(2023, month or i % 6 + 1, i % 28 + 1, 12), i, "x") for i in ids]


@pytest.fixture()
def table(spark):
    ns = catalog.create_namespace(spark, f"slices_{run_token()}", run_dir(spark, "slices"))
    rows = spark.createDataFrame(_rows(range(400)), SCHEMA)
    sliced = SlicedTable(spark, f"{ns}.orders", "id", "at", slices=4).create(rows.schema)
    sliced.append(rows)
    return sliced


def _content(sliced):
    return sorted((tuple(r) for r in sliced.rows().collect()), key=repr)


def test_an_update_of_one_key_writes_one_file(table):
    before, files = _content(table), table.files()
    assert len(files) >= 24
    assert table.update_where({"total": F.col("total") + 1}, F.col("id") == 8) == 1
    assert len(table.files() - files) == len(files - table.files()) == 1
    assert _content(table) == sorted(((i, at, t + (i == 8), x) for i, at, t, x in before), key=repr)
    with pytest.raises(ValueError):
        table.update_where({"id": F.lit(1)}, F.col("id") == 8)


def test_a_delete_by_time_drops_whole_months_and_rewrites_one(table):
    before, files = _content(table), table.files()
    cutoff = datetime.datetime(2023, 4, 15, 12)
    table.delete_before(cutoff)
    assert _content(table) == [r for r in before if r[1] is None or r[1] >= cutoff]
    kept = {f for f in files if any(f"_month={m}" in f for m in ("2023-05", "2023-06", "none"))}
    assert kept < table.files() and all("_month=2023-04" in f for f in table.files() - kept)
    assert table.delete_before(cutoff) == 0


def test_deletes_leave_rows_where_the_condition_is_null(table):
    before = _content(table)
    table.delete_where(F.col("at") > datetime.datetime(2023, 1, 1))
    assert _content(table) == [r for r in before if r[1] is None]
    table.delete_where(F.lit(True))
    assert table.rows().count() == 0


def test_merging_random_feeds_equals_a_recomputation(spark, table):
    rng = random.Random(6)
    expected = {r[0]: r for r in _content(table)}
    for turn in range(3):
        feed = []
        for key in rng.sample(range(600), 60):
            row = _rows([key])[0]
            for at in rng.sample(range(100), rng.randint(1, 3)):
                feed.append((*row[:2], at + 1000 * turn, "y", at, rng.random() < .3))
        for *row, at, gone in sorted(feed, key=lambda r: r[4]):
            expected.pop(row[0], None)
            if not gone:
                expected[row[0]] = tuple(row)
        feed = spark.createDataFrame(rng.sample(feed + feed[:20], len(feed) + 20), SCHEMA + ", seq int, gone boolean")
        for _ in range(1 + (turn == 1)):      # applying a feed again changes nothing
            table.merge(feed, "seq", "gone")
            assert _content(table) == sorted(expected.values(), key=repr)


def test_a_merge_leaves_other_files_alone(spark, table):
    files = table.files()
    feed = [(*_rows([8])[0][:2], 5, "new", 1, False), (9000, datetime.datetime(2023, 6, 1), 1, "new", 1, False)]
    assert table.merge(spark.createDataFrame(feed, SCHEMA + ", seq int, gone boolean"), "seq", "gone") == 1
    assert len(files - table.files()) == 1 and len(table.files() - files) == 2
    assert table.merge(spark.createDataFrame([], SCHEMA + ", seq int, gone boolean"), "seq", "gone") == 0
