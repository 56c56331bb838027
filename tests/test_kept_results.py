"""Results that are kept over runs (counts, model answers) and versions found
for many events at once, against plain recomputations.  All rows are made up."""

from __future__ import annotations

import datetime
import os
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from granary.operators import answers, inference
from granary.operators.answers import ask_missing, with_answers
from granary.operators.slices import SlicedTable
from granary.operators.upkeep import refresh_counts
from granary.operators.versions import with_version
from granary.session import run_dir, run_token
from granary.sources import catalog

DAY = datetime.datetime(2023, 1, 1)


@pytest.fixture()
def ns(spark):
    return catalog.create_namespace(spark, f"kept_{run_token()}", run_dir(spark, "kept"))


def test_counts_follow_random_appends_updates_and_deletes(spark, ns):
    rng = random.Random(4)
    schema = "id long, at timestamp_ntz, truck int, place double"
    table = SlicedTable(spark, f"{ns}.orders", "id", "at", slices=2).create(spark.createDataFrame([], schema).schema)
    held: dict[int, tuple] = {}

    def check():
        want = Counter((t, p) for _, _, t, p in held.values() if p is not None)
        got = refresh_counts(spark, f"{ns}.served", table, ["truck", "place"], F.col("place").isNotNull())
        assert {(r.truck, r.place): r.nb for r in got.collect()} == want

    check()
    for turn in range(3):
        new = {i: (i, DAY + datetime.timedelta(days=rng.randrange(120)), rng.choice([1, 1, 1, 2, None]),
                   rng.choice([None, 1.5, 2.0, 3.0])) for i in range(100 * turn, 100 * turn + 40)}
        table.append(spark.createDataFrame(list(new.values()), schema))
        held |= new
        if turn:
            check()
        gone = set(rng.sample(sorted(held), 15))
        table.delete_where(F.col("id").isin(sorted(gone)))
        held = {i: r for i, r in held.items() if i not in gone}
        table.update_where({"truck": F.lit(7)}, F.col("id") % 5 == turn)
        held = {i: (*r[:2], 7, r[3]) if i % 5 == turn else r for i, r in held.items()}
        check()
    table.delete_where(F.lit(True))
    held = {}
    check()


def _recorder(folder: str, fails_on: str | None = None):
    """A model that answers in upper case, notes every prompt it is asked, and
    fails on one if told to."""
    def answer(prompts: list) -> list:
        if fails_on in prompts:
            raise RuntimeError("stopped")
        for prompt in prompts:
            with open(os.path.join(folder, uuid.uuid4().hex), "w") as f:
                f.write(prompt)
        return [p.upper() for p in prompts]
    return lambda: answer


def _asked(folder: str) -> Counter:
    return Counter(open(os.path.join(folder, name)).read() for name in os.listdir(folder))


def test_a_stopped_run_never_asks_finished_prompts_again(spark, ns, scratch):
    texts = [f"prompt {i % 30}" for i in range(90)] + [None, "", " prompt 1", "Prompt 1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    table = f"{ns}.answers"
    with pytest.raises(Exception, match="stopped"):
        ask_missing(rows, "text", table, "m", _recorder(scratch, "prompt 7"), chunk_prompts=4)
    kept = {r.prompt_key for r in spark.table(table).collect()}
    assert kept
    finished = {t for t in set(texts) - {None} if spark.range(1).select(F.sha2(F.lit(t), 256)).first()[0] in kept}
    before = _asked(scratch)
    assert ask_missing(rows, "text", table, "m", _recorder(scratch), chunk_prompts=4) == 2
    after = _asked(scratch)
    assert all(after[t] == before[t] == 1 for t in finished)
    assert set(after) == set(texts) - {None}
    ask_missing(rows, "text", table, "m", _recorder(scratch, "prompt 1"))
    assert _asked(scratch) == after
    got = {r.id: r for r in with_answers(rows, "text", "id", table, "m").collect()}
    assert [got[i].answer for i in range(len(texts))] == [t and t.upper() for t in texts]
    assert {got[i].answered_in_run for i, t in enumerate(texts) if t in finished} == {1}
    assert got[90].answered_in_run is None
    other = with_answers(rows, "text", "id", table, "another model")
    assert other.where("answer is not null").count() == 0


@pytest.mark.parametrize("partitions", [1, 6, 40])
def test_events_take_the_version_of_their_time(spark, partitions):
    rng = random.Random(9)
    history, moments = [], [DAY + datetime.timedelta(hours=h) for h in range(200)]
    for key in (1, 2, 3, 5):
        cuts = sorted(rng.sample(moments, 12 if key == 1 else 3))
        for a, b in zip(cuts, [*cuts[1:], None]):
            if rng.random() < .8:      # gaps in which nothing is valid
                history.append((key, f"{key}-{a}", a, b))
    # One key has most events; some have no version, no key or no time.
    events = [(i, rng.choice([1] * 12 + [2, 3, 4, 5, None]), rng.choice([*moments, None])) for i in range(900)]
    versions = spark.createDataFrame(history, "key long, owner string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    # The event columns clash with names that the operator uses itself.
    df = spark.createDataFrame(events, "event long, key long, time timestamp_ntz")
    got = with_version(df, versions, "key", "time", partitions)
    assert got.columns == ["event", "key", "time", "version"]

    def owner(key, at):
        return next((o for k, o, a, b in history if k == key and at and a <= at and (b is None or at < b)), None)
    assert sorted((r.event, r.version and r.version.owner) for r in got.collect()) == [
        (i, owner(key, at)) for i, key, at in events]


def test_prompts_reach_the_model_in_short_batches(spark, ns, monkeypatch):
    seen = []

    def run_model(df, *args):
        seen.append(int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")))
        return inference.run_model(df, *args)
    monkeypatch.setattr(answers, "run_model", run_model)
    rows = spark.createDataFrame([(1, "a prompt")], "id long, text string")
    ask_missing(rows, "text", f"{ns}.short", "m", lambda: lambda prompts: prompts)
    assert seen == [512]
