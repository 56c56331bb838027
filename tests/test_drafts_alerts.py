"""Drafted column types and streamed quota alerts, on made-up rows."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

from granary.operators.reports import quota_thresholds
from granary.sources.loads import FileFormat
from granary.streaming.alerts import QuotaAlerts

COLUMNS = {
    "bigint": ["0", "-12", "9223372036854775807"], "decimal": ["1", "2.50", "99999999999999999999"],
    "date": ["2024-02-29", "", None], "timestamp": ["2024-02-29 23:59:59.000001"],
}
TEXTS = [["007"], ["9.", "1"], ["2023-02-29"], ["2024-01-01", "5"], [" 5"], ["5\n"], ["1e5"], ["", None],
         ["2024-01-01 24:00:00.000000"], ["one"]]


def test_alerts_do_not_depend_on_batches_or_order(spark, scratch):
    rng = random.Random(5)
    schema = "resource long, ts timestamp_ntz, event_id long, credits decimal(18,3)"
    start = datetime.datetime(2024, 1, 1)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), start + datetime.timedelta(minutes=rng.randrange(4000)), i,
             rng.choice([None, *map(Decimal, (-1, 1, 2, 3))])) for i in range(300)]
    rows += rows[:40]
    usage = spark.createDataFrame(rows, schema).where("resource is not null").distinct()
    expected = sorted(map(tuple, quota_thresholds(usage, 40).collect()))
    assert expected
    rng.shuffle(rows)
    for turn in range(3):      # every turn stands for a restart over the saved progress
        spark.createDataFrame(rows[turn::3], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        alerts = QuotaAlerts(spark, f"{scratch}/alerts", stream.schema, 40)
        alerts.catch_up(stream)
        seen = usage.join(spark.read.parquet(f"{scratch}/in").select("event_id"), "event_id", "left_semi")
        assert sorted(map(tuple, alerts.current().collect())) == sorted(map(tuple, quota_thresholds(seen, 40).collect()))
    assert sorted(map(tuple, alerts.current().collect())) == expected
