"""Quota thresholds against a brute-force running sum, and role grants on
chains, diamonds and cycles."""

from __future__ import annotations

import datetime
import decimal
import random

from granary.operators.reports import effective_grants, quota_thresholds

D = decimal.Decimal


def _brute_force(rows, quota, levels):
    out = {}
    by_key = {}
    for resource, ts, credits, tie in rows:
        by_key.setdefault((resource, ts.date()), []).append((ts, tie, credits or D(0)))
    for (resource, day), items in by_key.items():
        total = D(0)
        for ts, tie, credits in sorted(items):
            total += credits
            for pct, action in levels.items():
                if total >= D(quota) * pct / 100 and (resource, day, pct) not in out:
                    out[(resource, day, pct)] = (resource, day, pct, action, ts)
    return sorted(out.values())


def test_quota_thresholds_match_brute_force(spark):
    # Usage rows are made up for the test.
    rng = random.Random(7)
    start = datetime.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        # One hot resource-day holds most rows; several rows share a second.
        resource = "hot" if i % 3 else rng.choice(["a", "b", None])
        ts = start + datetime.timedelta(seconds=rng.randrange(0, 2 * 86400, 7))
        credits = None if i % 50 == 0 else D(rng.randrange(0, 2000)) / 100
        rows.append((resource, ts, credits, i))
    rows.append(("edge", start, D("80.00"), 1000))      # exactly at 80%
    rows.append(("edge", start, D("20.00"), 1001))      # exactly at 100%
    usage = spark.createDataFrame(rows, "resource string, ts timestamp_ntz, "
                                  "credits decimal(18,2), event_id bigint")
    usage = usage.where("resource IS NOT NULL")
    levels = {80: "notify", 100: "suspend", 110: "suspend_immediate"}
    got = sorted(tuple(r) for r in quota_thresholds(usage, 100, levels).collect())
    expected = _brute_force([r for r in rows if r[0] is not None], 100, levels)
    assert got == expected
    edge = [g for g in got if g[0] == "edge"]
    assert [(g[2], g[4]) for g in edge] == [(80, start), (100, start)]


def test_effective_grants_chain_diamond_cycle(spark):
    grants = spark.createDataFrame(
        [(1, 2), (2, 3), (1, 4), (4, 3), (1, 2),     # chain, diamond, repeat
         (5, 6), (6, 7), (7, 5)],                    # cycle
        "grantee bigint, granted bigint")
    roles = spark.createDataFrame([(8,)], "role bigint")
    got = set(tuple(r) for r in effective_grants(grants, roles).collect())
    expected = {(r, r) for r in range(1, 9)}
    expected |= {(1, 2), (1, 3), (1, 4), (2, 3), (4, 3)}
    expected |= {(a, b) for a in (5, 6, 7) for b in (5, 6, 7)}
    assert got == expected


def test_effective_privileges_follow_inheritance(spark):
    from granary.operators.reports import effective_privileges
    # A kitchen made up for the test: two shifts share one trainee, and the
    # cleaner inherits nothing.
    grants = spark.createDataFrame([("early", "trainee"), ("late", "trainee"), ("early", "oven")],
                                   "grantee string, granted string")
    roles = spark.createDataFrame([("cleaner",)], "role string")
    privileges = spark.createDataFrame(
        [("trainee", "open", "fridge"), ("early", "open", "fridge"), ("cleaner", "lock", "door"),
         ("oven", "heat", "tray"), ("oven", "heat", "tray")],
        "role string, privilege string, object string")
    got = {tuple(r) for r in effective_privileges(effective_grants(grants, roles), privileges).collect()}
    assert got == {("trainee", "open", "fridge", True), ("early", "open", "fridge", True),
                   ("late", "open", "fridge", False), ("oven", "heat", "tray", True),
                   ("early", "heat", "tray", False), ("cleaner", "lock", "door", True)}


def test_quota_crossed_inside_a_second_that_ends_below_it(spark):
    """Refunds within a second do not hide that the quota was reached."""
    rows = [(1, "2024-01-01 08:00:00.1", 90), (2, "2024-01-01 08:00:00.5", -50),
            (3, "2024-01-01 09:00:00", 50), (4, "2024-01-01 10:00:00", 20)]
    usage = spark.createDataFrame(rows, "event_id int, at string, credits int").selectExpr(
        "'press' AS resource", "to_timestamp_ntz(at) AS ts", "credits", "event_id")
    got = {(r.threshold_pct, str(r.reached_at)) for r in quota_thresholds(usage, 100).collect()}
    assert got == {(80, "2024-01-01 08:00:00.100000"), (100, "2024-01-01 10:00:00"),
                   (110, "2024-01-01 10:00:00")}
