"""Usage and access reports over ordinary tables (they enforce nothing).

* Quota thresholds: when the running daily usage of each resource first
  reached given shares of a quota.
* Effective grants: each role's inherited roles, to a fixed point.
"""

from __future__ import annotations

import decimal
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from granary.session import run_dir

DEFAULT_THRESHOLDS = {80: "notify", 100: "suspend", 110: "suspend_immediate"}


def quota_thresholds(usage: DataFrame, quota, thresholds: Mapping[int, str] = DEFAULT_THRESHOLDS,
                     resource: str = "resource", ts: str = "ts", credits: str = "credits",
                     tiebreak: str = "event_id") -> DataFrame:
    """One row per (resource, day, threshold reached): the time of the first
    usage row whose running daily total is at least ``pct`` percent of
    ``quota``.  Usage accumulates in order of ``ts`` then ``tiebreak``;
    null credits count 0.

    Exact, and safe when one resource-day holds most rows: usage is first
    summed per second (a partial aggregation), running totals are taken
    over those per-second sums, and only the seconds in which a threshold
    can be crossed are opened up row by row.  Credits may be negative, so a
    total can pass a threshold and fall back within one second.
    """
    rows = usage.select(F.col(resource).alias("resource"), F.col(ts).alias("ts"),
                        F.coalesce(F.col(credits), F.lit(0)).alias("credits"),
                        F.col(tiebreak).alias("tiebreak"))
    rows = rows.withColumn("day", F.to_date("ts")).withColumn("second", F.date_trunc("second", "ts"))
    per_second = rows.groupBy("resource", "day", "second").agg(
        F.sum("credits").alias("spent"), F.sum(F.greatest("credits", F.lit(0))).alias("gained"))
    day = Window.partitionBy("resource", "day").orderBy("second")
    cumulative = per_second.withColumn(
        "after", F.sum("spent").over(day.rowsBetween(Window.unboundedPreceding, 0)))
    cumulative = cumulative.withColumns({
        "before": F.col("after") - F.col("spent"),
        "peak": F.max("after").over(day.rowsBetween(Window.unboundedPreceding, -1))})
    levels = F.array(*[F.struct(F.lit(pct).cast("int").alias("threshold_pct"),
                                F.lit(action).alias("action"),
                                F.lit(decimal.Decimal(quota) * pct / 100).alias("amount"))
                       for pct, action in sorted(thresholds.items())])
    crossed = cumulative.select(
        "resource", "day", "second", "before",
        F.inline(F.filter(levels, lambda t: (F.coalesce("peak", F.lit(0)) < t["amount"])
                          & (t["amount"] <= F.col("before") + F.col("gained")))))
    inside = rows.join(crossed, ["resource", "day", "second"])
    in_second = Window.partitionBy("resource", "day", "second", "threshold_pct") \
        .orderBy("ts", "tiebreak").rowsBetween(Window.unboundedPreceding, 0)
    running = inside.withColumn("total", F.col("before") + F.sum("credits").over(in_second))
    return (running.where(F.col("total") >= F.col("amount"))
            .groupBy("resource", "day", "threshold_pct", "action")
            .agg(F.min("ts").alias("reached_at"))
            .select("resource", "day", "threshold_pct", "action", "reached_at"))


def effective_grants(grants: DataFrame, roles: DataFrame | None = None,
                     grantee: str = "grantee", granted: str = "granted",
                     max_rounds: int = 64) -> DataFrame:
    """Every role's effective set of roles: itself, the roles granted to it,
    and everything those inherit, to a fixed point.  Repeated grants count
    once, a diamond yields one pair and a cycle ends with every role on it
    inheriting every other.

    Each round joins the pairs found in the last round with all pairs, which
    doubles the reach: the fixed point comes after about log2(longest chain)
    rounds.  Every round writes its new pairs to the shared work folder, so a
    lost executor recomputes one round at most.
    """
    spark = grants.sparkSession
    folder = run_dir(spark, "effective_grants")
    edges = grants.select(F.col(grantee).alias("role"),
                          F.col(granted).alias("inherited_role")).distinct()
    all_roles = edges.select("role").union(edges.select(F.col("inherited_role").alias("role")))
    if roles is not None:
        all_roles = all_roles.union(roles.select(F.col(roles.columns[0]).alias("role")))
    all_roles = all_roles.where(F.col("role").isNotNull()).distinct()
    found = edges.union(all_roles.select("role", F.col("role").alias("inherited_role"))).distinct()
    for number in range(max_rounds):
        found.write.parquet(f"{folder}/round={number}")
        known = spark.read.schema(StructType([*found.schema.fields, StructField("round", LongType())])) \
            .parquet(folder)
        last = known.where(F.col("round") == number)
        closure = known.select("role", "inherited_role")
        if last.isEmpty():
            return closure
        reached = (last.alias("a").join(closure.alias("b"), F.col("a.inherited_role") == F.col("b.role"))
                   .select("a.role", "b.inherited_role").distinct())
        found = reached.join(closure, ["role", "inherited_role"], "left_anti")
    raise RuntimeError("role grants did not reach a fixed point")


def effective_privileges(closure: DataFrame, privileges: DataFrame, role: str = "role") -> DataFrame:
    """Each role's privileges, its own and those of every role it inherits:
    the grant closure joined to a table of privileges granted to roles
    (``SHOW GRANTS`` with inheritance).  Repeated rows count once;
    ``is_direct`` is true for what the role was itself granted."""
    granted = privileges.withColumnRenamed(role, "inherited_role")
    facts = [c for c in privileges.columns if c != role]
    return (closure.join(granted, "inherited_role").groupBy("role", *facts)
            .agg(F.bool_or(F.col("role") == F.col("inherited_role")).alias("is_direct")))
