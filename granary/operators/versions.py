"""Which version of a row was valid at each of very many moments.

``history.as_of`` reads a history at one instant.  Here every event is matched
to the version of its key at its own time.  Events and versions are sorted
together by key and time over all tasks, and each event takes the last version
before it.  A key with most of the events is thereby split over many tasks; the
first events of a task take what the tasks before it ended with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.history import VALID_FROM, VALID_TO
from granary.session import work_root


def with_version(events: DataFrame, history: DataFrame, key: str, time: str,
                 partitions: int | None = None) -> DataFrame:
    """``events`` with ``version``: the row of ``history`` that was valid then.

    A version holds from ``valid_from`` until just before ``valid_to`` (null:
    still valid), and those of a key do not overlap.  ``version`` is null where
    none was valid, and for events without key or time.
    """
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*[events[c] for c in events.columns])
    version = F.struct(*[history[c] for c in history.columns])
    both = (history.select(F.col(key).alias("key"), F.col(VALID_FROM).alias("time"), F.lit(0).alias("kind"),
                           version.alias("version"))
            .where("key is not null")
            .unionByName(events.select(F.col(key).alias("key"), F.col(time).alias("time"), F.lit(1).alias("kind"),
                                       row.alias("event")), allowMissingColumns=True))
    order = ["key", "time", "kind"]
    work_root(events.sparkSession)
    # Range bounds are sampled; the checkpoint fixes the range of every row once.
    ranged = (both.repartitionByRange(n, *order, F.xxhash64("event"))
              .withColumn("range", F.spark_partition_id()).checkpoint())
    so_far = Window.partitionBy("range", "key").orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("last", F.last("version", ignorenulls=True).over(so_far))
    # What every range ends with: one row per range.
    ends = (local.groupBy("range").agg(F.max_by(F.struct("key", "last"), F.struct(*order)).alias("end"))
            .select("range", "end.*"))
    before = Window.partitionBy("key").orderBy("range")
    ends = ends.select(F.lead("range").over(Window.orderBy("range")).alias("range"), "key",
                       F.last("last", ignorenulls=True).over(before).alias("carried"))
    found = F.coalesce("last", "carried")
    valid = (F.col("time") >= found[VALID_FROM]) & (found[VALID_TO].isNull() | (F.col("time") < found[VALID_TO]))
    return (local.where("kind = 1").join(F.broadcast(ends), ["range", "key"], "left")
            .select("event.*", F.when(valid, found).alias("version")))
