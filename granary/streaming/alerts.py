"""Quota alerts while usage records stream in.

Every micro-batch is added to the stored usage, and the days of the resources
it concerns are worked out anew.  Late records therefore count and may move an
alert, and neither the order of arrival nor the cut into batches changes the
final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from granary.operators.joins import broadcast_if_small
from granary.operators.reports import quota_thresholds

DAY = "_day"


class QuotaAlerts:
    """Alerts for resources that reach a share of their daily quota.

    ``folder`` keeps the usage by day, the alerts of every batch and the
    stream's progress; a new object over it continues where the last one
    stopped.  Usage has the columns ``resource``, ``ts``, ``event_id`` and
    ``credits``; further ones only tell records apart, as equal ones count once.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, quota):
        self.spark, self.schema, self.quota = spark, schema, quota
        self.usage, self.log, self.checkpoint = (f"{folder.rstrip('/')}/{n}" for n in ("usage", "alerts", "progress"))

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("resource is not null and ts is not null").withColumn(DAY, F.to_date("ts"))
        rows.write.mode("append").partitionBy(DAY).parquet(self.usage)
        touched = rows.select("resource", DAY).distinct()
        days = [r[0] for r in rows.select(DAY).distinct().collect()]
        if not days:
            return
        # Only the folders of these days are read.
        stored = (self.spark.read.schema(rows.schema).parquet(self.usage).where(F.col(DAY).isin(days))
                  .join(broadcast_if_small(touched), ["resource", DAY], "left_semi").distinct())
        found = quota_thresholds(stored, self.quota).withColumnRenamed("day", DAY)
        # A day without an alert is noted too, as credits may take one back.
        (touched.join(found, ["resource", DAY], "left").withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(self.log))

    def catch_up(self, records: DataFrame) -> None:
        """Take in what is new in the stream ``records``, then stop."""
        (records.select(*self.schema.names).writeStream.foreachBatch(self._take).trigger(availableNow=True)
         .option("checkpointLocation", self.checkpoint).start().awaitTermination())

    def history(self) -> DataFrame:
        """What every batch found for the days it touched, by ``batch_id``."""
        return self.spark.read.parquet(self.log).distinct()

    def current(self) -> DataFrame:
        """The alerts as of the last batch: ``resource``, ``day``,
        ``threshold_pct``, ``action`` and ``reached_at``."""
        history = self.history()
        last = history.groupBy("resource", DAY).agg(F.max("batch_id").alias("batch_id"))
        return (history.join(last, ["resource", DAY, "batch_id"]).where("threshold_pct is not null")
                .select("resource", F.col(DAY).alias("day"), "threshold_pct", "action", "reached_at"))
