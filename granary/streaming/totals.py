"""Totals kept current while order records stream in.

Orders may arrive at any time after they were placed, and again.  Spark's
state store remembers the order ids seen, so a repeated record changes
nothing, and there is no watermark, so none is too late.  Every micro-batch
adds its own totals per truck and hour to stored files; the current totals are
their sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from granary.session import prepare, run_dir
from granary.sources import catalog
from granary.sources.stage import prefix_glob

ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TOTALS = ("batch_id long, truck_id bigint, sales_hour timestamp_ntz, nb_orders bigint, "
          "sales decimal(38,4)")


class HourlySales:
    """Orders and sales per truck and hour over a stream of order records.

    ``folder`` keeps the totals and the stream's progress.  A new object over
    the same folder continues where the last one stopped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.totals = f"{folder.rstrip('/')}/totals"
        self.checkpoint = f"{folder.rstrip('/')}/checkpoint"

    def _add(self, orders: DataFrame, batch_id: int) -> None:
        (orders.groupBy("truck_id", F.date_trunc("hour", "order_ts").cast("timestamp_ntz")
                        .alias("sales_hour"))
         .agg(F.count(F.lit(1)).alias("nb_orders"), F.sum("order_total").cast("decimal(38,4)").alias("sales"))
         .select(F.lit(batch_id).cast("long").alias("batch_id"), "*")
         .write.mode("append").parquet(self.totals))

    def catch_up(self, path: str, schema: StructType, files_per_batch: int = 1000) -> None:
        """Take in all order files that match ``path``, a folder or a glob, and
        are new; then stop."""
        # Order ids outgrow memory, so their state lives on disk.
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKS_DB)
        orders = (self.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                  .parquet(path).select("order_id", "truck_id", "order_ts", "order_total")
                  .dropDuplicates(["order_id"]))
        query = (orders.writeStream.foreachBatch(self._add).trigger(availableNow=True)
                 .option("checkpointLocation", self.checkpoint).start())
        query.awaitTermination()

    def current(self) -> DataFrame:
        """The totals so far.  A batch that was written, but stopped before its
        progress was saved, is written again with the same rows and counts once."""
        keys = ["truck_id", "sales_hour"]
        return (self.spark.read.schema(TOTALS).parquet(self.totals).distinct()
                .groupBy(*keys).agg(F.sum("nb_orders").alias("nb_orders"),
                                    F.sum("sales").cast("decimal(38,4)").alias("sales")))


def truck_hourly_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order headers as a stream; return orders and sales per truck and hour."""
    prepare(spark)
    sales = HourlySales(spark, run_dir(spark, "truck_hourly_sales"))
    sales.catch_up(prefix_glob(data_dir, "order_header.parquet"), catalog.read_table(spark, data_dir, "order_header").schema)
    return sales.current()


TRUCK_HOURLY_SALES_SQL = """
SELECT truck_id, CAST(date_trunc('hour', order_ts) AS TIMESTAMP) AS sales_hour,
       count(*) AS nb_orders, CAST(sum(order_total) AS DECIMAL(38,4)) AS sales
FROM (SELECT DISTINCT order_id, truck_id, order_ts, order_total FROM order_header) GROUP BY ALL
"""
