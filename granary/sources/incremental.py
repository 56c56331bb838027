"""Incremental file loads: ingest only the stage files not loaded before.

A file is known by its full path below the stage.  A ledger table,
``<table>__files``, lists the files already loaded, so that files added to a
folder loaded before are found, and a run does not scan the target.  Before
the rows are written, ``<table>__started`` notes the new files and how many
data files the target has.  If a run stops between the row write and the
ledger write, the next one sees from that number whether the rows arrived.
Files are treated as immutable, and one run loads a table at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources import catalog
from granary.sources.stage import entry_name, list_stage


@dataclass(frozen=True)
class RunReport:
    """What one incremental run did: entries with files loaded now, entries present."""
    loaded: int
    total: int


def ledger_name(table: str) -> str:
    return f"{table}__files"


def _side_table(spark: SparkSession, name: str, ddl: str) -> str:
    if not spark.catalog.tableExists(name):
        catalog.create_table_ddl(spark, name, ddl, replace=False)
    return name


def _data_files(spark: SparkSession, table: str) -> int:
    spark.catalog.refreshTable(table)
    return len(spark.table(table).inputFiles())


def load_new_files(spark: SparkSession, table: str, stage: str,
                   read: Callable[[list[str]], DataFrame], prefix: str = "",
                   file_column: str = "source_file") -> RunReport:
    """Append the rows of stage files not loaded into ``table`` before.

    ``read`` turns a list of paths into a DataFrame whose columns follow the
    table's, without the file column, which is added here and holds the stage
    entry's name.  Only paths of new files reach the driver.
    """
    ledger = _side_table(spark, ledger_name(table), "file STRING")
    started = _side_table(spark, f"{table}__started", "file STRING, data_files BIGINT")
    stopped = spark.table(started).join(spark.table(ledger), "file", "left_anti")
    if not stopped.isEmpty():
        landed = stopped.where(F.col("data_files") < _data_files(spark, table))
        catalog.insert_into(landed.select("file").distinct(), ledger)

    known = spark.table(ledger).distinct().withColumn("known", F.lit(True))
    entries = (list_stage(spark, stage, prefix).select(F.col("name").alias("file"))
               .join(known, "file", "left")
               .groupBy(F.regexp_extract("file", r"^([^/]+)", 1).alias("entry"))
               .agg(F.count_if("known").alias("old"),
                    F.collect_list(F.when(F.col("known").isNull(), F.col("file"))).alias("new")))
    total = entries.count()
    fresh = {r.entry: r for r in entries.where(F.size("new") > 0).collect()}
    # A target filled before it had a ledger: its rows name their entries.
    whole = [e for e, r in fresh.items() if not r.old]
    if whole:
        found = [r[0] for r in spark.table(table).where(F.col(file_column).isin(whole))
                 .select(file_column).distinct().collect()]
        _log(spark, ledger, [f for e in found for f in fresh.pop(e).new])
    if fresh:
        files = [f for r in fresh.values() for f in r.new]
        before = _data_files(spark, table)
        catalog.insert_into(spark.createDataFrame([(f, before) for f in files],
                                                  "file string, data_files bigint"), started)
        base = stage.rstrip("/")
        paths = [f"{base}/{p}" for e, r in sorted(fresh.items()) for p in (sorted(r.new) if r.old else [e])]
        if any("/" in f.removeprefix(f"{e}/") for e, r in fresh.items() if not r.old for f in r.new):
            paths = [f"{base}/{f}" for f in sorted(files)]  # folders within an entry
        rows = read(paths).withColumn(file_column, entry_name(stage))
        rows.select(*spark.table(table).columns).write.insertInto(table)
        _log(spark, ledger, files)
    return RunReport(loaded=len(fresh), total=total)


def _log(spark: SparkSession, ledger: str, files: list[str]) -> None:
    if files:
        catalog.insert_into(spark.createDataFrame([(f,) for f in files], "file string"), ledger)
