"""Table upkeep: updates, deletes, copies, namespace copies, storage reports
and incrementally refreshed materialized tables.

Parquet files are immutable, so ``UPDATE`` and ``DELETE`` write the table's
new contents to a fresh folder and then point the table at it.  Readers of
the old version are never disturbed, and a failed rewrite leaves the table
as it was.  One writer per table is assumed.  Large tables are better kept as
``slices.SlicedTable``, whose changes rewrite only the files they concern.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.slices import SlicedTable
from granary.sources import catalog
from granary.sources.catalog import quote
from granary.sources.stage import path_key


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of a catalog table (from its extended description)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"{name} has no storage location")


def replace_contents(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Make ``rows`` the table's contents: write a new version folder next
    to the table's, then switch the table to it.  ``rows`` may read the
    table itself; the files of earlier versions are left untouched."""
    new_location = catalog.new_location(spark, name)
    rows.write.format("parquet").save(new_location)
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def update_rows(spark: SparkSession, name: str, assignments: Mapping[str, Column],
                where: Column | None = None) -> DataFrame:
    """``UPDATE t SET c = expr [WHERE p]``: expressions see the old values and
    results are cast to the declared column types.  Rows where ``p`` is null
    are left alone."""
    table = spark.table(name)
    cols = []
    for f in table.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in assignments:
            new = assignments[f.name].cast(f.dataType)
            c = new if where is None else F.when(F.coalesce(where, F.lit(False)), new).otherwise(c)
        cols.append(c.alias(f.name))
    return replace_contents(spark, name, table.select(*cols))


def delete_rows(spark: SparkSession, name: str, predicate: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: rows where ``p`` is true go; rows where it
    is null stay."""
    table = spark.table(name)
    return replace_contents(spark, name, table.where(~F.coalesce(predicate, F.lit(False))))


def copy_table(spark: SparkSession, source: str, target: str,
               temporary: bool = False, location: str | None = None) -> DataFrame:
    """``CREATE [TEMPORARY] TABLE target CLONE source``: an independent copy.

    A lasting copy is a new catalog table with its own files.  A session-only
    copy is written to ``location`` and exposed as a temporary view.  Either
    way later changes to one side never reach the other.
    """
    rows = spark.table(source)
    if temporary:
        if location is None:
            raise ValueError("a session-only copy needs a location for its files")
        rows.write.format("parquet").save(location)
        spark.read.parquet(location).createOrReplaceTempView(target)
        return spark.table(target)
    return catalog.save_table(rows, target)


def copy_namespace(spark: SparkSession, source_ns: str, target_ns: str,
                   location: str) -> list[str]:
    """``CREATE DATABASE target CLONE source``: copy every table under the same name."""
    catalog.create_namespace(spark, target_ns, location)
    names = catalog.table_names(spark, source_ns)
    for t in names:
        copy_table(spark, f"{source_ns}.{t}", f"{target_ns}.{t}")
    return names


def row_counts(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """One row per table: table_name and nb, its row count."""
    parts = [spark.table(full).agg(F.count(F.lit(1)).alias("nb"))
             .select(F.lit(label).alias("table_name"), "nb")
             for label, full in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def storage_report(spark: SparkSession, namespace: str, pattern: str) -> DataFrame:
    """Rows, data files and bytes per table whose name matches a ``LIKE``
    pattern, ignoring case (``TABLE_STORAGE_METRICS``).

    Files and bytes come from a listing of the table's folder, rows from a
    count, so an empty table reports 0 rows and the files it has.
    """
    names = [t for t in catalog.table_names(spark, namespace)]
    selected = spark.createDataFrame([(n,) for n in names], "table_name string") \
        .where(F.lower("table_name").like(pattern.lower()))
    keep = [r.table_name for r in selected.collect()]
    parts = []
    for t in keep:
        table = f"{namespace}.{t}"
        location = (spark.sql(f"DESCRIBE TABLE EXTENDED {catalog.quote(table)}")
                    .where("col_name = 'Location'").first().data_type)
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
                 .agg(F.count(F.lit(1)).alias("file_count"),
                      F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")))
        rows = spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(rows.join(files).select(F.lit(t).alias("table_name"), "row_count", "file_count", "bytes"))
    if not parts:
        return spark.createDataFrame(
            [], "table_name string, row_count bigint, file_count bigint, bytes bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------- materialized tables
#
# A materialized table over one append-only source table: ``SELECT cols
# WHERE p`` or ``SELECT DISTINCT cols``.  A log table lists the source data
# files already consumed (by full path, as files in two partition folders
# can share a name).  A refresh lists the source's files from its file index (no
# job), reads only files missing from the log -- a filter on the hidden
# file-name column, so the scan skips every other file -- and appends the
# new result rows.  A filtered table also stores each row's source file in
# a hidden column written with the row, so after a crash between the row
# append and the log append the refresh finds those files already present
# (a pushed-down filter) instead of adding their rows twice; a distinct
# table removes values it already holds.

FILE_COLUMN = "_source_file"


def _log_name(name: str) -> str:
    return f"{name}__consumed"


def source_file() -> Column:
    """The full path of each row's data file, without scheme or leading slashes."""
    return F.regexp_replace(F.col("_metadata.file_path"), "^([A-Za-z][A-Za-z0-9+.-]*:)?/*", "")


def _unlogged(spark: SparkSession, name: str, paths: list[str]) -> list[str]:
    """Those of the source's files that the log of ``name`` does not list."""
    present = spark.createDataFrame([(path_key(p),) for p in paths], "file string")
    return sorted(r.file for r in present.join(spark.table(_log_name(name)), "file", "left_anti").collect())


def _define(rows: DataFrame, columns: list[str] | None, where: Column | None,
            distinct: bool) -> DataFrame:
    if where is not None:
        rows = rows.where(F.coalesce(where, F.lit(False)))
    cols = columns if columns is not None else [c for c in rows.columns if c != FILE_COLUMN]
    if distinct:
        return rows.select(*cols).distinct()
    return rows.select(*cols, FILE_COLUMN)


def _tagged(spark: SparkSession, source: str) -> DataFrame:
    return spark.table(source).withColumn(FILE_COLUMN, source_file())


def _log(spark: SparkSession, name: str, files) -> None:
    if files:
        catalog.insert_into(spark.createDataFrame([(f,) for f in sorted(files)], "file string"),
                            _log_name(name))


def create_materialized(spark: SparkSession, name: str, source: str,
                        columns: list[str] | None = None, where: Column | None = None,
                        distinct: bool = False) -> DataFrame:
    """``CREATE MATERIALIZED VIEW name AS SELECT [DISTINCT] cols FROM source [WHERE p]``."""
    # One DataFrame for both: its file list is the listing its scan reads.
    rows = _tagged(spark, source)
    files = {path_key(p) for p in rows.inputFiles()}
    catalog.save_table(_define(rows, columns, where, distinct), name)
    catalog.create_table_ddl(spark, _log_name(name), "file STRING")
    _log(spark, name, files)
    return materialized(spark, name)


def refresh_materialized(spark: SparkSession, name: str, source: str,
                         columns: list[str] | None = None, where: Column | None = None,
                         distinct: bool = False) -> DataFrame:
    """Bring a materialized table up to date after appends to its source.

    Right only for append-only sources; after an update or delete of the
    source, re-create the table instead.
    """
    spark.catalog.refreshTable(source)
    candidates = _unlogged(spark, name, spark.table(source).inputFiles())
    stored = spark.table(name)
    if candidates and FILE_COLUMN in stored.columns:
        found = {r[0] for r in stored.where(F.col(FILE_COLUMN).isin(candidates))
                 .select(FILE_COLUMN).distinct().collect()}
        _log(spark, name, found)
        candidates = [c for c in candidates if c not in found]
    if not candidates:
        return materialized(spark, name)
    fresh = _tagged(spark, source).where(F.col(FILE_COLUMN).isin(candidates))
    new_rows = _define(fresh, columns, where, distinct)
    if distinct:
        cond = [new_rows[c].eqNullSafe(stored[c]) for c in stored.columns]
        new_rows = new_rows.join(stored, cond, "left_anti")
    new_rows.write.insertInto(name)
    _log(spark, name, candidates)
    return materialized(spark, name)


def refresh_counts(spark: SparkSession, name: str, source: SlicedTable, columns: list[str],
                   where: Column | None = None) -> DataFrame:
    """Keep ``SELECT cols, count(*) AS nb FROM source [WHERE p] GROUP BY cols`` in table ``name``.

    A count per value lets the list follow deletes and updates too: rows of
    files that are new since the last refresh raise counts, rows of files that
    no longer belong to the source lower them, and a value goes with its last
    row.  The files counted so far are stored with the counts and switched
    with them, so a stopped refresh leaves the last state.  Replaced files of
    the source must stay on disk until the next refresh.
    """
    first = not spark.catalog.tableExists(name)
    files = {unquote(path) for path in source.files()}
    counted = set() if first else {r[0] for r in spark.table(name).where(F.col(FILE_COLUMN).isNotNull())
                                   .select(FILE_COLUMN).collect()}
    if first or files != counted:
        rows = source.rows()
        parts = [] if first else [_counts(spark, name)]
        for paths, sign in ((files - counted, 1), (counted - files, -1)):
            part = (spark.read.schema(rows.schema).parquet(*sorted(paths)) if paths else rows.limit(0))
            part = part if where is None else part.where(where)
            parts.append(part.groupBy(*columns).agg((F.count(F.lit(1)) * sign).alias("nb")))
        counts = (reduce(DataFrame.unionByName, parts).groupBy(*columns).agg(F.sum("nb").alias("nb"))
                  .where("nb <> 0"))
        log = spark.createDataFrame([(f,) for f in sorted(files)], f"{FILE_COLUMN} string")
        state = counts.unionByName(log, allowMissingColumns=True)
        if first:
            catalog.save_table(state, name)
        else:
            replace_contents(spark, name, state)
    return _counts(spark, name)


def _counts(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).where(F.col(FILE_COLUMN).isNull()).drop(FILE_COLUMN)


def materialized(spark: SparkSession, name: str) -> DataFrame:
    """The rows of a materialized table, without its bookkeeping column."""
    table = spark.table(name)
    return table.drop(FILE_COLUMN) if FILE_COLUMN in table.columns else table
