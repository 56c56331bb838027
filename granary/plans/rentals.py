"""Bike-rental loads and the monthly rollup.

The rental data set is staged as files (Parquet by year, headed CSV plain and
gzip), then loaded through each load path a warehouse offers: by inferred
schema and exact-case names, through a typed projection after a truncate,
from CSV with inferred types, in place through external tables, and
incrementally file by file.  The timed query is the monthly rollup.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType,
                               StringType, StructField, StructType)

from granary.operators import upkeep
from granary.session import prepare, run_dir, run_token
from granary.sources import catalog, loads
from granary.sources.external import extract_fields, schemaless_table, typed_table
from granary.sources.incremental import load_new_files
from granary.sources.stage import prefix_glob, unload

RENTALS_SCHEMA = StructType([
    StructField("start_date_month", DateType()),
    StructField("start_date", DateType()),
    StructField("start_hour", LongType()),
    StructField("start_time_15min", StringType()),
    StructField("duration_5min_group", DoubleType()),
    StructField("duration_min", DoubleType()),
    StructField("start_station_year_code", StringType()),
    StructField("end_station_year_code", StringType()),
    StructField("is_member", LongType()),
])
RENTAL_COLUMNS = [f.name for f in RENTALS_SCHEMA.fields]


# ------------------------------------------------------------------ rollup

def monthly_rollup(rentals: DataFrame) -> DataFrame:
    """Rides and distinct ride days per month, months ascending, null last.

    Exact counts; the distinct count is planned as a partial aggregation on
    (month, day) before the shuffle, so each task sends at most one row per
    day it saw.
    """
    return (rentals.groupBy("start_date_month")
            .agg(F.count(F.lit(1)).alias("nb"),
                 F.countDistinct("start_date").alias("nb_days"))
            .orderBy(F.asc_nulls_last("start_date_month")))


MONTHLY_ROLLUP_SQL = """
SELECT start_date_month, count(*) AS nb, count(DISTINCT start_date) AS nb_days
FROM rentals GROUP BY start_date_month ORDER BY start_date_month NULLS LAST
"""


def rentals_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return monthly_rollup(catalog.read_table(spark, data_dir, "rentals"))


# ------------------------------------------------------------------ staging

def stage_by_year(rentals: DataFrame, stage: str, name: str = "rentals_{year}.parquet",
                  fmt: str = "parquet", **options) -> list[str]:
    """Unload rentals as one stage entry per year of ``start_date``.

    The list of years (a handful of values) is the only thing collected.
    Each year is selected by a date range, which Parquet row-group
    statistics can skip on; rows with a null start_date go to
    ``rentals_unknown``.
    """
    years = [r.y for r in rentals.select(F.year("start_date").alias("y"))
             .distinct().collect()]
    written = []
    for y in sorted(years, key=lambda v: (v is None, v)):
        if y is None:
            label, part = "unknown", rentals.where(F.col("start_date").isNull())
        else:
            label = str(y)
            part = rentals.where((F.col("start_date") >= F.lit(datetime.date(y, 1, 1)))
                                 & (F.col("start_date") < F.lit(datetime.date(y + 1, 1, 1))))
        written.append(unload(part, stage, name.format(year=label), fmt, **options))
    return written


def stage_csv(rentals: DataFrame, stage: str, name: str, gzip: bool = False,
              files: int | None = None) -> str:
    """Unload rentals as headed CSV (ISO dates, empty field for null)."""
    opts = {"header": "true", "escape": '"'}
    if gzip:
        opts["compression"] = "gzip"
    return unload(rentals, stage, name, "csv", files=files, **opts)


# ------------------------------------------------------------------ loads

def infer_create_load(spark: SparkSession, table: str, stage: str,
                      prefix: str = "") -> DataFrame:
    """Infer the schema of the staged Parquet files, create the table from
    it (replacing any earlier one) and load every file by exact-case name;
    a record that does not fit fails the whole load."""
    path = prefix_glob(stage, prefix)
    loads.create_table_from_files(spark, table, path)
    return loads.load_parquet_by_name(spark, table, path, case_sensitive=True)


def load_csv_with_header(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Load headed CSV (plain or gzip by suffix) by position into ``table``."""
    return loads.load_csv_by_position(spark, table, path, loads.FileFormat(header=True))


def format_counts(tables: dict[str, str], spark: SparkSession) -> DataFrame:
    """One row per load: source label and the loaded table's row count."""
    counts = upkeep.row_counts(spark, tables)
    return counts.select(F.col("table_name").alias("source"), "nb")


def _namespace(spark: SparkSession, base: str, work: str) -> str:
    ns = f"{base}_{run_token()}"
    return catalog.create_namespace(spark, ns, f"{work}/{ns}.db")


def rentals_stage_infer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "rentals_stage_infer_load")
    stage_by_year(catalog.read_table(spark, data_dir, "rentals"), f"{work}/stage")
    ns = _namespace(spark, "bronze", work)
    return infer_create_load(spark, f"{ns}.rentals", f"{work}/stage")


def load_three_formats(spark: SparkSession, rentals: DataFrame, work: str,
                       ns: str) -> dict[str, str]:
    """Stage rentals as Parquet, gzip CSV and plain CSV and load each copy
    into its own table with the rental columns and types."""
    stages = {label: f"{work}/stage_{label}" for label in ("parquet", "csv_gzip", "csv")}
    unload(rentals, stages["parquet"], "rentals.parquet")
    stage_csv(rentals, stages["csv_gzip"], "rentals.csv.gz", gzip=True)
    stage_csv(rentals, stages["csv"], "rentals.csv")
    tables = {"parquet": f"{ns}.rentals_parquet", "csv_gzip": f"{ns}.rentals_csv_gzip",
              "csv": f"{ns}.rentals_csv"}
    for t in tables.values():
        catalog.create_table(spark, t, RENTALS_SCHEMA)
    loads.load_parquet_by_name(spark, tables["parquet"], prefix_glob(stages["parquet"]))
    load_csv_with_header(spark, tables["csv_gzip"], prefix_glob(stages["csv_gzip"]))
    load_csv_with_header(spark, tables["csv"], prefix_glob(stages["csv"]))
    return tables


def rentals_three_format_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "rentals_three_format_reconcile")
    ns = _namespace(spark, "bronze", work)
    tables = load_three_formats(spark, catalog.read_table(spark, data_dir, "rentals"), work, ns)
    return format_counts(tables, spark)


THREE_FORMAT_RECONCILE_SQL = """
SELECT s.source, (SELECT count(*) FROM rentals) AS nb
FROM (VALUES ('parquet'), ('csv_gzip'), ('csv')) AS s(source)
"""


def csv_to_columnar(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Read headed CSV with types inferred from every value (whole numbers
    become int, other numbers double, ISO dates date, the rest text) and
    store it as a Parquet table."""
    # Only full date-times count as timestamps, so times of day stay text.
    df = loads.read_csv(spark, csv_path, header=True, inferSchema="true",
                        prefersDate="true",
                        timestampFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    return catalog.save_table(df, table)


def rentals_csv_to_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "rentals_csv_to_columnar")
    path = stage_csv(catalog.read_table(spark, data_dir, "rentals"), f"{work}/stage",
                     "rentals.csv")
    ns = _namespace(spark, "bronze", work)
    return csv_to_columnar(spark, path, f"{ns}.rentals")


CSV_TO_COLUMNAR_SQL = """
SELECT start_date_month, start_date, CAST(start_hour AS INTEGER) AS start_hour,
       start_time_15min, duration_5min_group, duration_min, start_station_year_code,
       end_station_year_code, CAST(is_member AS INTEGER) AS is_member
FROM rentals
"""

DECLARED_RENTALS_DDL = (
    "start_date_month DATE, start_date DATE, start_hour DECIMAL(38,0), "
    "start_time_15min STRING, duration_5min_group DOUBLE, duration_min DOUBLE, "
    "start_station_year_code STRING, end_station_year_code STRING, "
    "is_member DECIMAL(38,0)")


def truncate_insert_select(spark: SparkSession, table: str, path: str) -> DataFrame:
    """``TRUNCATE TABLE t; INSERT INTO t SELECT $1:c::type ... FROM @stage``:
    the declaration stays, every staged record is cast to the declared type
    (a value that does not fit fails the insert)."""
    catalog.truncate_table(spark, table)
    target = spark.table(table).schema
    records = spark.read.parquet(path)
    loads.match_by_name(records, target, case_sensitive=True).write.insertInto(table)
    return spark.table(table)


def rentals_truncate_insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "rentals_truncate_insert_select")
    stage = f"{work}/stage"
    stage_by_year(catalog.read_table(spark, data_dir, "rentals"), stage)
    ns = _namespace(spark, "bronze", work)
    table = catalog.create_table_ddl(spark, f"{ns}.rentals", DECLARED_RENTALS_DDL)
    for _ in range(2):
        truncate_insert_select(spark, table, prefix_glob(stage))
    return spark.table(table)


TRUNCATE_INSERT_SELECT_SQL = """
SELECT start_date_month, start_date, CAST(start_hour AS DECIMAL(38,0)) AS start_hour,
       start_time_15min, duration_5min_group, duration_min, start_station_year_code,
       end_station_year_code, CAST(is_member AS DECIMAL(38,0)) AS is_member
FROM rentals
"""


def rentals_typed_external(spark: SparkSession, stage: str) -> DataFrame:
    """The typed in-place rentals table: nine computed columns and filename."""
    columns = {f.name: F.col(f"`{f.name}`").cast(f.dataType) for f in RENTALS_SCHEMA.fields}
    return typed_table(spark, stage, columns)


def rentals_external_table_ctas(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "rentals_external_table_ctas")
    stage = f"{work}/stage"
    stage_by_year(catalog.read_table(spark, data_dir, "rentals"), stage)
    ext = rentals_typed_external(spark, stage)
    chosen = ext.where(F.col("filename") == "rentals_2020.parquet").drop("value")
    ns = _namespace(spark, "bronze", work)
    return catalog.save_table(chosen, f"{ns}.rentals_2020")


EXTERNAL_TABLE_CTAS_SQL = """
SELECT 'rentals_2020.parquet' AS filename, * FROM rentals WHERE year(start_date) = 2020
"""


def rentals_schemaless_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "rentals_schemaless_external_table")
    stage = f"{work}/stage"
    stage_by_year(catalog.read_table(spark, data_dir, "rentals"), stage)
    objects = schemaless_table(spark, stage)
    return extract_fields(objects, {f.name: f.dataType for f in RENTALS_SCHEMA.fields})


SCHEMALESS_EXTERNAL_TABLE_SQL = """
SELECT 'rentals_' || CAST(year(start_date) AS VARCHAR) || '.parquet' AS filename, *
FROM rentals
"""


def rentals_in_place_count(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "rentals_in_place_count")
    stage = f"{work}/stage"
    stage_by_year(catalog.read_table(spark, data_dir, "rentals"), stage)
    return count_in_place(spark, stage, "rentals_2021")


def count_in_place(spark: SparkSession, stage: str, prefix: str) -> DataFrame:
    """``SELECT count(*) FROM @stage/prefix``: Parquet row counts come from
    file footers, so no column is read."""
    return (spark.read.parquet(prefix_glob(stage, prefix))
            .agg(F.count(F.lit(1)).alias("nb")))


IN_PLACE_COUNT_SQL = """
SELECT count(*) AS nb FROM rentals WHERE year(start_date) = 2021
"""


def rentals_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "rentals_schema_inference")
    stage = f"{work}/stage"
    stage_by_year(catalog.read_table(spark, data_dir, "rentals"), stage)
    return loads.schema_rows(spark, loads.infer_parquet_schema(spark, prefix_glob(stage)))


SCHEMA_INFERENCE_SQL = """
SELECT column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date'
       WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END
       AS data_type,
       CAST(ordinal_position - 1 AS INTEGER) AS position, true AS nullable
FROM information_schema.columns WHERE table_name = 'rentals'
"""


def stage_by_month(rentals: DataFrame, stage: str, months: list | None = None) -> list[str]:
    """Unload rentals as one entry per start_date_month, rentals_YYYY_MM.parquet."""
    if months is None:
        months = [r[0] for r in rentals.select("start_date_month").distinct().collect()]
    written = []
    for m in sorted(months, key=lambda v: (v is None, v)):
        label = "unknown" if m is None else f"{m.year:04d}_{m.month:02d}"
        part = rentals.where(F.col("start_date_month").eqNullSafe(F.lit(m)))
        written.append(unload(part, stage, f"rentals_{label}.parquet"))
    return written


def incremental_load(spark: SparkSession, table: str, stage: str):
    """One incremental run over the rental stage (see ``load_new_files``)."""
    return load_new_files(
        spark, table, stage,
        read=lambda paths: loads.match_by_name(spark.read.parquet(*paths), RENTALS_SCHEMA))


INCREMENTAL_TABLE_DDL = "source_file STRING, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in RENTALS_SCHEMA.fields)


def rentals_incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "rentals_incremental_file_load")
    stage = f"{work}/stage"
    rentals = catalog.read_table(spark, data_dir, "rentals")
    months = [r[0] for r in rentals.select("start_date_month").distinct().collect()]
    first = [m for m in months if m is not None and m.year == 2020]
    rest = [m for m in months if m not in first]
    ns = _namespace(spark, "bronze", work)
    table = catalog.create_table_ddl(spark, f"{ns}.rentals_files", INCREMENTAL_TABLE_DDL)
    stage_by_month(rentals, stage, first)
    reports = [incremental_load(spark, table, stage)]
    stage_by_month(rentals, stage, rest)
    reports.append(incremental_load(spark, table, stage))
    reports.append(incremental_load(spark, table, stage))
    if reports[-1].loaded != 0:
        raise RuntimeError("a rerun with no new file loaded files")
    return spark.table(table)


INCREMENTAL_FILE_LOAD_SQL = """
SELECT CASE WHEN start_date_month IS NULL THEN 'rentals_unknown.parquet'
       ELSE 'rentals_' || strftime(start_date_month, '%Y_%m') || '.parquet' END AS source_file,
       * FROM rentals
"""


# ------------------------------------------------------------------ the bronze job

def bronze_job(session: SparkSession, stage: str, namespace: str,
               expected_rows: int | None = None) -> DataFrame:
    """The bike-rental bronze job as a session entry point.

    ``stage`` holds ``parquet/`` (yearly Parquet entries), ``csv/`` and
    ``csv_gzip/`` (headed CSV copies).  The Parquet files' schema is
    inferred, the table created from it and loaded by exact-case names
    (any bad record fails the load); each CSV copy is loaded into its own
    table.  The job fails unless the three row counts agree (and equal
    ``expected_rows`` when given).  Returns the monthly rollup.
    """
    base = stage.rstrip("/")
    table = f"{namespace}.rentals"
    infer_create_load(session, table, f"{base}/parquet")
    counts = {"parquet": table, "csv_gzip": f"{namespace}.rentals_csv_gzip",
              "csv": f"{namespace}.rentals_csv"}
    schema = session.table(table).schema
    for label in ("csv_gzip", "csv"):
        catalog.create_table(session, counts[label], schema)
        load_csv_with_header(session, counts[label], prefix_glob(f"{base}/{label}"))
    nb = {r.source: r.nb for r in format_counts(counts, session).collect()}
    if len(set(nb.values())) != 1 or (expected_rows is not None
                                      and nb["parquet"] != expected_rows):
        raise RuntimeError(f"load counts disagree: {nb}, expected {expected_rows}")
    return monthly_rollup(session.table(table))


def rentals_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "rentals_bronze_job")
    rentals = catalog.read_table(spark, data_dir, "rentals")
    stage = f"{work}/stage"
    stage_by_year(rentals, f"{stage}/parquet")
    stage_csv(rentals, f"{stage}/csv", "rentals.csv")
    stage_csv(rentals, f"{stage}/csv_gzip", "rentals.csv.gz", gzip=True)
    ns = _namespace(spark, "bronze", work)
    return bronze_job(spark, stage, ns, expected_rows=rentals.count())


# ------------------------------------------------------------------ station report

def station_monthly_starts(rentals_df: DataFrame) -> DataFrame:
    """Rides starting at each station per month: rides, member rides and
    total minutes (summed as exact decimals, so the total does not depend on
    the order rows are added in).  One station starts a large share of rides; the grouping
    is combined map-side, so it costs no more than any other station."""
    return (rentals_df.groupBy("start_date_month", "start_station_year_code")
            .agg(F.count(F.lit(1)).alias("nb"),
                 F.count(F.when(F.col("is_member") == 1, True)).alias("nb_member"),
                 F.sum(F.col("duration_min").cast("decimal(38,2)")).alias("total_minutes")))


def rentals_station_monthly_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return station_monthly_starts(catalog.read_table(spark, data_dir, "rentals"))


STATION_MONTHLY_STARTS_SQL = """
SELECT start_date_month, start_station_year_code, count(*) AS nb,
       count(*) FILTER (WHERE is_member = 1) AS nb_member,
       sum(CAST(duration_min AS DECIMAL(38,2))) AS total_minutes
FROM rentals GROUP BY ALL
"""


def station_days(rides: DataFrame) -> DataFrame:
    """Departures, arrivals, their balance and its running total per station
    and day.

    Rides are counted per station and day before any ordering, so the running
    total sorts at most one row a day for the busiest station.
    """
    def ends(column: str, departures: int) -> DataFrame:
        return rides.select(F.col(column).alias("station_code"), F.col("start_date").alias("ride_date"),
                            F.lit(departures).alias("departure"))

    daily = (ends("start_station_year_code", 1).unionByName(ends("end_station_year_code", 0))
             .where(F.col("station_code").isNotNull()).groupBy("station_code", "ride_date")
             .agg(F.sum("departure").alias("departures"),
                  F.sum(1 - F.col("departure")).alias("arrivals"))
             .withColumn("net", F.col("arrivals") - F.col("departures")))
    so_far = Window.partitionBy("station_code").orderBy("ride_date")
    return daily.withColumn("running_net", F.sum("net").over(so_far))


def rentals_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rides as a silver table and the stations' days as a gold one."""
    prepare(spark)
    work = run_dir(spark, "rentals_gold_job")
    ns = catalog.create_namespace(spark, f"rentals_{run_token()}", f"{work}/rentals.db")
    silver = catalog.save_table(catalog.read_table(spark, data_dir, "rentals"), f"{ns}.silver_rides")
    return catalog.save_table(station_days(silver), f"{ns}.gold_station_days")


RENTALS_GOLD_JOB_SQL = """
WITH ends AS (
  SELECT start_station_year_code AS station_code, start_date AS ride_date, 1 AS d, 0 AS a FROM rentals
  UNION ALL SELECT end_station_year_code, start_date, 0, 1 FROM rentals),
daily AS (
  SELECT station_code, ride_date, CAST(sum(d) AS BIGINT) AS departures,
         CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(a) - sum(d) AS BIGINT) AS net
  FROM ends WHERE station_code IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(net) OVER (PARTITION BY station_code ORDER BY ride_date) AS BIGINT) AS running_net
FROM daily
"""
