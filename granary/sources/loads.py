"""Batch loads from stage files into typed tables (``COPY INTO``).

Every load is one Spark write job.  Files are committed only when every task
succeeds, so a load that meets a bad record fails as a whole and leaves the
target as it was (``ON_ERROR = ABORT_STATEMENT``).  Bad values are found by
explicit checks rather than by session settings, so the behaviour does not
depend on whether ANSI mode is on.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, StructField, StructType, StringType,
                               VariantType)

from granary.sources import catalog
from granary.sources.stage import DATE_FORMAT, NULL_MARKER, TIMESTAMP_NTZ_FORMAT


class LoadError(ValueError):
    """A load refused before writing anything (for example ambiguous names)."""


# ---------------------------------------------------------------- schemas

def infer_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Columns, types and order of a set of Parquet files (``INFER_SCHEMA``).

    Footers of all files are merged, so columns present in only some files
    are kept; Spark reads the footers in a distributed job.
    """
    return spark.read.option("mergeSchema", "true").parquet(path).schema


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """A schema as rows: column_name, data_type, position (from 0), nullable."""
    rows = [(f.name, f.dataType.simpleString(), i, True)
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "column_name string, data_type string, position int, nullable boolean")


def create_table_from_files(spark: SparkSession, name: str, path: str) -> StructType:
    """``CREATE OR REPLACE TABLE t USING TEMPLATE (INFER_SCHEMA(...))``: an
    empty table whose columns are exactly those inferred from the files."""
    schema = infer_parquet_schema(spark, path)
    catalog.create_table(spark, name, nullable(schema))
    return schema


def nullable(schema: StructType) -> StructType:
    """The same columns with every column nullable, as undeclared tables are."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


# ---------------------------------------------------------------- casts

def checked_cast(value: Column, dtype: DataType, label: str) -> Column:
    """Cast, failing the job when a non-null value cannot be represented."""
    converted = value.try_cast(dtype)
    return F.when(value.isNotNull() & converted.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot load {label}: "),
                                         value.cast("string")))
                  ).otherwise(converted)


def match_by_name(df: DataFrame, target: StructType,
                  case_sensitive: bool = True) -> DataFrame:
    """Reorder and cast file columns onto the target by column name.

    ``MATCH_BY_COLUMN_NAME``: extra file columns are ignored; a target column
    with no file column is null.  Ignoring case, two file columns whose names
    differ only in case make the load fail.  Names are matched once per
    schema on the driver; the rows only see one projection of casts.
    """
    names = df.columns
    # Positional aliases avoid Spark's own (case-insensitive) name resolution.
    positional = df.toDF(*[f"_f{i}" for i in range(len(names))])
    if case_sensitive:
        index = {n: i for i, n in enumerate(names)}
    else:
        index = {}
        for i, n in enumerate(names):
            key = n.lower()
            if key in index:
                raise LoadError(f"file columns {names[index[key]]!r} and {n!r} "
                                "differ only in case")
            index[key] = i
    cols = []
    for f in target.fields:
        i = index.get(f.name if case_sensitive else f.name.lower())
        if i is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"_f{i}")
        src_type = df.schema.fields[i].dataType
        if src_type != f.dataType:
            c = checked_cast(c, f.dataType, f.name)
        cols.append(c.alias(f.name))
    return positional.select(*cols)


# ---------------------------------------------------------------- readers

@dataclass(frozen=True)
class FileFormat:
    """A named way to write delimited text, defined once and used by any
    number of unloads and loads (``CREATE FILE FORMAT``).

    Quotes inside quoted text are doubled.  Only unquoted or quoted text equal
    to ``null_text`` is null; empty text stays empty.  With ``line_breaks``
    quoted text may span lines, and then each file is read by one task, so
    stage many files.
    """
    delimiter: str = ","
    header: bool = False
    quote: str = '"'
    null_text: str = NULL_MARKER
    line_breaks: bool = False

    def options(self) -> dict[str, str]:
        """The settings for Spark's CSV reader."""
        return {"sep": self.delimiter, "header": str(self.header).lower(), "quote": self.quote,
                "escape": self.quote, "nullValue": self.null_text,
                "multiLine": str(self.line_breaks).lower()}

    def unload_options(self) -> dict[str, str]:
        """The settings for Spark's CSV writer, which has a null text of its own."""
        options = self.options()
        if self.null_text == NULL_MARKER:
            del options["nullValue"]
        return options


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             header: bool = False, strict: bool = True, **options) -> DataFrame:
    """Read CSV files: RFC-4180 quoting, empty unquoted field = null, quoted
    empty field = empty string,
    microsecond timestamps.  ``strict`` fails on malformed records.
    Compressed files are decoded by their suffix (``.gz``)."""
    reader = spark.read.options(
        header=str(header).lower(), escape='"', quote='"', nullValue=NULL_MARKER,
        mode="FAILFAST" if strict else "PERMISSIVE",
        timestampNTZFormat=TIMESTAMP_NTZ_FORMAT, dateFormat=DATE_FORMAT,
    ).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def text_schema(schema: StructType) -> StructType:
    """The read schema for CSV columns that are parsed after reading
    (semi-structured columns arrive as their JSON text)."""
    return StructType([
        StructField(f.name, StringType() if isinstance(f.dataType, VariantType)
                    else f.dataType, True)
        for f in schema.fields])


def parse_variants(df: DataFrame, target: StructType) -> DataFrame:
    """Parse the JSON text of every semi-structured target column.

    Invalid JSON fails the load; SQL null stays SQL null and the JSON
    literal ``null`` becomes a variant null.
    """
    variant_cols = {f.name for f in target.fields if isinstance(f.dataType, VariantType)}
    if not variant_cols:
        return df
    return df.select(*[F.parse_json(F.col(c)).alias(c) if c in variant_cols
                       else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- loads

def load_parquet_by_name(spark: SparkSession, table: str, path: str,
                         case_sensitive: bool = True) -> DataFrame:
    """``COPY INTO table FROM @stage MATCH_BY_COLUMN_NAME = ...``."""
    target = spark.table(table).schema
    files = spark.read.parquet(path)
    rows = match_by_name(files, target, case_sensitive)
    rows.write.insertInto(table)
    return spark.table(table)


def load_csv_by_position(spark: SparkSession, table: str, path: str,
                         file_format: FileFormat = FileFormat()) -> DataFrame:
    """``COPY INTO table FROM @stage/prefix``: CSV fields by position into the
    table's columns and types; JSON cells become semi-structured values."""
    target = spark.table(table).schema
    raw = read_csv(spark, path, text_schema(target), **file_format.options())
    raw.transform(lambda d: parse_variants(d, target)).write.insertInto(table)
    return spark.table(table)


def load_csv_columns(spark: SparkSession, table: str, path: str,
                     columns: list[str],
                     file_format: FileFormat = FileFormat(header=True)) -> DataFrame:
    """``COPY INTO t (c1, c2, ...) FROM file``: the file's fields fill the
    listed columns; other columns take their declared ``DEFAULT``."""
    target = spark.table(table).schema
    by_name = {f.name: f for f in target.fields}
    read_schema = StructType([StructField(c, by_name[c].dataType, True) for c in columns])
    raw = read_csv(spark, path, read_schema, **file_format.options())
    view = f"_load_{abs(hash((table, path))) % 10**9}"
    raw.createOrReplaceTempView(view)
    col_list = ", ".join(catalog.quote(c) for c in columns)
    spark.sql(f"INSERT INTO {catalog.quote(table)} ({col_list}) "
              f"SELECT {col_list} FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(table)


def insert_values(spark: SparkSession, name: str, rows: list[tuple],
                  columns: list[str] | None = None) -> DataFrame:
    """``INSERT INTO t [(columns)] VALUES (...)``: literal rows coerced to the
    table's declared types (text such as '2024-01-01' becomes a date; JSON text
    becomes a semi-structured value).  Columns left out of ``columns`` are
    null.  A value that cannot be coerced fails the insert and the table is
    left as it was."""
    target = spark.table(name).schema
    text = StructType([StructField(f.name, StringType(), True) for f in target.fields])
    named = [dict(zip(columns or target.names, row, strict=True)) for row in rows]
    if unknown := set(columns or []) - set(target.names):
        raise LoadError(f"{name} has no column {', '.join(sorted(unknown))}")
    as_text = [tuple(None if row.get(c) is None else str(row[c]) for c in target.names)
               for row in named]
    literal = spark.createDataFrame(as_text, text)
    cols = []
    for f in target.fields:
        c = F.col(catalog.quote(f.name))
        if isinstance(f.dataType, VariantType):
            cols.append(F.parse_json(c).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(checked_cast(c, f.dataType, f.name).alias(f.name))
    literal.select(*cols).write.insertInto(name)
    return spark.table(name)


def strict_csv_load(spark: SparkSession, table: str, path: str) -> tuple[bool, int]:
    """Load headerless CSV all-or-nothing into a declared table.

    Returns (failed, rows in the table afterwards).  Malformed records, field
    counts and values that break a declared length (``VARCHAR(n)``) fail the
    single write job, so no file of the load is committed.
    """
    target = spark.table(table).schema
    raw = read_csv(spark, path, text_schema(target), header=False, strict=True)
    # An insert would trim trailing spaces to make a value fit.
    for column in spark.sql(f"DESCRIBE TABLE {catalog.quote(table)}").collect():
        if size := re.fullmatch(r"(?:var)?char\((\d+)\)", column.data_type or ""):
            value = F.col(catalog.quote(column.col_name))
            too_long = F.raise_error(F.lit(f"[EXCEED_LIMIT_LENGTH] {column.col_name}")).cast("string")
            raw = raw.withColumn(column.col_name, F.when(F.char_length(value) > int(size[1]), too_long)
                                 .otherwise(value))
    try:
        raw.write.insertInto(table)
        failed = False
    except Exception as exc:  # Spark surfaces task failures as several types
        if not _is_data_error(exc):
            raise
        failed = True
    return failed, spark.table(table).count()


# Spark's names for records and values that do not fit the table.
DATA_ERRORS = {"EXCEED_LIMIT_LENGTH", "MALFORMED_RECORD_IN_PARSING", "MALFORMED_CSV_RECORD",
               "CAST_INVALID_INPUT", "CAST_OVERFLOW", "CAST_OVERFLOW_IN_TABLE_INSERT",
               "NUMERIC_VALUE_OUT_OF_RANGE", "CANNOT_PARSE_TIMESTAMP", "INCONSISTENT_BEHAVIOR_CROSS_VERSION"}


def _is_data_error(exc: Exception) -> bool:
    """Whether an error, or one that caused it, has a condition in ``DATA_ERRORS``.

    Spark opens every message with its condition, as in ``[NAME.DETAIL]``.
    """
    return not DATA_ERRORS.isdisjoint(re.findall(r"\[([A-Z_]+)(?:\.[A-Z_.]+)?\]", str(exc)))
