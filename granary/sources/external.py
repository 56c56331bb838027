"""In-place (external) tables: files read where they lie, never loaded.

An in-place table is a DataFrame over a stage path, re-created on every use,
so it always reflects the files present (there is no automatic refresh to
manage).  Each row carries ``filename``, the stage entry it came from;
filters on it touch only file metadata, so Spark skips the other files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from granary.sources.stage import entry_name, prefix_glob


def record_object(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """The whole record as one semi-structured object (``OBJECT_CONSTRUCT(*)``),
    null fields kept as null."""
    cols = [F.col(f"`{c}`") for c in df.columns if c not in exclude]
    return F.to_variant_object(F.struct(*cols))


def typed_table(spark: SparkSession, stage: str, columns: Mapping[str, Column],
                prefix: str = "", fmt: str = "parquet") -> DataFrame:
    """``CREATE EXTERNAL TABLE t (c type AS (expr), ...) LOCATION = @stage``.

    ``columns`` maps each output name to an expression over the file's
    fields.  The result has ``filename``, the computed columns and ``value``,
    the raw record object; unused columns are pruned from the scan.
    """
    files = spark.read.format(fmt).load(prefix_glob(stage, prefix))
    return files.select(
        entry_name(stage).alias("filename"),
        *[expr.alias(name) for name, expr in columns.items()],
        record_object(files).alias("value"),
    )


def schemaless_table(spark: SparkSession, stage: str, prefix: str = "",
                     fmt: str = "parquet") -> DataFrame:
    """``CREATE EXTERNAL TABLE t LOCATION = @stage``: filename and ``value``,
    one semi-structured object per record."""
    files = spark.read.format(fmt).load(prefix_glob(stage, prefix))
    return files.select(entry_name(stage).alias("filename"),
                        record_object(files).alias("value"))


def extract_fields(table: DataFrame, fields: Mapping[str, DataType],
                   source: str = "value") -> DataFrame:
    """Read typed fields back from the objects: ``value:c::type``.  A missing
    key or a null field gives null."""
    return table.select(
        "filename",
        *[F.variant_get(F.col(source), _key_path(name), dtype.simpleString()).alias(name)
          for name, dtype in fields.items()])


def _key_path(name: str) -> str:
    escaped = name.replace("'", "\\'")
    return f"$['{escaped}']"
