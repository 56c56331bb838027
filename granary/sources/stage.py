"""Stages: named folders of files that loads read from and unloads write to.

A stage is a base path on storage every executor can reach.  A *stage entry*
is one name directly below it.  Spark writes a data set as a folder of part
files, so an unloaded data set ``rentals_2020.parquet`` is one entry holding
several files; loads, listings and in-place tables all treat the entry name
as the file name a user sees.  A stage path may also end in a name prefix
(``<stage>/rentals_2021``) that selects every entry starting with it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Microsecond text formats, so CSV round trips keep full timestamp precision.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
# CSV readers return this marker for an empty unquoted field and "" for a
# quoted empty one ("").  Naming it as the null value makes empty unquoted
# fields null while quoted empty strings stay empty strings, which is how
# the CSV writer distinguishes the two.
NULL_MARKER = "\u0000"


def path_key(path: str) -> str:
    """A path without its scheme and leading slashes, for matching file URIs."""
    path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", path)
    return path.strip("/")


def prefix_glob(stage: str, prefix: str = "") -> str:
    """The glob selecting every stage entry whose name starts with ``prefix``."""
    return f"{stage.rstrip('/')}/{prefix}*"


def entry_name(stage: str, file_path: Column | None = None) -> Column:
    """The stage entry name of each row's source file (``metadata$filename``).

    Derived from the hidden ``_metadata.file_path`` column, which Spark can
    also use to skip files when a filter touches only file metadata.
    """
    file_path = file_path if file_path is not None else F.col("_metadata.file_path")
    pattern = re.escape(path_key(stage)) + r"/([^/]+)"
    return F.regexp_extract(file_path, pattern, 1)


def relative_path(stage: str, file_path: Column) -> Column:
    """A file's path below the stage root."""
    pattern = re.escape(path_key(stage)) + r"/(.+)$"
    return F.regexp_extract(file_path, pattern, 1)


def list_stage(spark: SparkSession, stage: str, prefix: str = "") -> DataFrame:
    """List every file below a stage (recursively): name, size, last_modified.

    ``LIST @stage`` as a distributed scan of file metadata: the ``binaryFile``
    source is asked only for path, length and modification time, so file
    contents are never read.  Hidden files (``_SUCCESS``, ``.crc``) are left
    out, as Spark's own readers leave them out.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(prefix_glob(stage, prefix))
        .select("path", "length", "modificationTime")
    )
    name = relative_path(stage, F.col("path"))
    return files.select(
        name.alias("name"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("last_modified"),
    ).where(~F.regexp_like(F.col("name"), F.lit(r"(^|/)[_.]")))


def list_entries(spark: SparkSession, stage: str, prefix: str = "") -> DataFrame:
    """One row per stage entry: its name, file count and total bytes."""
    return (
        list_stage(spark, stage, prefix)
        .select(F.regexp_extract("name", r"^([^/]+)", 1).alias("entry"), "size")
        .groupBy("entry")
        .agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
    )


def unload(df: DataFrame, stage: str, name: str, fmt: str = "parquet",
           mode: str = "error", files: int | None = None, **options) -> str:
    """Write ``df`` to the stage entry ``name`` (``COPY INTO @stage/name``).

    CSV output keeps microsecond timestamps and ISO dates so that a reload
    gives back the same values.  ``files`` spreads the rows evenly over that
    many files (compressed CSV is read one task per file, so many files
    load in parallel).
    """
    path = f"{stage.rstrip('/')}/{name}"
    if files is not None:
        df = df.repartition(files)
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        # Keep padding spaces (the CSV writer trims them by default).
        writer = writer.options(timestampNTZFormat=TIMESTAMP_NTZ_FORMAT,
                                dateFormat=DATE_FORMAT, escape='"',
                                ignoreLeadingWhiteSpace="false",
                                ignoreTrailingWhiteSpace="false")
    writer.options(**options).save(path)
    return path
