"""Join helpers that keep hot keys from landing in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, DecimalType, MapType, StringType, StructType,
                               VariantType)


def spread_null_key(key: Column, spread: Column) -> tuple[Column, Column]:
    """A join key for a nullable column whose null rows can never match.

    A shuffle join sends all null keys to one task; when a third or more of
    the rows have no key, that task holds them all.  Joining on
    ``coalesce(key, spread)`` under the extra condition ``key IS NOT NULL``
    keeps the result exact (a null key still matches nothing) while the
    null rows hash across tasks by ``spread`` (use a unique column).
    Returns (join key, guard condition).
    """
    return F.coalesce(key, spread), key.isNotNull()


def left_join_nullable(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       spread: str, how: str = "left") -> DataFrame:
    """``left LEFT JOIN right ON left.left_key = right.right_key`` (or a
    ``left_anti`` join) with null left keys spread over tasks."""
    key, guard = spread_null_key(left[left_key], left[spread])
    return left.join(right, (key == right[right_key]) & guard, how)


ROWS_PER_PART = 500_000


def shuffle_parts(*tables: DataFrame) -> tuple[int, ...]:
    """How many parts to deal the rows of ``tables`` into: one for every
    ``ROWS_PER_PART`` rows, to be put before the keys of a ``repartition``.

    A fixed number of parts would make each one, and the memory of its task,
    grow with the tables.  So would the session's own number, as Spark merges
    parts until no more are left than there are cores.  Where even so few are
    enough the result is empty, so that Spark still chooses.
    """
    spark = tables[0].sparkSession
    parts = -(-sum(t.count() for t in tables) // ROWS_PER_PART)
    fewest = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return (parts,) if parts > fewest else ()


# Largest side that is broadcast on purpose.  Anything larger is left to
# Spark's own size estimate, with a shuffle join (and AQE's skew splitting)
# beyond it.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def _measured(df: DataFrame) -> DataFrame:
    """One row: the rows of ``df`` and the bytes of their values.  Both are
    summed in every task first, so no rows move."""
    fixed, varying = 0, []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            varying.append(F.octet_length(column))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
            varying.append(F.octet_length(F.to_json(F.struct(column))))
        else:
            fixed += 16 if isinstance(field.dataType, DecimalType) else 8
    size = sum((F.coalesce(c, F.lit(0)) for c in varying), F.lit(fixed).cast("long"))
    return df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes"))


def small_ones(frames: dict, max_rows: int = BROADCAST_MAX_ROWS,
               max_bytes: int = BROADCAST_MAX_BYTES) -> frozenset:
    """The names of the DataFrames with at most ``max_rows`` rows and
    ``max_bytes`` bytes, all measured in one Spark job."""
    if not frames:
        return frozenset()
    sizes = reduce(DataFrame.unionByName,
                   [_measured(df).withColumn("name", F.lit(name)) for name, df in frames.items()])
    return frozenset(r.name for r in sizes.collect() if r.n <= max_rows and r.bytes <= max_bytes)


def broadcastable(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                  max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` is within both bounds: a proven size before a broadcast."""
    return bool(small_ones({"it": df}, max_rows, max_bytes))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its size is proven small, otherwise
    unchanged (Spark then plans a shuffle join)."""
    return F.broadcast(df) if broadcastable(df, max_rows, max_bytes) else df
