"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of each row's hash to a shard.  It starts
with one shard for everything; a shard above the byte limit, and only such a
one, is split on another bit, until every shard fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from granary.llm.tables import stored
from granary.operators.joins import broadcast_if_small

SHARD_BYTES = 64 << 20
STEP = 8             # bits that one pass over the hashes can add
HASH_BITS = 64


def _prefix(value: Column, of: int, depth: int) -> Column:
    """The first ``depth`` of the ``of`` bits of a value."""
    return F.lit(0).cast("long") if depth == 0 else F.shiftrightunsigned(value, of - depth)


def _split(rows: DataFrame, depth: int, shard_bytes: int) -> DataFrame:
    """Directory entries for the next ``STEP`` bits of (hash, bytes) rows.

    (cell, depth, size, n): the cell's shard has its first ``depth`` bits;
    null where even all bits leave it too large.
    """
    end = depth + STEP
    cells = (rows.groupBy(_prefix(F.col("hash"), HASH_BITS, end).alias("cell"))
             .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")))
    levels = []
    for level in range(depth, end + 1):
        shard = Window.partitionBy(_prefix(F.col("cell"), end, level))
        size, n = F.sum("bytes").over(shard), F.sum("rows").over(shard)
        # A single row cannot be split.
        levels.append(F.when((size <= shard_bytes) | (n == 1), F.struct(
            F.lit(level).alias("depth"), size.alias("size"), n.alias("n"))))
    last = F.struct(F.lit(None).cast("int").alias("depth"), F.col("bytes").alias("size"),
                    F.col("rows").alias("n"))
    return cells.select("cell", F.coalesce(*levels, last).alias("s")).select("cell", "s.*")


def _pages(rows: DataFrame, shard_bytes: int) -> DataFrame:
    """Number the ``page`` of rows whose hash has too many bytes for one shard.

    Rows of a hash are counted through, part by part and then over the parts,
    so that no task has to order all of them.  A page takes as many as fit if
    all are as large as the largest, which equal texts are, and at least one.
    """
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "overflow")
    rows = rows.withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy("hash", "part").agg(F.count(F.lit(1)).alias("n"), F.max("bytes").alias("most"))
    every = Window.partitionBy("hash")
    before = F.sum("n").over(every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("hash", "part", F.coalesce(before, F.lit(0)).alias("before"),
                         F.max("most").over(every).alias("most"))
    nth = F.row_number().over(Window.partitionBy("hash", "part").orderBy("place")) - 1
    fitting = F.greatest(F.floor(F.lit(shard_bytes) / F.col("most")), F.lit(1))
    paged = rows.withColumn("nth", nth).join(parts, ["hash", "part"]).withColumn(
        "page", F.floor((F.col("before") + F.col("nth")) / fitting))
    return paged.withColumn("size", F.sum("bytes").over(Window.partitionBy("hash", "page")))


def with_shards(docs: DataFrame, text_col: str = "text", key_cols: tuple[str, ...] = ("doc_id", "text"),
                shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` as ``row``, each with its ``shard``, that shard's ``depth`` and ``size``.

    A shard is named by its hash bits and holds at most ``shard_bytes`` bytes
    of text; a longer text has a shard of its own.  Rows with equal keys share
    all bits: where they are too many for one shard, they fill overflow pages
    one after another, named after the bits.  Each page keeps to the limit and
    has its own ``size``.  Null texts count no bytes, and an empty table has no
    shards.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    hashed = F.xxhash64(*key_cols)
    rows = stored(docs.select(hashed.alias("hash"), size.alias("bytes")), "hashes")
    placed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), hashed.alias("hash"),
                         size.alias("bytes"), F.lit(None).cast(
                             "struct<depth:int,size:bigint,n:bigint>").alias("found"))
    for depth in range(0, HASH_BITS, STEP):
        end = depth + STEP
        entries = stored(_split(rows, depth, shard_bytes), "directory")
        cell = _prefix(F.col("hash"), HASH_BITS, end)
        final = entries if end == HASH_BITS else entries.where("depth is not null")
        placed = (placed.withColumn("cell", cell)
                  .join(broadcast_if_small(final.select("cell", F.struct("depth", "size", "n").alias("now"))),
                        "cell", "left")
                  .withColumn("found", F.coalesce("found", "now")).drop("cell", "now"))
        large = entries.where("depth is null").select("cell")
        if large.isEmpty():
            break
        rows = rows.withColumn("cell", cell).join(broadcast_if_small(large), "cell").drop("cell")
    else:
        large = entries.where("depth is null")
    bits = F.lpad(F.conv(F.hex("hash"), 16, 2), HASH_BITS, "0")
    sharded = placed.select("row", F.substring(bits, F.lit(1), F.col("found.depth")).alias("shard"),
                            F.col("found.depth").alias("depth"), F.col("found.size").alias("size"))
    if large.isEmpty():
        return sharded
    paged = _pages(placed.where("found.depth is null").select("row", "hash", "bytes"), shard_bytes)
    return sharded.where("depth is not null").unionByName(paged.select(
        "row", F.concat_ws("-", bits, F.col("page").cast("string")).alias("shard"),
        F.lit(HASH_BITS).alias("depth"), "size"))


def write_shards(docs: DataFrame, path: str, **settings) -> None:
    """Write ``docs`` as one Parquet folder per shard, ``shard=<bits>``."""
    (with_shards(docs, **settings).select("row.*", "shard").repartition("shard")
     .write.partitionBy("shard").parquet(path))


def shard_assignments(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each document's id with its shard, the shard's depth and its bytes."""
    slim = docs.select(F.col(id_col), F.col(text_col))
    return with_shards(slim, text_col, (id_col, text_col), shard_bytes).select(
        F.col("row")[id_col].alias(id_col), "shard", F.col("depth").alias("shard_depth"),
        F.col("size").alias("shard_bytes"))
