"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes.  The distinct
blocks are sorted and numbered, so that two blocks have the same number if
and only if they are equal.  Adjacent numbers are then paired, the distinct
pairs are sorted and numbered in turn, and so on until one number per text is
left: its identity.  Unlike a hash of the text, an identity never collides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from granary.llm.tables import ascii_lower, keep_rows, numbered, stored
from granary.operators.joins import broadcastable

BLOCK_BYTES = 4096


def _blocks(data: Column, size: int) -> Column:
    """The blocks of a binary value, in order; an empty value has one."""
    def cut(value: Column) -> Column:
        last = F.greatest(F.ceil(F.octet_length(value) / size) - 1, F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.substring(value, i * size + 1, F.lit(size)))
    # As an array's element the value is worked out once, not once for every block.
    return F.get(F.transform(F.array(data), cut), F.lit(0))


def _sorted_names(keys: DataFrame, label: str) -> DataFrame:
    """Distinct ``keys`` in sorted order with an integer ``name`` each.

    Names ascend with the keys and are unique, with gaps between partitions.
    They are written once, since a recomputed range partitioning could number
    the keys another way.
    """
    columns = keys.columns
    spread = keys.distinct().repartitionByRange(*columns).sortWithinPartitions(*columns)
    return stored(spread.withColumn("name", F.monotonically_increasing_id()), label)


def _block_names(blocks: DataFrame, contents: DataFrame) -> DataFrame:
    """Name blocks given as (row_id, place, hash) by their sorted content.

    ``contents`` has (row_id, place, hash, block).  The sort runs on (hash,
    content).  Where a hash occurs once, the content need not be looked at.
    Of the others every task ships each distinct content once, and contents
    that share a hash are told apart by their order.
    """
    repeated = stored(blocks.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("hash"), "repeated-blocks")
    distinct = contents.select("hash", "block")
    if broadcastable(repeated):
        distinct = distinct.join(F.broadcast(repeated), "hash", "left_semi").distinct()
    else:
        # Equal blocks are combined in each task before they meet the other side.
        distinct = distinct.distinct().join(repeated, "hash", "left_semi")
    order = F.row_number().over(Window.partitionBy("hash").orderBy("block"))
    clashes = stored(distinct.withColumn("nth", order - 1).where("nth > 0"), "clashes")
    if clashes.isEmpty():
        placed = blocks.withColumn("nth", F.lit(0))
    else:
        hit = contents.join(clashes, ["hash", "block"]).select("row_id", "place", "nth")
        placed = (blocks.join(hit, ["row_id", "place"], "left")
                  .withColumn("nth", F.coalesce("nth", F.lit(0))))
    names = _sorted_names(placed.select("hash", "nth"), "block-names")
    return stored(placed.join(names, ["hash", "nth"]).select("row_id", "place", "name"),
                  "named-blocks")


def text_identities(rows: DataFrame, text: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row_id, level, name) per row of ``rows``: equal exactly for equal texts.

    ``level`` is how many times names were paired; texts of different levels
    have different numbers of blocks and so differ.  Null counts as empty.
    """
    data = F.coalesce(text, F.lit("")).cast("binary")
    cut = rows.select("row_id", F.posexplode(_blocks(data, block_bytes)).alias("place", "block"))
    contents = cut.withColumn("hash", F.xxhash64("block"))
    named = _block_names(stored(contents.drop("block"), "blocks"), contents)
    done, level = [], 0
    while True:
        last = named.groupBy("row_id").agg(F.max("place").alias("last"), F.max("name").alias("name"))
        done.append(last.where("last = 0").select("row_id", F.lit(level).alias("level"), "name"))
        named = named.join(last.where("last > 0").select("row_id"), "row_id", "left_semi")
        if named.isEmpty():
            break
        level += 1
        half = F.col("place") % 2
        pairs = stored(named.groupBy("row_id", F.expr("place div 2").cast("int").alias("place"))
                       .agg(F.max(F.when(half == 0, F.col("name"))).alias("a"),
                            F.coalesce(F.max(F.when(half == 1, F.col("name"))),
                                       F.lit(-1)).alias("b")), "pairs")
        names = _sorted_names(pairs.select("a", "b"), "pair-names")
        named = stored(pairs.join(names, ["a", "b"]).select("row_id", "place", "name"),
                       "named-pairs")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def _decide(rows: DataFrame, facts: DataFrame, text: Column, block_bytes: int) -> DataFrame:
    """Per row: its facts, the row of its group that stays, and the group's size.

    ``facts`` has (row_id, id, ...).
    """
    known = stored(text_identities(rows, text, block_bytes).join(facts, "row_id"), "identities")
    groups = (known.groupBy("level", "name")
              .agg(F.max(F.struct("id", "row_id")).alias("keep"),
                   F.count(F.lit(1)).alias("group_size")))
    return known.join(groups, ["level", "name"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document's group of equal texts and the one that stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  The row with the largest id stays; of rows that also share the
    id, one does.  Returns one row per input row: the id, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text).
    An empty table gives an empty result; other columns are not looked at.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"),
                              F.col(id_col).alias("id"), text.alias("text"),
                              F.sha2(text.cast("binary"), 256).alias("text_sha256")), "texts")
    decided = _decide(rows, rows.select("row_id", "id", "text_sha256"), F.col("text"), block_bytes)
    return decided.select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"),
                          "group_size", (F.col("keep.row_id") == F.col("row_id")).alias("kept"),
                          "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``exact_copies`` picks it."""
    rows = numbered(docs, "documents")
    facts = rows.select("row_id", F.col("row")[id_col].alias("id"))
    text = ascii_lower(F.coalesce(F.col("row")[text_col], F.lit("")))
    decided = _decide(rows, facts, text, block_bytes)
    return keep_rows(rows, decided.where("keep.row_id = row_id"))
