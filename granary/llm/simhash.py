"""Near duplicates by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits.  Two fingerprints that differ in at most r bits
agree on at least one of r + 1 parts of those bits, so the distinct
fingerprints are dealt into one shard per part and value.  Each shard becomes
a BK-tree, whose children are keyed by their Hamming distance to the parent; a
search follows only the edges that the triangle inequality leaves within the
radius.  Shards travel to their tasks by shuffle and are not broadcast, as
together they grow with the data.  A shard above ``max_shard`` is dealt again
by parts of its remaining bits, which loses no link.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.components import components
from granary.llm.tables import keep_rows, numbered, stored
from granary.session import short_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's lower-cased word shingles; 0 without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = [digest(joined, SEED)]
    else:
        hashes = [digest(joined[a:b - 1], SEED)
                  for a, b in zip(starts, starts[shingle_words:])]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = np.array(hashes[at:at + 4096], dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` as a column: the 64 bits as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))
    return of(text)


class BkTree:
    """A BK-tree of 64-bit integers under Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def near(self, value: int, radius: int) -> list[int]:
        """The members within ``radius`` bits of ``value``."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            member, children = open_nodes.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                found.append(member)
            for edge, child in children.items():
                if -radius <= edge - distance <= radius:
                    open_nodes.append(child)
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child


def _shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius`` bits in one shard: one
    per member to the first of its group, not one per pair."""
    tree, parent = BkTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in members:
        parent[value] = value
        for other in tree.near(value, radius):
            parent[top(value)] = top(other)
        tree.add(value)
    return [(x, top(x)) for x in members if top(x) != x]


def _parts(bits: int, count: int) -> list[int]:
    """Split the set bits of a mask into ``count`` masks of about equal size."""
    places = [i for i in range(64) if bits >> i & 1]
    cuts = [round(k * len(places) / count) for k in range(count + 1)]
    return [sum(1 << i for i in places[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _shards(values: DataFrame, radius: int, max_shard: int) -> DataFrame:
    """(mask, part, value): every value once for each shard it belongs to."""
    def deal(rows: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
        """Replace the mask of each row by the finer ones listed for it."""
        table = F.array(*[F.struct(F.lit(_signed(old)).alias("old"), F.lit(_signed(new)).alias("new"))
                          for old, new in masks])
        finer = F.filter(table, lambda m: m["old"] == F.col("mask"))
        return (rows.select("value", F.explode(finer).alias("m"))
                .select("value", F.col("m.new").alias("mask"))
                .withColumn("part", F.col("value").bitwiseAND(F.col("mask"))))

    masks = [(0, new) for new in _parts(ALL_BITS, radius + 1)]
    rows = deal(values.withColumn("mask", F.lit(0).cast("long")), masks)
    done = []
    while True:
        sizes = rows.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sizes = stored(sizes, "shard-sizes")
        rest = min(64 - new.bit_count() for _, new in masks)
        large = sizes.where(F.col("n") > max_shard)
        if rest < 4 * (radius + 1) or large.isEmpty():
            return _union([*done, rows.join(sizes, ["mask", "part"], "left_semi")])
        done.append(rows.join(sizes.where(F.col("n") <= max_shard), ["mask", "part"], "left_semi"))
        masks = [(old, old | new) for _, old in masks
                 for new in _parts(ALL_BITS & ~old, radius + 1)]
        rows = stored(deal(rows.join(large, ["mask", "part"], "left_semi"), masks), "large-shards")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0].select("mask", "part", "value")
    for frame in frames[1:]:
        out = out.unionByName(frame.select("mask", "part", "value"))
    return out


def near_links(values: DataFrame, radius: int = MAX_BITS, max_shard: int = 20_000) -> DataFrame:
    """(a, b) links joining every pair of distinct ``value``s within ``radius`` bits,
    directly or over other links."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(links: list[tuple[int, int]]) -> pa.RecordBatch:
            pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                              names=["a", "b"])
        shard, members = None, []
        for batch in batches:
            links = []
            unsigned = batch.column(2).to_numpy().view(np.uint64).tolist()
            for mask, part, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                         unsigned):
                if (mask, part) != shard:
                    links += _shard_links(members, radius)
                    shard, members = (mask, part), []
                members.append(value)
            yield out(links)
        yield out(_shard_links(members, radius))

    shards = _shards(values, radius, max_shard)
    return (shards.repartition("mask", "part").sortWithinPartitions("mask", "part", "value")
            .mapInArrow(link, "a long, b long"))


def _groups(prints: DataFrame, radius: int) -> DataFrame:
    """(value, first): the least ``key`` of each fingerprint's linked group."""
    values = stored(prints.groupBy("value").agg(F.min("key").alias("key")), "fingerprints")
    roots = components(near_links(values.select("value"), radius))
    members = (values.join(roots.withColumnRenamed("node", "value"), "value", "left")
               .withColumn("root", F.coalesce("root", "value")))
    firsts = members.groupBy("root").agg(F.min("key").alias("first"))
    return members.join(firsts, "root").select("value", "first")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group of near duplicates.

    Fingerprints that differ in at most ``max_bits`` bits are linked; groups
    are the connected components, named by their smallest id.  A text with
    fewer words than a shingle is one shingle.  Null, empty and blank texts
    have fingerprint zero and are linked like any other.  Returns one row per
    input row: the id, ``fingerprint`` (16 hex digits) and ``component_id``.
    """
    prints = docs.select(F.col(id_col).alias("key"),
                         fingerprint_column(F.col(text_col), shingle_words).alias("value"))
    with short_batches(docs.sparkSession):
        prints = stored(prints, "fingerprinted")
    groups = _groups(prints, max_bits)
    return prints.join(groups, "value").select(
        F.col("key").alias(id_col),
        F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest id."""
    with short_batches(docs.sparkSession):
        rows = numbered(docs, "documents",
                        value=fingerprint_column(F.col(text_col), shingle_words))
    prints = rows.select(F.struct(F.col("row")[id_col].alias("id"), "row_id").alias("key"), "value")
    return keep_rows(rows, _groups(prints, max_bits).select("first.row_id").distinct())
