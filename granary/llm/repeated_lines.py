"""Dropping lines that other documents hold already.

Licence notes, menus and footers repeat across documents.  Two Bloom filters
tell which lines can be such repeats: one has the bits of all lines seen once,
the other those of lines seen a second time.  Tasks send the bits that their
documents set, and the two filters of every segment are merged in its own
task.  Only lines found in the second filter go on: their digests are
shuffled, which confirms repeats exactly and finds the first document of each.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.tables import stored
from granary.operators.joins import broadcastable
from granary.session import short_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_CHARS = 10
BITS_PER_LINE = 16
SEGMENT_BITS = 1 << 23       # a filter is cut into segments of one megabyte
SEGMENTS_AT_ONCE = 64        # the part of a filter that a task holds
BUFFERED_LINES = 4_000_000
SPACES = " \t\n\x0b\x0c\r"


def line_keys(text: str | None, line_chars: int = LINE_CHARS) -> list[bytes | None]:
    """What each line is compared by; None for a line too short to drop."""
    stripped = (line.strip(SPACES) for line in (text or "").split("\n"))
    return [line.encode().lower() if len(line) >= line_chars else None for line in stripped]


def _places(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The segment of each hash and its two bits there."""
    rest = hashes // np.uint64(segments)
    mask = np.uint64(SEGMENT_BITS - 1)
    return (hashes % np.uint64(segments)).astype(np.int64), [
        (rest & mask).astype(np.int64), (rest >> np.uint64(23) & mask).astype(np.int64)]


def _twice_seen(texts: DataFrame, segments: int, line_chars: int) -> DataFrame:
    """(segment, bits) of the filter of lines that more than one document holds."""
    def set_bits(hashes: list[int]) -> pa.RecordBatch:
        segment, bits = _places(np.array(hashes, dtype=np.uint64), segments)
        places, times = np.unique(np.concatenate([segment * SEGMENT_BITS + b for b in bits]),
                                  return_counts=True)
        edges = np.searchsorted(places, np.arange(segments + 1) * SEGMENT_BITS)
        rows = []
        for at in range(segments):
            part = slice(edges[at], edges[at + 1])
            inside = (places[part] - at * SEGMENT_BITS).astype("<u4")
            rows.append((inside.tobytes(), inside[times[part] > 1].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(range(segments), pa.int32()), pa.array([r[0] for r in rows], pa.binary()),
             pa.array([r[1] for r in rows], pa.binary())], names=["segment", "once", "again"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: list[int] = []
        for batch in batches:
            for text in batch.column(0).to_pylist():
                hashes += {xxhash.xxh64_intdigest(k) for k in line_keys(text, line_chars) if k is not None}
                if len(hashes) > BUFFERED_LINES:
                    yield set_bits(hashes)
                    hashes = []
        if hashes:
            yield set_bits(hashes)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros(SEGMENT_BITS, dtype=bool), np.zeros(SEGMENT_BITS, dtype=bool)
        for seen, again in zip(parts["once"], parts["again"]):
            seen = np.frombuffer(seen, dtype="<u4")
            twice[seen[once[seen]]] = True
            twice[np.frombuffer(again, dtype="<u4")] = True
            once[seen] = True
        return pd.DataFrame({"segment": parts["segment"].iloc[:1],
                             "bits": [np.packbits(twice, bitorder="little").tobytes()]})

    return (texts.mapInArrow(scan, "segment int, once binary, again binary")
            .groupBy("segment").applyInPandas(merge, "segment int, bits binary"))


def _suspects(docs: DataFrame, twice: DataFrame, segments: int, line_chars: int) -> DataFrame:
    """(id, line): digests of the lines of every document that the filter knows."""
    found = None
    for start in range(0, segments, SEGMENTS_AT_ONCE):
        held = {r.segment: r.bits for r in
                twice.where(F.col("segment").between(start, start + SEGMENTS_AT_ONCE - 1)).collect()}
        size = min(SEGMENTS_AT_ONCE, segments - start)
        empty = bytes(SEGMENT_BITS // 8)
        shared = docs.sparkSession.sparkContext.broadcast(
            b"".join(held.get(start + i, empty) for i in range(size)))

        def look(batches: Iterator[pa.RecordBatch], shared=shared, start=start,
                 size=size) -> Iterator[pa.RecordBatch]:
            bits = np.frombuffer(shared.value, dtype=np.uint8)
            for batch in batches:
                owners, keys = [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    mine = {k for k in line_keys(text, line_chars) if k is not None}
                    owners += [row] * len(mine)
                    keys += mine
                hashes = np.array([xxhash.xxh64_intdigest(k) for k in keys], dtype=np.uint64)
                segment, places = _places(hashes, segments)
                hit = (segment >= start) & (segment < start + size)
                for place in places:
                    place = np.where(hit, (segment - start) * SEGMENT_BITS + place, 0)
                    hit &= bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
                at = np.flatnonzero(hit)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.array(owners, dtype=np.int64)[at])),
                     pa.array([hashlib.sha256(keys[i]).digest() for i in at], pa.binary())],
                    names=["id", "line"])

        part = docs.mapInArrow(look, "id long, line binary")
        found = part if found is None else found.unionByName(part)
    return found


def _cut(dropped: pd.Series, texts: pd.Series, line_chars: int) -> pd.DataFrame:
    """Texts without the lines whose digest is listed, and how many those were."""
    rows = []
    for digests, text in zip(dropped, texts):
        if digests is None:
            rows.append((None, 0))
            continue
        gone, lines = set(digests), text.split("\n")
        kept = [line for line, key in zip(lines, line_keys(text, line_chars))
                if key is None or hashlib.sha256(key).digest() not in gone]
        rows.append(("\n".join(kept), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "dropped"])


def _cut_rows(docs: DataFrame, id_col: str, text_col: str, line_chars: int) -> DataFrame:
    """(row, kept, n_lines, n_dropped) for every row of ``docs``."""
    n_lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    last = (1 << 63) - 1
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       F.coalesce(docs[id_col].cast("long"), F.lit(last)).alias("id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))
    slim = rows.select("id", "text")
    count = slim.agg(F.sum(n_lines)).first()[0] or 0
    segments = max(1, -(-count * BITS_PER_LINE // SEGMENT_BITS))
    with short_batches(docs.sparkSession):
        twice = stored(_twice_seen(slim.select("text"), segments, line_chars), "repeated-line-bits")
        suspects = stored(_suspects(slim, twice, segments, line_chars), "suspected-lines")
    firsts = stored(suspects.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .where("first < last").select("line", "first"), "repeated-lines")
    hits = suspects.join(F.broadcast(firsts) if broadcastable(firsts) else firsts, "line")
    drops = stored(hits.where("id > first").groupBy("id").agg(F.collect_set("line").alias("gone")),
                   "dropped-lines")
    # The slim side is hashed, so the rows with their texts are not sorted.
    drops = F.broadcast(drops) if broadcastable(drops) else drops.hint("shuffle_hash")
    cut = F.pandas_udf(lambda gone, text: _cut(gone, text, line_chars), "text string, dropped long")
    touched = F.when(F.col("gone").isNotNull(), F.col("text"))
    return (rows.join(drops, "id", "left").withColumn("cut", cut("gone", touched))
            .select("row", F.coalesce("cut.text", "text").alias("kept"),
                    n_lines.cast("long").alias("n_lines"), F.col("cut.dropped").alias("n_dropped")))


def repeated_line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         line_chars: int = LINE_CHARS) -> DataFrame:
    """What ``without_repeated_lines`` does to each row.

    Returns the id, ``n_lines`` (before), ``n_dropped`` and ``kept_sha256`` (of
    the text that is left).
    """
    return _cut_rows(docs, id_col, text_col, line_chars).select(
        F.col("row")[id_col].alias(id_col), "n_lines", "n_dropped",
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           line_chars: int = LINE_CHARS) -> DataFrame:
    """``docs`` without the lines that a document with a smaller id holds.

    Lines are compared without the white space around them and with A-Z in
    lower case; those with fewer than ``line_chars`` characters then stay.  A
    document keeps its own repeats of a line.  Rows that share an id count as
    one document, and so do rows without an id, which come last.  A null text
    becomes an empty one; other columns stay as they are.
    """
    cut = _cut_rows(docs, id_col, text_col, line_chars)
    return cut.select(*[F.col("kept").alias(c) if c == text_col else F.col("row")[c].alias(c)
                        for c in docs.columns])
