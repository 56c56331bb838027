"""Vector compression: product codes whose entries are found over pivots.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in a small codebook.  Pivots save most distances (LAESA): a
part's distances to a few fixed points are computed once and stored.  In each
round only the entries' distances to those points are new, and their difference
is a lower bound on the distance between part and entry.  Entries are tried in
order of that bound, in exact integers, until none can be nearer.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StringType, StructField, StructType

from granary.llm.tables import stored
from granary.operators.joins import broadcast_if_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 4
SCALE = 256
LARGEST = 1 << 17    # components beyond this could overflow the exact sums
SLACK = 1e-5         # covers the rounding of stored distances


def _integers(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as integers: (vectors, parts, part length)."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False) * float(SCALE)).astype(np.int64)
    return flat.reshape(len(column), parts, -1) if len(column) else flat.reshape(0, parts, 1)


def pivots_of(book: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries of each part that lie far from each other: (parts, count, length)."""
    chosen = [book[:, 0]]
    for _ in range(1, min(count, book.shape[1])):
        gaps = np.min([((book - c[:, None]) ** 2).sum(2) for c in chosen], axis=0)
        chosen.append(np.take_along_axis(book, gaps.argmax(1)[:, None, None], 1)[:, 0])
    return np.stack(chosen, axis=1)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """(vectors, parts, pivots)"""
    return np.stack([np.sqrt(((vectors - pivots[:, p]) ** 2).sum(2)) for p in range(pivots.shape[1])],
                    axis=2).astype(np.float32)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, book: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the first of equals, and its squared distance."""
    entries = book.shape[1]
    codes = np.full(vectors.shape[:2], entries, dtype=np.int64)
    errors = np.full(vectors.shape[:2], np.iinfo(np.int64).max)
    of_entries = pivot_distances(book.transpose(1, 0, 2), pivots)
    for part in range(vectors.shape[1]):
        mine, theirs = to_pivots[:, part, None], of_entries[None, :, part]
        bound = (np.abs(mine - theirs) - SLACK * (mine + theirs)).max(2).clip(0)
        order = bound.argsort(1)
        code, error, left = codes[:, part], errors[:, part], np.arange(len(vectors))
        for rank in range(entries):
            entry = order[left, rank]
            open_ = bound[left, entry].astype(np.float64) ** 2 <= error[left]
            left, entry = left[open_], entry[open_]
            if not len(left):
                break
            distance = ((vectors[left, part] - book[part, entry]) ** 2).sum(1)
            nearer = (distance < error[left]) | ((distance == error[left]) & (entry < code[left]))
            code[left[nearer]], error[left[nearer]] = entry[nearer], distance[nearer]
    return codes, errors


def _sums(prepared: DataFrame, book: np.ndarray, pivots: np.ndarray) -> dict[int, int]:
    """Component sums and part counts of every entry, by their place in one long row."""
    parts, entries, length = book.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, length + 1), dtype=np.int64)
        for batch in batches:
            vectors, to_pivots = _read(batch, book.shape, pivots.shape[1])
            codes, _ = nearest(vectors, to_pivots, book, pivots)
            for part in range(parts):
                total[part, :, length] += np.bincount(codes[:, part], minlength=entries)
                for at in range(length):
                    total[part, :, at] += np.bincount(codes[:, part], vectors[:, part, at],
                                                      entries).astype(np.int64)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])],
                                         names=["place", "value"])

    rows = (prepared.select("parts", "to_pivots").mapInArrow(add, "place long, value long")
            .groupBy("place").agg(F.sum("value").alias("value")))
    return {r.place: r.value for r in rows.collect()}


def _read(batch: pa.RecordBatch, shape: tuple, pivots: int) -> tuple[np.ndarray, np.ndarray]:
    return (batch["parts"].flatten().to_numpy().astype(np.int64).reshape(-1, shape[0], shape[2]),
            batch["to_pivots"].flatten().to_numpy().reshape(-1, shape[0], pivots))


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> DataFrame:
    """Compress vectors to one codebook entry per part.

    Components are scaled by ``SCALE`` and rounded down.  Codebooks start as the
    vectors with the smallest ids, and are moved ``rounds`` times to the means
    of the parts nearest to them, rounded down.  Returns per vector: the id,
    ``code`` (two hex digits a part), ``error`` (squared distance to the coded
    vector), ``label_error`` (sum over its label, null being one) and
    ``codebooks_sha256`` (of all entries, written as decimal numbers).

    Left out are vectors that are null, hold null, infinite or undefined
    components or components of ``LARGEST`` or more, that do not split into
    ``parts``, or that differ in length from the one with the smallest id.
    Repeated rows are coded once each; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.size(vector) > 0) & (F.size(vector) % parts == 0) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          vector.alias("vector")).where(sound)
    length = kept.agg(F.min_by(F.size("vector"), F.struct("id", "vector"))).first()[0] or parts
    kept = kept.where(F.size("vector") == length)
    start = kept.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    book = np.ascontiguousarray(_integers(start, parts).transpose(1, 0, 2))
    pivots = pivots_of(book) if len(start) else np.zeros((parts, 1, length // parts), dtype=np.int64)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ints = _integers(batch["vector"], parts)
            far = pivot_distances(ints, pivots) if len(ints) else np.zeros(0, np.float32)
            lists = [pa.ListArray.from_arrays(np.arange(len(ints) + 1, dtype=np.int32) * width, flat)
                     for flat, width in ((pa.array(ints.ravel().astype(np.int32)), length),
                                         (pa.array(far.ravel()), parts * pivots.shape[1]))]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], *lists],
                                             names=["id", "label", "parts", "to_pivots"])

    facts = [kept.schema["id"], kept.schema["label"]]
    prepared = stored(kept.mapInArrow(prepare, StructType([
        *facts, StructField("parts", ArrayType(IntegerType())),
        StructField("to_pivots", ArrayType(FloatType()))])), "vector-parts")
    for _ in range(rounds if len(start) else 0):
        total = np.zeros(book.size // book.shape[2] * (book.shape[2] + 1), dtype=np.int64)
        sums = _sums(prepared, book, pivots)
        total[list(sums)] = list(sums.values())
        total = total.reshape(*book.shape[:2], -1)
        count = total[..., -1:]
        book = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), book)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest(*_read(batch, book.shape, pivots.shape[1]), book, pivots)
            text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], pa.array(text, pa.string()), pa.array(errors.sum(1))],
                names=["id", "label", "code", "error"])

    coded = stored(prepared.mapInArrow(code, StructType([
        *facts, StructField("code", StringType()), StructField("error", LongType())])), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    return (coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_col), "code", "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
