"""Packing tokenized documents into fixed-length training sequences.

Documents are cut into pieces no longer than a sequence.  Pieces are dealt to
random groups of bounded size, and each group is packed by itself with
first-fit decreasing.  The first sequence with enough room is found by
descending a tournament tree, whose nodes hold the most room below them.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.tables import stored
from granary.session import short_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
GROUP_PIECES = 20_000
VOCABULARY = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary file.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

WHOLE = r"(?s:.+)"
# The tokenizer's own mark, one id even inside a text.
MARK = "<|endoftext|>"
# Runs of white space this long are one piece, and the split pattern would
# overflow the stack on them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

_encodings: dict[tuple[int, str], tiktoken.Encoding] = {}


def read_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The byte-level BPE ranks, from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def encoding(vocabulary: bytes, pattern: str = SPLIT) -> tiktoken.Encoding:
    """The tokenizer of a rank file, built once per process."""
    key = (zlib.crc32(vocabulary), pattern)
    if key not in _encodings:
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in vocabulary.splitlines() if line)}
        _encodings[key] = tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks,
                                            special_tokens={MARK: len(ranks)})
    return _encodings[key]


def token_ids(text: str, pieces: tiktoken.Encoding, whole: tiktoken.Encoding) -> list[int]:
    """The token ids of a text of any length; ``whole`` takes a text as one piece."""
    ids: list[int] = []
    for number, part in enumerate(text.split(MARK)):
        if number:
            ids.append(pieces.encode_single_token(MARK))
        at = 0
        for run in LONG_SPACE.finditer(part):
            # The last space of a run belongs to the word that follows.
            end = run.end() - (run.end() < len(part))
            ids += pieces.encode_ordinary(part[at:run.start()]) + whole.encode_ordinary(part[run.start():end])
            at = end
        ids += pieces.encode_ordinary(part[at:])
    return ids


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each item's bin and offset; ``lengths`` are in descending order, at most ``capacity``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths.tolist():
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return np.array(bins, dtype=np.int64), np.array(offsets, dtype=np.int64)


PIECES = ("id long, start long, length long, ids_crc32 long, doc_tokens long")


def token_pieces(docs: DataFrame, id_col: str, text_col: str, vocabulary: bytes,
                 sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize every document, end it with ``END_TOKEN`` and cut it into pieces.

    All pieces of a document but its last fill a sequence.  One row per
    piece; ``ids`` holds its tokens if ``with_ids``, two bytes each, which a
    vocabulary of more than 65,536 tokens does not fit.
    """
    if with_ids and encoding(vocabulary).n_vocab > 1 << 16:
        raise ValueError("ids of a vocabulary of more than 65,536 tokens do not fit in two bytes")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = encoding(shared.value), encoding(shared.value, WHOLE)
        for batch in batches:
            rows: list[tuple] = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*token_ids(text or "", *tokenizers), END_TOKEN], dtype="<u4")
                for at in range(0, len(ids), sequence_tokens):
                    piece = ids[at:at + sequence_tokens]
                    row = (key, at, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                    rows.append((*row, piece.astype("<u2").tobytes()) if with_ids else row)
            columns = list(zip(*rows)) or [()] * (5 + with_ids)
            arrays = [pa.array(c, pa.int64()) for c in columns[:5]]
            names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                arrays.append(pa.array(columns[5], pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    pieces = (docs.select(F.col(id_col).cast("long"), F.col(text_col))
              .mapInArrow(cut, PIECES + (", ids binary" if with_ids else "")))
    with short_batches(docs.sparkSession):
        return stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces")


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         tokenizer_dir: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
         group_pieces: int = GROUP_PIECES, with_ids: bool = False) -> DataFrame:
    """Place every token of ``docs`` in exactly one training sequence.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` there.  Offsets
    have no gaps.  With ``with_ids`` the tokens follow as ``ids``
    (little-endian 16-bit integers).  A null or
    empty text is its end token alone; repeated rows are packed once each.
    """
    pieces = token_pieces(docs, id_col, text_col, read_vocabulary(tokenizer_dir),
                          sequence_tokens, with_ids)
    groups = max(1, -(-pieces.count() // group_pieces))

    def place(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["length", "piece_id"], ascending=[False, True])
        bins, offsets = first_fit_decreasing(items["length"].to_numpy(), sequence_tokens)
        return items.assign(sequence_id=items["bucket"] * (1 << 32) + bins, offset=offsets)

    slim = pieces.drop("ids").withColumn("bucket", F.pmod(F.xxhash64("piece_id"), F.lit(groups)))
    placed = slim.groupBy("bucket").applyInPandas(
        place, PIECES + ", piece_id long, bucket long, sequence_id long, offset long")
    if with_ids:
        placed = placed.join(pieces.select("piece_id", "ids"), "piece_id")
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                         "sequence_id", "offset", *["ids"] * with_ids)
