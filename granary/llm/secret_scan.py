"""Secrets in texts and code: known forms plus compression novelty.

Known forms always count.  Beyond them, a candidate near a sensitive word is
appended to the text around it and compressed with a dictionary of ordinary
identifiers.  Names and words add few bytes, as the dictionary or the
surroundings hold them already; keys and passwords do not compress.  Long
words of letters only hardly compress either, so such candidates must also be
new to a larger dictionary, the word pieces of the tokenizer's vocabulary.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.packing import encoding, read_vocabulary
from granary.llm.spans import joined
from granary.llm.tables import stored
from granary.session import short_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("assign", "access", "hex", "novel")
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{12,}")
SENSITIVE = ("key", "secret", "token", "pass", "auth", "credential", "private", "bearer", "signature")
CUE = re.compile("|".join(SENSITIVE), re.I)
REACH = 48           # characters between a sensitive word and a candidate, at most
AROUND = 400         # characters of surrounding text
NOVELTY = 0.6        # added bytes per character from which a candidate is reported
PIECES = 0.5         # word pieces per letter from which letters are no word
# Ordinary names in code and settings.
IDENTIFIERS = (
    "self return import from class def function public private static final void string int const let var "
    "null none true false if else for while try except catch throw new this super async await get set add "
    "remove update delete create read write open close file path name value key index item list map array "
    "config settings environment default localhost http https www com org net example user username account "
    "password passwd secret token api_key apikey access_key client_id client_secret authorization bearer "
    "credentials private_key public_key signature session cookie request response header content type "
    "application json text html utf-8 encoding version number count total size length start end begin "
    "changeme placeholder your_password_here your_token_here your_api_key_here undefined required optional "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000 1234567890 --------")


class Novelty:
    """Marginal compressed size against a dictionary and the text around."""

    def __init__(self, vocabulary: bytes, identifiers: str = IDENTIFIERS) -> None:
        self.vocabulary = vocabulary
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=primed)

    def __call__(self, around: str, candidate: str) -> float:
        """Bytes that the candidate adds, per character."""
        alone = around.encode()
        size = len(self.compressor.compress(alone + candidate.encode())) - len(self.compressor.compress(alone))
        return size / len(candidate)

    def is_word(self, letters: str) -> bool:
        """Whether few word pieces make up the letters, as in words of most languages."""
        pieces = encoding(self.vocabulary).encode_ordinary(" " + letters.lower())
        return len(pieces) < PIECES * len(letters)


def secret_spans(text: str, novelty: Novelty) -> list[tuple[int, int, str, int]]:
    """All spans (start, rank, kind, end) of a text, in code points, end exclusive."""
    folded = text.lower()
    found: list[tuple[int, str, int]] = []
    if any(w in folded for w in WORDS):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    if any(w in folded for w in SENSITIVE):
        known = sorted((a, b) for a, _, b in found)
        at = 0
        for m in CANDIDATE.finditer(text):
            while at < len(known) and known[at][1] <= m.start():
                at += 1
            if at < len(known) and known[at][0] < m.end():
                continue
            if not CUE.search(text, max(0, m.start() - REACH), m.start()):
                continue
            if m[0].isalpha() and (m[0].isupper() or m[0][1:].islower()) and novelty.is_word(m[0]):
                continue
            around = text[max(0, m.start() - AROUND):m.start()] + text[m.end():m.end() + AROUND]
            if novelty(around, m[0]) >= NOVELTY:
                found.append((m.start(), "novel", m.end()))
    return sorted((start, KINDS.index(kind), kind, end) for start, kind, end in found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and its secret ``spans``: (start, rank, kind, end).

    ``assign``, ``access`` and ``hex`` are the known forms; ``novel`` spans
    overlap none of them.  Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary())

    @F.pandas_udf("array<struct<start:int,rank:int,kind:string,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        novelty, names = Novelty(shared.value), ("start", "rank", "kind", "end")
        return pd.Series([[dict(zip(names, s)) for s in secret_spans(t or "", novelty)] for t in texts])

    with short_batches(docs.sparkSession):
        return stored(docs.select(F.col(id_col), scan(F.col(text_col)).alias("spans")), "secrets")


def secret_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts per known form, a digest of their spans, and all spans as text."""
    found = find_secrets(docs, id_col, text_col)
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:3]]
    return found.select(id_col, *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
