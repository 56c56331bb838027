"""Repeated lines, vector codes and phrases against plain versions of their results.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from granary.llm import phrases, repeated_lines, vector_codes

SPACES = " \t\n\x0b\x0c\r"
UPPER = re.compile("[A-Z]+")


def _lower(text: str) -> str:
    return UPPER.sub(lambda m: m[0].lower(), text)


# ------------------------------------------------------------ repeated lines

LINES = ["All rights reserved.", "  ALL rights reserved.\t", "short", "short", "", "Über uns und mehr",
         "über uns und mehr", "a line of its own", "another line here", "exactly 10", "nine char", "\x0bexactly 10\r"]


def _line_docs() -> list[tuple]:
    rng = random.Random(3)
    docs = [(i, "\n".join(rng.choices(LINES, k=rng.randint(1, 6))), "x", b"") for i in range(5, 60)]
    docs += [(1, None, "x", b""), (2, "", "x", b""), (3, "\n\n", None, b""), (4, "only here, twice\nonly here, twice", "x", b""),
             (60, "L" * 200_000 + "\nshort", "x", b""), (61, "l" * 200_000, "x", b""), (62, LINES[0] + "\n" + LINES[0], "x", b"")]
    return docs + docs[:3]


def _expected_lines(docs: list[tuple]) -> list[tuple]:
    holders = defaultdict(set)
    for key, text, *_ in docs:
        for line in (text or "").split("\n"):
            holders[_lower(line.strip(SPACES))].add(key)
    out = []
    for key, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(line.strip(SPACES)) < 10
                or min(holders[_lower(line.strip(SPACES))]) == key]
        out.append((key, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


# Columns "id", "row" and "line" clash with names that the operator uses itself.
LINE_SCHEMA = "doc_id long, text string, row string, line binary"


@pytest.mark.parametrize("segment_limit", [64, 1])
def test_repeated_lines(spark, monkeypatch, segment_limit):
    docs = _line_docs()
    if segment_limit == 1:    # many segments, looked up one by one
        monkeypatch.setattr(repeated_lines, "BITS_PER_LINE", 200_000)
        monkeypatch.setattr(repeated_lines, "SEGMENTS_AT_ONCE", 2)
    df = spark.createDataFrame(docs, LINE_SCHEMA).repartition(3)
    expected = _expected_lines(docs)
    got = repeated_lines.repeated_line_report(df).collect()
    assert sorted(map(tuple, got)) == sorted(
        (k, n, d, hashlib.sha256(t.encode()).hexdigest()) for k, n, d, t in expected)
    kept = repeated_lines.without_repeated_lines(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted((k, t) for k, _, _, t in expected)


def test_lines_of_rows_without_id_come_last_and_empty_tables_stay_empty(spark):
    df = spark.createDataFrame([(None, "one and the same", None, None), (9, "one and the same", None, None)], LINE_SCHEMA)
    assert {r.doc_id: r.n_dropped for r in repeated_lines.repeated_line_report(df).collect()} == {None: 1, 9: 0}
    assert repeated_lines.repeated_line_report(df.limit(0)).count() == 0


# -------------------------------------------------------------- vector codes

def _expected_codes(rows: list[tuple], parts: int, entries: int, rounds: int):
    rows = sorted((k, [int(np.floor(x * 256)) for x in v], label) for k, v, label in rows)
    size = len(rows[0][1]) // parts
    cut = [[tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for _, v, _ in rows]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut:
                members[near(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*members[i])) if i in members else entry
                        for i, entry in enumerate(book)]
    codes = [[near(v[p], books[p]) for p in range(parts)] for v in cut]
    of_label = Counter()
    for (_, _, label), code in zip(rows, codes):
        of_label[label] += sum(e for e, _ in code)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(k, "".join(f"{i:02x}" for _, i in code), sum(e for e, _ in code), of_label[label], digest)
            for (k, _, label), code in zip(rows, codes)]


def test_vector_codes(spark):
    rng = np.random.default_rng(2)
    vectors = [(int(i), [float(np.float32(x)) for x in rng.normal(size=8) * rng.choice([.01, 1, 40])],
                None if i % 7 == 0 else int(i % 3)) for i in range(300)]
    # Equal vectors, also among the first entries, and coarse ones with many ties.
    vectors += [(-1, vectors[0][1], 1), (-2, vectors[0][1], 1), (900, vectors[9][1], None)]
    vectors += [(1000 + i, [float(x) / 256 for x in rng.integers(-2, 3, 8)], 5) for i in range(200)]
    odd = [(2000, None, 1), (2001, [1.0] * 7 + [None], 1), (2002, [float("nan")] * 8, 1),
           (2003, [float("-inf")] + [0.0] * 7, 1), (2004, [], 1), (2005, [0.0] * 12, 1)]
    schema = "vec_id long, embedding array<float>, label int"
    df = spark.createDataFrame(vectors + odd, schema).repartition(3)
    got = vector_codes.vector_codes(df, parts=4, entries=16)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(_expected_codes(vectors, 4, 16, 2))
    few = df.where("vec_id < 3")
    assert sorted(map(tuple, vector_codes.vector_codes(few, parts=4).collect())) == sorted(
        _expected_codes([v for v in vectors if v[0] < 3], 4, 64, 2))
    assert vector_codes.vector_codes(df.where("vec_id = 2000")).count() == 0


def test_bounds_over_pivots_spare_most_distances():
    """Entries whose lower bound exceeds the best distance are never evaluated."""
    rng = np.random.default_rng(4)
    vectors = rng.integers(-300, 300, (500, 2, 4))
    book = np.ascontiguousarray(vectors[:64].transpose(1, 0, 2))
    pivots = vector_codes.pivots_of(book)
    codes, errors = vector_codes.nearest(vectors, vector_codes.pivot_distances(vectors, pivots), book, pivots)
    plain = ((vectors[:, :, None] - book[None]) ** 2).sum(3)
    assert (codes == plain.argmin(2)).all() and (errors == plain.min(2)).all()


# ------------------------------------------------------------------- phrases

def _phrase_docs() -> list[tuple]:
    rng = random.Random(8)
    texts = []
    for _ in range(160):
        words = [rng.choice("the of and New York City stock market new san josé in a".split()) for _ in range(60)]
        for at in range(0, 50, 9):
            words[at:at + 3] = rng.choice([["New", "York", "City"], ["stock", "\t", "market"], ["by", "and", "large"]])
        text = " ".join(w + rng.choice(["", "", "", ".", ", ", "\n", "  "]) for w in words)
        texts.append((text, rng.choice(["en", "en", "de", None, "und"])))
    texts += [(None, "en"), ("", "en"), ("  ", None), ("one", "xx"), ("go go " * 3000, "en"), (" a the a the", "en")]
    return [(i, t, lang, "x") for i, (t, lang) in enumerate(texts)]


def _expected_phrases(docs: list[tuple], min_count: int, max_words: int, top: int) -> list[tuple]:
    f, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in frequent.items() for i, j in itertools.combinations(range(len(p) + 1), 2)
                  if j - i < len(p) and counts[p[i:j]] <= a}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("max_states", [1 << 25, 300])
def test_collocations(spark, max_states):
    docs = _phrase_docs()
    # The last column clashes with a name that the operator uses itself.
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string, phrase string").repartition(3)
    got = phrases.collocations(df, min_count=5, top=150, max_states=max_states)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = _expected_phrases(docs, 5, 5, 150)
    assert len(expected) > 300
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_collocations_without_frequent_words(spark):
    df = spark.createDataFrame([(1, "a b c", "en")], "doc_id long, text string, lang string")
    assert phrases.collocations(df).count() == 0
    assert phrases.collocations(df.limit(0)).count() == 0


def test_trie_finds_exactly_its_phrases():
    rng = np.random.default_rng(1)
    trie = phrases.Trie(40)
    pairs = np.unique(rng.integers(1, 41, (500, 2)), axis=0)
    trie.grow(pairs[:, 0].astype(np.int32), pairs[:, 1].astype(np.int32))
    ids = rng.integers(0, 41, 5000).astype(np.int32)
    known = set(map(tuple, pairs.tolist()))
    states = trie.states(ids, 2)
    assert [(a, b) in known for a, b in zip(ids.tolist(), ids[1:].tolist())] == (states > 0).tolist()
    before, last = trie.parents(states[states > 0])
    assert (before == ids[:-1][states > 0]).all() and (last == ids[1:][states > 0]).all()


def test_trie_keeps_every_phrase_of_many_words():
    rng = np.random.default_rng(1)
    words = 5000
    share = 1 / np.arange(1, words + 1)
    pairs = np.unique(rng.choice(words, (20 * words, 2), p=share / share.sum()) + 1, axis=0).astype(np.int32)
    trie = phrases.Trie(words)
    trie.grow(pairs[:, 0], pairs[:, 1])
    assert (trie.check[trie.base[pairs[:, 0]] + pairs[:, 1]] == pairs[:, 0]).all()
