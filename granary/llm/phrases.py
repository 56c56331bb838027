"""Collocations: phrases whose words occur together more often than apart.

A phrase can only be frequent if every part of it is.  Phrases are therefore
found level by level, one word longer each time.  The frequent phrases so far
form a double-array trie, which is broadcast; numpy advances the states of all
text positions through it at once.  A position becomes a candidate where the
phrase without its last word and the one without its first are both in the
trie.  Each task counts its candidates, the counts are summed over all tasks,
and those frequent enough become the next level of the trie.

Candidates are addressed as (state, next word) instead of being entered in the
trie beforehand: all pairs of frequent words would be too many to broadcast.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from granary.llm.tables import ascii_lower, stored
from granary.operators.joins import broadcast_if_small
from granary.session import short_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
MAX_STATES = 1 << 25         # of one trie: 256 MB
BUFFERED_POSITIONS = 8_000_000
BREAK = "\n"                 # stands between the pieces of a text


class Trie:
    """A double-array trie over word numbers from 1 to ``words``.

    The state after word w is w itself; the state after state s and word w is
    ``base[s] + w`` where ``check`` there is s.  State 0 is no phrase.
    """

    def __init__(self, words: int):
        self.words = words
        self.base = np.zeros(2 * words + 2, dtype=np.int32)
        self.check = np.full(2 * words + 2, -1, dtype=np.int32)

    def _extend(self, slots: int) -> None:
        self.base = np.concatenate([self.base, np.zeros(slots, dtype=np.int32)])
        self.check = np.concatenate([self.check, np.full(slots, -1, dtype=np.int32)])

    def grow(self, states: np.ndarray, words: np.ndarray) -> None:
        """Add the phrases that continue ``states`` with ``words``, all of a state at once."""
        if not len(states):
            return
        order = np.lexsort((words, states))
        words = words[order]
        parents, starts, fans = np.unique(states[order], return_index=True, return_counts=True)
        self._extend(3 * len(words) + self.words + 1)
        draw = np.random.default_rng(0)
        # Wide states come first, while there is much room.
        for at in np.argsort(-fans, kind="stable")[:int((fans > 1).sum())].tolist():
            mine = words[starts[at]:starts[at] + fans[at]]
            self._place(int(parents[at]), mine, draw)
        single = fans == 1
        free = self._free(int(single.sum()))
        self.base[parents[single]] = free - words[starts[single]]
        self.check[free] = parents[single]

    def _free(self, count: int) -> np.ndarray:
        usable = slice(self.words + 1, len(self.check) - self.words - 1)
        free = np.flatnonzero(self.check[usable] < 0)
        if len(free) < count:
            self._extend(count)
            return self._free(count)
        return free[:count] + self.words + 1

    def _place(self, parent: int, words: np.ndarray, draw: np.random.Generator) -> None:
        # The last words + 1 slots stay free: they are room for lookups, and for the
        # children of a state that fits nowhere else.
        for _ in range(16):
            bases = draw.integers(self.words, len(self.check) - 2 * self.words - 1, 64)
            fits = (self.check[bases[:, None] + words] < 0).all(1)
            if fits.any():
                base = int(bases[fits.argmax()])
                break
        else:
            base = len(self.check) - self.words - 1
            self._extend(self.words + 1 + 4 * len(words))
        self.base[parent] = base
        self.check[base + words] = parent

    def states(self, ids: np.ndarray, length: int) -> np.ndarray:
        """The state of the ``length`` words at every position, 0 if not in the trie."""
        states = ids
        for step in range(1, length):
            states = states[:-1]
            after = self.base[states] + ids[step:]
            states = np.where((self.check[after] == states) & (states > 0), after, 0)
        return states

    def parents(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state before each state of two words or more, and its last word."""
        before = self.check[states]
        return before, states - self.base[before]


def _tokens(text: Column) -> Column:
    """The words of a text in order, with ``BREAK`` between its pieces."""
    spaced = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), r"[.,;:!?\x0A-\x0D]+", f" {BREAK} ")
    return F.split(spaced, r"[\x20\x09]+")


def _hash(lang: Column, word: Column, salt: int) -> Column:
    return F.xxhash64(F.lit(salt), lang, word)


def _count_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """(lang, word, n, hash) of every distinct word, and the salt that keeps hashes apart."""
    words = (docs.select("lang", F.explode(_tokens(F.col("text"))).alias("word"))
             .where(~F.col("word").isin("", BREAK)).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    words, salt = stored(words, "words"), 0
    while True:
        hashed = words.withColumn("hash", _hash(F.col("lang"), F.col("word"), salt))
        if hashed.groupBy("hash").count().where("count > 1").isEmpty():
            return hashed, salt
        salt += 1


def _encode(docs: DataFrame, hashes: np.ndarray, salt: int) -> DataFrame:
    """The texts as arrays of word numbers: places in ``hashes`` from 1, 0 for other
    words and breaks, and 0 at each end."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            column = batch.column(0)
            wanted, ends = column.flatten().to_numpy(), np.cumsum(pc.list_value_length(column).to_numpy())
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            ids = np.where(known[at] == wanted, at + 1, 0).astype(np.int32)
            ids = np.insert(ids, ends, 0)
            offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(ids))], names=["ids"])

    hashed = docs.select(F.transform(_tokens(F.col("text")), lambda w: _hash(F.col("lang"), w, salt)).alias("h"))
    with short_batches(docs.sparkSession):
        return stored(hashed.mapInArrow(number, "ids array<int>"), "numbered-texts")


def _next_level(texts: DataFrame, trie: Trie, length: int, part: int, parts: int, min_count: int) -> DataFrame:
    """(state, word, n) of the frequent phrases of ``length`` words."""
    shared = texts.sparkSession.sparkContext.broadcast(trie)

    def summed(keys: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(keys), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, keys, held = shared.value, [], 0
        for batch in batches:
            ids = batch.column(0).flatten().to_numpy()
            if len(ids) < length:
                continue
            states, last = trie.states(ids, length - 1), ids[length - 1:]
            open_ = (states[:-1] > 0) & (last > 0)
            if parts > 1:
                # Phrases that start in another part's words are not in this trie.
                starts = ids[:len(last) + 1] % parts
                open_ &= (starts[:-1] == part) & ((states[1:] > 0) | (starts[1:] != part))
            else:
                open_ &= states[1:] > 0
            keys.append(states[:-1][open_].astype(np.int64) << 32 | last[open_])
            held += len(keys[-1])
            if held > BUFFERED_POSITIONS:
                yield summed(keys)
                keys, held = [], 0
        if held:
            yield summed(keys)

    counted = (texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
               .where(F.col("n") >= min_count))
    return stored(counted.select(F.shiftright("key", 32).cast("int").alias("state"),
                                 F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("word"), "n"), "frequent-phrases")


def _spelled(level: DataFrame, trie: Trie, length: int, vocabulary: pa.Table) -> DataFrame:
    """(lang, phrase, size, n) of the phrases of a level."""
    shared = level.sparkSession.sparkContext.broadcast((trie, vocabulary))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, words = shared.value
        for batch in batches:
            states, ids = batch["state"].to_numpy(), [batch["word"].to_numpy()]
            for _ in range(length - 2):
                states, last = trie.parents(states)
                ids.append(last)
            ids.append(states)
            spelled = [words["word"].take(pa.array(i - 1)).combine_chunks() for i in reversed(ids)]
            yield pa.RecordBatch.from_arrays(
                [words["lang"].take(pa.array(states - 1)).combine_chunks(),
                 pc.binary_join_element_wise(*spelled, " "),
                 pa.array(np.full(len(states), length, dtype=np.int32)), batch["n"]],
                names=["lang", "phrase", "size", "n"])
    return level.mapInArrow(spell, "lang string, phrase string, size int, n long")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                     max_states: int = MAX_STATES) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, size, n) of up to ``max_words`` words that occur
    ``min_count`` times, and all words per language (lang, total).

    ``docs`` has (lang, text).  What is broadcast is bounded by the words of
    the texts: one in ``min_count`` can be a frequent word.  Phrases are
    counted in as many parts, by their first word, as keep each trie within
    ``max_states`` even if every occurrence belonged to a frequent phrase.
    """
    words, salt = _count_words(docs)
    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("total")), "word-totals")
    frequent = words.where(F.col("n") >= min_count)
    vocabulary = frequent.orderBy("hash").toArrow()
    found = stored(frequent.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n"),
                   "frequent-words")
    if not len(vocabulary):
        return found, totals
    texts = _encode(docs, vocabulary["hash"].to_numpy(), salt)
    vocabulary = vocabulary.select(["lang", "word"]).combine_chunks()
    bound = sum(r.total for r in totals.collect()) * (max_words - 1) // min_count
    parts = -(-bound // max_states)
    for part in range(max(parts, 1)):
        trie = Trie(len(vocabulary))
        for length in range(2, max_words + 1):
            level = _next_level(texts, trie, length, part, parts, min_count)
            found = found.unionByName(_spelled(level, trie, length, vocabulary))
            added = level.select("state", "word").toArrow()
            if length == max_words or not len(added):
                break
            trie.grow(added["state"].to_numpy(), added["word"].to_numpy())
    return stored(found, "phrases"), totals


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP, max_states: int = MAX_STATES) -> DataFrame:
    """The ``top`` phrases of each language by how much they hold together.

    Words are lower-cased (A-Z) and do not reach over ``.,;:!?`` or line
    breaks.  A phrase found ``a`` times is cut in two at every place; parts
    found ``l`` and ``r`` times among ``n`` words give the score 1000 * a * n /
    (l * r), rounded down, and the lowest one counts.  Phrases that only occur
    inside one longer phrase are left out.  Ties go by ``a``, then by the
    phrase.  A null language is ``und``; null and empty texts have no words;
    repeated rows count each time; other columns are not looked at.
    """
    phrases, totals = frequent_phrases(
        docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), docs[text_col].alias("text")),
        min_count, max_words, max_states)
    counts = phrases.select("lang", "phrase", "n")
    cuts = (phrases.where("size > 1").withColumnRenamed("n", "a")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumns({"first": F.expr("substring_index(phrase, ' ', k)"),
                          "rest": F.expr("substring_index(phrase, ' ', k - size)")})
            .join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    cuts = stored(cuts, "phrase-cuts")
    # A phrase inside a longer one that is as frequent is inside one with a word more.
    covered = (cuts.where("l = a and k > 1").select("lang", F.col("first").alias("phrase"))
               .unionByName(cuts.where("r = a and size - k > 1").select("lang", F.col("rest").alias("phrase"))))
    score = F.expr("cast(a * 1000 as decimal(19, 0)) * cast(total as decimal(18, 0))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    best = (cuts.join(broadcast_if_small(totals), "lang").withColumn("score", score)
            .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("cut"))
            .join(covered.distinct(), ["lang", "phrase"], "left_anti").select("lang", "phrase", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                    F.col("total").alias("n"), "score"))
