"""A text quality classifier learned from positive and unlabelled documents.

Trusted good documents and a sample of unlabelled web text are enough: with
the share of good documents (the class prior) estimated, the risk of a
classifier on bad documents is its risk on unlabelled text minus that on the
good part.  Training minimises this unbiased estimate, kept from going below
zero.  Features describe the form of a text, not its language: how kinds of
characters follow each other, how much repeats, and how long things are.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.tables import stored
from granary.session import short_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRIOR_STEPS = 2
SAMPLE_ROWS = 20_000

# One kind per group of bytes; bytes outside all groups share the last kind.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
         b" \t\v\f\r", b"\n", b".,;:", b"!?", b"'\"()-", bytes(range(128, 256)))
_KIND = np.full(256, len(KINDS), dtype=np.uint8)
for _number, _group in enumerate(KINDS):
    _KIND[list(_group)] = _number
_N = len(KINDS) + 1


def features(text: str | None) -> np.ndarray:
    """The form of a text as numbers from 0 to about 1."""
    data = (text or "").encode()
    out = np.zeros(_N * _N + 6)
    if not data:
        return out
    kinds = _KIND[np.frombuffer(data, dtype=np.uint8)]
    pairs = np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_N * _N)
    out[:_N * _N] = np.sqrt(pairs / len(data))
    words, lines = data.split(), [x for x in data.split(b"\n") if x]
    out[_N * _N:] = (len(set(words)) / max(len(words), 1), len(set(lines)) / max(len(lines), 1),
                     np.log1p(len(words)) / 10, np.log1p(len(data) / max(len(words), 1)) / 5,
                     np.log1p(len(data) / max(len(lines), 1)) / 10,
                     sum(map(eq, words, words[1:])) / max(len(words), 1))
    return out


@dataclass
class QualityModel:
    """A linear model over standardised features."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        z = ((rows - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float,
        steps: int = 600, rate: float = 0.03, shrink: float = 1e-3) -> QualityModel:
    """Minimise the non-negative unbiased risk of a linear model.

    ``prior`` is the share of good rows among the unlabelled ones.
    """
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = [np.ones((len(x), x.shape[1] + 1)) for x in (good, unlabelled)]
    for z, x in ((p, good), (u, unlabelled)):
        np.subtract(x, mean, out=z[:, :-1])
        z[:, :-1] /= scale
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        sp, su = [1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u)]
        as_good = p.T @ (sp - 1) / len(p)              # logistic loss of the good as good
        bad_risk = -np.log1p(-su + 1e-9).mean() + prior * np.log1p(-sp + 1e-9).mean()
        as_bad = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        # Below zero the estimate overfits: step back on it alone.
        grad = prior * as_good + as_bad if bad_risk >= 0 else -as_bad
        grad[:-1] += shrink * w[:-1]
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, w)


def good_share(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """A cautious share of good rows among the unlabelled, from the scores of both.

    Above any threshold the unlabelled hold at least that share of what the
    good rows hold there, so the ratio of the two is an upper bound.  It is
    taken where it is lowest after a margin for chance.
    """
    at = np.unique(good)
    parts = [1 - np.searchsorted(np.sort(x), at) / len(x) for x in (good, unlabelled)]
    margin = sum(np.sqrt(np.log(40) / (2 * len(x))) for x in (good, unlabelled))
    best = ((parts[1] + margin) / parts[0]).argmin()
    return float(parts[1][best] / parts[0][best])


def fit_with_prior(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit the model together with the class prior, which no label tells.

    After the cautious estimate each model corrects the share: the unlabelled
    rows it takes for good, by the part of the known good ones that it finds.
    """
    first = fit(good, unlabelled, 0.5)
    prior = good_share(first.scores(good), first.scores(unlabelled))
    for _ in range(PRIOR_STEPS):
        model = fit(good, unlabelled, min(max(prior, 0.01), 0.99))
        found, taken = ((model.scores(x) >= 0.5).mean() for x in (good, unlabelled))
        prior = taken / found if found else prior
    return fit(good, unlabelled, min(max(prior, 0.01), 0.99))


def held_out(key: Column) -> Column:
    """Whether a document's labels are kept from training: a third of all ids."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _feature_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])
    return of(text)


def _matrix(rows: pa.Table) -> np.ndarray:
    """The features ``x`` of all rows as one matrix, without an object for each row."""
    return np.concatenate([c.flatten().to_numpy().reshape(len(c), -1) for c in rows["x"].chunks if len(c)])


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on at most ``sample_rows`` good and as many unlabelled documents.

    Both are drawn by hash from all documents that are not ``held_out``.  Where
    rows share an id, one of them stands for it.  Documents
    labelled as bad are not used, not even for the class prior.  Without good documents there is no model (None).
    """
    known = (labels.where(~held_out(F.col(id_col)) & (F.col(label_col) == 1))
             .select(F.col(id_col).alias("id"))
             .join(docs.select(F.col(id_col).alias("id")), "id", "left_semi"))
    open_ids = docs.select(F.col(id_col).alias("id")).where(~held_out(F.col("id")))
    draw = F.xxhash64("id")
    sample = (known.distinct().orderBy(draw, "id").limit(sample_rows)
              .withColumn("good", F.lit(True))
              .unionByName(open_ids.distinct().orderBy(draw, "id").limit(sample_rows)
                           .withColumn("good", F.lit(False))))
    # At most twice sample_rows ids, so the texts need no shuffle.
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), "id")
    with short_batches(docs.sparkSession):
        rows = (picked.select("id", "good", _feature_column(F.col("text")).alias("x"))
                .groupBy("id", "good").agg(F.min("x").alias("x")).toArrow())
    good, unlabelled = rows.filter(pc.field("good")), rows.filter(~pc.field("good"))
    del rows
    if not good.num_rows:
        return None
    good, unlabelled = _matrix(good), _matrix(unlabelled)
    return fit_with_prior(good, unlabelled)


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The score from 0 to 1; 1 for every text if there is no model."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.ones(len(texts)))
        return pd.Series(model.scores(np.array([features(t) for t in texts])))
    return of(text)


def scored_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Learn quality and score every document.

    Returns one row per input row: the id, ``held_out``, ``score`` (higher:
    better) and ``predicted`` (1 from a score of 0.5).  Null and empty texts
    are scored as texts without characters.
    """
    model = learn_quality(docs, labels, id_col, text_col)
    scored = docs.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"),
                         quality_score(F.col(text_col), model).alias("score"))
    with short_batches(docs.sparkSession):
        scored = stored(scored, "scores")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The documents that the learned classifier scores at 0.5 or more."""
    model = learn_quality(docs, labels, id_col, text_col)
    return docs.where(quality_score(F.col(text_col), model) >= 0.5)
