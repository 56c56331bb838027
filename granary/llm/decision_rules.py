"""Learned quality rules: an ordered list of readable threshold conditions.

Text statistics of labelled documents are reduced to counts per combination
of value ranges.  Sequential covering then learns one rule after another:
a conjunction of thresholds grows until it covers hardly any good document,
loses the conditions that do not hold up on rows set aside, and takes what it
covers out of the counts.  The rules become one Spark CASE expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.tables import NOT_SPACE, stored, words

# Rules test these rates, which do not depend on a text's length.
RATES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_count": "double(n_words)",
}
RANGES = 12          # value ranges per rate; their combinations bound what is collected
MAX_LABELLED = 100_000
MIN_COVERED = 5      # documents a rule must cover
MIN_PRECISION = 0.8  # share of bad documents among those it covers


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every whole text.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words inside three-word windows that occur again in
    the text) and ``n_lines``.  Null and empty texts have zeros.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    split = docs.select(F.col(id_col), words(text).alias("w"), lines.alias("lines"),
                        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"))
    windows = split.withColumn("windows", F.expr(
        "transform(slice(w, 1, greatest(size(w) - 2, 0)), (x, i) -> xxhash64(x, w[i + 1], w[i + 2]))"))
    # Where a window occurs again, equal windows lie side by side once sorted.
    keys = windows.withColumn("keys", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.expr("transform(windows, (x, i) -> struct(x as hash, i as place))"))))
    again = keys.withColumn("again", F.sort_array(F.expr(
        "transform(filter(keys, (k, i) -> k.hash = get(keys, i + 1).hash"
        " or k.hash = get(keys, i - 1).hash), k -> k.place)")))
    covered = ("aggregate(transform(again, (p, i) -> bigint(least(3, coalesce(get(again, i + 1) - p, 3)))),"
               " 0L, (a, b) -> a + b)")
    return again.select(
        id_col, F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.expr(covered), F.lit(0)).alias("n_repeat_words"), F.size("lines").cast("long").alias("n_lines"))


def base_failed() -> Column:
    """Too short, or mostly repeated: dropped before any learned rule."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    rate: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.rate} {'>' if self.above else '<='} {self.limit:.6g}"

    def column(self) -> Column:
        value = F.expr(RATES[self.rate])
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


@dataclass
class _Cell:
    """Labelled documents whose rates fall into the same ranges."""
    ranges: dict[str, int]
    bad: float
    good: float


def _totals(cells: Sequence[_Cell]) -> tuple[float, float]:
    return sum(c.bad for c in cells), sum(c.good for c in cells)


def _covers(rule: Rule, limits: dict[str, list[float]]):
    """A test of cells; every limit is a boundary between ranges."""
    tests = [(c.rate, c.above, limits[c.rate].index(c.limit)) for c in rule]
    return lambda cell: all((cell.ranges[r] > at) == above for r, above, at in tests)


def _grow(cells: list[_Cell], limits: dict[str, list[float]]) -> Rule:
    """Add the condition of highest information gain until none helps."""
    rule: Rule = ()
    while True:
        bad, good = _totals(cells)
        if not bad or not good:
            return rule
        best, gain = None, 0.0
        for rate, bounds in limits.items():
            for limit in bounds:
                for above in (True, False):
                    one = Condition(rate, above, limit)
                    b, g = _totals([c for c in cells if _covers((one,), limits)(c)])
                    if b and (value := b * (log2(b / (b + g)) - log2(bad / (bad + good)))) > gain + 1e-9:
                        best, gain = one, value
        if best is None:
            return rule
        rule = (*rule, best)
        cells = [c for c in cells if _covers((best,), limits)(c)]


def _prune(rule: Rule, cells: list[_Cell], limits: dict[str, list[float]]) -> Rule:
    """The leading conditions that do best on rows not used to grow the rule."""
    def worth(part: Rule) -> float:
        bad, good = _totals([c for c in cells if _covers(part, limits)(c)])
        return (bad - good) / (bad + good + 1)
    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth)


def cover(grow: list[_Cell], prune: list[_Cell], limits: dict[str, list[float]]) -> list[Rule]:
    """Sequential covering: rules for bad documents, in the order they were found."""
    rules: list[Rule] = []
    while rule := _grow(grow, limits):
        rule = _prune(rule, prune, limits)
        test = _covers(rule, limits)
        bad, good = _totals([c for c in (*grow, *prune) if test(c)])
        if bad + good < MIN_COVERED or bad < MIN_PRECISION * (bad + good):
            break
        rules.append(rule)
        grow, prune = ([c for c in cells if not test(c)] for cells in (grow, prune))
    return rules


def learn_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn rules for label 0 from the statistics of labelled documents.

    Only documents that pass the base conditions count; of more than
    ``max_labelled`` those with the lowest hashes are taken.  What reaches the
    driver are counts per combination of ranges, at most one for each of them.
    """
    known = (labels.where(F.col(label_col).isNotNull())
             .select(F.col(id_col), (F.col(label_col) == 0).alias("bad")))
    rates = [F.expr(text).alias(rate) for rate, text in RATES.items()]
    rows = (statistics.where(~base_failed()).join(known, id_col)
            .orderBy(F.xxhash64(id_col), id_col).limit(max_labelled)
            .select("bad", (F.pmod(F.xxhash64(id_col), F.lit(3)) == 0).alias("aside"), *rates))
    rows = stored(rows, "labelled-statistics")
    # Good and bad documents each propose quantiles.  Bounds lie midway between
    # neighbours, which keeps them clear of the documents on either side.
    shares = [k / RANGES for k in range(RANGES + 1)]
    wanted = [F.percentile_approx(F.when(F.col("bad") == side, F.col(r)), shares).alias(f"{r}_{side}")
              for r in RATES for side in (True, False)]
    found = rows.agg(*wanted).first()
    points = {r: sorted({*(found[f"{r}_True"] or []), *(found[f"{r}_False"] or [])}) for r in RATES}
    limits = {r: [(a + b) / 2 for a, b in zip(x, x[1:])] for r, x in points.items()}
    ranges = [sum((F.col(r) > x).cast("int") for x in limits[r]).alias(r) if limits[r]
              else F.lit(0).alias(r) for r in RATES]
    counts = rows.select("aside", "bad", *ranges).groupBy("aside", "bad", *RATES).count().collect()
    sides: dict[bool, list[_Cell]] = {False: [], True: []}
    for row in counts:
        sides[row["aside"]].append(_Cell({r: row[r] for r in RATES}, row["count"] * row["bad"],
                                         row["count"] * (not row["bad"])))
    return cover(sides[False], sides[True], limits)


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that holds (from 1), 0 if none does."""
    out = F.lit(0)
    for number, rule in reversed([*enumerate(rules, 1)]):
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        out = F.when(test, number).otherwise(out)
    return out


def judged_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Statistics of every document, and whether it is kept.

    ``base_failed`` marks texts that are too short or repeat themselves;
    ``rule`` is the learned rule that drops a document, in words (null: none),
    and ``kept`` is true if neither does.  Without labels only the base
    conditions apply.
    """
    statistics = stored(text_statistics(docs, id_col, text_col), "text-statistics")
    rules = learn_rules(statistics, labels, id_col)
    names = F.array(F.lit(None).cast("string"), *[F.lit(" and ".join(map(str, r))) for r in rules])
    judged = statistics.withColumn("base_failed", base_failed()).withColumn(
        "rule", F.when(~F.col("base_failed"), F.get(names, verdict(rules))))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")
