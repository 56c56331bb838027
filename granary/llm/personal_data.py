"""Personal data in texts: strict patterns plus boosted candidates.

Strict patterns with their checks (number ranges, check digits) always count.
Loose patterns propose further spans that overlap them or fail their checks.
Boosted trees judge these by format.  They learn from the corpus itself, where
a candidate that a strict pattern confirms is an example of its kind and any
other that could be of that kind is unlabelled: it may be personal data that
the pattern misses, such as a phone number without its country code.  So the
trees see neither country codes nor exact digit counts, and a format is judged
by how its confirmed share compares with that of the surest formats, not by
the share itself.  Everything runs as Spark column expressions.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.boosting import Cell, Tree, boost, confirmed_share, threshold
from granary.llm.spans import joined, with_matches
from granary.llm.tables import stored

# A match can only begin where a run of its first characters begins or where
# the last match ended, so the search skips other places in long runs.
# Repeated groups are possessive: others recurse once per repetition and
# overflow the stack on a long run.
_RUN = r"(?:(?<![{0}])|\G)"
STRICT = {
    "email": _RUN.format(r"A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++",
    "ip": _RUN.format("0-9") + r"[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "address": _RUN.format(r"^\s@") + r"[^\s@]++(?:@|[(\[]at[)\]])[^\s@]++",
    "number": r"\+?[(0-9][0-9().,/\x20-]{5,40}[0-9]",
}
CUES = r"(?i)(mail|contact|tel|phone|call|mobil|fax|card|visa|iban|account|passport|addr|\bip)\W*$"
BLOCK = 256          # spans that are searched together
PRECISION = 0.95     # share of personal data, as estimated, from which candidates are reported
# Per candidates without and with a cue before them: the part of the confirmed
# ones that makes up the surest formats, and the confirmed share these need.  A
# cue is evidence by itself; without one, a common format may be chance.
SUREST = {False: (0.5, 0.2), True: (0.9, 0.0)}
FEATURES = ("size", "others", "marks", "dots", "groups", "last")
COUNTRY = r"^\+([0-9]{1,3}(?![0-9])[\x20.-]*)?"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends with its Luhn check digit."""
    places = F.split(F.reverse(digits), "")
    sums = F.aggregate(F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda a, x: a + x)
    return sums % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        return F.char_length(_digits(value)).between(14, 19) & luhn(_digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(10, 15)
    return F.lit(True)


def _strict_spans(rank: int, kind: str) -> Column:
    """The matches in column ``kind`` that pass its checks, as spans."""
    passing = F.filter(kind, lambda m: _passes(kind, m["value"]))
    return F.transform(passing, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
        m["end"].alias("end")))


def _count(value: Column, pattern: str, most: int) -> Column:
    return F.least(F.char_length(F.regexp_replace(value, pattern, "")), F.lit(most))


def _in_blocks(spans: Column) -> Column:
    """Spans in order, in blocks with their common start and end.

    A search for overlaps skips whole blocks, so that a text with very many
    spans, such as a server log, stays cheap.
    """
    ordered, last = F.array_sort(spans), F.floor(F.size(spans) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(ordered, i * BLOCK + 1, F.lit(BLOCK)))
    return F.transform(blocks, lambda b: F.struct(
        F.array_min(b["start"]).alias("start"), F.array_max(b["end"]).alias("end"), b.alias("spans")))


def _possible(loose: str, value: Column, cue: Column) -> Column:
    """The ranks of the strict kinds that a loose match could be."""
    if loose == "address":
        return F.array(F.lit(0))
    n = F.char_length(_digits(value))
    # National numbers are shorter.  A bare run of digits looks like any number.
    phone = n.between(7, 15) & (cue | value.rlike("[^0-9]"))
    tests = {"ip": _passes("ip", value), "card": _passes("card", value), "phone": phone}
    return F.array_compact(F.array(*[F.when(tests[kind], rank) for rank, kind in enumerate(STRICT) if kind in tests]))


def _candidate(match: Column, number: int, strict: Column) -> Column:
    """A loose match with whole-number features, and the kinds it is or could be.

    ``confirmed`` is the rank of a strict span, from those in blocks, that it overlaps.
    """
    value, cue = match["value"], match["before"].rlike(CUES)
    bare = F.regexp_replace(value, COUNTRY, "")

    def meets(s: Column) -> Column:
        return (s["start"] < match["end"]) & (match["start"] < s["end"])
    near = F.filter(strict, lambda b: F.coalesce(meets(b), F.lit(False)))
    ranks = F.flatten(F.transform(near, lambda b: F.transform(F.filter(b["spans"], meets), lambda s: s["rank"])))
    confirmed = F.array_min(ranks)
    return F.struct(
        match["start"].alias("start"), match["end"].alias("end"), F.lit(number).alias("loose"),
        confirmed.alias("confirmed"), _possible([*LOOSE][number], value, cue).alias("possible"), cue.alias("cue"),
        F.floor(_count(bare, "[^0-9]", 20) / 3).cast("int").alias("size"),
        _count(bare, "[0-9]", 8).alias("others"), _count(bare, "[^,/]", 2).alias("marks"),
        _count(bare, "[^.]", 4).alias("dots"),
        F.least(F.size(F.split(bare, "[^0-9]+")), F.lit(6)).alias("groups"),
        F.char_length(F.regexp_extract(bare, "[0-9]{0,5}$", 0)).alias("last"))


def _proposals(number: int, kind: str) -> Column:
    return F.transform(kind, lambda m: _candidate(m, number, F.col("blocks")))


def find_candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, base, candidates) of every whole text: strict spans and judged proposals."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digit, at = F.col("text").rlike("[0-9]"), F.col("text").contains("@")
    only = {"email": at, "ip": digit, "card": digit, "phone": digit,
            "address": at | F.col("text").rlike(r"[(\[]at[)\]]"), "number": digit}
    found = with_matches(texts, "text", STRICT | LOOSE, only).drop("text")
    strict = [_strict_spans(rank, kind) for rank, kind in enumerate(STRICT)]
    based = found.select("id", F.concat(*strict).alias("base"), *LOOSE)
    based = based.select("*", _in_blocks(F.col("base")).alias("blocks"))
    proposed = [_proposals(number, kind) for number, kind in enumerate(LOOSE)]
    return based.select("id", "base", F.concat(*proposed).alias("candidates"))


def learn_candidates(found: DataFrame) -> dict[int, tuple[list[Tree], dict[bool, float]]]:
    """Per strict kind, by rank: boosted trees and their thresholds without and with a cue.

    The driver gets one count per combination of features, whose ranges are fixed.
    """
    rows = found.select((F.pmod(F.xxhash64("id"), F.lit(3)) == 0).alias("aside"), F.explode("candidates").alias("c"))
    names = ["aside", "loose", "confirmed", "possible", "cue", *FEATURES]
    counts = rows.select("aside", "c.*").groupBy(*names).count().collect()
    learned = {}
    for rank in range(len(STRICT)):
        loose = 0 if rank == 0 else 1
        yes: dict[bool, Counter] = {False: Counter(), True: Counter()}
        no: dict[tuple[bool, bool], Counter] = {(a, c): Counter() for a in yes for c in yes}
        for row in counts:
            features = tuple(row[f] for f in FEATURES)
            if row["loose"] == loose and row["confirmed"] == rank:
                yes[row["aside"]][features] += row["count"]
            elif row["loose"] == loose and row["confirmed"] is None and rank in row["possible"]:
                no[row["aside"], row["cue"]][features] += row["count"]
        if not yes[False] or not yes[True]:
            continue
        trees = boost(_cells(yes[False], no[False, False] + no[False, True]))
        limits = {}
        for cue, (part, least) in SUREST.items():
            # Confirmed ones are examples of their format with or without a cue.
            cells = _cells(yes[True], no[True, cue])
            share = confirmed_share(trees, cells, part)
            limits[cue] = threshold(trees, cells, PRECISION * share) if share >= least else float("inf")
        learned[rank] = trees, limits
    return learned


def _cells(yes: Counter, no: Counter) -> list[Cell]:
    return [Cell(f, yes[f], no[f]) for f in sorted({*yes, *no})]


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's personal data: the id, ``base`` and ``added`` spans.

    A span is (start, rank, kind, end) in code points, end exclusive.  Added
    spans are of kind ``address`` or ``number`` and overlap no base span.
    Null and empty texts have none.
    """
    found = stored(find_candidates(docs, id_col, text_col), "candidates")
    learned = learn_candidates(found)

    def chosen(c: Column) -> Column:
        out = F.lit(False)
        for rank, (trees, limits) in learned.items():
            score = sum((t.column(lambda f: c[FEATURES[f]]) for t in trees[1:]), F.lit(trees[0].value))
            limit = F.when(c["cue"], limits[True]).otherwise(limits[False])
            out = out | (F.array_contains(c["possible"], rank) & (score >= limit))
        return c["confirmed"].isNull() & out
    names = F.array(*map(F.lit, LOOSE))
    added = F.transform(F.filter("candidates", chosen), lambda c: F.struct(
        c["start"].alias("start"), (c["loose"] + len(STRICT)).alias("rank"),
        F.get(names, c["loose"]).alias("kind"), c["end"].alias("end")))
    return found.select(F.col("id").alias(id_col), "base", added.alias("added"))


def redacted(docs: DataFrame, text_col: str, spans: str) -> DataFrame:
    """``docs`` with each span of the array column ``spans`` blotted out as ``[kind]``.

    Overlapping spans are replaced once, by the first.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    done = F.aggregate(F.array_sort(spans), start, lambda a, s: F.when(s["start"] >= a["at"], F.struct(
        s["end"].alias("at"), F.concat(a["out"], text.substr(a["at"] + 1, s["start"] - a["at"]),
                                       F.lit("["), s["kind"], F.lit("]")).alias("out"))).otherwise(a))
    rest = text.substr(done["at"] + 1, F.char_length(text))
    return docs.withColumn(text_col, F.when(F.size(spans) > 0, F.concat(done["out"], rest))
                           .otherwise(F.col(text_col)))


def personal_data_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts per strict kind, a digest of the strict spans, and all spans as text."""
    found = personal_spans(docs, id_col, text_col)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in STRICT]
    return found.select(id_col, *counts, F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        joined(F.concat("base", "added")).alias("spans"))
