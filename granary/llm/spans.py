"""Positions of regular expression matches as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 256
CONTEXT = 24


def _running(values: Column) -> Column:
    """Running sums of a short integer array."""
    empty = F.array().cast("array<int>")
    start = F.struct(F.lit(0).alias("sum"), empty.alias("out"))
    return F.aggregate(values, start, lambda a, x: F.struct(
        (a["sum"] + x).alias("sum"), F.concat(a["out"], F.array(a["sum"] + x)).alias("out")),
        lambda a: a["out"])


def running_sums(values: Column) -> Column:
    """Running sums of an integer array, chunk by chunk so that long ones stay cheap."""
    last = F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / CHUNK).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), last), lambda c: F.slice(values, c * CHUNK + 1, F.lit(CHUNK)))
    sums = F.transform(chunks, _running)
    # Both arrays are arguments and not used inside the function, which would
    # work them out again for every element.
    ends = _running(F.transform(sums, lambda s: F.coalesce(F.try_element_at(s, F.lit(-1)), F.lit(0))))
    return F.flatten(F.zip_with(sums, ends, lambda s, end: F.transform(
        s, lambda x: x + end - F.try_element_at(s, F.lit(-1)))))


def with_matches(df: DataFrame, text: str, patterns: dict[str, str], only: dict[str, Column]) -> DataFrame:
    """Add an array per pattern: its leftmost non-overlapping matches in ``text``.

    Each match is a struct of ``start`` and ``end`` (in code points, end
    exclusive), ``value``, and up to ``CONTEXT`` characters ``before`` it.
    ``only`` says where a pattern can match at all; other rows get no matches
    without a search.  The text between matches gives their positions.
    """
    names, kept = list(patterns), df.columns
    found = df.select("*", *[c for n in names for c in (
        F.when(only[n], F.split(text, patterns[n])).alias(f"{n}_gaps"),
        F.when(only[n], F.regexp_extract_all(text, F.lit(patterns[n]), F.lit(0))).alias(f"{n}_values"))])
    steps = [F.zip_with(f"{n}_gaps", F.concat(F.array(F.lit("")), F.col(f"{n}_values")),
                        lambda g, v: F.char_length(g) + F.char_length(v)).alias(f"{n}_steps")
             for n in names]
    placed = found.select("*", *steps).select(
        "*", *[F.when(F.size(f"{n}_values") > 0, running_sums(F.col(f"{n}_steps"))).alias(f"{n}_starts")
               for n in names])

    def matches(n: str) -> Column:
        gaps, starts = F.col(f"{n}_gaps"), F.col(f"{n}_starts")
        spans = F.transform(f"{n}_values", lambda v, i: F.struct(
            F.get(starts, i).alias("start"), (F.get(starts, i) + F.char_length(v)).alias("end"),
            v.alias("value"), F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before")))
        return F.coalesce(spans, F.array().cast(
            "array<struct<start:int,end:int,value:string,before:string>>")).alias(n)
    return placed.select(*kept, *map(matches, names))


def joined(spans: Column) -> Column:
    """Spans (start, rank, kind, end) as ``kind:start:end`` in that order, by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
