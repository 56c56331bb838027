"""Mixing sources to target weights by entropy balancing.

A mix should hold a target number of words of each source while changing as
few documents as possible.  With rates between 0 and ``MAX_COPIES``, the
rates of least relative entropy to "every document once" are exponentially
tilted by document size: rate / (MAX_COPIES - rate) is proportional to
exp(tilt * size), with one tilt per source.  The tilts solve a convex dual
whose gradient is the gap between the words taken and the target; Newton
steps find them for all sources at once.  Rates are then rounded to whole
copies around a threshold per source that brings the words taken to within
one document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from granary.llm.tables import stored, words
from granary.operators.joins import broadcast_if_small

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
STEEPEST = 1e4       # largest tilt, per mean document size
TOLERANCE = 1e-5     # of a source's target
NEWTON_STEPS = 60
BINS, ZOOMS = 1024, 4


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``most`` and ``target`` to one row per source (source, total, ...).

    Sources in code point order, null last, take ``weights`` in turn and share
    all words by them.  A share stops at ``MAX_COPIES`` times the source's
    words; what it leaves over goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = (totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn.cast("int")))
               .withColumn("most", F.col("total") * float(MAX_COPIES)))
    # Sources reach their limit in order of limit per weight.  While all before
    # it are limited, a source's level is what they leave, by remaining weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, so_far = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(
        Window.unboundedPreceding, 0)
    left = [F.sum(all_of).over(Window.partitionBy())
            - F.coalesce(F.sum(limited).over(before), F.lit(0.0))
            for all_of, limited in (("total", "most"), ("weight", "weight"))]
    leveled = weighed.withColumn("level", left[0] / left[1])
    free = F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))
    level = F.first(free, ignorenulls=True).over(so_far)
    return (leveled.withColumn("target", F.coalesce(level * F.col("weight"), F.col("most")))
            .drop("weight", "level"))


def _rate(tilt: Column, size: Column) -> Column:
    """The tilted rate: 1 without tilt, from 0 to ``MAX_COPIES``."""
    odds = F.exp(-F.greatest(F.least(tilt * size, F.lit(500.0)), F.lit(-500.0)))
    return MAX_COPIES / (1 + (MAX_COPIES - 1) * odds)


def _solve_tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``tilt`` per source that meets each of them.

    ``sizes`` has (key, size, n): documents of one size share a rate, so the
    steps run over counts and not over documents.  A Newton step that leaves
    the interval known to hold the solution is replaced by its middle.
    """
    fixed = F.when(F.col("target") >= F.col("most"), F.lit(STEEPEST)).otherwise(F.lit(0.0))
    state = stored(targets.withColumns({
        "tilt": fixed, "low": F.lit(-STEEPEST), "high": F.lit(STEEPEST),
        "open": F.col("target") < F.col("most")}), "tilts")
    for _ in range(NEWTON_STEPS):
        if state.where("open").isEmpty():
            break
        scaled = F.col("size") / F.col("mean")
        rate = _rate(F.col("tilt"), scaled)
        sums = (sizes.join(broadcast_if_small(state.where("open").select("key", "tilt", "mean")), "key")
                .groupBy("key")
                .agg(F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
                     F.sum(F.col("n") * F.col("size") * scaled * rate * (1 - rate / MAX_COPIES))
                     .alias("slope")))
        gap = F.col("taken") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        inside = (step > low) & (step < high)
        near = F.abs(gap) <= TOLERANCE * F.col("target")
        moved = F.when(near, F.col("tilt")).when(inside, step).otherwise((low + high) / 2)
        state = stored(state.join(sums, "key", "left").select(
            *targets.columns,
            F.when(F.col("open"), moved).otherwise(F.col("tilt")).alias("tilt"),
            F.when(F.col("open"), low).otherwise(F.col("low")).alias("low"),
            F.when(F.col("open"), high).otherwise(F.col("high")).alias("high"),
            (F.col("open") & ~near).alias("open")), "tilts")
    return state.select(*targets.columns, "tilt")


def _need(copy: int | Column) -> Column:
    """The threshold from which a document is taken ``copy`` times or more."""
    return copy - _rate(F.col("tilt"), F.col("size") / F.col("mean")) - F.col("draw")


def _solve_thresholds(units: DataFrame, tilts: DataFrame) -> DataFrame:
    """``tilts`` with the ``threshold`` at which the words taken meet each target.

    Each pass counts words in even bins of the threshold and zooms into the
    bin in which the target lies.  At last the nearer edge is taken.
    """
    state = tilts.withColumns({"low": F.lit(-float(MAX_COPIES) - 1), "below": F.lit(0.0)})
    width = 2.0 * MAX_COPIES + 2
    copies = F.explode(F.sequence(F.lit(1), F.lit(MAX_COPIES)))
    for _ in range(ZOOMS):
        state = stored(state, "thresholds")
        width /= BINS
        bins = (units.join(broadcast_if_small(state.select("key", "tilt", "mean", "low")), "key")
                .withColumn("copy", copies)
                .select("key", "size", F.floor((_need(F.col("copy")) - F.col("low")) / width).alias("bin"))
                .where(F.col("bin").between(0, BINS - 1))
                .groupBy("key", "bin").agg(F.sum("size").alias("words")))
        running = F.sum("words").over(Window.partitionBy("key").orderBy("bin"))
        reached = (bins.withColumn("running", running)
                   .join(broadcast_if_small(state.select("key", "target", F.col("below").alias("under"))), "key")
                   .where("under + running >= target").groupBy("key")
                   .agg(F.min(F.struct("bin", "words", "running")).alias("hit")))
        # Where rounding errors leave no bin, the source ends with the last one.
        state = state.join(reached, "key", "left").select(
            *tilts.columns,
            (F.col("low") + width * F.coalesce("hit.bin", F.lit(BINS - 1))).alias("low"),
            (F.col("below") + F.coalesce(F.col("hit.running") - F.col("hit.words"), F.lit(0))).alias("below"),
            F.coalesce("hit.words", F.lit(0)).alias("words"))
        last, state = state, state.drop("words")
    nearer = F.col("target") - F.col("below") > F.col("words") / 2
    return stored(last.withColumn("threshold", F.col("low") + F.when(nearer, width).otherwise(0.0))
                  .select(*tilts.columns, "threshold"), "mix")


def _facts(id_col: str, text_col: str, source_col: str) -> dict[str, Column]:
    """What the mix needs to know of a document; ``key`` is its source, never null."""
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 11) * 2.0 ** -53
    return {"size": F.size(words(F.col(text_col))).cast("long"), "draw": draw,
            "key": F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))}


def _solve(units: DataFrame) -> DataFrame:
    """(key, source, total, most, target, mean, tilt, threshold) for documents
    given as (key, size, draw)."""
    sizes = stored(units.groupBy("key", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    total = F.sum(F.col("size") * F.col("n"))
    totals = sizes.groupBy("key").agg(
        total.alias("total"), F.greatest(total / F.sum("n"), F.lit(1e-9)).alias("mean"))
    source = F.when(F.col("key") != "", F.expr("substring(key, 2)"))
    targets = stored(source_targets(totals.withColumn("source", source)), "targets")
    return _solve_thresholds(units, _solve_tilts(sizes, targets))


def _with_copies(units: DataFrame, mix: DataFrame) -> DataFrame:
    taken = sum(F.when(_need(k) < F.col("threshold"), 1).otherwise(0)
                for k in range(1, MAX_COPIES + 1))
    return units.join(broadcast_if_small(mix), "key").withColumn("copies", taken)


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many words the mix takes of each document.

    Returns one row per document: the id, ``size`` in words, ``source_size``,
    its source's ``target``, and ``taken``: the size times 0 to ``MAX_COPIES``
    copies.  A null source is a source of its own.  Null and empty texts have
    size 0.  Draws depend on the id only, so reruns agree; rows that share an
    id and size are taken alike.
    """
    facts = _facts(id_col, text_col, source_col)
    units = stored(docs.select(F.col(id_col).alias("id"), *[c.alias(k) for k, c in facts.items()]),
                   "sized")
    return _with_copies(units, _solve(units.drop("id"))).select(
        F.col("id").alias(id_col), "size", F.col("total").alias("source_size"), "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """``docs`` mixed to the targets: every row 0 to ``MAX_COPIES`` times."""
    facts = _facts(id_col, text_col, source_col)
    columns = [c.alias(k) for k, c in facts.items()]
    solved = _solve(stored(docs.select(*columns), "sized"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *columns)
    return (_with_copies(rows, solved).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("row.*"))
