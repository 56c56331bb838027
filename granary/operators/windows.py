"""Ordered operations that stay balanced when one key holds most rows.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  ``previous_row`` instead range-partitions rows on (key, order), so a
large key is split across many tasks, takes the previous row inside each
range, and then fixes the first row of every range with the last row of the
range before it (a table of one row per range, small by construction).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.session import work_root


def previous_row(df: DataFrame, key: str, order: list[str], values: list[str],
                 prefix: str = "previous_", partitions: int | None = None) -> DataFrame:
    """Add ``<prefix><value>`` columns: each value of the previous row of the
    same key in ``order`` (null for a key's first row), like
    ``lag(value) OVER (PARTITION BY key ORDER BY order)``.

    ``order`` must make rows of a key distinct (add a unique column last).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    # Range bounds are sampled, and a branch that reads fewer columns would
    # sample others.  The checkpoint fixes the range of every row once.
    work_root(df.sparkSession)
    ranged = (df.repartitionByRange(n, *sort_cols)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    local = Window.partitionBy("_range", key).orderBy(*order)
    tail_fields = list(dict.fromkeys([*sort_cols, *values]))
    with_local = ranged.select(
        "*", F.row_number().over(local).alias("_pos"),
        *[F.lag(v).over(local).alias(f"{prefix}{v}") for v in values])
    # The last row of every non-empty range, and the range that follows it.
    tails = (ranged.groupBy("_range")
             .agg(F.max_by(F.struct(*tail_fields), F.struct(*sort_cols)).alias("_tail")))
    following = Window.orderBy("_range")
    tails = tails.select(F.lead("_range").over(following).alias("_next_range"),
                         F.col("_tail")).where(F.col("_next_range").isNotNull())
    firsts = with_local.where(F.col("_pos") == 1)
    rest = with_local.where(F.col("_pos") != 1)
    fixed = firsts.join(F.broadcast(tails),
                        (firsts["_range"] == tails["_next_range"])
                        & (firsts[key] == tails["_tail"][key]), "left")
    fixed = fixed.select(*[c for c in with_local.columns if not c.startswith(prefix)],
                         *[F.col("_tail")[v].alias(f"{prefix}{v}") for v in values])
    out_cols = [*df.columns, *[f"{prefix}{v}" for v in values]]
    return rest.select(*out_cols).unionByName(fixed.select(*out_cols))
