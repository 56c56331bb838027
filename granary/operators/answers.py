"""Model answers that are kept, so that no prompt is asked twice.

Answers are stored by model and prompt.  A run asks only for prompts without a
stored answer, each distinct prompt once, and stores its answers in chunks: a
run that is stopped loses the chunk in flight and no more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.inference import Model, run_model
from granary.operators.joins import broadcast_if_small, spread_null_key
from granary.session import run_token, short_batches
from granary.sources import catalog

CHUNK_PROMPTS = 1_000_000


def prompt_key(prompt: Column) -> Column:
    """Equal for equal prompts only; null for a null prompt."""
    return F.sha2(prompt.cast("binary"), 256)


def _answers(spark: SparkSession, table: str, model: str) -> DataFrame:
    if not spark.catalog.tableExists(table):
        catalog.create_table_ddl(spark, table, "model STRING, prompt_key STRING, answer STRING, run INT")
    return spark.table(table).where(F.col("model") == model)


def ask_missing(prompts: DataFrame, prompt_col: str, table: str, model: str,
                model_factory: Callable[[], Model], chunk_prompts: int = CHUNK_PROMPTS) -> int:
    """Ask ``model`` for every prompt that ``table`` has no answer to.

    Returns the run's number, one more than that of the last run that stored
    answers.  Null prompts are not asked.
    """
    spark = prompts.sparkSession
    known = _answers(spark, table, model)
    run = (known.agg(F.max("run")).first()[0] or 0) + 1
    # Repeats go first and are reduced in every task, so a very frequent prompt
    # is shuffled once per task.
    distinct = (prompts.where(F.col(prompt_col).isNotNull())
                .groupBy(prompt_key(F.col(prompt_col)).alias("prompt_key"))
                .agg(F.any_value(prompt_col).alias("prompt")))
    missing = catalog.save_table(distinct.join(known.select("prompt_key"), "prompt_key", "left_anti"),
                                 f"{table}_{run_token()}_missing")
    chunks = -(-missing.count() // chunk_prompts)
    for chunk in range(chunks):
        part = missing.where(F.pmod(F.xxhash64("prompt_key"), F.lit(chunks)) == chunk)
        with short_batches(spark):
            (run_model(part, "prompt", "answer", model_factory)
             .select(F.lit(model).alias("model"), "prompt_key", "answer", F.lit(run).alias("run"))
             .write.insertInto(table))
    return run


def with_answers(rows: DataFrame, prompt_col: str, unique_col: str, table: str, model: str) -> DataFrame:
    """``rows`` with the stored ``answer`` to their prompt and its ``answered_in_run``.

    Both are null for a null prompt and for one without an answer.
    ``unique_col`` spreads rows without a prompt over tasks.
    """
    answers = broadcast_if_small(_answers(rows.sparkSession, table, model).select(
        F.col("prompt_key").alias("_key"), "answer", F.col("run").alias("answered_in_run")))
    key, guard = spread_null_key(prompt_key(rows[prompt_col]), rows[unique_col].cast("string"))
    return rows.join(answers, (key == answers["_key"]) & guard, "left").drop("_key")
