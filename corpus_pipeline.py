"""From web documents to training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run``
writes every stage's result to the shared work folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.llm.exact_copies import drop_exact_copies
from granary.llm.mixing import mix
from granary.llm.packing import pack
from granary.llm.quality_model import good_documents
from granary.llm.simhash import drop_near_copies
from granary.llm.tables import stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the learned quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of linked SimHash fingerprints."""
    return drop_near_copies(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop or repeat documents until each source has its target share of words."""
    return mix(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mix and place it in sequences of 2048 tokens, ids included."""
    return pack(docs, with_ids=True)


STAGES = [("quality classifier", quality), ("exact dedup", exact_dedup), ("near dedup", near_dedup),
          ("source mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
