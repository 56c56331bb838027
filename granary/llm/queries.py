"""The operators with production settings, over the tables in a data folder.

Each function takes (spark, data_dir), reads the whole ``documents``, ``pages``
or ``embeddings`` table there, and returns the operator's full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.llm.decision_rules import judged_documents
from granary.llm.exact_copies import exact_copies
from granary.llm.mixing import mixed_sizes
from granary.llm.packing import pack
from granary.llm.personal_data import personal_data_digest
from granary.llm.phrases import collocations
from granary.llm.quality_model import scored_documents
from granary.llm.repeated_lines import repeated_line_report
from granary.llm.secret_scan import secret_digest
from granary.llm.sharding import shard_assignments
from granary.llm.simhash import near_copies
from granary.llm.vector_codes import vector_codes
from granary.llm.web_archive import derivatives


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into shards of at most 64 MB of text."""
    return shard_assignments(_table(spark, data_dir, "documents"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by base conditions and rules learned from labels."""
    return judged_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of equal documents and the one of each that stays."""
    return exact_copies(_table(spark, data_dir, "documents"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2048 tokens."""
    return pack(_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a classifier learned from good and unlabelled ones."""
    return scored_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn all pages into linked WARC metadata and plain-text records."""
    return derivatives(_table(spark, data_dir, "pages"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    return personal_data_digest(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in all documents."""
    return secret_digest(_table(spark, data_dir, "documents"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked by at most 3 bits."""
    return near_copies(_table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of all documents to their target weights."""
    return mixed_sizes(_table(spark, data_dir, "documents"))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all vectors to 16 codebook entries each."""
    return vector_codes(_table(spark, data_dir, "embeddings"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines that all documents lose to earlier ones."""
    return repeated_line_report(_table(spark, data_dir, "documents"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the phrases of each language that hold together most."""
    return collocations(_table(spark, data_dir, "documents"))
