"""Chat histories for batch chat completion, and menu text generation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions import text
from granary.operators.inference import (LastMessage, LeadSummary, LexiconSentiment, Model,
                                         TemplateCompletion, run_model)
from granary.session import prepare
from granary.sources import catalog

SENTIMENT_INSTRUCTION = "Label the sentiment as Positive, Negative or Neutral."


def assemble_histories(conversations: DataFrame, instruction: str | None = None) -> DataFrame:
    """One row per conversation: the system instruction, if any, and then its
    messages in turn order (ties by role, then text; nulls first), and an
    empty options map.  Repeated identical rows count once."""
    rows = conversations.select("conv_id", "turn", "role", "text").distinct()
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    system = F.array(text.message(F.lit("system"), F.lit(instruction)))
    messages = F.transform("turns", lambda m: text.message(m["role"], m["text"]))
    return (rows.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id",
                    (F.concat(system, messages) if instruction else messages).alias("messages"),
                    text.empty_options().alias("options")))


def chat_history_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return assemble_histories(catalog.read_table(spark, data_dir, "conversations"),
                              SENTIMENT_INSTRUCTION)


CHAT_HISTORY_ASSEMBLE_SQL = """
WITH c AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations)
SELECT conv_id,
       list_concat([{'role': 'system',
                     'content': 'Label the sentiment as Positive, Negative or Neutral.'}],
                   list({'role': role, 'content': text}
                        ORDER BY turn ASC NULLS FIRST, role ASC NULLS FIRST,
                                 text ASC NULLS FIRST)) AS messages,
       MAP {} AS options
FROM c GROUP BY conv_id
"""


def review_sentiment_chat(spark: SparkSession, data_dir: str,
                          model_factory: Callable[[], Model] = LexiconSentiment) -> DataFrame:
    """One model reply (a sentiment label) per conversation."""
    histories = chat_history_assemble(spark, data_dir)
    return run_model(histories, "messages", "reply", model_factory).select("conv_id", "reply")


def menu_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    menu = catalog.read_table(spark, data_dir, "menu")
    return menu.select("menu_item_id", "menu_item_name",
                       text.prompt(F.col("menu_item_name")).alias("prompt"))


def menu_item_completions(spark: SparkSession, data_dir: str,
                          model_factory: Callable[[], Model] = TemplateCompletion) -> DataFrame:
    """A generated answer per menu item prompt."""
    return run_model(menu_prompts(spark, data_dir), "prompt", "answer", model_factory)


def menu_item_answer_summaries(spark: SparkSession, data_dir: str,
                               model_factory: Callable[[], Model] = TemplateCompletion,
                               summarizer_factory: Callable[[], Model] = LeadSummary
                               ) -> DataFrame:
    """A generated answer per menu item prompt, then a summary of each answer."""
    answers = menu_item_completions(spark, data_dir, model_factory)
    return run_model(answers, "answer", "summary", summarizer_factory)


def chat_replies_with_options(spark: SparkSession, data_dir: str,
                              model_factory: Callable[[], Model] = LastMessage,
                              max_tokens: int = 12) -> DataFrame:
    """Each conversation's model reply without options, and one cut short by
    the option ``max_tokens``."""
    prepare(spark)
    histories = assemble_histories(catalog.read_table(spark, data_dir, "conversations"))
    limit = F.create_map(F.lit("max_tokens"), F.lit(str(max_tokens)))
    replies = run_model(histories, "messages", "reply", model_factory, options_col="options")
    short = run_model(replies.withColumn("options", limit), "messages", "short_reply",
                      model_factory, options_col="options")
    return short.select("conv_id", "reply", "short_reply")


CHAT_REPLIES_WITH_OPTIONS_SQL = """
WITH c AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations),
h AS (SELECT conv_id, list(text ORDER BY turn ASC NULLS FIRST, role ASC NULLS FIRST,
                                         text ASC NULLS FIRST) AS texts
      FROM c GROUP BY conv_id)
SELECT conv_id, texts[-1] AS reply, substring(texts[-1], 1, 12) AS short_reply FROM h
"""
