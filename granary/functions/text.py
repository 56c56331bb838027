"""Text builders for batch generation: prompts and chat message lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROMPT_PREFIX = "Tell me why this food is tasty: "


def prompt(text: Column, prefix: str = PROMPT_PREFIX) -> Column:
    """``CONCAT(prefix, text)``; null when the text is null."""
    return F.concat(F.lit(prefix), text)


def message(role: Column, content: Column) -> Column:
    """One chat message object {role, content}."""
    return F.struct(role.cast("string").alias("role"), content.cast("string").alias("content"))


def empty_options() -> Column:
    """An empty options object, typed map<string,string>."""
    return F.create_map().cast("map<string,string>")
