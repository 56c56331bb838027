"""Written intermediate tables, and the words of a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.session import run_dir

# Words are runs of anything but space, tab, line feed, vertical tab, form
# feed and carriage return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    The lineage ends at files every executor can read, so a lost executor
    costs a re-read, and values such as generated row ids stay the same for
    every later reader.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, **extra: Column) -> DataFrame:
    """``df`` stored as ``row`` (all its columns), ``row_id`` and ``extra``.

    Packing the input into one struct keeps its column names apart from the
    operator's own, and the row id tells fully equal rows from each other.
    """
    return stored(df.select(F.struct(*[df[c] for c in df.columns]).alias("row"),
                            F.monotonically_increasing_id().alias("row_id"),
                            *[c.alias(k) for k, c in extra.items()]), name)


def keep_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The original columns of those ``numbered`` rows whose id is in ``kept``.

    The slim id side is hashed, so the rows with their texts are not sorted.
    """
    return (rows.join(kept.select("row_id").hint("shuffle_hash"), "row_id", "left_semi")
            .select("row.*"))


def words(text: Column) -> Column:
    """The words of a text as an array (null text: empty)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case only A-Z; other letters stay as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, upper, upper.lower())))
