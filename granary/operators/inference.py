"""Batch text inference: run a caller-supplied model over a column.

The model is built once per task by a factory (so weights load once per
partition, on the executor) and is called on Arrow batches of rows; the
output column stays aligned with its input rows.  A model is any callable
taking a list of inputs and returning a list of strings of the same length.
With an options column, it also takes the list of each row's options.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# The task function and the bundled models travel to the Python workers by
# value, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Model = Callable[..., list]


def run_model(df: DataFrame, input_col: str, output_col: str,
              model_factory: Callable[[], Model], batch_size: int = 256,
              options_col: str | None = None) -> DataFrame:
    """Append ``output_col``: the model's answer for each row's ``input_col``.

    Rows are processed in batches of at most ``batch_size`` inside each
    task; the input column may be text or any nested value (such as a chat
    message list).  ``options_col`` names a map column whose values go to the
    model as a second list, one dict per row (null: empty).
    """
    schema = StructType(df.schema.fields + [StructField(output_col, StringType(), True)])

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            answers: list = []
            values = pdf[input_col].tolist()
            for start in range(0, len(values), batch_size):
                chunk = values[start:start + batch_size]
                if options_col is None:
                    out = list(model(chunk))
                else:
                    options = pdf[options_col].iloc[start:start + batch_size]
                    out = list(model(chunk, [dict(o) if o is not None else {} for o in options]))
                if len(out) != len(chunk):
                    raise ValueError("model returned a different number of answers")
                answers.extend(out)
            pdf[output_col] = pd.Series(answers, index=pdf.index, dtype=object)
            yield pdf

    return df.mapInPandas(infer, schema)


# ---------------------------------------------------------------- simple models
#
# Small deterministic models: they make the runner usable (and checkable)
# without a hosted language model.  Production callers pass a factory that
# loads their own model.

class TemplateCompletion:
    """Answers a prompt by filling it into a fixed answer template."""

    def __init__(self, template: str = "{prompt} -- it is cooked fresh to order."):
        self.template = template

    def __call__(self, prompts: list) -> list:
        return [None if p is None else self.template.format(prompt=p) for p in prompts]


class LeadSummary:
    """Extractive summary: the first sentence, cut to ``max_words`` words."""

    def __init__(self, max_words: int = 12):
        self.max_words = max_words

    def __call__(self, texts: list) -> list:
        out = []
        for t in texts:
            if t is None:
                out.append(None)
                continue
            first = re.split(r"(?<=[.!?])\s+", t.strip(), maxsplit=1)[0]
            out.append(" ".join(first.split()[: self.max_words]))
        return out


class LexiconSentiment:
    """Labels a chat history Positive, Negative or Neutral by counting
    lexicon words in its user messages."""

    # Small sentiment word lists (English, French, German, Spanish).
    POSITIVE = {"good", "great", "love", "excellent", "happy", "thanks", "nice", "tasty",
                "bon", "bien", "merci", "super", "gut", "danke", "bueno", "gracias"}
    NEGATIVE = {"bad", "terrible", "hate", "awful", "poor", "cold", "late", "wrong",
                "mauvais", "nul", "schlecht", "malo", "horrible"}

    def __call__(self, histories: list) -> list:
        out = []
        for messages in histories:
            score = 0
            for m in messages if messages is not None else []:
                role = m["role"] if isinstance(m, dict) else m[0]
                content = m["content"] if isinstance(m, dict) else m[1]
                if role != "user" or not content:
                    continue
                words = re.findall(r"\w+", content.lower())
                score += sum(w in self.POSITIVE for w in words)
                score -= sum(w in self.NEGATIVE for w in words)
            out.append("Positive" if score > 0 else "Negative" if score < 0 else "Neutral")
        return out


class LastMessage:
    """Repeats the last message of a chat history; the option ``max_tokens``
    cuts the reply to that many characters."""

    def __call__(self, histories: list, options: list[dict]) -> list:
        out = []
        for messages, chosen in zip(histories, options):
            last = messages[-1] if messages is not None and len(messages) else None
            content = last["content"] if isinstance(last, dict) else last and last[1]
            limit = chosen.get("max_tokens")
            out.append(content if content is None or limit is None else content[:int(limit)])
        return out
