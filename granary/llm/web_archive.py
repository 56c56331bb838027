"""WARC derivatives: metadata and plain-text records for archived responses.

Each HTML response becomes a ``conversion`` record with its text and a
``metadata`` record with facts about the source.  Both refer to the response
by its record id, and keep its address, headers and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.operators.joins import broadcast_if_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)",
                    re.S | re.I)
OPEN = re.compile(r"<[a-zA-Z/!?]")
BLOCK = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|footer|form"
                   r"|h[1-6]|head|header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b", re.I)
CLOSE = re.compile("""[>"']""")
TITLE, TITLE_END = re.compile(r"<title\b", re.I), re.compile("</title", re.I)
HTML, LANGUAGE = re.compile(r"<html\b", re.I), re.compile(r"""\blang\s*=\s*["']?([\w-]+)""", re.I)


def _tag_end(page: str, start: int) -> int:
    """Where a tag ends: after its first ``>`` outside quotes, or -1."""
    mark = CLOSE.search(page, start)
    while mark and mark[0] != ">":
        quote = page.find(mark[0], mark.end())
        mark = CLOSE.search(page, quote + 1) if quote >= 0 else None
    return mark.end() if mark else -1


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line per block without empty lines.

    Where the quotes of a tag never close, it and all later tags end at their
    first ``>``, so that broken pages take no longer than others.
    """
    page = HIDDEN.sub("", page)
    parts, at, quotes = [], 0, True
    tag = OPEN.search(page)
    while tag:
        end = _tag_end(page, tag.start()) if quotes else -1
        if end < 0:
            quotes, end = False, page.find(">", tag.start()) + 1
            if not end:
                break
        parts += [page[at:tag.start()], "\n" if BLOCK.match(page, tag.start()) else ""]
        at, tag = end, OPEN.search(page, end)
    text = html.unescape("".join([*parts, page[at:]]))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def title_of(page: str) -> str | None:
    """The text of the first ``title`` element."""
    start = TITLE.search(page)
    inside = page.find(">", start.end()) + 1 if start else 0
    end = TITLE_END.search(page, inside) if inside else None
    return " ".join(html.unescape(page[inside:end.start()]).split()) if end else None


def language_of(page: str) -> str | None:
    """The ``lang`` attribute of the ``html`` element."""
    start = HTML.search(page)
    end = page.find(">", start.end()) if start else -1
    found = LANGUAGE.search(page, start.end(), end) if end >= 0 else None
    return found[1] if found else None


def digest(data: str) -> str:
    """A WARC digest label: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data.encode()).digest()).decode()


def _convert(pages: pd.Series) -> pd.DataFrame:
    rows = []
    for page in pages:
        page = page or ""
        text = plain_text(page)
        rows.append((text, digest(text), digest(page), title_of(page), language_of(page)))
    return pd.DataFrame(rows, columns=["text", "text_digest", "digest", "title", "language"])


def _uuid(*parts: Column) -> Column:
    """A record id that is the same in every run."""
    h = F.md5(F.concat_ws("\n", *parts).cast("binary"))
    cuts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _fields(pairs: dict[str, Column]) -> Column:
    """``name: value`` lines; null values leave no line, and a value no line break."""
    return F.concat_ws("", *[F.concat(F.lit(f"{k}: "), F.regexp_replace(v.cast("string"), r"[\r\n]+", " "),
                                      F.lit("\r\n")) for k, v in pairs.items()])


def derivatives(responses: DataFrame, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", record_id_col: str | None = None,
                headers_col: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Two records per response: ``metadata`` and ``conversion``.

    Columns: the id, ``warc_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``source_digest``, ``block_digest``, ``content_length``
    (bytes), ``header`` (the WARC header of the record) and ``block``.
    Responses without a record id column get one from their id and address, the
    same in every run; those that share both are told apart by their place in
    the input.  ``headers_col`` holds their HTTP headers, which the metadata
    block repeats.
    ``date`` is the creation time to write.  A null or empty page gives
    records with an empty text.
    """
    source = (F.col(record_id_col) if record_id_col
              else _uuid(F.lit("response"), F.coalesce(F.col(id_col).cast("string"), F.lit("")),
                         F.coalesce(url_col, F.lit(""))))
    converted = F.pandas_udf(_convert, "text string, text_digest string, digest string,"
                                       " title string, language string")
    digested = F.pandas_udf(lambda blocks: blocks.map(digest, na_action="ignore"), "string")
    page = responses.select(
        F.col(id_col), F.monotonically_increasing_id().alias("place"), source.alias("refers_to"), F.col(url_col).alias("target_uri"),
        F.octet_length(F.coalesce(html_col, F.lit(""))).alias("length"),
        (F.col(headers_col) if headers_col else F.lit(None).cast("string")).alias("headers"),
        converted(F.col(html_col)).alias("c"))
    if record_id_col is None:
        shared = broadcast_if_small(responses.groupBy(source.alias("of")).count().where("count > 1"))
        apart = F.when(F.col("of").isNotNull(), _uuid(F.col("refers_to"), F.col("place").cast("string")))
        page = (page.join(shared, F.col("refers_to") == F.col("of"), "left")
                .withColumn("refers_to", F.coalesce(apart, "refers_to")))
    facts = F.concat(_fields({
        "title": F.col("c.title"), "language": F.col("c.language"), "source-content-length": F.col("length"),
        "source-payload-digest": F.col("c.digest"), "text-digest": F.col("c.text_digest"),
        "text-record-id": _uuid(F.lit("conversion"), F.col("refers_to"))}),
        F.coalesce("headers", F.lit("")))
    kinds = F.array(*[F.struct(F.lit(kind).alias("warc_type"), F.lit(mime).alias("mime"), block.alias("block"))
                      for kind, mime, block in (("metadata", "application/warc-fields", facts),
                                                ("conversion", "text/plain; charset=utf-8", F.col("c.text")))])
    rows = page.select("*", F.explode(kinds).alias("r")).select(
        id_col, F.col("r.warc_type").alias("warc_type"),
        _uuid(F.col("r.warc_type"), F.col("refers_to")).alias("record_id"), "refers_to", "target_uri",
        F.col("c.digest").alias("source_digest"),
        F.coalesce(F.when(F.col("r.warc_type") == "conversion", F.col("c.text_digest")),
                   digested(F.when(F.col("r.warc_type") == "metadata", F.col("r.block")))).alias("block_digest"),
        F.octet_length("r.block").alias("content_length"), F.col("r.mime").alias("mime"),
        F.col("r.block").alias("block"))
    header = F.concat(F.lit("WARC/1.1\r\n"), _fields({
        "WARC-Type": F.col("warc_type"), "WARC-Record-ID": F.col("record_id"), "WARC-Date": F.lit(date),
        "WARC-Refers-To": F.col("refers_to"), "WARC-Target-URI": F.col("target_uri"),
        "WARC-Block-Digest": F.col("block_digest"), "Content-Type": F.col("mime"),
        "Content-Length": F.col("content_length")}))
    return rows.withColumn("header", header).select(
        id_col, "warc_type", "record_id", "refers_to", "target_uri", "source_digest", "block_digest",
        "content_length", "header", "block")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records as WARC files; records end with two line breaks."""
    (records.select(F.concat("header", F.lit("\r\n"), "block").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path))
