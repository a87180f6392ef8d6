"""Derived WARC records: metadata and plain text for captured web pages.

For every response record two new ones are made. Both name the response in
``WARC-Refers-To`` and keep its target address, date and payload digest, so text
and metadata can always be traced to the capture they come from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.words import slices

#: What a WARC file, where the header is required, says of an unknown capture time.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HIDDEN = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in ("script", "style", "template", "noscript")}
_BREAKS = frozenset(
    "address article aside blockquote body br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 head header hr li main nav ol p pre "
    "section table td th title tr ul".split()
)
# A value in quotes may hold any sign; what is not closed runs to the end of the page. No part is
# given back once it is read, so a page takes time in proportion to its length.
_VALUE = r"""(?:"([^"]*+)"?|'([^']*+)'?|([^\s>"'][^\s>]*+))"""
_ATTRIBUTE = re.compile(rf"([^\s/>=]++)(?:\s*+=\s*+{_VALUE})?")
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:[\s/=]++|[^\s/>=]++(?:\s*+=\s*+{_VALUE})?)*+)(?:>|\Z)|<[/!?][^>]*+(?:>|\Z)", re.S | re.I
)


def digest(data: bytes) -> str:
    """A labelled SHA-1 in base 32, as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: str) -> str:
    """An identifier that depends on the parts alone, so that reruns give equal records."""
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha256(chr(0).join(parts).encode()).digest()[:16], version=5)}>"


def _value(attributes: str, name: str) -> str:
    for found in _ATTRIBUTE.finditer(attributes):
        if found[1].lower() == name:
            return found[2] or found[3] or found[4] or ""
    return ""


def read_page(page: str) -> tuple[str, str]:
    """The visible text of a page, and its title, declared language and links as WARC fields.

    The text has one line per block, without markup, scripts and empty lines.
    """
    shown, at, title, language, links = [], 0, None, "", []
    while found := _MARKUP.search(page, at):
        shown.append(page[at : found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if name in _HIDDEN and not found[1]:
            end = _HIDDEN[name].search(page, at)
            at = end.end() if end else len(page)
        if name in _HIDDEN or not name and found[0].startswith("<!--"):
            shown.append(" ")
        elif name == "title" and title is None:
            title = len(shown) if not found[1] else None
        elif name == "title" and isinstance(title, int):
            title = "".join(shown[title:])
        elif name == "html" and not found[1]:
            language = language or _value(found[3], "lang")
        elif name == "a" and not found[1]:
            links.append(_value(found[3], "href"))
        if name in _BREAKS:
            shown.append("\n")
    shown.append(page[at:])
    clean = lambda x: " ".join(html.unescape(x).split())
    lines = map(clean, "".join(shown).split("\n"))
    fields = [("title", title if isinstance(title, str) else ""), ("language", language), *(("outlink", link) for link in links)]
    return "\n".join(line for line in lines if line), "".join(f"{name}: {value}\r\n" for name, x in fields if (value := clean(x)))


_COLUMNS = ("record_id", "record_type", "refers_to", "target_uri", "date", "source_digest", "block_digest", "content_type", "content_length", "block", "source_headers")
_TYPES = (*[pa.string()] * 8, pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()))


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each response.

    Takes ``response_id`` (a WARC record id), ``url``, ``date`` (ISO 8601) and ``payload``
    (HTML text), and if there are such columns ``payload_digest``, the digest in the response's own
    header, and ``headers``, a map of other headers to carry over; further columns are ignored. Where no
    digest is given, that of the text in UTF-8 is taken. A null payload counts as empty and gives
    records with empty blocks; other nulls stay null. Equal responses give equal records, one pair each.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "payload"):
                rows = []
                for r in part.to_pylist():
                    page = r["payload"] or ""
                    source = r["payload_digest"] or digest(page.encode())
                    text, fields = read_page(page)
                    for kind, content, block in (("metadata", "application/warc-fields", fields), ("conversion", "text/plain; charset=utf-8", text)):
                        data = block.encode("utf-8", "replace")
                        own = record_id(kind, r["response_id"] or "", r["url"] or "", source)
                        rows.append((own, kind, r["response_id"], r["url"], r["date"], source, digest(data), content, len(data), data.decode(), r["headers"]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=list(_COLUMNS))

    given = lambda name, kind: (F.col(name) if name in responses.columns else F.lit(None)).cast(kind).alias(name)
    taken = responses.select("response_id", "url", "date", "payload", given("payload_digest", "string"), given("headers", "map<string,string>"))
    kinds = {"content_length": "long", "source_headers": "map<string,string>"}
    return taken.mapInArrow(derive, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in _COLUMNS))


def record_text():
    """The whole record as it stands in a WARC file."""
    header = lambda name, column: F.concat(F.lit(f"{name}: "), F.regexp_replace(F.col(column).cast("string"), r"[\r\n]+", " "), F.lit("\r\n"))
    named = {
        "WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri",
        "WARC-Date": "date", "WARC-Source-Payload-Digest": "source_digest", "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type", "Content-Length": "content_length",
    }
    line = lambda k, v: F.concat(F.regexp_replace(k, r"[\r\n:]+", " "), F.lit(": "), F.regexp_replace(v, r"[\r\n]+", " "), F.lit("\r\n"))
    carried = F.array_join(F.transform(F.map_entries("source_headers"), lambda e: line(e["key"], e["value"])), "")
    # a header without a value is left out
    headers = [F.coalesce(header(n, c), F.lit(f"WARC-Date: {UNKNOWN_DATE}\r\n" if c == "date" else "")) for n, c in named.items()]
    return F.concat(F.lit("WARC/1.1\r\n"), *headers, F.coalesce(carried, F.lit("")), F.lit("\r\n"), F.col("block"), F.lit("\r\n\r\n"))


def write_warc(records: DataFrame, path: str) -> None:
    """Writes records as gzipped WARC files, one per partition, into a new folder.

    The text writer ends each record with a line feed, the last of those that
    separate records.
    """
    whole = F.expr("substring(value, 1, length(value) - 1)")
    records.select(record_text().alias("value")).select(whole).write.options(lineSep="\n", compression="gzip").text(path)


def page_derivatives(spark: SparkSession, tables: str) -> DataFrame:
    """Metadata and plain-text records of every page, which is taken as the payload of a response."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    key = F.sha2(F.concat_ws("\0", F.col("page_id").cast("string"), F.coalesce("url", F.lit(""))), 256)
    urn = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.substring(key, 1, 32), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-5$3-8$4-$5"), F.lit(">"))
    responses = pages.select("page_id", urn.alias("response_id"), "url", F.lit(None).cast("string").alias("date"), F.col("html").alias("payload"))
    # pages have no headers to carry over
    return derive_records(responses).drop("source_headers")
