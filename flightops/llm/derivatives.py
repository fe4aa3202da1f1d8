"""Derived records of a web archive: metadata and plain text of captured pages.

From every response record of a WARC file come two more. A metadata record keeps
what the capture said about itself, and a conversion record holds the page's text.
Both name the response in WARC-Refers-To, so a text can always be traced to its capture.
"""

from __future__ import annotations

import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
HEAD = re.compile(r"<head\b.*?</head\s*>", re.S | re.I)
#: Tags that begin a new line of text.
LINE = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z][^>]*>|<[!?][^>]*>")
SPACES = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n\s*")

RECORDS = "source_id string, record_id string, warc_type string, target_uri string, headers string, block string"


def plain_text(html: str) -> str:
    """What a reader of the page sees, one block of the page a line."""
    text = TAG.sub("", LINE.sub("\n", HEAD.sub("", HIDDEN.sub("", html))))
    return LINES.sub("\n", SPACES.sub(" ", unescape(text))).strip()


def digest(block: str) -> str:
    return "sha1:" + b32encode(sha1(block.encode()).digest()).decode()


def _record(kind: str, content: str, source: dict[str, str], block: str) -> tuple[str, ...]:
    """A derived record. Its id follows from the source and the kind, so a repeated run gives the same one."""
    source_id = source.get("WARC-Record-ID", "")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {source.get('WARC-Target-URI', '')} {kind}')}>"
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source_id,
        "WARC-Target-URI": source.get("WARC-Target-URI"), "WARC-Date": source.get("WARC-Date"),
        "WARC-Warcinfo-ID": source.get("WARC-Warcinfo-ID"), "WARC-Block-Digest": digest(block),
        "Content-Type": content, "Content-Length": str(len(block.encode()))}
    headers = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return source_id, record_id, kind, source.get("WARC-Target-URI"), headers, block


def derive(source: dict[str, str], block: str) -> Iterator[tuple[str, ...]]:
    """The metadata and the conversion record of one response, given its header fields and its block."""
    http, _, body = block.partition("\r\n\r\n")
    status, *fields = http.split("\r\n")
    kind = next((f.partition(":")[2].strip().lower() for f in fields if f.lower().startswith("content-type:")), "")
    title = TITLE.search(body)
    if not kind and "\0" not in body:
        kind = "text/html" if TAG.search(body) else "text/plain"
    # Headers may come more than once, and their order counts.
    kept = [*((f"source-{k.lower()}", v) for k, v in source.items()), ("http-status", status), *((f"http-{k.lower()}", v.strip()) for k, s, v in (f.partition(":") for f in fields) if s),
            ("source-block-digest-found", digest(block)), ("title", SPACES.sub(" ", unescape(title[1])).strip() if title else "")]
    yield _record("metadata", "application/warc-fields", source, "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in kept if v))
    yield _record("conversion", "text/plain; charset=utf-8", source, plain_text(body) if "html" in kind else body if kind.startswith("text/") else "")


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for every row of ``responses`` (headers map<string, string>, block string).

    Header names are those of the WARC format. ``headers`` and ``block`` of a result make up a
    record: the headers, an empty line, the block and two empty lines. A null block is
    empty, and so are the texts of responses that are not text. One that declares no type is taken for HTML
    if it has tags, and for plain text unless it has null characters. HTTP headers that repeat are all kept. Rows that repeat give repeated records.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = [r for fields, block in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                        for r in derive({k: v for k, v in fields or () if v is not None}, block or "")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], ["source_id", "record_id", "warc_type", "target_uri", "headers", "block"])

    return responses.select("headers", F.col("block").cast("string")).mapInArrow(convert, RECORDS)
