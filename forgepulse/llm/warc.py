"""Derived web-archive records: metadata and plain text of stored responses.

Every HTML response gives two records that point back to it: a ``metadata``
record with the page's title, links, text length and the HTTP headers it was sent
with, and a ``conversion`` record with all its visible text. Their headers keep the
response's address, date, identifier and payload digest. A record's ``header`` and ``block``
written one after the other, with an empty line after the block, are a valid
archive in WARC 1.1 format.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.html_text import LINK, TAG, page_lines

TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
RECORD = (
    "record_id string, warc_type string, refers_to string, target_uri string, date string, source_headers string, "
    "source_digest string, block_digest string, content_length bigint, header string, block string"
)


def digest(block: bytes) -> str:
    """A labelled digest as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _one_line(value: str | None) -> str:
    return " ".join((value or "").split())


def _metadata(html: str, length: int, http_headers: str | None) -> str:
    title = TITLE.search(html)
    links = (LINK.search(t["rest"]) for t in TAG.finditer(html) if t["name"] and t["name"].lower() == "a" and not t["end"])
    fields = [("title", _one_line(unescape(title[1])) if title else ""), ("text-length", str(length))]
    fields += [("http-header", _one_line(line)) for line in (http_headers or "").splitlines() if line.strip()]
    fields += [("outlink", _one_line(unescape(x[1].strip("\"'")))) for x in links if x]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def _record(kind: str, mime: str, source: dict, block: str) -> dict:
    body = block.encode()
    record = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source['record_id']} {kind}')}"
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record}>", "WARC-Date": source["date"], "WARC-Target-URI": source["target_uri"],
        "WARC-Refers-To": f"<{source['record_id']}>", "WARC-Source-Payload-Digest": source["payload_digest"],
        "WARC-Block-Digest": digest(body), "Content-Type": mime, "Content-Length": str(len(body)),
    }
    lines = [f"{k}: {_one_line(v)}\r\n" for k, v in headers.items() if v]
    return {
        "record_id": record, "warc_type": kind, "refers_to": source["record_id"], "target_uri": source["target_uri"],
        "date": source["date"], "source_headers": source["http_headers"], "source_digest": source["payload_digest"],
        "block_digest": headers["WARC-Block-Digest"], "content_length": len(body), "header": "WARC/1.1\r\n" + "".join(lines) + "\r\n", "block": block,
    }


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORD.split(", ")]
    types = [pa.int64() if n == "content_length" else pa.string() for n in names]
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            rows = []
            for source in batch.slice(k, 500).to_pylist():
                html = source["payload"] or ""
                text = "\n".join(t for t in page_lines(html, everything=True).text if t)
                rows.append(_record("metadata", "application/warc-fields", source, _metadata(html, len(text), source["http_headers"])))
                rows.append(_record("conversion", "text/plain; charset=utf-8", source, text))
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, types, strict=True))))


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records per response, with the columns of ``RECORD``.

    ``responses`` has the text columns ``record_id``, ``target_uri``, ``date``,
    ``http_headers``, ``payload`` (the HTML) and ``payload_digest``; others are
    ignored. A null or empty payload gives records with an empty text, a null
    header is left out, and repeated responses give repeated records.
    """
    columns = ("record_id", "target_uri", "date", "http_headers", "payload", "payload_digest")
    return responses.select(*(F.col(c).cast("string").alias(c) for c in columns)).mapInArrow(_derive, RECORD)
