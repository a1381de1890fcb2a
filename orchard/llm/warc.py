"""WARC derivatives: metadata and plain-text conversion records made from response records.

Each response gives a ``metadata`` record (the source's HTTP headers, title, links and counts)
and a ``conversion`` record (the page's text). Both refer to the response by its id, name each
other, and keep the source's URI, date and payload digest. Record ids are derived from the
response's id, so a repeated run gives the same records.

A response without id, payload or headers still gives both records: a missing id gives records
without a refers-to header, a missing payload an empty text.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
RESPONSE_COLUMNS = ["record_id", "target_uri", "date", "http_headers", "payload"]

#: A head ends at its end tag or, as that may be left out, before the first text or tag that cannot stand in it.
_HEAD = r"<head\b[^>]*>(?:\s+|<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)|<(?:meta|link|base)\b[^>]*>)*(?:</head\s*>)?"
_UNSEEN = re.compile(_HEAD + r"|<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\2\s*>|\Z)", re.S | re.I)
_BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>?")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title\s*>|\Z)", re.S | re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def page_text(page: str) -> str:
    """The text that a reader sees, a line per block, without scripts, styles, comments and tags."""
    text = html.unescape(_TAG.sub(" ", _BREAKS.sub("\n", re.sub(r"\s+", " ", _UNSEEN.sub(" ", page)))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derived_id(source: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{source}')}>"


def _record(kind: str, own: str, other: str, source: dict, payload_digest: str, content_type: str, block: str) -> dict:
    body = block.encode()
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": own,
        "WARC-Refers-To": source["record_id"],
        "WARC-Concurrent-To": other,
        "WARC-Target-URI": source["target_uri"],
        "WARC-Date": source["date"],
        "WARC-Refers-To-Target-URI": source["target_uri"],
        "WARC-Refers-To-Date": source["date"],
        "WARC-Source-Payload-Digest": payload_digest,
        "WARC-Block-Digest": digest(body),
        "Content-Type": content_type,
        "Content-Length": str(len(body)),
    }
    written = "".join(f"{k}: {re.sub(r'\s+', ' ', v)}\r\n" for k, v in headers.items() if v is not None)
    return {"record_type": kind, "warc_record_id": own, "refers_to": source["record_id"], "concurrent_to": other, "payload_digest": payload_digest, "block_digest": headers["WARC-Block-Digest"], "warc_headers": written, "block": block}


def derive(source: dict) -> tuple[dict, dict]:
    """The metadata and the conversion record of one response."""
    page, http = source["payload"] or "", source["http_headers"] or ""
    name = source["record_id"] or f"{source['target_uri']} {digest(page.encode())}"
    ids = derived_id(name, "metadata"), derived_id(name, "conversion")
    payload_digest, text = digest(page.encode()), page_text(page)
    title = _TITLE.search(page)
    links = [html.unescape(next(filter(None, m), "")) for m in _LINK.findall(page)]
    fields = [("title", title and " ".join(html.unescape(title[1]).split())), ("text-length", len(text)), ("link-count", len(links))]
    fields += [("outlink", " ".join(link.split())) for link in links]
    fields += [("http-header", line) for line in http.splitlines() if line.strip()]
    notes = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return (
        _record("metadata", ids[0], ids[1], source, payload_digest, "application/warc-fields", notes),
        _record("conversion", ids[1], ids[0], source, payload_digest, "text/plain; charset=utf-8", text),
    )


def derive_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per response: its metadata and its conversion record.

    ``responses`` has the columns of ``RESPONSE_COLUMNS`` as strings; ``keep`` names columns to
    carry along. Rows are independent, so nothing is shuffled.
    """
    kinds = ["record_type", "warc_record_id", "refers_to", "concurrent_to", "payload_digest", "block_digest", "warc_headers", "block"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                records = [r for source in part.select(RESPONSE_COLUMNS).to_pylist() for r in derive(source)]
                twice = pa.array([i for i in range(part.num_rows) for _ in range(2)], pa.int64())
                columns = [part.column(c).take(twice) for c in keep] + [pa.array([r[k] for r in records], pa.string()) for k in kinds]
                yield pa.RecordBatch.from_arrays(columns, [*keep, *kinds])

    carried = [f"`{c}` {responses.schema[c].dataType.simpleString()}" for c in keep]
    return responses.select(*keep, *RESPONSE_COLUMNS).mapInArrow(build, ", ".join([*carried, *(f"{k} string" for k in kinds)]))


def write_records(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files below ``path``, one per partition."""
    lines = F.concat(F.lit(f"{VERSION}\r\n"), "warc_headers", F.lit("\r\n"), "block")
    records.select(lines.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
