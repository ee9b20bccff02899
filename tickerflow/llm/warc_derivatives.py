"""Derived WARC records: metadata and plain-text conversions of archived responses.

Each response gives two records that refer to it and to its address and date:
  * ``metadata`` (``application/warc-fields``): status, HTTP headers, digests, title and
    outgoing links of the response;
  * ``conversion`` (``text/plain``): the visible text of the page, unless the response says
    that it is no text, such as an image.
Bodies are read without their transfer and content encoding (chunks, gzip, deflate); one
that can't be decoded is read as far as it goes.
Record ids are derived from the response's id, so a repeated run gives the same ids.
Digests that the response states are carried over, never recomputed.

A null or empty block gives records without content.  A block without an HTTP head is
taken as the body.  Repeated responses give repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow._shipping import ship_by_value
from tickerflow.llm.html_content import plain_text

ship_by_value()

RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, headers array<struct<name:string,"
                 "value:string>>, content string")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([A-Za-z0-9_.:-]+)", re.IGNORECASE)
_TEXT_TYPE = re.compile(r"text/|[^;]*\b(html|xml|json|javascript)\b", re.IGNORECASE)
_TITLE = re.compile(r"<title\b[^<>]*+>(.*?)(</title|\Z)", re.IGNORECASE | re.DOTALL)
_LINK = re.compile(r"<a\b[^<>]*?\shref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response."""
    if not block.startswith(b"HTTP/"):
        return "", [], block
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip(), value.strip()) for name, _, value in pairs], body


def header(headers: list[tuple[str, str]], name: str) -> str:
    return next((v for n, v in headers if n.lower() == name), "")


def joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body; a body that isn't chunked after all stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            return b"".join(parts) if parts else body
        if not size:
            break
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts) if parts or at < len(body) and body[at:at + 1] == b"0" else body


def decoded_body(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """The body as it was before the server packed it for the transfer."""
    if "chunked" in header(headers, "transfer-encoding").lower():
        body = joined_chunks(body)
    for encoding in reversed(header(headers, "content-encoding").lower().split(",")):
        if encoding.strip() in ("gzip", "x-gzip", "deflate"):
            for window in (47, -15):  # with a gzip or zlib head, or bare
                unpacker, parts = zlib.decompressobj(window), []
                try:
                    for start in range(0, len(body), 1 << 16):
                        parts.append(unpacker.decompress(body[start:start + (1 << 16)]))
                except zlib.error:
                    pass
                if any(parts):
                    body = b"".join(parts)
                    break
    return body


def body_text(headers: list[tuple[str, str]], body: bytes) -> str:
    """The body as text, by the character set that its Content-Type names, or UTF-8."""
    kind = header(headers, "content-type")
    charset = m[1] if (m := _CHARSET.search(kind)) else "utf-8"
    try:
        return body.decode(charset, "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(record_id: str, uri: str, date: str, source: dict[str, str], block: bytes) -> Iterator[dict]:
    """The metadata record of one response and, for text, its conversion record."""
    status, http, body = split_http(block)
    kind = header(http, "content-type")
    is_text = not kind or _TEXT_TYPE.match(kind) is not None
    page = body_text(http, decoded_body(http, body)) if is_text else ""
    one_line = lambda s: " ".join(html.unescape(s).split())
    fields = [("http-status", status)] * bool(status) + [(f"http-header-{n.lower()}", v) for n, v in http]
    fields += [("source-" + n.lower(), source[n]) for n in ("WARC-Block-Digest", "WARC-Payload-Digest") if source.get(n)]
    if (m := _TITLE.search(page)) and m[2]:
        fields.append(("title", one_line(m[1])))
    fields += [("outlink", one_line(m[1] or m[2] or m[3] or "")) for m in _LINK.finditer(page)]
    made = [("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in fields))]
    if is_text:
        made.append(("conversion", "text/plain; charset=utf-8", plain_text(page)))
    for kind, mime, content in made:
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {uri} {kind}')}>"
        data = content.encode("utf-8", "replace")
        headers = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": record_id, "WARC-Target-URI": uri,
                   "WARC-Refers-To-Date": date, "WARC-Date": date, "WARC-Block-Digest": sha1_digest(data),
                   "Content-Type": mime, "Content-Length": str(len(data))}
        headers |= {n: v for n, v in source.items() if n not in headers and n != "WARC-Payload-Digest" and v}
        yield {"record_id": own, "record_type": kind, "refers_to": record_id, "content": content,
               "headers": [{"name": n, "value": v} for n, v in headers.items() if v]}


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response with text, one for others.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (strings), ``headers`` (a map
    with the other WARC headers) and ``block`` (binary); other columns are ignored.
    """
    rows = responses.select(F.coalesce("record_id", F.lit("")).alias("record_id"),
                            F.coalesce("target_uri", F.lit("")).alias("uri"),
                            F.coalesce("date", F.lit("")).alias("date"),
                            F.map_entries("headers").alias("headers"), F.coalesce("block", F.lit(b"")).alias("block"))
    pair = pa.struct([("name", pa.string()), ("value", pa.string())])
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("headers", pa.list_(pair)), ("content", pa.string())])

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                out = [d for r in b.slice(at, 500).to_pylist()
                       for d in derive(r["record_id"], r["uri"], r["date"],
                                       {h["key"]: h["value"] for h in r["headers"] or []}, r["block"])]
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return rows.mapInArrow(derived, RECORD_SCHEMA)


def serialize(records: DataFrame) -> DataFrame:
    """``records`` with ``warc``: each record's bytes as they stand in an uncompressed WARC file."""
    lines = F.array_join(F.transform("headers", lambda h: F.concat(h["name"], F.lit(": "), h["value"])), "\r\n")
    whole = F.concat(F.lit("WARC/1.1\r\n"), lines, F.lit("\r\n\r\n"), F.col("content"), F.lit("\r\n\r\n"))
    return records.withColumn("warc", whole.cast("binary"))
