"""Derived records and their serialized form. All responses are made up for the test."""

import gzip
import zlib

from tickerflow.llm import warc_derivatives as wd

SCHEMA = "record_id string, target_uri string, date string, headers map<string,string>, block binary, content string"


def test_records(rows):
    html = "<title>A &amp; B</title><body><p>Text é</p><a class=x href='/next?a=1&amp;b=2'>more</a>".encode("latin-1")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=iso-8859-1\r\n\r\n" + html
    source = {"WARC-Payload-Digest": "sha1:ABC", "WARC-IP-Address": "192.0.2.1"}
    one = ("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", source, block, "old")
    responses = rows(SCHEMA, one, one, (None, None, None, None, None, None), ("<urn:uuid:2>", "u", "d", {}, b"bare", None))
    found = wd.serialize(wd.build_derivatives(responses)).collect()
    assert len(found) == 8
    for kind in ("metadata", "conversion"):
        first, second = (r for r in found if r["refers_to"] == "<urn:uuid:1>" and r["record_type"] == kind)
        assert first == second
        head, _, body = bytes(first["warc"]).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        content = body[:int(headers["Content-Length"])]
        assert body[len(content):] == b"\r\n\r\n" and wd.sha1_digest(content) == headers["WARC-Block-Digest"]
        assert headers["WARC-Refers-To"] == "<urn:uuid:1>" and headers["WARC-IP-Address"] == "192.0.2.1"
        if kind == "metadata":
            lines = content.decode().split("\r\n")
            assert {"source-warc-payload-digest: sha1:ABC", "title: A & B", "outlink: /next?a=1&b=2",
                    "http-status: HTTP/1.1 200 OK"} <= set(lines)
        else:
            assert content.decode() == "A & B\nText é\nmore"
    assert {r["content"] for r in found if r["record_type"] == "conversion"} == {"A & B\nText é\nmore", "", "bare"}


def test_empty_table(rows):
    assert wd.build_derivatives(rows(SCHEMA)).count() == 0


def test_packed_bodies_give_the_same_text():
    page = b"<title>T</title><p>Some text</p>" * 50
    chunks = lambda b: b"".join(b"%x;x=1\r\n%s\r\n" % (len(c), c) for c in (b[:30], b[30:])) + b"0\r\n\r\n"
    zipped = gzip.compress(page)
    plain = [r["content"] for r in wd.derive("r", "u", "d", {}, b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + page)]
    for head, body in ((b"Content-Encoding: gzip", zipped), (b"Transfer-Encoding: chunked", chunks(page)),
                       (b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunks(zipped)),
                       (b"Content-Encoding: deflate", zlib.compress(page)), (b"Content-Encoding: gzip", page),
                       (b"Transfer-Encoding: chunked", page)):
        found = list(wd.derive("r", "u", "d", {}, b"HTTP/1.1 200 OK\r\n" + head + b"\r\n\r\n" + body))
        assert found[1]["content"] == plain[1]
    image = list(wd.derive("r", "u", "d", {}, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG<p>x"))
    assert [r["record_type"] for r in image] == ["metadata"]


def test_long_pages_with_open_tags():
    for piece in ("<title>", "<title ", "<a ", "<a x=", "<a>"):
        assert len(list(wd.derive("r", "u", "d", {}, (piece * 100_000).encode()))) == 2
