"""Derived records of made-up responses."""

import gzip
import hashlib
import json
import time
import zlib

import pytest

from launchcast.llm.warc_derivatives import decoded_page, derivatives, read_page, split_response

PAGE = """<!DOCTYPE html><title>A &amp; B</title><script>var t="<p>no</p>";</script><!-- <a href="/no">x</a> -->
<p>One <b>bold</b>&nbsp;word<br>next <a class=x href='/a?b=1&amp;c=2'>link</a></p><p>1 < 2"""


def response(record_id="<urn:uuid:1>", kind="response", head="Content-Type: text/html", body=PAGE.encode()):
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Target-URI": "http://a.example/", "WARC-Payload-Digest": "sha1:ABC"}
    return headers, b"HTTP/1.1 200 OK\r\n" + head.encode() + b"\r\n\r\n" + body, "extra"


def test_records_link_to_their_response(spark):
    packed = response("<urn:uuid:2>", head="Content-Encoding: gzip\r\nContent-Type: text/html; charset=latin-1", body=gzip.compress("é".encode("latin-1")))
    broken = response("<urn:uuid:3>", head="Content-Encoding: gzip\r\nContent-Type: x; charset=nonsense", body=b"plain")
    rows = [response(), packed, broken, response(kind="request"), (response("<urn:uuid:4>")[0], None, ""), (None, b"", "")]
    found = derivatives(spark.createDataFrame(rows, "headers map<string,string>, content binary, record string")).collect()
    records = {(r.refers_to, r.record_type): r for r in found}
    assert len(found) == len(records) == 8 and len({r.record_id for r in found}) == 8
    blocks = {}
    for key, r in records.items():
        head, block = bytes(r.record)[:-4].split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert fields["WARC-Refers-To"] == r.refers_to and fields["X-Source-Payload-Digest"] == r.source_digest == "sha1:ABC"
        assert int(fields["Content-Length"]) == r.content_length == len(block)
        assert r.block_digest == "sha256:" + hashlib.sha256(block).hexdigest()
        blocks[key] = block.decode()
    assert blocks["<urn:uuid:1>", "conversion"] == "A & B\nOne bold word\nnext link\n1 < 2"
    assert [blocks[f"<urn:uuid:{i}>", "conversion"] for i in (2, 3, 4)] == ["é", "plain", ""]
    summary = json.loads(blocks["<urn:uuid:1>", "metadata"])
    assert summary["title"] == "A & B" and summary["links"] == ["/a?b=1&c=2"] and summary["warc-headers"] == rows[0][0]


def test_empty_and_long_pages(spark):
    assert derivatives(spark.createDataFrame([], "headers map<string,string>, content binary")).count() == 0
    assert read_page("<p>x</p>" * 100_000)[0] == "\n".join(["x"] * 100_000)


@pytest.mark.parametrize("piece", ["<script>", "<!--", "<title>", "<a ", '<a b="', "<a", "</title ", "<a href=", "<", "<! ", "<style></style "])
def test_time_grows_with_the_page_alone(piece):
    start = time.perf_counter()
    read_page(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 5  # well under a second on an idle machine; quadratic work takes minutes


@pytest.mark.parametrize("page, text, title, links", [
    ('<a title="x>y" href="/1">t</a>', "t", None, ["/1"]),
    ("seen<script>var a = '<p>no</p>'", "seen", None, []),
    ("a<style>b</style >c<!-->d<!-- e", "acd", None, []),
    ("<title>1 <b> 2</title><title>3</title>x", "1 <b> 2\n3\nx", "1 <b> 2", []),
    ("<A data-href=/no HREF = '/a b' href=/c>k</A> 1 < 2 </3 &lt;p&gt;", "k 1 < 2 </3 <p>", None, ["/a b"]),
    ("<a title=' href=/no'>n</a><p>it's</p>", "n\nit's", None, []),
    ("", "", None, []),
])
def test_markup_is_read_as_browsers_do(page, text, title, links):
    assert read_page(page) == (text, title, links)


def test_bodies_are_decoded():
    body = lambda head, data: split_response(b"HTTP/1.1 200 OK\r\n" + head + b"\r\n\r\n" + data)[2]
    chunked = b"Transfer-Encoding: chunked"
    assert body(chunked, b"5\r\nhello\r\n3;x=1\r\n a\n\r\n0\r\n\r\n") == b"hello a\n"
    assert body(chunked, b"<p>stored whole</p>") == b"<p>stored whole</p>" and body(chunked, b"") == b""
    assert body(chunked, b"9\r\ncut") == b"cut"
    raw = zlib.compressobj(wbits=-15)
    for packed in (zlib.compress(b"text"), raw.compress(b"text") + raw.flush()):
        assert body(b"Content-Encoding: deflate", packed) == b"text"
    assert decoded_page("<meta charset='latin-1'>é".encode("latin-1"), "text/html").endswith("é")
    assert decoded_page("<meta charset='latin-1'>é".encode(), "text/html; charset=utf-8").endswith("é")
    assert decoded_page(b"x", "a; charset=undefined") == "x"
