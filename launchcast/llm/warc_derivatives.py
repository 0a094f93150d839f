"""Metadata and plain-text records derived from archived web responses (WARC).

Every response gives a ``metadata`` record, a JSON summary with the source record's own
headers, and a ``conversion`` record with the page's text. Both name the response they
refer to and carry its payload digest on.
"""

from __future__ import annotations

import gzip
import html
import json
import re
import uuid
import zlib
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What starts a comment, another declaration, or a tag.
_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
#: The rest of a tag; a quoted value may hold ">". Nothing is read twice, so broken pages take no longer.
_TAG_END = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
#: Elements read as plain text up to their end tag, of which only the title is shown.
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "template", "noscript", "title")}
_BLOCKS = set("p div br li ul ol h1 h2 h3 h4 h5 h6 tr table article section header footer nav blockquote pre title".split())
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
#: Where a page may name its own character set: a meta tag within the first 1024 bytes.
_META = re.compile(r"<meta[^>]*>", re.I)
_META_BYTES = 1024


def _joined_chunks(body: bytes) -> bytes:
    """A chunked body put together; one that was stored whole, or is broken, stays as it came."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at, at + 200)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9a-fA-F]{1,15}", size):
            return b"".join(parts) + body[at:]
        length = int(size, 16)
        if not length:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + length])
        at = end + 2 + length + 2
        if at >= len(body):
            return b"".join(parts)


def _unpacked(body: bytes, encoding: str) -> bytes:
    """A gzip or deflate body decompressed; a truncated or mislabelled one stays as it came."""
    unpack = {"gzip": [gzip.decompress], "x-gzip": [gzip.decompress],
              "deflate": [zlib.decompress, lambda packed: zlib.decompress(packed, -zlib.MAX_WBITS)]}
    for way in unpack.get(encoding, []):
        try:
            return way(body)
        except (OSError, EOFError, zlib.error):
            pass
    return body


def split_response(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (lower-case names) and decoded body of an HTTP response."""
    head, _, body = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}
    if headers.get("transfer-encoding", "").lower().endswith("chunked"):
        body = _joined_chunks(body)
    for encoding in reversed(headers.get("content-encoding", "").lower().split(",")):
        body = _unpacked(body, encoding.strip())
    return status, headers, body


def decoded_page(body: bytes, content_type: str) -> str:
    """The page in the character set that its header names, else a meta tag, else UTF-8."""
    named = _CHARSET.search(content_type)
    if not named:
        tags = _META.findall(body[:_META_BYTES].decode("latin-1"))
        named = next(filter(None, map(_CHARSET.search, tags)), None)
    try:
        return body.decode(named[1] if named else "utf-8", "replace").encode("utf-8", "replace").decode("utf-8")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """Visible text, title and link targets of a page, read once from start to end.

    The text has one line per block, with white space collapsed. As in a browser, a comment, script,
    style or tag that never ends reaches to the end of the page.
    """
    pieces, title, links, at = [], None, [], 0
    while markup := _MARKUP.search(page, at):
        pieces.append(page[at:markup.start()])
        comment, closing, name = markup.groups()
        if name is None:
            end = page.find("-->" if comment else ">", markup.start() + 2)
            at = len(page) if end < 0 else end + (3 if comment else 1)
            continue
        tag, name = _TAG_END.match(page, markup.end()), name.lower()
        if tag is None:
            at = len(page)
            break
        at = tag.end()
        if name in _BLOCKS:
            pieces.append("\n")
        if name == "a" and not closing:
            values = (value for key, *value in _ATTRIBUTE.findall(tag[1]) if key.lower() == "href")
            links += [html.unescape("".join(value)) for value in islice(values, 1)]
        elif name in _RAW and not closing:
            end = _RAW[name].search(page, at)
            stop = end.start() if end else len(page)
            if name == "title":
                pieces.append(page[at:stop])
                title = " ".join(html.unescape(page[at:stop]).split()) if title is None else title
            at = stop
    pieces.append(page[at:])
    text = html.unescape("".join(pieces))
    return "\n".join(line for raw in text.split("\n") if (line := " ".join(raw.split()))), title, links


def derive(record_id: str, source: dict[str, str], message: bytes | None) -> tuple[str, str, str, str]:
    """Ids and blocks of the metadata and the conversion record of one response."""
    status, headers, body = split_response(message or b"")
    text, title, links = read_page(decoded_page(body, headers.get("content-type", "")))
    summary = {"warc-headers": source, "http-status": status, "http-headers": headers, "title": title, "links": links}
    ids = (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}#{kind}')}>" for kind in ("metadata", "conversion"))
    return *ids, json.dumps(summary, ensure_ascii=False, sort_keys=True), text


def derivatives(records: DataFrame) -> DataFrame:
    """Two records for each response of ``records``.

    ``records`` has ``headers``, a map of WARC header fields, and ``content``, the HTTP message; only
    those with ``WARC-Type: response`` and a ``WARC-Record-ID`` count, repeated rows each. Other
    columns are ignored. Returns ``record_id``, ``record_type``, ``refers_to``, ``target_uri``,
    ``source_digest`` (the response's payload digest as stored), ``block_digest``, ``content_length``
    and ``record``, the bytes to append to a WARC file. Ids follow from the response's id, so a
    repeated run gives the same records. A null message gives a summary and an empty text.
    """

    @F.pandas_udf("metadata_id string, conversion_id string, metadata string, conversion string")
    def build(ids: pd.Series, sources: pd.Series, messages: pd.Series) -> pd.DataFrame:
        rows = [derive(i, json.loads(source), message) for i, source, message in zip(ids, sources, messages)]
        return pd.DataFrame(rows, columns=["metadata_id", "conversion_id", "metadata", "conversion"])

    field = lambda name: F.col("headers")[name]
    part = lambda kind, mime: F.struct(F.lit(kind).alias("record_type"), F.lit(mime).alias("mime"),
                                       F.col(f"built.{kind}_id").alias("record_id"), F.col(f"built.{kind}").alias("block"))
    lines = {
        "WARC-Type": F.col("record_type"), "WARC-Record-ID": F.col("record_id"), "WARC-Refers-To": F.col("refers_to"),
        "WARC-Target-URI": F.col("target_uri"), "WARC-Date": F.col("date"), "WARC-Block-Digest": F.col("block_digest"),
        "X-Source-Payload-Digest": F.col("source_digest"), "Content-Type": F.col("mime"), "Content-Length": F.col("content_length").cast("string"),
    }
    head = F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in lines.items()))
    return (
        records.where((field("WARC-Type") == "response") & field("WARC-Record-ID").isNotNull())
        .select(field("WARC-Record-ID").alias("refers_to"), field("WARC-Target-URI").alias("target_uri"), field("WARC-Date").alias("date"),
                field("WARC-Payload-Digest").alias("source_digest"),
                build(field("WARC-Record-ID"), F.to_json("headers"), F.col("content")).alias("built"))
        .select("*", F.explode(F.array(part("metadata", "application/json"), part("conversion", "text/plain; charset=utf-8"))).alias("part"))
        .select("refers_to", "target_uri", "date", "source_digest", "part.*")
        .withColumn("block_digest", F.concat(F.lit("sha256:"), F.sha2("block", 256)))
        .withColumn("content_length", F.octet_length("block").cast("long"))
        .select("record_id", "record_type", "refers_to", "target_uri", "source_digest", "block_digest", "content_length",
                F.concat(head, F.lit("\r\n"), F.col("block"), F.lit("\r\n\r\n")).cast("binary").alias("record"))
    )
