"""Derivatives of web archives: metadata and plain text for every archived response.

Each WARC response record gives a metadata record with all of the source's headers and its digests,
and a conversion record with the page's text.  Both refer to the response; their identifiers follow from
its own, so a repeated task writes the same records.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.html_text import main_text

_FIELDS = "record_type string, record_id string, refers_to string, target_uri string, payload_digest string, block_digest string, record binary"


#: Where a page names its own charset, and how far into the page that counts.
_META = re.compile(rb"<meta[^>]{0,200}?charset\s*=\s*[\"']?\s*([a-z0-9_.:-]+)", re.IGNORECASE)
META_BYTES = 4096
#: Text codecs of Python in which no page is written.
NO_CHARSETS = frozenset("idna punycode raw-unicode-escape undefined unicode-escape".split())


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(headers: dict[str, str], block: bytes) -> bytes:
    """One record, with its length and block digest added to ``headers``."""
    headers = headers | {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def read_head(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers (names in lower case, repeats joined by commas) and the rest of a WARC record or HTTP message."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return first, headers, rest


def page_text(data: bytes, content_type: str) -> str:
    """The page decoded by its byte order mark, else by the charset of the HTTP header, else by that of its own ``<meta>``.

    Names that are unknown or no text encoding are passed over, and UTF-8 comes last, so every page can be read.
    """
    marks = {codecs.BOM_UTF8: "utf-8-sig", codecs.BOM_UTF16_LE: "utf-16", codecs.BOM_UTF16_BE: "utf-16"}
    stated = content_type.lower().partition("charset=")[2].split(";")[0].split(",")[0].strip(" \"'")
    own = _META.search(data, 0, META_BYTES)
    names = [n for mark, n in marks.items() if data.startswith(mark)] + [stated, own[1].decode("ascii").lower() if own else ""]
    for name in filter(None, names):
        try:
            if codecs.lookup(name).name not in NO_CHARSETS:
                return data.decode(name, "replace")
        except (LookupError, ValueError):
            continue
    return data.decode("utf-8", "replace")


def _unchunked(data: bytes) -> bytes:
    """The body behind chunked transfer coding; ``data`` itself if it isn't chunked, as in archives that store it joined."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n").match(data, at):
        n = int(size[1], 16)
        if not n:
            return b"".join(parts)
        parts.append(data[size.end() : size.end() + n])
        at = size.end() + n
        at += 2 if data[at : at + 2] == b"\r\n" else 1 if data[at : at + 1] == b"\n" else 0
    return b"".join(parts) if parts else data


def _inflated(data: bytes, wbits: int) -> bytes:
    """What can be read of one or more zlib streams; truncated and damaged ones give their beginning."""
    parts = []
    while data:
        stream = zlib.decompressobj(wbits)
        try:
            for at in range(0, len(data), 1 << 14):
                parts.append(stream.decompress(data[at : at + (1 << 14)]))
                if stream.eof:
                    data = stream.unused_data + data[at + (1 << 14) :]
                    break
            else:
                break
        except zlib.error:
            break
    return b"".join(parts)


def _decompressed(data: bytes, coding: str) -> bytes:
    """The content behind one content coding; as it is if the archive stores it decoded, empty if it can't be read."""
    if coding in ("", "identity"):
        return data
    if coding in ("gzip", "x-gzip"):
        return _inflated(data, 31) if data[:2] == b"\x1f\x8b" else data
    found = b""
    if coding == "deflate":
        found = _inflated(data, 15) or _inflated(data, -15)
    elif coding in ("br", "zstd"):
        found = _streamed(data, "brotli" if coding == "br" else coding)
    return found or (data if data.lstrip()[:1] == b"<" else b"")


def _streamed(data: bytes, compression: str) -> bytes:
    parts = []
    try:
        with pa.input_stream(pa.BufferReader(data), compression=compression) as stream:
            while part := stream.read(1 << 14):
                parts.append(part)
    except (OSError, pa.ArrowException):  # truncated or damaged: keep the beginning
        pass
    return b"".join(parts)


def content(payload: bytes, http: dict[str, str]) -> bytes:
    """The page as its server meant it: ``payload`` without the transfer and content codings that the HTTP headers name."""
    codings = [x.strip().lower() for name in ("content-encoding", "transfer-encoding") for x in http.get(name, "").split(",")]
    for coding in reversed(codings):
        payload = _unchunked(payload) if coding == "chunked" else _decompressed(payload, coding)
    return payload


def derivatives(response: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response record; none for anything else."""
    version, source, rest = read_head(response or b"")
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or "warc-record-id" not in source:
        return []
    length = source.get("content-length", "")
    block = rest[: int(length)] if length.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    status, http, payload = read_head(block)
    origin = source["warc-record-id"]
    payload_digest = source.get("warc-payload-digest") or digest(payload)
    facts = {
        "status": status, "source-block-digest": source.get("warc-block-digest") or digest(block), "source-payload-digest": payload_digest,
        "payload-length": str(len(payload)), **{f"source-{k}": v for k, v in source.items()}, **{f"http-{k}": v for k, v in http.items()},
    }
    text = main_text(page_text(content(payload, http), http.get("content-type", "")))
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts.items()).encode()),
        "conversion": ("text/plain; charset=utf-8", text.encode("utf-8", "replace")),
    }
    names = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {origin}')}>" for kind in blocks}
    rows = []
    for kind, (content_type, data) in blocks.items():
        headers = {"WARC-Type": kind, "WARC-Record-ID": names[kind], "WARC-Refers-To": origin}
        headers |= {k: source[k.lower()] for k in ("WARC-Date", "WARC-Target-URI", "WARC-Warcinfo-ID") if k.lower() in source}
        if kind == "metadata":
            headers["WARC-Concurrent-To"] = names["conversion"]
        rows.append({
            "record_type": kind, "record_id": names[kind], "refers_to": origin, "target_uri": source.get("warc-target-uri"),
            "payload_digest": payload_digest, "block_digest": digest(data), "record": warc_record(headers | {"Content-Type": content_type}, data),
        })
    return rows


def with_derivatives(archive: DataFrame, record_column: str = "record") -> DataFrame:
    """Two rows per response record in ``archive``: its metadata and its conversion to plain text.

    The columns of each row are those of ``archive`` without the record, then record_type,
    record_id, refers_to, target_uri, payload_digest, block_digest and record (the new record's
    bytes, which can be appended to a WARC file); a column of ``archive`` with one of these names
    is replaced.  Null, damaged and other records give no rows; a page without text gives a
    conversion record with an empty block.  Repeated responses give repeated records.
    """

    @F.arrow_udf(f"array<struct<{_FIELDS.replace(' ', ': ').replace(',:', ',')}>>")
    def derive(records: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = [(n, pa.binary() if n == "record" else pa.string()) for n in (x.split()[0] for x in _FIELDS.split(", "))]
        for batch in records:
            yield pa.array([derivatives(r.as_py()) for r in batch], pa.list_(pa.struct(kinds)))

    new = {x.split()[0] for x in _FIELDS.split(", ")} | {record_column}
    kept = [F.col(f"`{c}`") for c in archive.columns if c not in new]
    return archive.select(*kept, F.explode(derive(F.col(record_column))).alias("derived_record")).select(*kept, "derived_record.*")
