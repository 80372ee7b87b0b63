"""Build WARC derivatives: a metadata record and a plain-text conversion record for each response.

Both reference the response in ``WARC-Refers-To``, and the metadata record references the conversion in
``WARC-Concurrent-To``. The metadata is a JSON document containing the response's WARC and HTTP headers in their
original order, its digests, and the page's title, meta tags and links. Record ids are derived deterministically from
the response, so a retried task writes the same records.
"""

import base64
import codecs
import hashlib
import json
import re
import uuid
import zlib
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline_outer

from marginbook.llm.arrays import batch_udf
from marginbook.llm.documents import temp_column_name
from marginbook.llm.markup import BLOCK_TAGS, attributes, block_text, decoded, iter_tags
from marginbook.llm.warc import Message, format_record

COLUMNS = (
    "warc_type",
    "record_id",
    "refers_to",
    "concurrent_to",
    "target_uri",
    "date",
    "block_digest",
    "source_block_digest",
    "source_payload_digest",
    "problem",
    "record",
)

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})(?:[ ;][^\n]*)?\r?\n")
_CLOSED_REFERENCE = re.compile(r"&#?\w+;")
# Fallback for responses without a date, since WARC requires one.
_NO_DATE = "1970-01-01T00:00:00Z"
# A payload that inflates beyond this size is treated as a decompression bomb and reported as a problem.
_MAX_INFLATED_BYTES = 256 << 20


def compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _is_digest_mismatch(declared: str, data: bytes) -> bool:
    """Return whether a base32 or hex digest fails to match ``data``. Unknown algorithms are assumed to match."""
    algorithm, _, value = declared.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return value != actual.hex() and value.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Unchunked bodies pass through, since crawlers often decode them but keep the header."""
    chunks, offset = [], 0
    while match := _CHUNK_SIZE.match(body, offset):
        offset = min(match.end() + int(match[1], 16), len(body))
        chunks.append(body[match.end() : offset])
    return b"".join(chunks) if chunks else body


def _decode_http_body(http: Message) -> bytes:
    body = (
        _decode_chunked(http.body)
        if "chunked" in (http.get("Transfer-Encoding") or "").lower()
        else http.body
    )
    encoding = (http.get("Content-Encoding") or "identity").lower()
    if encoding == "identity":
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                content = zlib.decompressobj(wbits).decompress(
                    body, _MAX_INFLATED_BYTES + 1
                )
                if len(content) <= _MAX_INFLATED_BYTES:
                    return content
    raise ValueError(f"unreadable content encoding {encoding}")


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode text using, in order of precedence, the byte order mark, header charset, page charset or UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    for declaration in (
        ()
        if content.startswith(codecs.BOM_UTF8)
        else (content_type.encode(), content[:1024])
    ):
        if match := _CHARSET.search(declaration):
            with suppress(LookupError, UnicodeError):
                codec = codecs.lookup(match[1].decode()).name
                return content.decode(
                    "cp1252" if codec in ("ascii", "iso8859-1") else codec, "replace"
                )
    return content.decode("utf-8-sig", "replace")


def _value(raw_value: str) -> str:
    """Unescape an attribute value. Entities must end in a semicolon, since URLs often contain bare ampersands."""
    return (
        _CLOSED_REFERENCE.sub(lambda match: decoded(match[0]), raw_value)
        if "&" in raw_value
        else raw_value
    )


def parse_page(html: str) -> tuple[str, dict]:
    """Extract a page's visible text, one block per line, along with its title, meta tags and links."""
    lines, parts, anchor_parts = [], [], None
    title, metas, links = None, [], []
    for text, tag, is_closing, raw in iter_tags(html):
        if text:
            parts.append(text)
            if anchor_parts is not None:
                anchor_parts.append(text)
        if tag in BLOCK_TAGS:
            if parts:
                lines.append(block_text(parts))
                parts = []
        elif tag == "a":
            anchor_parts = None
            if not is_closing and (href := attributes(raw).get("href")) is not None:
                links.append((_value(href), anchor_parts := []))
        elif tag == "meta" and not is_closing:
            metas.append({key: _value(value) for key, value in attributes(raw).items()})
        elif tag == "title" and title is None:
            title = block_text([raw])
    links = [
        {"url": url, "text": block_text(anchor_parts)} for url, anchor_parts in links
    ]
    return "\n".join(filter(None, [*lines, block_text(parts)])), {
        "title": title,
        "metas": metas,
        "links": links,
    }


def _extract_metadata_and_text(response: Message) -> tuple[dict, str | None]:
    """Return a response's metadata and plain text. The text is ``None`` if it cannot be extracted."""
    block = response.body[: response.length]
    problems = []
    if not response.first_line.startswith("WARC/") or response.length is None:
        problems.append("not a WARC record")
    elif len(block) < response.length:
        problems.append("truncated")
    http = Message(block) if block.startswith(b"HTTP/") else None
    payload = http.body if http else block

    metadata = {
        "warc": {"version": response.first_line, "fields": response.fields},
        "problems": problems,
    }
    for part, data in (("block", block), ("payload", payload)):
        declared = response.get(f"WARC-{part}-Digest")
        metadata[f"{part}_digest"] = declared or compute_digest(data)
        if (
            declared
            and _is_digest_mismatch(declared, data)
            and _is_digest_mismatch(declared, _decode_chunked(data))
        ):
            problems.append(f"wrong {part} digest")
    if http:
        metadata["http"] = {"status_line": http.first_line, "fields": http.fields}

    content_type = (
        (http or response).get("Content-Type")
        or response.get("WARC-Identified-Payload-Type")
        or ""
    )
    media_type = content_type.partition(";")[0].strip().lower()
    text = None
    if media_type in (*_HTML_TYPES, "text/plain"):
        try:
            text = _decode_text(
                _decode_http_body(http) if http else block, content_type
            )
        except ValueError as error:
            problems.append(str(error))
    if text is not None and media_type in _HTML_TYPES:
        text, metadata["html"] = parse_page(text)
    return metadata, text


def _build_derivative_records(raw: bytes | None) -> list[dict]:
    response = Message(raw or b"")
    if raw is None or (response.get("WARC-Type") or "response").lower() != "response":
        return []
    metadata, text = _extract_metadata_and_text(response)
    shared = {
        "refers_to": response.get("WARC-Record-ID"),
        "target_uri": response.get("WARC-Target-URI"),
        "date": response.get("WARC-Date"),
        "source_block_digest": metadata["block_digest"],
        "source_payload_digest": metadata["payload_digest"],
        "problem": "; ".join(metadata["problems"]) or None,
    }

    def build_record(
        warc_type: str,
        content_type: str,
        content: str,
        concurrent_to: str | None = None,
    ) -> dict:
        block = content.encode(errors="replace")
        name = " ".join([warc_type, *map(str, shared.values())])
        ids = {
            "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>",
            "block_digest": compute_digest(block),
        }
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", ids["record_id"]),
            ("WARC-Date", shared["date"] or _NO_DATE),
            ("WARC-Target-URI", shared["target_uri"]),
            ("WARC-Refers-To", shared["refers_to"]),
            ("WARC-Concurrent-To", concurrent_to),
            ("WARC-Block-Digest", ids["block_digest"]),
            ("WARC-Source-Block-Digest", shared["source_block_digest"]),
            ("WARC-Source-Payload-Digest", shared["source_payload_digest"]),
            ("Content-Type", content_type),
        ]
        record = format_record(fields, block)
        return {
            "warc_type": warc_type,
            "concurrent_to": concurrent_to,
            "record": record,
            **ids,
            **shared,
        }

    conversions = (
        []
        if text is None
        else [build_record("conversion", "text/plain; charset=utf-8", text)]
    )
    metadata_json = json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
    conversion_id = conversions[0]["record_id"] if conversions else None
    return [
        build_record("metadata", "application/json", metadata_json, conversion_id),
        *conversions,
    ]


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build derivative rows with ``COLUMNS`` from the responses in the binary ``record`` column, without a shuffle.

    The output ``record`` is the full derivative as a string, ready for ``write_archives``. Every response gets a
    metadata record; HTML and plain-text responses, even empty ones, also get a conversion record. Declared digests are
    preserved and missing ones are computed. Records that are truncated, unreadable or fail digest validation are
    parsed on a best-effort basis, with the reason reported in ``problem``.

    Nulls and other record types produce no rows. Duplicate rows produce duplicate derivatives. Other columns are
    copied to each derivative unless their names collide with an output column.
    """
    arrow_type = pa.list_(pa.struct({column: pa.string() for column in COLUMNS}))
    return_type = "array<struct<{}>>".format(
        ", ".join(f"{column}: string" for column in COLUMNS)
    )
    derive_udf = batch_udf(
        lambda batch: pa.array(
            [_build_derivative_records(raw) for raw in batch.to_pylist()], arrow_type
        ),
        return_type,
    )
    temp_col = temp_column_name(records)
    derived = records.withColumn(
        temp_col, derive_udf(col("record").cast("binary"))
    ).drop(*COLUMNS)
    # Use ``inline_outer``: with ``inline``, Spark would evaluate the UDF a second time to filter out empty arrays.
    return (
        derived.select("*", inline_outer(temp_col))
        .filter("warc_type IS NOT NULL")
        .drop(temp_col)
    )
