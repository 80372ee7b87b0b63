import gzip
import hashlib
import json
from pathlib import Path

from marginbook.llm.derivatives import build_derivatives, compute_digest
from marginbook.llm.warc import (
    Message,
    format_record,
    read_archives,
    split_records,
    write_archives,
)
from tests.llm.support import (
    preserves_extra_columns,
    count_python_operators,
    count_shuffles,
    table,
    with_conflicting_columns,
)

# All records, including the corrupt ones, are synthetic.
PAGE = """<html><head><title>Caf&eacute;</title><meta name="Robots" content="all"><script>"<p>"</script></head>
<body><h1>Menü</h1><p>Tea &amp; <a href="/cake?a=1&amp;copy=2&reg=3"><b>cake</b>s</a></p></body></html>"""
TEXT = "Menü\nTea & cakes"
HTML_CONTENT_TYPE = "Content-Type: text/html"


def response(name, http_fields, body, *extra_fields, warc_type="response"):
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", f"<urn:test:{name}>"),
        ("WARC-Date", "2024-05-06T07:08:09Z"),
    ]
    block = f"HTTP/1.1 200 OK\r\n{http_fields}\r\n\r\n".encode() + body
    return format_record(
        [*fields, ("WARC-Target-URI", f"http://example.org/{name}"), *extra_fields],
        block,
    )


def run_build_derivatives(spark, records):
    return build_derivatives(
        with_conflicting_columns(
            table(spark, "name string, record binary", records), "problem"
        )
    )


def content(row):
    record = Message(row.record.encode())
    assert record.body[record.length :] == b"\r\n\r\n"
    assert (
        record.get("WARC-Block-Digest")
        == row.block_digest
        == compute_digest(record.body[: record.length])
    )
    return record.body[: record.length].decode()


def test_response_yields_linked_records_preserving_fields_and_digests(spark):
    declared_digest = f"sha256:{hashlib.sha256(PAGE.encode()).hexdigest()}"
    http_fields = f"{HTML_CONTENT_TYPE}\r\nSet-Cookie: a\r\nSet-Cookie: b;\r\n c"
    raw = response(
        "cafe", http_fields, PAGE.encode(), ("WARC-Payload-Digest", declared_digest)
    )
    derived_df = run_build_derivatives(spark, [("cafe", raw)])
    metadata, conversion = actual = derived_df.collect()
    assert (count_python_operators(derived_df), count_shuffles(derived_df)) == (
        1,
        0,
    ) and preserves_extra_columns(actual)

    for row, warc_type in ((metadata, "metadata"), (conversion, "conversion")):
        record = Message(row.record.encode())
        assert record.get("WARC-Type") == row.warc_type == warc_type
        assert record.get("WARC-Record-ID") == row.record_id
        assert record.get("WARC-Refers-To") == row.refers_to == "<urn:test:cafe>"
        assert (
            record.get("WARC-Target-URI") == row.target_uri == "http://example.org/cafe"
        )
        assert record.get("WARC-Date") == row.date == "2024-05-06T07:08:09Z"
        assert (
            record.get("WARC-Source-Payload-Digest")
            == row.source_payload_digest
            == declared_digest
        )
        assert (
            row.source_block_digest == compute_digest(Message(raw).body[:-4])
            and row.problem is None
        )
    assert metadata.concurrent_to == conversion.record_id != metadata.record_id
    assert content(conversion) == TEXT

    document = json.loads(content(metadata))
    assert list(map(tuple, document["warc"]["fields"])) == Message(raw).fields
    assert document["http"] == {
        "status_line": "HTTP/1.1 200 OK",
        "fields": [
            ["Content-Type", "text/html"],
            ["Set-Cookie", "a"],
            ["Set-Cookie", "b; c"],
        ],
    }
    assert document["html"] == {
        "title": "Café",
        "metas": [{"name": "Robots", "content": "all"}],
        "links": [{"url": "/cake?a=1&copy=2&reg=3", "text": "cakes"}],
    }


def test_extracts_recoverable_content_from_edge_case_records(spark):
    page = PAGE.encode()
    compressed = gzip.compress(PAGE.encode())
    chunked = b"a;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:10],
        len(compressed) - 10,
        compressed[10:],
    )
    gzip_fields = f"{HTML_CONTENT_TYPE}\r\nContent-Encoding: gzip"
    cases = {
        "chunked": (
            response(1, f"{gzip_fields}\r\ntransfer-encoding: chunked", chunked),
            TEXT,
            None,
        ),
        "latin": (
            response(
                2, f"{HTML_CONTENT_TYPE}; charset=ISO-8859-1", PAGE.encode("latin-1")
            ),
            TEXT,
            None,
        ),
        "meta": (
            response(
                3,
                f"{HTML_CONTENT_TYPE}; charset=zip",
                "<meta charset=koi8-r>да".encode("koi8-r"),
            ),
            "да",
            None,
        ),
        "marked": (response(4, HTML_CONTENT_TYPE, PAGE.encode("utf-16")), TEXT, None),
        "plain": (
            response(5, "Content-Type: text/plain", b"<a>\r\n\r\n\xff"),
            "<a>\r\n\r\n�",
            None,
        ),
        "blank": (response(6, HTML_CONTENT_TYPE, b""), "", None),
        "long": (
            response(7, HTML_CONTENT_TYPE, b"<p>word" * 200_000),
            "\n".join(["word"] * 200_000),
            None,
        ),
        "image": (response(8, "Content-Type: image/png", b"\x89PNG"), None, None),
        "altered": (
            response(
                9, HTML_CONTENT_TYPE, page, ("WARC-Block-Digest", compute_digest(b""))
            ),
            TEXT,
            "wrong block digest",
        ),
        "cut": (
            response(10, HTML_CONTENT_TYPE, b"<p>one two")[:-8],
            "one",
            "truncated",
        ),
        "not gzip": (
            response(11, gzip_fields, b"\xff\xff"),
            None,
            "unreadable content encoding gzip",
        ),
        "junk": (b"\x00\xfe", None, "not a WARC record"),
        None: (b"", None, "not a WARC record"),
    }
    records = [(name, raw) for name, (raw, _, _) in cases.items()]
    ignored = [
        ("null", None),
        ("request", response(12, HTML_CONTENT_TYPE, page, warc_type="request")),
    ]
    actual = run_build_derivatives(spark, [*records, *ignored, records[0]]).collect()
    assert actual[:2] == actual[-2:]
    assert {row.name: row.problem for row in actual} == {
        name: problem for name, (_, _, problem) in cases.items()
    }
    assert {
        row.name: content(row) for row in actual if row.warc_type == "conversion"
    } == {name: text for name, (_, text, _) in cases.items() if text is not None}
    assert run_build_derivatives(spark, []).collect() == []


def test_reads_archives_and_writes_derivatives_losslessly(spark, tmp_path):
    nested = response(
        "nested",
        "Content-Type: text/plain",
        response("inner", HTML_CONTENT_TYPE, b"no record of its own"),
    )
    records = [
        response("first", HTML_CONTENT_TYPE, PAGE.encode()),
        nested,
        response("last", HTML_CONTENT_TYPE, b""),
    ]
    Path(crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:2])))
    (crawl_dir / "b.warc").write_bytes(records[2])
    records_df = read_archives(spark, str(crawl_dir))
    assert [
        row.record for row in records_df.orderBy("file", "position").collect()
    ] == records

    derived_df = build_derivatives(records_df)
    write_archives(derived_df, str(tmp_path / "derived"))
    reloaded_rows = read_archives(spark, str(tmp_path / "derived")).collect()
    assert len(reloaded_rows) == 6
    assert sorted(row.record for row in reloaded_rows) == sorted(
        row.record.encode() for row in derived_df.collect()
    )


def test_truncated_file_yields_valid_records_then_empty_or_partial_record():
    valid_record = response("good", HTML_CONTENT_TYPE, b"fine")
    assert list(
        split_records(gzip.compress(valid_record) + gzip.compress(valid_record)[:30])
    ) == [valid_record, b""]
    assert list(split_records(valid_record + valid_record[:-6])) == [
        valid_record,
        valid_record[:-6],
    ]
