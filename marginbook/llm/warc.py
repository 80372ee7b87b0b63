"""Read and write web archive (WARC, ISO 28500) files, with one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

RECORD_END = "\r\n\r\n"

_HEADER_END = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_BATCH_BYTES = 8 << 20
_ARCHIVE_SCHEMA = pa.schema(
    {"file": pa.string(), "position": pa.int64(), "record": pa.binary()}
)


class Message:
    """A parsed WARC record or HTTP message: a start line, header fields, a blank line and a body."""

    def __init__(self, raw: bytes):
        header_end = _HEADER_END.search(raw)
        header, self.body = (
            (raw[: header_end.start()], raw[header_end.end() :])
            if header_end
            else (raw, b"")
        )
        first_line, *lines = _HEADER_FOLD.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        parts = (line.partition(":") for line in lines)
        self.first_line = first_line.strip()
        self.fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        self._by_name = {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str) -> str | None:
        return self._by_name.get(name.lower())

    @property
    def length(self) -> int | None:
        """The body length declared in ``Content-Length``, or ``None`` if it is missing or invalid."""
        content_length = self.get("Content-Length") or ""
        return (
            int(content_length) if re.fullmatch("[0-9]{1,15}", content_length) else None
        )


def format_record(fields: Sequence[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields without a value."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}" for name, value in fields if value
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END.encode(), block, RECORD_END.encode()])


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, since the declared length may exceed what the stream holds."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_records(content: bytes) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped file. On corrupt gzip data, yield one empty record and stop."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                lines = [line]
                while lines[-1].strip(b"\r\n"):
                    lines.append(stream.readline())
                header = b"".join(lines)
                length = Message(header).length or 0
                block = _read_exactly(stream, length)
                yield header + block + (
                    RECORD_END.encode() if len(block) == length else b""
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield b""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` into one row per ``record``, with its ``file`` and ``position`` (record index).

    Each task holds one raw file in memory (at most 2 GB) and decompresses a few megabytes of it at a time.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for position, record in enumerate(split_records(content.as_py())):
                    rows.append({"file": file, "position": position, "record": record})
                    if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARCHIVE_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ARCHIVE_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "file string, position long, record binary")


def write_archives(records: DataFrame, path: str) -> None:
    """Write the ``record`` strings to a new folder of gzipped WARC files, one file per task, committed by Spark."""
    without_terminator = expr(f"left(record, length(record) - {len(RECORD_END)})")
    records.filter("record IS NOT NULL").select(without_terminator).write.text(
        path, compression="gzip", lineSep=RECORD_END
    )
