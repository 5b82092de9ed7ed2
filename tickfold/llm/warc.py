"""Read WARC files (ISO 28500) into records and parse their headers."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    trim,
    unhex,
)

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = "\r\n\r\n"
_LENGTH_LINE = re.compile(rb"content-length:\s*(\d{1,18})\s*", re.IGNORECASE)
_BYTES_PER_BATCH = 8 << 20


def read_records(
    spark: SparkSession, path: str, max_in_memory_bytes: int = 128 << 20
) -> DataFrame:
    """Read plain or gzipped WARC files under ``path`` into one (path, record) row per record.

    Spark loads files of up to ``max_in_memory_bytes``. Larger files are streamed through PyArrow
    filesystems (local, HDFS, S3, GCS and Azure, using the executor's credentials), so memory usage
    is independent of file size. For other storage backends, raise the limit; Spark's cap is 2 GB.

    A corrupt file yields its readable records followed by one row with a null record. Storage
    errors are not treated as corruption: they fail the task, which Spark retries.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    small_files = files.filter(col("length") <= max_in_memory_bytes).select(
        "path", "content"
    )
    large_files = files.filter(col("length") > max_in_memory_bytes).select("path")
    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        _split_files, "path string, record binary"
    )


def record_key() -> Column:
    """Key each ``record`` by content hash, since WARC record IDs can be missing or duplicated."""
    return unhex(md5("record")).alias("record_key")


def parse_heads(records: DataFrame) -> DataFrame:
    """Parse the WARC and HTTP metadata of each ``record``, including its payload offset and size.

    ``headers`` holds the HTTP headers as (name, value) pairs in their original order. ``is_whole``
    is false if the record is shorter than its declared length or marked as truncated. Unparseable
    fields are null.
    """
    sections = F.slice(F.split(decode("record", "ISO-8859-1"), _BLANK_LINE, 3), 1, 2)
    split = records.select(
        record_key(), length("record").alias("size"), sections.alias("parts")
    )
    warc, http = (get("parts", n) for n in (0, 1))
    raw_headers = split.select(
        "record_key",
        "size",
        make_valid_utf8(encode(warc, "ISO-8859-1").cast("string")).alias("warc"),
        regexp_replace(http, r"\r\n[ \t]+", " ").alias("http"),
        (length(warc) + len(_BLANK_LINE)).alias("block_start"),
        (length(http) + len(_BLANK_LINE)).alias("http_size"),
    )

    def extract_field(name: str) -> Column:
        value = regexp_extract("warc", rf"(?i)\n{name}:[ \t]*<?([^\r\n>]*)", 1)
        return nullif(value, lit(""))

    names, values = (
        regexp_extract_all(
            "http", lit(r"\n([^\s:]+):[ \t]*((?:[^\r\n]*\S)?)"), n
        ).alias(name)
        for n, name in enumerate(("name", "value"), 1)
    )
    block_size = extract_field("Content-Length").try_cast("int").cast("bigint")
    has_all_bytes = col("block_start") + block_size <= col("size")
    is_complete = has_all_bytes & extract_field("WARC-Truncated").isNull()
    return raw_headers.select(
        "record_key",
        extract_field("WARC-Record-ID").alias("record_id"),
        lower(trim(extract_field("WARC-Type"))).alias("type"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Date").try_cast("timestamp").alias("date"),
        trim(extract_field("WARC-Profile")).alias("profile"),
        coalesce(is_complete, lit(False)).alias("is_whole"),
        regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        arrays_zip(names, values).alias("headers"),
        (col("block_start") + col("http_size")).alias("payload_start"),
        greatest(block_size - col("http_size"), lit(0))
        .cast("int")
        .alias("payload_size"),
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open(path)
            ) as file:
                yield from _split_file(path, file)


def _open(path: str) -> pa.NativeFile:
    """Open a Spark file path with PyArrow, percent-encoding it and mapping ``s3a`` to ``s3``."""
    fs, fs_path = FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
    return fs.open_input_stream(fs_path, compression=None)


def _split_file(path: str, file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in _records(file):
        buffer.append(record)
        n_bytes += len(record or b"")
        if n_bytes >= _BYTES_PER_BATCH:
            yield _batch(path, buffer)
            buffer, n_bytes = [], 0
    yield _batch(path, buffer)


def _batch(path: str, records: list[bytes | None]) -> pa.RecordBatch:
    paths = pa.array([path] * len(records), pa.string())
    return pa.record_batch({"path": paths, "record": pa.array(records, pa.binary())})


def _records(file: pa.NativeFile) -> Iterator[bytes | None]:
    """Yield records delimited by Content-Length, so a payload may itself be a WARC file."""
    stream = io.BufferedReader(file, _BYTES_PER_BATCH)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in iter(partial(stream.readline, _BYTES_PER_BATCH), b""):
            if line.strip():
                yield _read_record(line, stream)
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_record(first_line: bytes, stream: BinaryIO) -> bytes:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("no record starts here")
    parts = [first_line]
    while parts[-1].strip():
        parts.append(stream.readline())
    (remaining_bytes,) = {
        int(match[1]) for match in map(_LENGTH_LINE.fullmatch, parts) if match
    }
    while remaining_bytes:
        parts.append(stream.read(min(remaining_bytes, _BYTES_PER_BATCH)))
        if not parts[-1]:
            raise EOFError("the record is cut off")
        remaining_bytes -= len(parts[-1])
    return b"".join(parts)
