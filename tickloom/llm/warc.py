"""Read and write `.warc.zst` web archives: WARC 1.1 with Zstandard dictionary compression.

A file begins with a skippable frame that holds the dictionary. Each record is then compressed as a
separate frame, allowing random access by offset, while the dictionary supplies the headers and
boilerplate shared between records.

Tasks stream the files through Arrow's file systems, so a folder may be a shared path, or a `file:`,
`hdfs:`, `s3:` or `gs:` URI.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.hot_keys import salted_join
from tickloom.llm.sampling import bounded_sample
from tickloom.llm.workers import map_rows, encode_utf8
from tickloom.sources.folders import Folder
from tickloom.sources.scratch import materialise

_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 2**16
# Maximum bytes of each sampled page used to train the dictionary.
_SAMPLE_BYTES = 2**15
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_id string, "
    "payload_digest string, payload binary, file string, offset long"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    sample_pages: int = 1000,
    dictionary_bytes: int = 112_640,
    file_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write a WARC record for each row (page_id, url, html), and return (file, records, bytes).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    page_id becomes a response record, and the others become revisit records that refer to it. The
    dictionary is trained on the records of at most `sample_pages` pages. A task rolls over to a new
    file after `file_bytes`. Files become visible only when complete, and a retried task rewrites
    the same files. `folder` must not already contain archives.

    A null html is treated as empty, and a null url as `about:blank`. A null page_id sorts first.
    Duplicate rows each produce a record of the same type. Other columns are ignored.
    """
    spark = pages.sparkSession
    if Folder(spark, folder).find("*.warc.zst"):
        raise FileExistsError(f"{folder} already holds archives")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(
        F.col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    )
    dictionary = _train_dictionary(rows, date, sample_pages, dictionary_bytes)

    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = materialise(
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    records = (
        salted_join(rows, originals, ["content"], "copies", ["page_id", "url"], "left")
        .sortWithinPartitions("content", "page_id", "url")
        .select(
            "page_id",
            "url",
            "payload",
            F.when(is_revisit, F.col("original")).alias("original"),
        )
    )
    write_partition = partial(_write_files, folder, date, dictionary, level, file_bytes)
    return materialise(
        map_rows(records, write_partition, "file string, records long, bytes long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive in `folder`, with its path in `file`."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    return files.select(F.col("path").alias("file"))


def read_archives(files: DataFrame) -> DataFrame:
    """Read the response and revisit records of each `file`, along with their frame offsets.

    A revisit's `payload` is null; `refers_to_id` is the `record_id` of the response that holds it.
    A corrupt frame or a payload digest mismatch raises an error.
    """
    return map_rows(
        files.select("file").repartition(max(files.count(), 1)),
        _read_files,
        _RECORD_SCHEMA,
    )


def build_archive_index(records: DataFrame) -> DataFrame:
    """Replace each record's payload with its size, `payload_bytes`, and resolve revisit records.

    A revisit gets the payload size of its response, and that response's page_id in `refers_to`.
    """
    index = materialise(
        records.withColumn("payload_bytes", F.length("payload")).drop("payload")
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = (
        index.filter(~is_revisit)
        .selectExpr(
            "record_id AS refers_to_id", "page_id AS refers_to", "payload_bytes AS size"
        )
        .distinct()
    )
    revisits = index.filter(is_revisit)
    targets = materialise(
        revisits.groupBy("refers_to_id").count().join(responses, "refers_to_id")
    )
    revisits = salted_join(
        revisits, targets, ["refers_to_id"], "count", ["record_id"], "left"
    )
    return (
        index.filter(~is_revisit)
        .unionByName(revisits, allowMissingColumns=True)
        .withColumn("payload_bytes", F.coalesce("payload_bytes", "size").cast("long"))
        .drop("size", "count")
    )


def _sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URL_SAFE_CHARS)


def _serialise_record(headers: dict[str, object], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join(
        (f"WARC/1.1{''.join(lines)}".encode(), _BLANK_LINE, block, _BLANK_LINE)
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    digest = _sha1_base32(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if not original:
        return _serialise_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            date, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialise_record(headers | revisit_headers, http_headers)


def _build_warcinfo_record(date: str, filename: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        headers, b"software: tickloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _train_dictionary(
    rows: DataFrame, date: str, sample_pages: int, dictionary_bytes: int
) -> bytes:
    truncated = rows.withColumn("payload", F.substring("payload", 1, _SAMPLE_BYTES))
    sampled_rows = bounded_sample(truncated, "page_id", sample_pages).collect()
    samples = [
        _build_page_record(date, page_id, url, bytes(payload))
        for page_id, url, payload in sampled_rows
    ]
    # Dictionary training fails with too few samples, so pad with empty pages.
    samples += [
        _build_page_record(date, dummy_id, None, b"")
        for dummy_id in range(len(samples), 16)
    ]
    return zstandard.train_dictionary(dictionary_bytes, samples, k=1024, d=8).as_bytes()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, path = location.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _write_files(
    folder: str,
    date: str,
    dictionary: bytes,
    level: int,
    file_bytes: int,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    compress = zstandard.ZstdCompressor(
        level=level,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    ).compress
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    filesystem, root = _resolve_filesystem(folder)
    for file_index, first_row in zip(count(), rows):
        filename = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.zst"
        )
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        record_count = 0
        filesystem.create_dir(root)
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            bytes_written = stream.write(
                _DICTIONARY_MAGIC
                + struct.pack("<I", len(compressed_dict))
                + compressed_dict
            )
            bytes_written += stream.write(
                compress(_build_warcinfo_record(date, filename))
            )
            for row in chain([first_row], rows):
                bytes_written += stream.write(compress(_build_page_record(date, *row)))
                record_count += 1
                if bytes_written >= file_bytes:
                    break
        filesystem.move(temp_path, f"{root}/{filename}")
        yield f"{folder}/{filename}", record_count, bytes_written


def _read_files(rows: Iterable[tuple]) -> Iterator[tuple]:
    for (file,) in rows:
        filesystem, path = _resolve_filesystem(file)
        with io.BufferedReader(
            filesystem.open_input_file(path), _BUFFER_BYTES
        ) as stream:
            for offset, record in _iter_zstd_frames(stream):
                if page := _parse_page(record):
                    yield *page, file, offset


def _iter_zstd_frames(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    dictionary, offset = None, 0
    if stream.peek(4).startswith(_DICTIONARY_MAGIC):
        (size,) = struct.unpack("<4xI", stream.read(8))
        data, offset = stream.read(size), 8 + size
        if data.startswith(zstandard.FRAME_HEADER):
            data = zstandard.decompress(data)
        dictionary = zstandard.ZstdCompressionDict(data)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while stream.peek(1):
        frame_decoder = decompressor.decompressobj()
        chunks = []
        frame_start = offset
        while not frame_decoder.eof:
            if not (data := stream.peek(1)):
                raise ValueError(f"the archive ends within the frame at {frame_start}")
            chunks.append(frame_decoder.decompress(data))
            offset += len(stream.read(len(data) - len(frame_decoder.unused_data)))
        yield frame_start, b"".join(chunks)


def _parse_page(record: bytes) -> tuple | None:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in raw_headers.decode().split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in lines}
    record_type = headers.get("warc-type")
    if record_type not in ("response", "revisit"):
        return None
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    payload = None
    if record_type == "response":
        payload = body[: int(headers["content-length"])].partition(_BLANK_LINE)[2]
        if _sha1_base32(payload) != digest:
            raise ValueError(
                f"the payload of {headers['warc-record-id']} does not match its digest"
            )
    page_id = int(headers["warc-page-id"]) if "warc-page-id" in headers else None
    url = headers["warc-target-uri"]
    record_id = headers["warc-record-id"]
    return (
        page_id,
        url,
        record_type,
        record_id,
        headers.get("warc-refers-to"),
        digest,
        payload,
    )
