"""Test lossless WARC round trips and compatibility with a standard Zstandard decoder."""

import base64
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.compare import collect_dicts, collect_tuples
from tests.llm.corpus import PAGES_SCHEMA, add_conflicting_columns, generate_text, table
from tickloom.llm.queries import archived_pages
from tickloom.llm.warc import (
    build_archive_index,
    list_archives,
    read_archives,
    write_archives,
)


def create_pages_df(spark, rows):
    return spark.createDataFrame(table(rows, PAGES_SCHEMA))


def generate_page_rows(count: int) -> list[tuple]:
    html = f"<html><nav>{generate_text(200, 'menu')}</nav><p>{{}}</p></html>"
    return [
        (n, f"https://example.org/{n}", html.format(generate_text(20, n)))
        for n in range(count)
    ]


def test_recorded_pages_round_trip_with_sizes_and_digests(spark, data_root):
    rows = (
        pq.read_table(data_root / "sf0.01" / "pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    canonical_ids = {row["html"]: row["page_id"] for row in rows}
    expected = []
    for row in rows:
        payload = row["html"].encode()
        canonical_id = canonical_ids[row["html"]]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None)
            if canonical_id == row["page_id"]
            else ("revisit", canonical_id)
        )
        expected.append((row["page_id"], len(payload), digest, *type_and_reference))
    assert (
        sorted(collect_tuples(archived_pages(spark, f"{data_root}/sf0.01"))) == expected
    )


def test_record_decompresses_from_leading_dictionary_and_single_frame(spark, tmp_path):
    files_df = write_archives(
        create_pages_df(spark, generate_page_rows(300)),
        f"{tmp_path}/out",
        file_bytes=60_000,
    )
    rows = collect_dicts(read_archives(files_df))
    assert len(rows) == 300 and files_df.count() > 1
    for row in rows[::20]:
        data = Path(row["file"]).read_bytes()
        assert data[:4] == bytes.fromhex("5d2a4d18")
        dict_size = int.from_bytes(data[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + dict_size])
        )
        frames = data[row["offset"] :]
        assert (
            zstandard.get_frame_parameters(frames).dict_id == dictionary.dict_id() != 0
        )

        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        record = decompressor.decompress(frames)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row["payload"] + b"\r\n\r\n"
        )
        assert (
            len(frames) - len(decompressor.unused_data)
            < len(zstandard.compress(record)) / 2
        )


def test_handles_edge_case_rows(spark, salting, tmp_path):
    header_like_text = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    long_text = generate_text(400_000, 0)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://é.example/a b\r\nX: y", header_like_text),
    ]
    rows += [
        (4, "u", long_text),
        (5, "u", long_text),
        (5, "u", long_text),
        (None, "u", long_text),
        (None, "u", "x"),
    ]
    output_dir = f"{tmp_path}/with space%20"
    write_archives(
        add_conflicting_columns(create_pages_df(spark, rows)).repartition(3), output_dir
    )
    records_df = read_archives(list_archives(spark, output_dir))
    assert collect_tuples(records_df.filter("page_id = 3"), "url", "payload") == [
        ("http://%C3%A9.example/a%20b%0D%0AX:%20y", header_like_text.encode())
    ]
    size = len(long_text.encode())
    index_df = build_archive_index(records_df).fillna(-1)
    assert sorted(
        collect_tuples(index_df, "page_id", "record_type", "refers_to", "payload_bytes")
    ) == [
        (-1, "response", -1, 1),
        (-1, "revisit", 5, size),
        (1, "revisit", 2, 0),
        (2, "response", -1, 0),
        (3, "response", -1, len(header_like_text.encode())),
        (4, "revisit", 5, size),
        *[(5, "response", -1, size)] * 2,
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    files_df = write_archives(
        create_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=3
    )
    assert collect_tuples(
        read_archives(files_df).filter("record_type = 'revisit'"), "page_id"
    ) == [(3,)]


def test_archives_are_deterministic_never_overwritten_and_validated_on_read(
    spark, tmp_path
):
    def write_pages(name: str):
        return write_archives(
            create_pages_df(spark, generate_page_rows(5)),
            f"{tmp_path}/{name}",
            timestamp,
        )

    def read_files(name: str) -> dict[str, bytes]:
        return {file.name: file.read_bytes() for file in (tmp_path / name).iterdir()}

    timestamp = datetime(2024, 1, 1, tzinfo=UTC)
    files_df = write_pages("first")
    _ = write_pages("second")
    assert read_files("first") == read_files("second") != {}
    with pytest.raises(FileExistsError):
        write_pages("first")
    truncated_file = Path(files_df.first().file)
    truncated_file.write_bytes(truncated_file.read_bytes()[:-3])
    with pytest.raises(PythonException, match="ends within the frame"):
        read_archives(files_df).collect()
