"""Test that text lines get sequence numbers from file and line order. All lines are synthetic."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal, collect_tuples
from tests.samples import WORKED_EXAMPLE_TICKS, make_payload
from tickloom.cli import main
from tickloom.schemas import INDICATOR_FIELDS, TICK_FIELDS
from tickloom.session import session_options
from tickloom.sources.streams import stream_lines
from tickloom.sources.tables import read_table
from tickloom.streaming.indicators import PlainLineService
from tickloom.streaming.relay import LineParser

LINES = [json.dumps(make_payload(row)) for row, _ in WORKED_EXAMPLE_TICKS]
EXPECTED = [(row["seq"], *indicators) for row, indicators in WORKED_EXAMPLE_TICKS]


def write_input_file(input_dir: Path, name: str, lines: list[str]) -> None:
    """Write a file with a later modification time than all others in the directory."""
    input_dir.mkdir(exist_ok=True)
    (input_dir / name).write_text("".join(f"{line}\n" for line in lines))
    os.utime(input_dir / name, (0, 1_000 + len(list(input_dir.iterdir()))))


def run_stream(spark, job_name: str, base_dir: Path) -> None:
    path_args = f"--from-text {base_dir}/in --output {base_dir}/out --checkpoint {base_dir}/state"
    main(f"stream {job_name} --finish {path_args}".split(), spark)


@pytest.mark.parametrize("job", ["indicators", "lines"])
def test_lines_without_seq_produce_expected_indicators(spark, tmp_path, job):
    for name, lines in {"z": LINES[:4], "a": LINES[4:8], "m": LINES[8:]}.items():
        write_input_file(tmp_path / "in", name, lines)
    run_stream(spark, job, tmp_path)
    assert_rows_equal(
        collect_tuples(read_table(spark, f"{tmp_path}/out"), "seq", *INDICATOR_FIELDS),
        EXPECTED,
    )


def test_service_resumes_without_renumbering_and_ignores_input_seq_field(
    spark, tmp_path
):
    for file_index, lines in enumerate([LINES[:5], [], LINES[5:]]):
        write_input_file(
            tmp_path / "in",
            str(file_index),
            [f'{{"seq":0,{line[1:]}' for line in lines],
        )
        service = PlainLineService(spark, f"{tmp_path}/out", f"{tmp_path}/state")
        output_df = service.run(f"{tmp_path}/in")
    assert output_df.columns == ["seq", *TICK_FIELDS, *INDICATOR_FIELDS]
    assert_rows_equal(collect_tuples(output_df, "seq", *INDICATOR_FIELDS), EXPECTED)


def test_sequence_numbers_are_unique_across_file_splits_and_crash_recovery(
    spark, tmp_path
):
    def make_parser() -> LineParser:
        return LineParser(spark, f"{tmp_path}/out", f"{tmp_path}/state")

    prices = [None if n % 7 == 0 else n // 2 for n in range(600)]
    lines = ["" if price is None else json.dumps({"last": price}) for price in prices]
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        write_input_file(tmp_path / "in", "first", lines[:250])
        make_parser().run(stream_lines(spark, f"{tmp_path}/in"))
        write_input_file(tmp_path / "in", "second", lines[250:])
        failing_parser = make_parser()
        failing_parser.process = lambda batch_df, epoch_id: (
            make_parser().process(batch_df, epoch_id),
            1 / 0,
        )
        with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
            failing_parser.run(stream_lines(spark, f"{tmp_path}/in"))
        parsed_df = make_parser().run(stream_lines(spark, f"{tmp_path}/in"))
    assert sorted(collect_tuples(parsed_df, "seq", "last")) == list(
        enumerate(prices, 1)
    )


@pytest.mark.parametrize(
    "name, lines", [("latest", LINES), ("parse", ['{"seq":5}', *LINES])]
)
def test_raises_when_sequence_number_cannot_be_assigned(spark, tmp_path, name, lines):
    write_input_file(tmp_path / "in", "lines", lines)
    with pytest.raises(StreamingQueryException, match="does not lead with"):
        run_stream(spark, name, tmp_path)
