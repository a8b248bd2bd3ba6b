"""Command-line interface for running queries, batch jobs and streaming jobs by name."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.catalogue import JOBS, QUERIES, STREAMS
from tickloom.operators.parsing import with_tick_fields
from tickloom.operators.records import PUBLISH_SECONDS
from tickloom.session import build_session
from tickloom.sources.scratch import release_scratch
from tickloom.sources.streams import stream_rate, stream_lines, stream_parquet
from tickloom.sources.tables import Table
from tickloom.streaming.indicators import PlainLineService
from tickloom.streaming.job import StreamJob
from tickloom.streaming.publishing import http_sender
from tickloom.streaming.replay import replay

# Argument converter and help text for each query or job parameter.
_PARAMETERS: dict[str, tuple[Callable[[str], object], str]] = {
    "data_dir": (str, "folder of the recorded tables"),
    "frames": (str, "location of the raw feed frames"),
    "subscriptions": (str, "location of the subscription requests"),
    "ticks": (str, "location of the typed ticks"),
    "lines": (str, "location of the recorded JSON lines"),
    "output": (str, "location of the table to write"),
    "clean": (str, "location of the table of usable ticks"),
    "quarantine": (str, "location of the table of rejected ticks"),
    "model": (str, "location of the saved model"),
    "checkpoint": (str, "location of the stream's progress and state"),
    "day": (date.fromisoformat, "UTC date, as YYYY-MM-DD"),
    "lateness": (int, "seconds that a tick may trail the newest one"),
    "width": (int, "seconds per bar"),
    "seconds": (int, "seconds per publishing interval"),
    "length": (int, "snapshots kept per symbol"),
    "share": (float, "share of all ticks from which a symbol is reported"),
    "counters": (int, "symbols that the summary has room for"),
    "symbols": (lambda text: text.split(","), "comma-separated symbols to serve"),
    "sender": (http_sender, "URL to post every published record to"),
}


def _apply_json_overrides(settings: object, text: str) -> object:
    return replace(settings, **json.loads(text))


def _get_target_parameters(target: Callable) -> list[inspect.Parameter]:
    """Return the parameters of a query or job, excluding the leading SparkSession."""
    return list(inspect.signature(target).parameters.values())[1:]


def _add_command(subparsers, name: str, target: Callable) -> argparse.ArgumentParser:
    """Add a subcommand described by the target's docstring, with one option per parameter."""
    description = inspect.getdoc(target)
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    command.set_defaults(target=target)
    for parameter in _get_target_parameters(target):
        default = parameter.default
        required = parameter.default is parameter.empty
        if is_dataclass(default):
            converter = partial(_apply_json_overrides, default)
            help_text = f"changes to {json.dumps(asdict(default))}"
        else:
            converter, help_text = _PARAMETERS[parameter.name]
            help_text += "" if required or default is None else f" (default: {default})"
        option = "--" + parameter.name.replace("_", "-")
        command.add_argument(
            option, type=converter, required=required, default=default, help=help_text
        )
    command.add_argument(
        "--show", type=int, metavar="N", help="print N rows of the result"
    )
    return command


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--from-parquet", metavar="FOLDER", help="follow arriving Parquet files"
    )
    source_group.add_argument(
        "--from-text", metavar="FOLDER", help="follow arriving JSON line files"
    )
    source_group.add_argument(
        "--from-counter", action="store_true", help="count ten rows a second"
    )
    source_group.add_argument(
        "--replay", metavar="TABLE", help="play a recording in order, to its end"
    )
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--finish", action="store_true", help="catch up, then emit what is pending"
    )
    mode_group.add_argument(
        "--live",
        type=int,
        nargs="?",
        const=PUBLISH_SECONDS,
        metavar="SECONDS",
        help=f"keep running, with a batch that often (default: {PUBLISH_SECONDS})",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market-tick analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command_group(group_name: str, handler: Callable, help_text: str):
        command = subparsers.add_parser(group_name, help=help_text)
        command.set_defaults(run=handler)
        return command.add_subparsers(required=True, metavar="NAME")

    queries = add_command_group(
        "query", _run_query, "answer a question about the recorded tables"
    )
    for name, query in QUERIES.items():
        _add_command(queries, name, query).add_argument(
            "--output", help="store the result here"
        )
    jobs = add_command_group("job", _run_job, "build or maintain a stored table")
    for name, job in JOBS.items():
        _add_command(jobs, name, job)
    streams = add_command_group(
        "stream", _run_stream, "start or resume a streaming job"
    )
    for name, stream in STREAMS.items():
        _add_stream_options(_add_command(streams, name, stream))
    return parser


def _call_target(spark: SparkSession, options: argparse.Namespace):
    names = (parameter.name for parameter in _get_target_parameters(options.target))
    return options.target(spark, **{name: getattr(options, name) for name in names})


def _show(df: DataFrame, num_rows: int | None) -> None:
    if num_rows:
        df.show(num_rows, truncate=40)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = _call_target(spark, options)
    if options.output:
        _show(Table(spark, options.output).replace(result_df), options.show)
    else:
        _show(result_df, options.show or 20)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    _show(_call_target(spark, options), options.show)


def _resolve_source(job: StreamJob, options: argparse.Namespace) -> DataFrame | str:
    """Return the selected streaming source, parsing text lines if the job expects typed ticks."""
    if options.from_counter:
        return stream_rate(job.spark)
    if options.from_parquet:
        return stream_parquet(job.spark, options.from_parquet, job.input_schema)
    lines_df = stream_lines(
        job.spark, options.from_text, plain=isinstance(job, PlainLineService)
    )
    if "value" not in job.input_schema.names:
        lines_df = with_tick_fields(lines_df, "value").withColumn(
            "received_at", F.current_timestamp()
        )
    return lines_df.select(*job.input_schema.names)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _call_target(spark, options)
    is_live = options.live is not None
    if options.replay and is_live:
        raise SystemExit("a replay ends with its recording, so it cannot be --live")
    if options.replay:
        replay(job, options.replay)
    elif is_live:
        job.start(
            _resolve_source(job, options), live=True, interval=options.live
        ).awaitTermination()
    elif options.finish:
        job.run(_resolve_source(job, options))
    else:
        job.start(_resolve_source(job, options)).awaitTermination()
    if options.show:
        _show(job.result(), options.show)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given or a new SparkSession, then release its scratch storage."""
    options = build_parser().parse_args(argv)
    spark = spark or build_session(
        options.master, dict(c.split("=", 1) for c in options.conf)
    )
    try:
        options.run(spark, options)
    finally:
        release_scratch(spark)
