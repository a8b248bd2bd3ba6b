"""Registry of queries, batch jobs and streaming jobs that can be run by name."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tickloom import queries
from tickloom.plans.feed.ingest import ingest_frames
from tickloom.plans.indicators.backfills import backfill_day, backfill_lines
from tickloom.plans.indicators.per_bar import build_snapshot_table
from tickloom.plans.indicators.repairs import repair_bars, repair_indicators
from tickloom.plans.signals.models import score_bars, train_and_test
from tickloom.plans.store.quality import quarantine_ticks
from tickloom.plans.store.upkeep import compact_ticks, export_ticks, merge_lines
from tickloom.streaming.archive import EpochArchive, NewestRowSlot
from tickloom.streaming.bars import CloseBarStream, SnapshotStream
from tickloom.streaming.candles import LiveCandles
from tickloom.streaming.dashboard import DashboardFeed
from tickloom.streaming.indicators import (
    IndicatorBoard,
    IndicatorStream,
    PlainLineService,
)
from tickloom.streaming.job import StreamJob
from tickloom.streaming.monitoring import FeedMetrics, HotSymbols
from tickloom.streaming.publishing import TickPublisher
from tickloom.streaming.registers import (
    BatchRegister,
    DashboardSessions,
    LatestTicks,
    PostedRecords,
)
from tickloom.streaming.relay import LineParser, TickerRelay
from tickloom.streaming.repeats import RepeatFilter
from tickloom.streaming.snapshots import SignalAlerts, TrailingHistory

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {name: getattr(queries, name) for name in queries.__all__}

# Each batch job takes a SparkSession plus input and output paths, and returns the data it wrote.
JOBS: dict[str, Callable[..., DataFrame]] = {
    "ingest": ingest_frames,
    "quarantine": quarantine_ticks,
    "merge-lines": merge_lines,
    "compact": compact_ticks,
    "export": export_ticks,
    "backfill-lines": backfill_lines,
    "backfill-day": backfill_day,
    "snapshots": build_snapshot_table,
    "repair-bars": repair_bars,
    "repair-indicators": repair_indicators,
    "train": train_and_test,
    "score": score_bars,
}

STREAMS: dict[str, type[StreamJob]] = {
    "board": IndicatorBoard,
    "dashboard": DashboardFeed,
    "relay": TickerRelay,
    "parse": LineParser,
    "dedup": RepeatFilter,
    "indicators": IndicatorStream,
    "lines": PlainLineService,
    "bars": CloseBarStream,
    "candles": LiveCandles,
    "snapshots": SnapshotStream,
    "alerts": SignalAlerts,
    "history": TrailingHistory,
    "publish": TickPublisher,
    "latest": LatestTicks,
    "posted-records": PostedRecords,
    "batch-register": BatchRegister,
    "sessions": DashboardSessions,
    "metrics": FeedMetrics,
    "hot-symbols": HotSymbols,
    "archive": EpochArchive,
    "heartbeat": NewestRowSlot,
}


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL stored alongside a query, or None if there is none.

    The SQL is written for clarity rather than scale. Approximations, fitted models, JSON
    output and results that depend on batch boundaries have no reference SQL.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
