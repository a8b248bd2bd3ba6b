"""Every query in one place. Each takes a session and the folder of the recorded tables."""

from tickloom.plans.dashboard.charts import chart_axes, chart_downsample, chart_points
from tickloom.plans.dashboard.sessions import (
    dashboard_poll_replay,
    parse_poll_snapshots,
    poll_freshness,
    poll_outages,
    session_chart_points,
)
from tickloom.plans.dashboard.snapshots import (
    snapshot_changes,
    snapshot_labels,
    snapshot_reasons,
    snapshot_report,
    update_count,
)
from tickloom.plans.feed.audits import (
    connection_stalls,
    frame_census,
    subscription_coverage,
    tick_schema_drift,
)
from tickloom.plans.feed.ingest import ingest_ticks
from tickloom.plans.feed.services import batch_restart_audit, stale_overwrites
from tickloom.plans.indicators.backfills import (
    backfill_indicator_day,
    line_indicator_backfill,
)
from tickloom.plans.indicators.per_bar import (
    ohlc_bars,
    signal_snapshots,
    smoothed_bar_rsi,
)
from tickloom.plans.indicators.per_tick import (
    ma_crossovers,
    price_moves,
    rolling_day_range,
    tick_ema,
    tick_indicators,
)
from tickloom.plans.indicators.repairs import (
    late_tick_impact,
    merge_late_bars,
    refresh_late_indicators,
)
from tickloom.plans.market.comparisons import aligned_price_panel, usd_tick_prices
from tickloom.plans.market.estimates import (
    approx_delay_quantiles,
    approx_distinct_activity,
    approx_rsi_bands,
)
from tickloom.plans.market.regimes import market_regimes
from tickloom.plans.market.summaries import (
    daily_volatility_drawdown,
    leader_correlation,
    market_breadth,
    quote_spread_hourly,
    top_movers,
)
from tickloom.plans.signals.backtests import (
    signal_forward_returns,
    signal_threshold_sweep,
    walk_forward_signal_tuning,
)
from tickloom.plans.signals.episodes import rsi_zone_episodes, signal_round_trips
from tickloom.plans.signals.models import ema_gap_regression, next_move_model
from tickloom.plans.store.newest import batch_last_row, latest_per_symbol
from tickloom.plans.store.quality import (
    feed_gaps,
    late_tick_audit,
    price_spike_outliers,
    snapshot_price_check,
    validate_ticks,
)
from tickloom.plans.store.upkeep import (
    compact_tick_store,
    export_tick_lines,
    merge_tick_lines,
)
from tickloom.streaming.archive import stamped_stream, stream_epoch_archive
from tickloom.streaming.bars import stream_close_bars, stream_signal_snapshots
from tickloom.streaming.candles import stream_candles
from tickloom.streaming.dashboard import feed_to_dashboard
from tickloom.streaming.indicators import live_indicator_board, stream_indicators
from tickloom.streaming.monitoring import approx_hot_symbols, stream_feed_metrics
from tickloom.streaming.publishing import publish_batch_records
from tickloom.streaming.registers import (
    batch_register,
    stream_dashboard_state,
    stream_latest,
    upsert_posted_records,
)
from tickloom.streaming.relay import parse_tick_lines, relay_ticker_lines
from tickloom.streaming.repeats import stream_dedup_ticks
from tickloom.streaming.snapshots import stream_signal_alerts, stream_trailing_history

__all__ = [
    "aligned_price_panel",
    "approx_delay_quantiles",
    "approx_distinct_activity",
    "approx_hot_symbols",
    "approx_rsi_bands",
    "backfill_indicator_day",
    "batch_last_row",
    "batch_register",
    "batch_restart_audit",
    "chart_axes",
    "chart_downsample",
    "chart_points",
    "compact_tick_store",
    "connection_stalls",
    "daily_volatility_drawdown",
    "dashboard_poll_replay",
    "ema_gap_regression",
    "export_tick_lines",
    "feed_gaps",
    "feed_to_dashboard",
    "frame_census",
    "ingest_ticks",
    "late_tick_audit",
    "late_tick_impact",
    "latest_per_symbol",
    "leader_correlation",
    "line_indicator_backfill",
    "live_indicator_board",
    "ma_crossovers",
    "market_breadth",
    "market_regimes",
    "merge_late_bars",
    "merge_tick_lines",
    "next_move_model",
    "ohlc_bars",
    "parse_poll_snapshots",
    "parse_tick_lines",
    "poll_freshness",
    "poll_outages",
    "price_moves",
    "price_spike_outliers",
    "publish_batch_records",
    "quote_spread_hourly",
    "refresh_late_indicators",
    "relay_ticker_lines",
    "rolling_day_range",
    "rsi_zone_episodes",
    "session_chart_points",
    "signal_forward_returns",
    "signal_round_trips",
    "signal_snapshots",
    "signal_threshold_sweep",
    "smoothed_bar_rsi",
    "snapshot_changes",
    "snapshot_labels",
    "snapshot_price_check",
    "snapshot_reasons",
    "snapshot_report",
    "stale_overwrites",
    "stamped_stream",
    "stream_candles",
    "stream_close_bars",
    "stream_dashboard_state",
    "stream_dedup_ticks",
    "stream_epoch_archive",
    "stream_feed_metrics",
    "stream_indicators",
    "stream_latest",
    "stream_signal_alerts",
    "stream_signal_snapshots",
    "stream_trailing_history",
    "subscription_coverage",
    "tick_ema",
    "tick_indicators",
    "tick_schema_drift",
    "top_movers",
    "update_count",
    "upsert_posted_records",
    "usd_tick_prices",
    "validate_ticks",
    "walk_forward_signal_tuning",
]
