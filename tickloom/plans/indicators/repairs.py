"""Backfill late ticks dropped by the live streams, and measure their impact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.labels import TOLERANT_THRESHOLDS, rsi_state
from tickloom.functions.numbers import (
    ROUNDING_TOLERANCE,
    exceeds,
    price_loss,
    is_finite,
    compute_rsi,
    price_gain,
)
from tickloom.functions.times import floor_time
from tickloom.operators.bars import closing_ticks_to_bars, build_close_bars
from tickloom.operators.frames import FrameFactory, with_rolling_aggregates
from tickloom.operators.indicators import (
    DEFAULT_WINDOW_LENGTHS,
    SECOND_COL,
    WindowLengths,
    indicator_columns,
    join_seconds,
    gain_loss_aggregates,
    aggregate_per_second,
    with_indicators,
    with_price_changes,
)
from tickloom.operators.keyed import lookup_by_keys
from tickloom.operators.lateness import (
    LATENESS_SECONDS,
    flag_late,
    is_late,
    with_event_time_lag,
)
from tickloom.operators.series import (
    before,
    latest,
    previous,
    running_count,
    with_running_aggregates,
)
from tickloom.operators.slices import sampled_once
from tickloom.operators.ticks import filter_timestamped, filter_identified
from tickloom.schemas import (
    EVENT_ORDER,
    INDICATOR_FIELDS,
    NUMBERED_TICK,
    TRADE,
    TRADE_FIELDS,
)
from tickloom.sources.recordings import read_recording, recording_path
from tickloom.sources.scratch import materialise, materialise_split, scratch_path
from tickloom.sources.tables import (
    EpochLog,
    Table,
    get_metadata_path,
    has_data,
    read_table,
    read_base_table,
    get_repairs_table,
)
from tickloom.sources.tick_store import with_tick_date

BAR_KEY = ["timestamp", "symbol"]


def merge_into_bars(table_path: str, late_ticks: DataFrame) -> DataFrame:
    """Upsert priced late ticks into the minute bars at `table_path` and return the affected bars.

    Merged ticks are logged once each, and every affected bar is rebuilt from its base row and all
    its logged ticks, so the merge is idempotent and order-independent. `late_ticks` is evaluated
    several times.
    """
    spark = late_ticks.sparkSession
    log = EpochLog(spark, get_metadata_path(spark, table_path, "_late_ticks"))
    incoming = closing_ticks_to_bars(late_ticks.select(*TRADE_FIELDS))
    existing = (
        lookup_by_keys(log.read(), incoming, ["seq"])
        if log.exists()
        else incoming.limit(0)
    )
    log.append(incoming.join(existing.select("seq"), "seq", "left_anti"))

    logged_ticks = log.read().withColumn("tick_count", F.lit(1))
    partial_bars = read_base_table(spark, table_path).unionByName(
        logged_ticks, allowMissingColumns=True
    )
    close_candidates = lookup_by_keys(partial_bars, incoming, BAR_KEY).withColumn(
        "timestamp", F.col("closed_at")
    )
    return get_repairs_table(spark, table_path, BAR_KEY).upsert(
        build_close_bars(close_candidates)
    )


def repair_bars(
    spark: SparkSession, ticks: str, output: str, lateness: int = LATENESS_SECONDS
) -> DataFrame:
    """Merge late ticks from the table at `ticks` into the minute bar table at `output`.

    The target can be the output of the `bars` stream, even while the stream is running. If it
    doesn't exist yet, it is first built from the on-time ticks.
    """
    flagged = flag_late(read_table(spark, ticks, TRADE), lateness).filter(
        is_finite("last")
    )
    if not has_data(spark, output):
        Table(spark, output).replace(build_close_bars(flagged.filter("NOT late")))
    merge_into_bars(output, materialise(flagged.filter("late")))
    return read_table(spark, output)


def merge_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute bars after merging late ticks, with the merge action for each bar."""
    table_path = scratch_path(spark, "bars")
    bars = repair_bars(spark, recording_path(data_dir, "ticks"), table_path)
    base_values = F.struct("seq", "tick_count").alias("was")
    action = (
        F.when(F.isnull("was"), "inserted")
        .when(F.col("seq") != F.col("was.seq"), "replaced")
        .when(F.col("tick_count") != F.col("was.tick_count"), "recounted")
        .otherwise("unchanged")
    )
    return bars.join(
        read_base_table(spark, table_path).select(*BAR_KEY, base_values),
        BAR_KEY,
        "left",
    ).select("symbol", "timestamp", "last", "seq", "tick_count", action.alias("action"))


def get_recompute_ticks(
    ticks: DataFrame,
    late_ticks: DataFrame,
    window_seconds: int,
    with_rest: bool = False,
) -> DataFrame:
    """Return the ticks needed to recompute every window affected by `late_ticks`.

    Time is split into blocks one window long, and each symbol's non-empty blocks are numbered. The
    tick after a late tick is at most one block ahead, and windows containing it end at most one
    block after that. Windows also look back one block, and their first price change can depend on
    the block before that.

    The required ticks have `near` set to true. With `with_rest`, all other ticks are also
    returned, with `near` set to false.
    """
    block = floor_time("timestamp", window_seconds + 1).alias("block")
    block_key = ["block", "symbol"]

    def select_blocks(df: DataFrame, late: bool) -> DataFrame:
        return df.select(block, "symbol", F.lit(late).alias("late"))

    def flag_near_late(frame: FrameFactory) -> dict[str, Column]:
        return {"near": F.bool_or("late").over(frame(-2, 2))}

    tick_blocks = select_blocks(ticks, False).union(select_blocks(late_ticks, True))
    distinct_blocks = materialise(
        tick_blocks.groupBy(*block_key).agg(F.bool_or("late").alias("late"))
    )
    numbered_blocks = with_running_aggregates(
        distinct_blocks, ["symbol"], ["block"], number=running_count()
    )
    required_blocks = materialise(
        with_rolling_aggregates(
            numbered_blocks, ["symbol"], "number", flag_near_late, 2, 2
        ).filter("near")
    )
    ticks_with_block = ticks.select("*", block)
    if with_rest:
        flagged = ticks_with_block.join(
            required_blocks.select(*block_key, "near"), block_key, "left"
        ).fillna({"near": False})
    else:
        flagged = ticks_with_block.join(
            required_blocks, block_key, "left_semi"
        ).withColumn("near", F.lit(True))
    return flagged.select(*ticks.columns, "near")


def recompute_affected_indicators(
    ticks: DataFrame, lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS
) -> DataFrame:
    """Return the timestamped ticks that `late` ticks may affect, with recomputed indicators.

    A late tick affects every window containing it. It also alters the next tick's price change,
    regardless of the time gap, so windows containing that tick are affected too.
    """
    changes = with_price_changes(
        ticks.select(*TRADE_FIELDS, "late"), follows_late=previous("late")
    )
    is_affected = F.bool_or(F.col("late") | F.col("follows_late")).alias("disturbed")

    def build_aggregates(frame: FrameFactory) -> dict[str, Column]:
        is_stale = F.bool_or("disturbed").over(frame(-lengths.longest, 0))
        return {**indicator_columns(frame, lengths), "stale": is_stale}

    totals = aggregate_per_second(changes, *gain_loss_aggregates(), is_affected)
    stale_seconds = with_rolling_aggregates(
        totals, ["symbol"], SECOND_COL, build_aggregates, lengths.longest
    ).filter("stale")
    return join_seconds(ticks, stale_seconds).select(*ticks.columns, *INDICATOR_FIELDS)


def repair_indicators(
    spark: SparkSession,
    ticks: str,
    output: str,
    lateness: int = LATENESS_SECONDS,
    lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS,
) -> DataFrame:
    """Backfill the indicator table at `output` with late ticks from `ticks`, upserting by `seq`.

    The target can be the output of the `indicators` stream, even while the stream is running. If
    it doesn't exist yet, it is first built from the on-time ticks. Only upserted rows are returned.
    """
    history = filter_timestamped(read_table(spark, ticks, NUMBERED_TICK))
    is_new_table = not has_data(spark, output)
    with sampled_once(history, ["symbol"], EVENT_ORDER):
        late_ticks = materialise(
            with_event_time_lag(history.select(*TRADE_FIELDS)).filter(is_late(lateness))
        )
        late_flags = late_ticks.select("seq", F.lit(True).alias("late"))
        candidates = get_recompute_ticks(
            history, late_ticks, lengths.longest, with_rest=is_new_table
        )
        flagged = candidates.join(late_flags, "seq", "left").fillna({"late": False})
        recompute_ticks, other_ticks = materialise_split(flagged, "near")
        if is_new_table:
            on_time_ticks = (
                recompute_ticks.unionByName(other_ticks).filter("NOT late").drop("late")
            )
            Table(spark, output).replace(with_indicators(on_time_ticks, lengths))
        updates = recompute_affected_indicators(recompute_ticks, lengths)
    return get_repairs_table(spark, output, ["seq"]).upsert(with_tick_date(updates))


def refresh_late_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows upserted by backfilling late ticks into a table of on-time indicators."""
    upserted = repair_indicators(
        spark, recording_path(data_dir, "ticks"), scratch_path(spark, "indicators")
    )
    return filter_identified(upserted).select(
        "seq", "symbol", "late", *INDICATOR_FIELDS
    )


def measure_late_impact(
    ticks: DataFrame,
    lateness: int = LATENESS_SECONDS,
    window_seconds: int = DEFAULT_WINDOW_LENGTHS.rsi1m,
) -> DataFrame:
    """Measure each symbol's live RSI error against the RSI computed from all ticks.

    A count of dropped ticks doesn't show their impact, so this compares every second for which the
    stream emitted an RSI and counts those with the wrong RSI state.
    """
    ticks = materialise(
        filter_timestamped(flag_late(ticks.select(*TRADE_FIELDS), lateness))
    )
    is_on_time = ~F.col("late")
    changes = with_price_changes(
        ticks, admitted=before(latest(F.when(is_on_time, F.struct("last"))))
    )
    live_change = F.when(is_on_time, F.col("last") - F.col("admitted.last"))
    totals = aggregate_per_second(
        changes,
        *gain_loss_aggregates(),
        F.sum(price_gain(live_change)).alias("live_gains"),
        F.sum(price_loss(live_change)).alias("live_losses"),
        F.bool_or(is_on_time).alias("shown"),
    )

    def build_rsi_columns(frame: FrameFactory) -> dict[str, Column]:
        def rolling_rsi(gains_col: str, losses_col: str) -> Column:
            window = frame(-window_seconds, 0)
            return compute_rsi(
                F.sum(gains_col).over(window), F.sum(losses_col).over(window)
            )

        return {
            "live": rolling_rsi("live_gains", "live_losses"),
            "complete": rolling_rsi("gains", "losses"),
        }

    state_mismatch = rsi_state("live", TOLERANT_THRESHOLDS) != rsi_state(
        "complete", TOLERANT_THRESHOLDS
    )
    high = F.greatest("live", "complete")
    low = F.least("live", "complete")
    rsi_error = F.when(exceeds(high, low, ROUNDING_TOLERANCE), high - low).otherwise(
        0.0
    )
    return (
        with_rolling_aggregates(
            totals, ["symbol"], SECOND_COL, build_rsi_columns, window_seconds
        )
        .filter("shown")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("seconds"),
            F.count_if(state_mismatch).alias("wrong_zone_seconds"),
            F.avg(rsi_error).alias("mean_rsi_error"),
            F.max(rsi_error).alias("max_rsi_error"),
        )
    )


def late_tick_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error in each symbol's live RSI caused by dropping late ticks."""
    return measure_late_impact(read_recording(spark, data_dir, "ticks"))
