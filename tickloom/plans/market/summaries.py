"""Exact summaries of the market by UTC minute, hour and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import labels
from tickloom.functions.numbers import is_positive
from tickloom.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    utc_date,
)
from tickloom.operators.bars import build_close_bars
from tickloom.operators.frames import FrameFactory, with_rolling_aggregates
from tickloom.operators.keyed import max_row_per_key, top_n_per_key
from tickloom.operators.panels import filter_valid_snapshots, with_labels
from tickloom.operators.series import (
    previous,
    running_count,
    running_max,
    with_running_aggregates,
)
from tickloom.operators.ticks import filter_identified, filter_tradable, trade_struct
from tickloom.schemas import EVENT_ORDER, TRADE_FIELDS
from tickloom.sources.recordings import read_recording
from tickloom.sources.scratch import materialise

_BASIS_POINTS = 10_000


def compute_market_breadth(snapshots: DataFrame) -> DataFrame:
    """Count symbols per label and minute, to distinguish market-wide moves from isolated ones.

    Each symbol counts once, using its latest valid snapshot in that minute, with no forward fill.
    """
    minute = floor_time("timestamp", MINUTE).alias("minute_start")
    labelled = with_labels(filter_valid_snapshots(filter_identified(snapshots)))
    labelled = labelled.select(minute, "symbol", *EVENT_ORDER, "trend", "rsi_state")
    trend, state = F.col("trend"), F.col("rsi_state")
    return (
        max_row_per_key(labelled, ["minute_start", "symbol"], EVENT_ORDER)
        .groupBy("minute_start")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(trend == labels.BULLISH).alias("bullish"),
            F.count_if(trend == labels.BEARISH).alias("bearish"),
            F.count_if(trend == labels.MIXED).alias("mixed"),
            F.count_if(trend == labels.MISSING).alias("no_trend"),
            F.count_if(state == labels.OVERBOUGHT).alias("overbought"),
            F.count_if(state == labels.OVERSOLD).alias("oversold"),
        )
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols that ended each minute bullish, bearish, overbought and oversold."""
    return compute_market_breadth(read_recording(spark, data_dir, "snapshots"))


def rank_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each hour's top gainers and losers by close-to-open `ratio`, then ascending symbol."""
    ratio = F.col("close") / F.col("open")
    movers = (
        filter_tradable(ticks)
        .groupBy(floor_time("timestamp", HOUR).alias("hour_start"), "symbol")
        .agg(
            F.min(trade_struct())["last"].alias("open"),
            F.max(trade_struct())["last"].alias("close"),
        )
        .withColumns(
            {
                "ratio": ratio,
                "side": F.when(ratio > 1, "gainer").when(ratio < 1, "loser"),
            }
        )
        .filter(F.isnotnull("side"))
    )
    order_by = [F.when(F.col("side") == "gainer", -ratio).otherwise(ratio), "symbol"]
    return top_n_per_key(
        movers, ["hour_start", "side"], order_by, top_n, "place"
    ).select("hour_start", "side", "place", "symbol", "open", "close", "ratio")


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten gainers and top ten losers by open-to-close return."""
    return rank_movers(read_recording(spark, data_dir, "ticks"))


def summarise_quotes(ticks: DataFrame) -> DataFrame:
    """Summarise the bid-ask spread by symbol and hour, in basis points of the mid price.

    Bursts of quotes dominate the simple mean, so the time-weighted mean weights each quote by its
    duration: until the symbol's next quote or the end of the hour. Crossed quotes are ignored.
    """
    bid, ask, bid_qty, ask_qty = map(F.col, ("bid", "ask", "bid_qty", "ask_qty"))
    quotes = (
        filter_identified(ticks)
        .filter(is_positive(bid) & is_positive(ask) & (bid <= ask))
        .filter(is_positive(bid_qty) & is_positive(ask_qty))
        .select(
            "symbol",
            *EVENT_ORDER,
            floor_time("timestamp", HOUR).alias("hour_start"),
            (_BASIS_POINTS * (ask - bid) / ((bid + ask) / 2)).alias("spread"),
            (bid_qty / (bid_qty + ask_qty)).alias("bid_share"),
        )
    )
    offset_us = micros_between("hour_start", "timestamp")
    quotes = with_running_aggregates(
        quotes,
        ["hour_start", "symbol"],
        EVENT_ORDER,
        number=running_count(),
        standing=previous("spread"),
        since=previous(offset_us),
    )
    hour_us = HOUR * MICROS_PER_SECOND
    weighted_prior_spreads = F.zeroifnull(
        F.sum(F.col("standing") * (offset_us - F.col("since")))
    )
    weighted_last_spread = F.max_by("spread", "number") * (hour_us - F.max(offset_us))
    return quotes.groupBy("symbol", "hour_start").agg(
        F.count("*").alias("quotes"),
        F.avg("spread").alias("mean_spread_bps"),
        F.max("spread").alias("max_spread_bps"),
        (
            (weighted_prior_spreads + weighted_last_spread)
            / (hour_us - F.min(offset_us))
        ).alias("timed_spread_bps"),
        F.avg("bid_share").alias("bid_share"),
    )


def quote_spread_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's hourly mean and time-weighted bid-ask spread, and bid share of depth."""
    return summarise_quotes(read_recording(spark, data_dir, "ticks"))


def measure_daily_risk(ticks: DataFrame) -> DataFrame:
    """Compute realised volatility and maximum drawdown per symbol, independently for each day.

    `volatility` is the square root of the sum of squared log returns, not annualised.
    `max_drawdown` is the largest fractional decline from the day's running peak.
    """
    ticks = with_running_aggregates(
        filter_tradable(ticks).select(
            *TRADE_FIELDS, utc_date("timestamp").alias("tick_date")
        ),
        ["tick_date", "symbol"],
        EVENT_ORDER,
        number=running_count(),
        previous=previous("last"),
        peak=running_max("last"),
    )
    price = F.col("last")
    log_return = F.coalesce(F.log(price / F.col("previous")), F.lit(0.0))
    return ticks.groupBy("symbol", "tick_date").agg(
        F.count("*").alias("tick_count"),
        F.min_by(price, "number").alias("open"),
        F.max_by(price, "number").alias("close"),
        F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
        F.max(1 - price / F.col("peak")).alias("max_drawdown"),
    )


def daily_volatility_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily tick-to-tick realised volatility and maximum drawdown."""
    return measure_daily_risk(read_recording(spark, data_dir, "ticks"))


def _minute_returns(bars: DataFrame) -> DataFrame:
    """Add `log_return`, keeping only bars whose symbol also has a bar in the previous minute."""

    def build_log_return(frame: FrameFactory) -> dict[str, Column]:
        return {"log_return": F.log(F.col("last") / F.max("last").over(frame(-1, -1)))}

    return with_rolling_aggregates(
        bars, ["symbol"], "minute", build_log_return, 1
    ).filter(F.isnotnull("log_return"))


def correlate_with_leader(ticks: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Compute the correlation and beta of each symbol's minute returns against the leader's.

    The leader is the symbol with the most ticks. A signal on a highly correlated symbol mostly
    reflects exposure to the leader. Both metrics are null if either return series is constant over
    the shared minutes.
    """
    minute = F.floor(F.unix_seconds("timestamp") / MINUTE).alias("minute")
    bars = materialise(
        build_close_bars(filter_tradable(ticks)).select(
            "symbol", minute, "last", "tick_count"
        )
    )

    tick_counts = bars.groupBy("symbol").agg(F.sum("tick_count").alias("ticks"))
    leader = (
        tick_counts.orderBy(F.desc("ticks"), "symbol")
        .limit(1)
        .select("symbol")
        .scalar()
    )
    leader_returns_df = _minute_returns(bars.filter(F.col("symbol") == leader)).select(
        "minute",
        F.col("symbol").alias("leader"),
        F.col("log_return").alias("leader_return"),
    )

    symbol_return = F.col("log_return")
    leader_return = F.col("leader_return")
    both_vary = (F.min(symbol_return) < F.max(symbol_return)) & (
        F.min(leader_return) < F.max(leader_return)
    )
    covariance = F.when(both_vary, F.covar_pop(symbol_return, leader_return))
    return (
        _minute_returns(bars)
        .join(leader_returns_df, "minute")
        .groupBy("symbol", "leader")
        .agg(
            F.count("*").alias("shared_minutes"),
            F.try_divide(
                covariance, F.stddev_pop(symbol_return) * F.stddev_pop(leader_return)
            ).alias("correlation"),
            F.try_divide(covariance, F.var_pop(leader_return)).alias("beta"),
        )
        .filter(F.col("shared_minutes") >= min_minutes)
    )


def leader_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each symbol's minute returns with those of the symbol with the most ticks."""
    return correlate_with_leader(read_recording(spark, data_dir, "ticks"))
