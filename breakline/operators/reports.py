"""Per-ticker reports and chart series over scored daily rows.

Every report is a lazy DataFrame over all tickers at once: what a dashboard
would fetch ticker by ticker becomes one aggregation or one join keyed by
ticker. Per-ticker aggregates touch one row per trading day, so they stay
small however many bars were landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.functions.dates import dd_mm_yyyy, localize, wall_date
from breakline.functions.numbers import clamp, fixed2_half_up
from breakline.schemas import SCORED_COLUMNS
from breakline.operators.signals import MOVE_PCT, VOLUME_PCT

CONTEXT_DAYS = 30
DEVIATION_LIMIT = 200.0


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def list_tickers(scored: DataFrame) -> DataFrame:
    """Distinct tickers in binary (code point) order."""
    return scored.select("ticker").distinct().orderBy("ticker")


def _overview_aggregates() -> list:
    first_open = F.min_by("openv", "datetime")
    last_close = F.max_by("closev", "datetime")
    return [
        first_open.alias("first_open"),
        last_close.alias("last_close"),
        wall_date(F.max("datetime")).alias("last_date"),
    ]


def _change_pct():
    fo, lc = F.col("first_open"), F.col("last_close")
    return F.when(fo != 0, (lc - fo) / fo * F.lit(100.0))


def ticker_overview(scored: DataFrame) -> DataFrame:
    """First open, last close, percent change, last date and breakout count."""
    return (
        scored.groupBy("ticker")
        .agg(*_overview_aggregates(), F.count_if("breakout").alias("n_breakouts"))
        .select("ticker", "first_open", "last_close", _change_pct().alias("change_pct"), "last_date", "n_breakouts")
    )


def close_range(scored: DataFrame) -> DataFrame:
    """Lowest and highest daily close per ticker."""
    return scored.groupBy("ticker").agg(F.min("closev").alias("min_close"), F.max("closev").alias("max_close"))


def _breakout_date_texts():
    # Sort the timestamps first, then format, so the list is in time order.
    times = F.sort_array(F.collect_list(F.when(F.col("breakout"), F.col("datetime"))))
    return F.transform(times, lambda t: dd_mm_yyyy(t))


def breakout_dates(scored: DataFrame) -> DataFrame:
    """Breakout dates per ticker as dd/MM/yyyy texts in time order."""
    return scored.groupBy("ticker").agg(_breakout_date_texts().alias("dates"))


def dashboard_overview(scored: DataFrame) -> DataFrame:
    """Overview page for all tickers in one aggregation, in ticker order."""
    return (
        scored.groupBy("ticker")
        .agg(
            *_overview_aggregates(),
            _breakout_date_texts().alias("dates"),
            F.min("closev").alias("min_close"),
            F.max("closev").alias("max_close"),
        )
        .select(
            "ticker",
            "first_open",
            "last_close",
            _change_pct().alias("change_pct"),
            "last_date",
            "dates",
            "min_close",
            "max_close",
        )
        .orderBy("ticker")
    )


def overview_text(overview: DataFrame) -> DataFrame:
    """Display strings: dd/MM/yyyy date, two-decimal prices and change with '%'."""
    change = fixed2_half_up(F.col("change_pct"))
    return overview.select(
        "ticker",
        dd_mm_yyyy("last_date").alias("last_date_text"),
        fixed2_half_up(F.col("first_open")).alias("open_text"),
        fixed2_half_up(F.col("last_close")).alias("close_text"),
        F.when(change.isNotNull(), F.concat(change, F.lit("%"))).alias("change_text"),
    )


_EDGE_COLUMNS = ["datetime", "openv", "highv", "lowv", "closev", "volume", "o_to_c", "breakout"]


def edge_rows(scored: DataFrame) -> DataFrame:
    """The earliest and the latest row of each ticker, tagged first and last."""
    row = F.struct(*_EDGE_COLUMNS)
    edges = scored.groupBy("ticker").agg(
        F.min_by(row, "datetime").alias("first"), F.max_by(row, "datetime").alias("last")
    )
    tagged = F.explode(
        F.array(
            F.struct(F.lit("first").alias("edge"), F.col("first").alias("row")),
            F.struct(F.lit("last").alias("edge"), F.col("last").alias("row")),
        )
    )
    return edges.select("ticker", tagged.alias("e")).select(
        "ticker", F.col("e.edge").alias("edge"), *[F.col(f"e.row.{c}").alias(c) for c in _EDGE_COLUMNS]
    )


def default_anchor(scored: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Earliest breakout date per ticker, or ``as_of`` (today) when none."""
    first = F.min(F.when(F.col("breakout"), F.col("datetime")))
    return (
        scored.groupBy("ticker")
        .agg(first.alias("_first"))
        .select(
            "ticker",
            F.coalesce(wall_date("_first"), F.lit(_as_date(as_of))).alias("anchor"),
            F.col("_first").isNotNull().alias("has_breakout"),
        )
    )


def breakout_days(scored: DataFrame) -> DataFrame:
    """Only the flagged days, scores computed over the whole history."""
    return scored.where(F.col("breakout"))


def ticker_history(scored: DataFrame, ticker: str) -> DataFrame:
    """All days of one ticker in time order; the ticker is a bound value."""
    return scored.where(F.col("ticker") == F.lit(ticker)).orderBy("datetime")


def slice_period(df: DataFrame, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Rows with ``start <= datetime <= end``; filter after scoring."""
    lo = F.lit(start).cast("timestamp") if isinstance(start, str) else F.lit(start)
    hi = F.lit(end).cast("timestamp") if isinstance(end, str) else F.lit(end)
    return df.where(F.col("datetime").between(lo, hi))


def trailing_days(scored: DataFrame, days: int = CONTEXT_DAYS) -> DataFrame:
    """Rows at or after the ticker's own latest time minus ``days`` days.

    The latest time is a window over the ticker, which reuses the ticker
    partitioning the scores were computed with.
    """
    from pyspark.sql import Window

    latest = F.max("datetime").over(Window.partitionBy("ticker"))
    return (
        scored.withColumn("_latest", latest)
        .where(F.col("datetime") >= F.col("_latest") - F.make_dt_interval(F.lit(days)))
        .drop("_latest")
    )


def around_anchors(scored: DataFrame, anchors: DataFrame, days: int = CONTEXT_DAYS) -> DataFrame:
    """Scored rows whose date lies within ``days`` of an anchor of their ticker.

    The calendar is cut into bins of ``days + 1`` dates. An anchor's window
    touches two or three of them, so the range condition becomes an equi-join on
    ``(ticker, bin)`` that compares an anchor with few rows beyond its own.
    """

    def bin_of(day):
        return F.floor(F.unix_date(day) / (days + 1))

    span = F.sequence(bin_of(F.date_sub("anchor", days)), bin_of(F.date_add("anchor", days)))
    binned = anchors.select("ticker", "anchor", F.explode(span).alias("_bin"))
    keyed = scored.withColumn("_bin", bin_of(wall_date("datetime")))
    near = F.abs(F.date_diff(wall_date("datetime"), F.col("anchor"))) <= days
    return binned.join(keyed, on=["ticker", "_bin"], how="inner").where(near).drop("_bin")


def breakout_context(scored: DataFrame, days: int = CONTEXT_DAYS) -> DataFrame:
    """For every breakout, its ticker's rows within ``days`` calendar days."""
    anchors = scored.where(F.col("breakout")).select("ticker", wall_date("datetime").alias("anchor"))
    return around_anchors(scored, anchors, days).select("ticker", "anchor", *SCORED_COLUMNS[1:])


def breakout_follow_through(scored: DataFrame, days: int = CONTEXT_DAYS) -> DataFrame:
    """Mean price change on each day around a breakout, beside the same for all days.

    Every scored day with a close is an anchor and is compared with its
    ticker's days up to ``days`` before and after it, by an equi-join on
    ``(ticker, date)``. Days without a close, or with a close of zero, are
    left out. Give a stored or materialized ``scored``: it is read twice.
    """
    priced = scored.where(F.col("closev") != 0).select("ticker", wall_date("datetime").alias("_day"), "closev", "breakout")
    offsets = F.explode(F.sequence(F.lit(-days), F.lit(days)))
    anchors = priced.select("ticker", "_day", F.col("closev").alias("_base"), "breakout", offsets.alias("day_offset"))
    pairs = anchors.withColumn("_day", F.date_add("_day", F.col("day_offset"))).join(
        priced.select("ticker", "_day", "closev"), on=["ticker", "_day"]
    )
    change = 100 * (F.col("closev") - F.col("_base")) / F.col("_base")
    return pairs.groupBy("day_offset").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.avg(change).alias("mean_all_pct"),
        F.count_if("breakout").alias("n_breakouts"),
        F.avg(F.when(F.col("breakout"), change)).alias("mean_breakout_pct"),
    )


def candle_series(scored: DataFrame) -> DataFrame:
    """OHLCV with direction: up when open <= close, so a flat day is up."""
    return scored.select(
        "ticker", "datetime", "openv", "highv", "lowv", "closev", "volume", _up().alias("up")
    )


def move_series(scored: DataFrame) -> DataFrame:
    """Move beside its 10-row maximum; positive only when the move is > 0."""
    return scored.select("ticker", "datetime", "o_to_c", "maxoc_prev10d", _positive().alias("positive"))


def deviation_series(
    scored: DataFrame, move_threshold: float = MOVE_PCT, volume_threshold: float = VOLUME_PCT
) -> DataFrame:
    """Clamped move deviation and raw volume deviation beside their thresholds."""
    return scored.select(
        "ticker",
        "datetime",
        _move_dev().alias("move_dev"),
        F.lit(float(move_threshold)).alias("move_threshold"),
        F.col("vol_perc_20d_mean").alias("volume_dev"),
        F.lit(float(volume_threshold)).alias("volume_threshold"),
    )


def _up():
    return F.col("openv") <= F.col("closev")


def _positive():
    return F.col("o_to_c") > 0


def _move_dev():
    return clamp(F.col("oc_perc_20d_mean"), -DEVIATION_LIMIT, DEVIATION_LIMIT)


def dashboard_breakout_context(
    scored: DataFrame, as_of: str | dt.date, days: int = CONTEXT_DAYS
) -> DataFrame:
    """The breakout view for every ticker: default anchor and its series."""
    anchors = default_anchor(scored, as_of).select("ticker", "anchor")
    return around_anchors(scored, anchors, days).select(
        "ticker",
        "anchor",
        "datetime",
        "openv",
        "highv",
        "lowv",
        "closev",
        "volume",
        "breakout",
        _up().alias("up"),
        _positive().alias("positive"),
        _move_dev().alias("move_dev"),
        F.col("vol_perc_20d_mean").alias("volume_dev"),
    )


def with_local_instant(scored: DataFrame, zone: str = "America/Sao_Paulo") -> DataFrame:
    """Add ``local_instant``: the wall-clock time read in ``zone``."""
    return scored.withColumn("local_instant", localize("datetime", zone))


def dashboard_history(scored: DataFrame, zone: str = "America/Sao_Paulo") -> DataFrame:
    """The whole scored table by time then ticker, with the local instant."""
    return with_local_instant(scored, zone).orderBy("datetime", "ticker")


def dashboard_ticker_history(scored: DataFrame, ticker: str, zone: str = "America/Sao_Paulo") -> DataFrame:
    """One ticker's scored days in time order, with the local instant."""
    return with_local_instant(ticker_history(scored, ticker), zone)
