"""Planning and assembling the download of missing history.

The download service is asked for one weekday at a time. These operators
decide which weekdays each watched ticker still needs, report how stored
requests went, and extend the archive with the freshly downloaded bars --
all as joins and aggregations keyed by ticker and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.functions.dates import day_bounds_epoch, wall_date
from breakline.operators.bars import latest_by
from breakline.schemas import BAR_VALUE_COLUMNS
from breakline.sources.vendor import OK, RETRY, ERROR, page_bars, with_outcome


def weekdays_only(days: DataFrame, col: str = "day") -> DataFrame:
    """Drop Saturdays and Sundays; there is no holiday calendar."""
    return days.where(F.weekday(col) < 5)


def backfill_plan(watchlist: DataFrame, resume: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Weekdays each watched ticker still needs, with epoch-second bounds.

    Lower bound: the ticker's last archived day, or its ``start_day`` when
    it has no archive. Upper bound: ``end_day``, or ``as_of`` when open.
    Days strictly between the two are planned; tickers are matched as exact
    text. A ticker already up to date gets no rows, and repeated watchlist
    rows give each ``(ticker, day)`` once.
    """
    as_of_day = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    bounds = watchlist.join(resume.select("ticker", "last_day"), on="ticker", how="left").select(
        "ticker",
        F.date_add(F.coalesce("last_day", "start_day"), 1).alias("_first"),
        F.date_sub(F.coalesce("end_day", as_of_day), 1).alias("_last"),
    )
    days = (
        bounds.where(F.col("_first") <= F.col("_last"))
        .select("ticker", F.explode(F.sequence("_first", "_last")).alias("day"))
        .distinct()
    )
    start_at, end_at = day_bounds_epoch("day")
    return weekdays_only(days).select("ticker", "day", start_at.alias("start_at"), end_at.alias("end_at"))


def download_day_status(pages: DataFrame) -> DataFrame:
    """Per requested ticker and day: requests by outcome and distinct bars."""
    outcomes = with_outcome(pages).groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("outcome") == OK).alias("n_ok"),
        F.count_if(F.col("outcome") == RETRY).alias("n_retry"),
        F.count_if(F.col("outcome") == ERROR).alias("n_error"),
        F.max("fetched_at").alias("last_fetched"),
    )
    bars = (
        page_bars(pages)
        .where(wall_date("datetime") == F.col("day"))
        .groupBy("ticker", "day")
        .agg(F.count_distinct("datetime").alias("n_bars"))
    )
    return outcomes.join(bars, on=["ticker", "day"], how="left").select(
        "ticker",
        "day",
        "n_requests",
        "n_ok",
        "n_retry",
        "n_error",
        F.coalesce("n_bars", F.lit(0)).alias("n_bars"),
        (F.col("n_ok") > 0).alias("usable"),
        "last_fetched",
    )


def unfilled_plan_days(plan: DataFrame, pages: DataFrame) -> DataFrame:
    """Planned days with no usable response yet, with the attempts so far.

    A usable response with an empty bar list counts as filled: the service
    reported no trading that day.
    """
    outcomes = with_outcome(pages).select("ticker", "day", "outcome")
    attempts = outcomes.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.count_if(F.col("outcome") == OK).alias("_n_ok")
    )
    return (
        plan.join(attempts, on=["ticker", "day"], how="left")
        .where(F.coalesce(F.col("_n_ok"), F.lit(0)) == 0)
        .select("ticker", "day", "start_at", "end_at", F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"))
    )


def extend_history(watchlist: DataFrame, archive: DataFrame, fresh: DataFrame, plan: DataFrame) -> DataFrame:
    """Archive bars of watched tickers plus fresh bars of their planned days.

    One row per ``(ticker, datetime)``: an archive row beats a fresh one;
    among archive rows the smallest ``line_no`` wins; among fresh rows the
    page fetched last wins, then the larger ``page_id``, then the larger
    ``item_no``. ``origin`` tells which source the row came from.
    """
    watched = watchlist.select("ticker").distinct()
    values = ["openv", "highv", "lowv", "closev", "volume"]
    from_archive = archive.join(watched, on="ticker", how="left_semi").select(
        "ticker",
        "datetime",
        *values,
        F.lit(1).alias("_prio"),
        F.lit(None).cast("timestamp").alias("_fetched"),
        F.lit(None).cast("long").alias("_page"),
        F.lit(None).cast("int").alias("_item"),
        (-F.col("line_no")).alias("_neg_line"),
    )
    planned = plan.select("ticker", F.col("day").alias("_day"))
    from_pages = (
        fresh.withColumn("_day", wall_date("datetime"))
        .join(planned, on=["ticker", "_day"], how="left_semi")
        .select(
            "ticker",
            "datetime",
            *values,
            F.lit(0).alias("_prio"),
            F.col("fetched_at").alias("_fetched"),
            F.col("page_id").alias("_page"),
            F.col("item_no").alias("_item"),
            F.lit(None).cast("long").alias("_neg_line"),
        )
    )
    ranked = latest_by(
        from_archive.unionByName(from_pages),
        ["ticker", "datetime"],
        ["_prio", "_fetched", "_page", "_item", "_neg_line"],
    )
    return ranked.select(
        "ticker",
        "datetime",
        *values,
        F.when(F.col("_prio") == 1, F.lit("archive")).otherwise(F.lit("fresh")).alias("origin"),
    )


def reconcile_history(history: DataFrame, table: DataFrame) -> DataFrame:
    """Per ticker and day of ``history``: its bars, those ``table`` lacks and those it holds with other values.

    Both sides have one row per ``(ticker, datetime)``. A null equals only a
    null. Bars that only the table has count nowhere.
    """
    held = table.select("ticker", "datetime", F.struct(*BAR_VALUE_COLUMNS).alias("_held"))
    same = F.lit(True)
    for name in BAR_VALUE_COLUMNS:
        same = same & F.col(name).eqNullSafe(F.col(f"_held.{name}"))
    missing = F.col("_held").isNull()
    return (
        history.join(held, on=["ticker", "datetime"], how="left")
        .groupBy("ticker", wall_date("datetime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_history"),
            F.count_if(missing).alias("n_missing"),
            F.count_if(~missing & ~same).alias("n_different"),
        )
    )


def missing_weekdays(daily: DataFrame) -> DataFrame:
    """Weekdays inside each ticker's span of daily rows that have no row.

    The span runs from the ticker's first to its last daily row; a gap day
    is a Monday-to-Friday date in it without bars -- the days a downloader
    would fetch again. One row per ticker and missing day. The calendar is
    built per ticker from its own span, so it grows with tickers times days,
    never with bars.
    """
    have = daily.select("ticker", wall_date("datetime").alias("day"))
    spans = have.groupBy("ticker").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = spans.select("ticker", F.explode(F.sequence("_first", "_last")).alias("day"))
    return weekdays_only(calendar).join(have, on=["ticker", "day"], how="left_anti")
