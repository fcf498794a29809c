"""Minute bars: keep the current version of each bar and roll bars up by day.

Both steps are plain aggregations, so Spark plans them as a partial
(map-side) aggregate, one exchange on the grouping keys and a final
aggregate. Neither groups by ticker alone, so a very active ticker is spread
over many tasks: bars are keyed by ``(ticker, datetime)`` and days by
``(ticker, day)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakline.functions.dates import day_start, wall_date


# Tie-break order among rows of one key received at the same moment.
_TIEBREAK = ["volume", "closev", "openv", "highv", "lowv"]
# Version order of landed rows of one key: the largest wins.
VERSION_ORDER = ["received_at", *_TIEBREAK]
LANDED_COLUMNS = ["ticker", "datetime", "openv", "highv", "lowv", "closev", "volume", "received_at"]


def current_bars(landed: DataFrame, version_col: str = "received_at") -> DataFrame:
    """One row per ``(ticker, datetime)``: the latest received version.

    Among rows of a key the one with the largest ``version_col`` wins, then
    the one largest in ``(volume, closev, openv, highv, lowv)`` with nulls
    lowest. Values are kept as they are, exact repeats collapse, and the
    result is a fixed point of the function.

    Spark plans the ranking as a partial top-1 per key before the exchange
    on ``(ticker, datetime)`` -- repeats are dropped map-side, like a partial
    aggregate -- and a final top-1 after it. Sorting the flat columns
    measured about 13% faster on 10M bars than an aggregate of a struct,
    which Spark can only run as a sort-based aggregate.
    """
    columns = [*LANDED_COLUMNS[:-1], version_col]
    return latest_by(landed.select(*columns), ["ticker", "datetime"], [version_col, *_TIEBREAK])


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row largest in ``order``, compared left to right.

    Nulls count as lowest. Columns outside ``keys`` and ``order`` break any
    remaining tie, so the winner does not depend on input order or
    partitioning. Planned as a top-1 window per key, which Spark runs as a
    partial top-1 before the exchange and a final one after it.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranking = [F.col(c).desc_nulls_last() for c in [*order, *rest]]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*ranking))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def daily_ohlcv(bars: DataFrame, swap_high_low: bool = False, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Roll bars (one per ticker and time) into one row per ticker and day.

    ``datetime`` is the day at 00:00. Open is the earliest non-null open,
    close the latest non-null close, high the largest high, low the smallest
    low, volume the sum; nulls are skipped and a column is null only when the
    day has no value for it. ``o_to_c = closev - openv``. A day without bars
    has no row. With ``swap_high_low`` the high and low columns trade places,
    the layout of older stored tables. ``keys`` are the columns that make a
    series of bars, the ticker and, for instance, a version.
    """
    t = F.col("datetime")
    daily = (
        bars.groupBy(*keys, day_start("datetime").alias("datetime_day"))
        .agg(
            F.min_by("openv", F.when(F.col("openv").isNotNull(), t)).alias("openv"),
            F.max("highv").alias("highv"),
            F.min("lowv").alias("lowv"),
            F.max_by("closev", F.when(F.col("closev").isNotNull(), t)).alias("closev"),
            F.sum("volume").alias("volume"),
        )
        .withColumnRenamed("datetime_day", "datetime")
    )
    high, low = ("lowv", "highv") if swap_high_low else ("highv", "lowv")
    return daily.select(
        *keys,
        "datetime",
        "openv",
        F.col(high).alias("highv"),
        F.col(low).alias("lowv"),
        "closev",
        "volume",
        (F.col("closev") - F.col("openv")).alias("o_to_c"),
    )


def select_tickers(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rows whose ticker equals, as exact text, one in ``tickers``.

    A semi join keeps each bar at most once however often a ticker is listed,
    and keeps repeated bars repeated. The list side is reduced to distinct
    tickers; Spark broadcasts it when it is small and falls back to a
    shuffled join otherwise.
    """
    wanted = tickers.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return bars.join(wanted, on="ticker", how="left_semi")


def bar_counts(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows loaded per group, for load reports (per file, ticker or day)."""
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"))


def bar_counts_per_ticker_day(landed: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Landed rows, distinct bar times and late arrivals per ticker and day."""
    late = F.col("received_at") > F.col("datetime") + F.expr(f"INTERVAL {late_after}")
    return landed.groupBy("ticker", wall_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("datetime").alias("n_bars"),
        F.count_if(late).alias("n_late"),
    )


def validate_minute_bars(landed: DataFrame) -> DataFrame:
    """Rows with at least one problem, with the list of problem codes.

    Codes, in order: ``null_value`` (a price or the volume is null),
    ``high_below_low``, ``non_positive_price`` (a non-null price <= 0) and
    ``negative_volume``. Zero volume is allowed.
    """
    prices = [F.col(c) for c in ["openv", "highv", "lowv", "closev"]]
    any_null = F.lit(False)
    for c in prices + [F.col("volume")]:
        any_null = any_null | c.isNull()
    non_positive = F.lit(False)
    for c in prices:
        non_positive = non_positive | F.coalesce(c <= 0, F.lit(False))
    checks = [
        ("null_value", any_null),
        ("high_below_low", F.coalesce(F.col("highv") < F.col("lowv"), F.lit(False))),
        ("non_positive_price", non_positive),
        ("negative_volume", F.coalesce(F.col("volume") < 0, F.lit(False))),
    ]
    codes = F.filter(F.array(*[F.when(ok, F.lit(code)) for code, ok in checks]), lambda c: c.isNotNull())
    return landed.withColumn("problems", codes).where(F.size("problems") > 0)


def duplicate_bar_audit(landed: DataFrame) -> DataFrame:
    """Keys that landed more than once, and how many distinct versions."""
    version = F.struct(*[F.col(c) for c in ["openv", "highv", "lowv", "closev", "volume"]])
    return (
        landed.groupBy("ticker", "datetime")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(version).alias("n_versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("n_rows") >= 2)
    )


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """``UNION ALL`` of bar feeds by column name; duplicates are kept."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out
