"""Candles of any length, built from shorter ones.

A stored candle keeps, beside its prices, the times of its first open and last
close. Those make candles mergeable: hours and days come from stored five-minute
candles and equal those built from the bars, also where a candle has no open or
no close. Bars are then read once, however many lengths are wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakline.functions.dates import day_start

CANDLE_COLUMNS = ["ticker", "datetime", "openv", "highv", "lowv", "closev", "volume", "open_at", "close_at"]


def window_start(ts: Column | str, minutes: int) -> Column:
    """Start of the window of ``minutes`` that holds ``ts``; windows follow one another from midnight of every day."""
    seconds = F.unix_seconds(ts) - F.unix_seconds(day_start(ts))
    return F.timestamp_seconds(F.unix_seconds(day_start(ts)) + F.floor(seconds / (60 * minutes)) * (60 * minutes))


def bar_candles(bars: DataFrame) -> DataFrame:
    """Each bar as a candle of its own."""
    opened, closed = (F.when(F.col(price).isNotNull(), F.col("datetime")) for price in ("openv", "closev"))
    return bars.withColumns({"open_at": opened, "close_at": closed}).select(*CANDLE_COLUMNS)


def merge_candles(candles: DataFrame, minutes: int) -> DataFrame:
    """Candles of ``minutes`` from shorter ones whose windows lie inside them.

    Nulls are skipped: the open is the earliest there is, the close the latest.
    """
    return (
        candles.groupBy("ticker", window_start("datetime", minutes).alias("start"))
        .agg(
            F.min_by("openv", "open_at").alias("openv"),
            F.max("highv").alias("highv"),
            F.min("lowv").alias("lowv"),
            F.max_by("closev", "close_at").alias("closev"),
            F.sum("volume").alias("volume"),
            F.min("open_at").alias("open_at"),
            F.max("close_at").alias("close_at"),
        )
        .withColumnRenamed("start", "datetime")
        .select(*CANDLE_COLUMNS)
    )


def roll_up(candles: DataFrame, lengths: list[int]) -> DataFrame:
    """(ticker, minutes, datetime, openv, highv, lowv, closev, volume, o_to_c) for each length, in minutes."""
    out = None
    for minutes in lengths:
        rows = merge_candles(candles, minutes).select(
            "ticker", F.lit(minutes).alias("minutes"), *CANDLE_COLUMNS[1:7], (F.col("closev") - F.col("openv")).alias("o_to_c")
        )
        out = rows if out is None else out.unionByName(rows)
    return out
