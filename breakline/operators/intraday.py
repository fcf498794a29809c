"""Breakouts seen within the day: single bars that stand out, and how early a day's breakout showed.

Both apply the breakout rule of ``breakline.operators.signals`` below the day.
Means of many bars carry rounding, so a mean next to zero counts as zero, and a
percentage must exceed its threshold by more than rounding can make up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breakline.functions.dates import day_start
from breakline.functions.numbers import percent_over
from breakline.operators.bars import daily_ohlcv
from breakline.operators.sequence import with_frames
from breakline.operators.signals import MAX_ROWS, MEAN_ROWS, MOVE_PCT, VOLUME_PCT

ZERO, MARGIN = 1e-9, 1e-6


def _mean(value: Column) -> Column:
    return F.when(F.abs(value) < ZERO, F.lit(0.0)).otherwise(value)


def _breaks_out(move: Column, largest: Column, mean: Column, volume: Column, mean_volume: Column) -> Column:
    far = (mean == 0) | (percent_over(move, mean) > MOVE_PCT + MARGIN)
    rule = (move > 0) & (move >= largest) & far & (percent_over(volume, mean_volume) > VOLUME_PCT + MARGIN)
    return F.coalesce(rule, F.lit(False))


def minute_bar_alerts(bars: DataFrame, rows_per_slice: int = 20_000) -> DataFrame:
    """The bars that break out from their ticker's last 20 bars, with the means they were compared with.

    Frames run on across days and gaps. ``bars`` holds one row per ticker and time.
    """
    moves = bars.withColumns({"o_to_c": F.col("closev") - F.col("openv"), "_day": day_start("datetime")})

    def frames(window):
        means, largest = window.rowsBetween(1 - MEAN_ROWS, 0), window.rowsBetween(1 - MAX_ROWS, 0)
        return {
            "oc_mean": _mean(F.avg("o_to_c").over(means)),
            "vol_mean": _mean(F.avg("volume").over(means)),
            "_largest": F.max("o_to_c").over(largest),
        }

    framed = with_frames(moves, ["ticker"], ["_day"], ["datetime"], MEAN_ROWS - 1, frames, rows_per_slice)
    rule = _breaks_out(*map(F.col, ("o_to_c", "_largest", "oc_mean", "volume", "vol_mean")))
    return framed.where(rule).select("ticker", "datetime", "closev", "volume", "o_to_c", "oc_mean", "vol_mean")


def first_breakout_signals(bars: DataFrame) -> DataFrame:
    """Per ticker-day, the first bar at which the day so far met the breakout rule, and whether its last bar still did.

    The day so far is compared with the ticker's whole days before it, which
    are summed up once per day; no bar meets the bars of another day.
    """
    by_day = Window.partitionBy("ticker").orderBy("datetime")
    before, shortly = by_day.rowsBetween(1 - MEAN_ROWS, -1), by_day.rowsBetween(1 - MAX_ROWS, -1)
    days = daily_ohlcv(bars).select(
        "ticker",
        F.col("datetime").alias("day"),
        F.col("closev").alias("day_close"),
        F.coalesce(F.sum("o_to_c").over(before), F.lit(0.0)).alias("moves"),
        F.count("o_to_c").over(before).alias("n_moves"),
        F.max("o_to_c").over(shortly).alias("largest"),
        F.coalesce(F.sum("volume").over(before), F.lit(0)).alias("volumes"),
        F.count("volume").over(before).alias("n_volumes"),
    )
    so_far = Window.partitionBy("ticker", "day").orderBy("datetime").rowsBetween(Window.unboundedPreceding, 0)
    running = bars.withColumn("day", day_start("datetime")).select(
        "ticker",
        "day",
        "datetime",
        F.first("openv", ignorenulls=True).over(so_far).alias("opened"),
        F.last("closev", ignorenulls=True).over(so_far).alias("closed"),
        F.sum("volume").over(so_far).alias("volume"),
    )
    move = F.col("closed") - F.col("opened")
    mean, mean_volume = (F.col("moves") + move) / (F.col("n_moves") + 1), (F.col("volumes") + F.col("volume")) / (F.col("n_volumes") + 1)
    rule = _breaks_out(move, F.coalesce("largest", move), _mean(mean), F.col("volume"), _mean(mean_volume))
    judged = running.join(days, ["ticker", "day"]).withColumn("signal", rule)
    at = F.when(F.col("signal"), F.col("datetime"))
    signals = judged.groupBy("ticker", "day").agg(
        F.min(at).alias("first_signal"),
        F.min_by("closed", at).alias("signal_closev"),
        F.first("day_close").alias("closev"),
        F.max_by("signal", "datetime").alias("held"),
    )
    return signals.where("first_signal is not null").withColumnRenamed("day", "datetime")
