"""Rolling indicators and the breakout rule over daily rows.

All frames count rows of one ticker in time order and include the current
row, with no minimum length. Spark evaluates the three frames of
``detect_breakouts`` in a single Window operator over one sort, partitioned
by ticker. A ticker contributes one daily row per trading day, so a
partition is bounded by the calendar, not by bar volume.

A day is a breakout when all four hold:

1. its move ``o_to_c = close - open`` is positive;
2. the move equals the largest move of the last ``max_rows`` rows;
3. the move is more than ``move_pct`` percent above the mean move of the
   last ``mean_rows`` rows (or that mean is exactly zero);
4. the volume is more than ``volume_pct`` percent above the mean volume of
   the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breakline.functions.numbers import percent_over, shortfall

MEAN_ROWS = 20
MAX_ROWS = 10
MOVE_PCT = 100.0
VOLUME_PCT = 50.0


def trailing_rows(rows: int) -> Window:
    """The current row and up to ``rows - 1`` rows before it, per ticker."""
    return Window.partitionBy("ticker").orderBy("datetime").rowsBetween(-(rows - 1), Window.currentRow)


def rolling_move_mean(daily: DataFrame, rows: int = MEAN_ROWS) -> DataFrame:
    """``oc_20d_mean``: mean signed move of the trailing frame."""
    return daily.withColumn("oc_20d_mean", F.avg("o_to_c").over(trailing_rows(rows)))


def rolling_volume_mean(daily: DataFrame, rows: int = MEAN_ROWS) -> DataFrame:
    """``vol_20d_mean``: mean volume of the trailing frame, as a double."""
    return daily.withColumn("vol_20d_mean", F.avg("volume").over(trailing_rows(rows)))


def rolling_move_max(daily: DataFrame, rows: int = MAX_ROWS) -> DataFrame:
    """``maxoc_prev10d``: largest move of the trailing frame, today included."""
    return daily.withColumn("maxoc_prev10d", F.max("o_to_c").over(trailing_rows(rows)))


def move_deviation(df: DataFrame) -> DataFrame:
    """``oc_perc_20d_mean = 100 * (o_to_c - mean) / mean``; null for a zero mean."""
    return df.withColumn("oc_perc_20d_mean", percent_over(F.col("o_to_c"), F.col("oc_20d_mean")))


def volume_deviation(df: DataFrame) -> DataFrame:
    """``vol_perc_20d_mean = 100 * (volume - mean) / mean``; null for a zero mean."""
    return df.withColumn("vol_perc_20d_mean", percent_over(F.col("volume"), F.col("vol_20d_mean")))


def breakout_rule(move_pct: float = MOVE_PCT, volume_pct: float = VOLUME_PCT) -> Column:
    """The four-part rule as a column; strict thresholds, never null."""
    move = F.col("o_to_c")
    rule = (
        (move > 0)
        & (move == F.col("maxoc_prev10d"))
        & ((F.col("oc_perc_20d_mean") > F.lit(float(move_pct))) | (F.col("oc_20d_mean") == 0))
        & (F.col("vol_perc_20d_mean") > F.lit(float(volume_pct)))
    )
    return F.coalesce(rule, F.lit(False))


def flag_breakouts(scored: DataFrame, move_pct: float = MOVE_PCT, volume_pct: float = VOLUME_PCT) -> DataFrame:
    """Recompute ``breakout`` on scored rows with other thresholds."""
    return scored.withColumn("breakout", breakout_rule(move_pct, volume_pct))


def detect_breakouts(
    daily: DataFrame,
    mean_rows: int = MEAN_ROWS,
    max_rows: int = MAX_ROWS,
    move_pct: float = MOVE_PCT,
    volume_pct: float = VOLUME_PCT,
) -> DataFrame:
    """Score every daily row: means, maximum, deviations and the flag.

    One output row per input row with the fourteen scored columns. A day's
    score depends only on its ticker's rows up to and including it.
    """
    mean_frame, max_frame = trailing_rows(mean_rows), trailing_rows(max_rows)
    with_frames = daily.select(
        "ticker",
        "datetime",
        "openv",
        "highv",
        "lowv",
        "closev",
        "volume",
        "o_to_c",
        F.avg("o_to_c").over(mean_frame).alias("oc_20d_mean"),
        F.max("o_to_c").over(max_frame).alias("maxoc_prev10d"),
        F.avg("volume").over(mean_frame).alias("vol_20d_mean"),
    )
    return apply_rule(with_frames, move_pct, volume_pct)


def apply_rule(
    with_frames: DataFrame, move_pct: float = MOVE_PCT, volume_pct: float = VOLUME_PCT, extra: tuple[str, ...] = ()
) -> DataFrame:
    """From daily rows with their three rolling values to scored rows; columns ``extra`` are kept."""
    return (
        with_frames.withColumn("oc_perc_20d_mean", percent_over(F.col("o_to_c"), F.col("oc_20d_mean")))
        .withColumn("vol_perc_20d_mean", percent_over(F.col("volume"), F.col("vol_20d_mean")))
        .select(
            "ticker",
            "datetime",
            "openv",
            "highv",
            "lowv",
            "closev",
            "volume",
            "o_to_c",
            "oc_20d_mean",
            "oc_perc_20d_mean",
            "maxoc_prev10d",
            "vol_20d_mean",
            "vol_perc_20d_mean",
            *extra,
        )
        .withColumn("breakout", breakout_rule(move_pct, volume_pct))
    )


def shortfall_from_mean(scored: DataFrame) -> DataFrame:
    """How far move and volume fall short of their 20-row means, in percent."""
    return scored.select(
        "ticker",
        "datetime",
        shortfall(F.col("o_to_c"), F.col("oc_20d_mean")).alias("oc_shortfall"),
        shortfall(F.col("volume"), F.col("vol_20d_mean")).alias("vol_shortfall"),
    )
