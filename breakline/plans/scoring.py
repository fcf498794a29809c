"""Jobs from the landed intraday feed to daily rows and breakout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.operators import bars as B
from breakline.operators import signals as S
from breakline.plans.tables import read_table

# Reference SQL, written as chained common table expressions so each stage
# states one step: current bars, daily rows, rolling frames, scores.

CURRENT_BARS_CTE = """
current_bars AS (
  SELECT ticker, datetime, openv, highv, lowv, closev, volume, received_at FROM (
    SELECT ticker, timezone('UTC', datetime) AS datetime, openv, highv, lowv, closev, volume,
           timezone('UTC', received_at) AS received_at,
           row_number() OVER (PARTITION BY ticker, datetime
                              ORDER BY received_at DESC, volume DESC NULLS LAST, closev DESC NULLS LAST,
                                       openv DESC NULLS LAST, highv DESC NULLS LAST, lowv DESC NULLS LAST) AS rn
    FROM minute_bars) AS ranked
  WHERE rn = 1)"""


def daily_cte(source: str, high: str = "highv", low: str = "lowv") -> str:
    """Daily rows from a bar relation ``source`` (one row per ticker and time)."""
    return f"""
daily AS (
  SELECT ticker, datetime, openv, {high} AS highv, {low} AS lowv, closev, volume, closev - openv AS o_to_c FROM (
    SELECT ticker, CAST(CAST(datetime AS DATE) AS TIMESTAMP) AS datetime,
           arg_min(openv, datetime) FILTER (WHERE openv IS NOT NULL) AS openv,
           max(highv) AS highv, min(lowv) AS lowv,
           arg_max(closev, datetime) FILTER (WHERE closev IS NOT NULL) AS closev,
           CAST(sum(volume) AS BIGINT) AS volume
    FROM {source}
    GROUP BY ticker, CAST(CAST(datetime AS DATE) AS TIMESTAMP)) AS d)"""


def scored_cte(source: str = "daily", move_pct: float = 100, volume_pct: float = 50) -> str:
    """Scored rows from a daily relation ``source``."""
    return f"""
framed AS (
  SELECT *,
         avg(o_to_c) OVER (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS oc_20d_mean,
         max(o_to_c) OVER (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS maxoc_prev10d,
         avg(volume) OVER (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20d_mean
  FROM {source}),
deviations AS (
  SELECT ticker, datetime, openv, highv, lowv, closev, volume, o_to_c, oc_20d_mean,
         100 * (o_to_c - oc_20d_mean) / nullif(oc_20d_mean, 0) AS oc_perc_20d_mean,
         maxoc_prev10d, vol_20d_mean,
         100 * (volume - vol_20d_mean) / nullif(vol_20d_mean, 0) AS vol_perc_20d_mean
  FROM framed),
scored AS (
  SELECT *, coalesce(o_to_c > 0 AND o_to_c = maxoc_prev10d
                     AND (oc_perc_20d_mean > {move_pct} OR oc_20d_mean = 0)
                     AND vol_perc_20d_mean > {volume_pct}, false) AS breakout
  FROM deviations)"""


SCORED_CTES = f"WITH {CURRENT_BARS_CTE},{daily_cte('current_bars')},{scored_cte()}"

CURRENT_BARS_SQL = f"WITH {CURRENT_BARS_CTE} SELECT * FROM current_bars"
DAILY_OHLCV_SQL = f"WITH {CURRENT_BARS_CTE},{daily_cte('current_bars')} SELECT * FROM daily"
DAILY_OHLCV_STORED_LAYOUT_SQL = (
    f"WITH {CURRENT_BARS_CTE},{daily_cte('current_bars', high='lowv', low='highv')} SELECT * FROM daily"
)
DETECT_BREAKOUTS_SQL = f"{SCORED_CTES} SELECT * FROM scored"
ROLLING_MOVE_MEAN_SQL = f"{SCORED_CTES} SELECT ticker, datetime, o_to_c, oc_20d_mean FROM scored"
ROLLING_VOLUME_MEAN_SQL = f"{SCORED_CTES} SELECT ticker, datetime, volume, vol_20d_mean FROM scored"
ROLLING_MOVE_MAX_SQL = f"{SCORED_CTES} SELECT ticker, datetime, o_to_c, maxoc_prev10d FROM scored"
MOVE_DEVIATION_SQL = f"{SCORED_CTES} SELECT ticker, datetime, o_to_c, oc_20d_mean, oc_perc_20d_mean FROM scored"
VOLUME_DEVIATION_SQL = (
    f"{SCORED_CTES} SELECT ticker, datetime, volume, vol_20d_mean, vol_perc_20d_mean FROM scored"
)
FLAG_BREAKOUTS_SQL = f"""{SCORED_CTES}
SELECT ticker, datetime, o_to_c, oc_perc_20d_mean, vol_perc_20d_mean,
       coalesce(o_to_c > 0 AND o_to_c = maxoc_prev10d AND (oc_perc_20d_mean > 200 OR oc_20d_mean = 0)
                AND vol_perc_20d_mean > 100, false) AS breakout
FROM scored"""
BREAKOUT_DAYS_SQL = f"{SCORED_CTES} SELECT * FROM scored WHERE breakout"
SHORTFALL_FROM_MEAN_SQL = f"""{SCORED_CTES}
SELECT ticker, datetime,
       (1 - o_to_c / nullif(oc_20d_mean, 0)) * 100 AS oc_shortfall,
       (1 - volume / nullif(vol_20d_mean, 0)) * 100 AS vol_shortfall
FROM scored"""


def landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "minute_bars")


def current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed intraday table: latest received version of each bar."""
    return B.current_bars(landed_bars(spark, tables_dir))


def daily_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV rows from the current bars."""
    return B.daily_ohlcv(current_bars(spark, tables_dir))


def daily_ohlcv_stored_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows with high and low swapped, the layout of older stored tables."""
    return B.daily_ohlcv(current_bars(spark, tables_dir), swap_high_low=True)


def detect_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker-day scored with the breakout rule."""
    return S.detect_breakouts(daily_ohlcv(spark, tables_dir))


def rolling_move_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = daily_ohlcv(spark, tables_dir)
    return S.rolling_move_mean(daily).select("ticker", "datetime", "o_to_c", "oc_20d_mean")


def rolling_volume_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = daily_ohlcv(spark, tables_dir)
    return S.rolling_volume_mean(daily).select("ticker", "datetime", "volume", "vol_20d_mean")


def rolling_move_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = daily_ohlcv(spark, tables_dir)
    return S.rolling_move_max(daily).select("ticker", "datetime", "o_to_c", "maxoc_prev10d")


def move_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    means = S.rolling_move_mean(daily_ohlcv(spark, tables_dir))
    return S.move_deviation(means).select("ticker", "datetime", "o_to_c", "oc_20d_mean", "oc_perc_20d_mean")


def volume_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    means = S.rolling_volume_mean(daily_ohlcv(spark, tables_dir))
    return S.volume_deviation(means).select("ticker", "datetime", "volume", "vol_20d_mean", "vol_perc_20d_mean")


def flag_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule with stricter thresholds: move 200 and volume 100 percent."""
    strict = S.flag_breakouts(detect_breakouts(spark, tables_dir), move_pct=200, volume_pct=100)
    return strict.select("ticker", "datetime", "o_to_c", "oc_perc_20d_mean", "vol_perc_20d_mean", "breakout")


def breakout_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_breakouts(spark, tables_dir).where(F.col("breakout"))


def shortfall_from_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.shortfall_from_mean(detect_breakouts(spark, tables_dir))
