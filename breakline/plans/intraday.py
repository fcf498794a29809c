"""Jobs within the day: alerts on single bars, early breakout signals, candles of several lengths, and feed repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.functions.dates import day_start, wall_date
from breakline.operators import bars as B
from breakline.operators import candles as C
from breakline.operators import intraday as I
from breakline.operators import signals as S
from breakline.plans.backfill import EXTENDED_CTE, extend_history
from breakline.plans.scoring import CURRENT_BARS_CTE, current_bars, daily_cte, scored_cte
from breakline.plans.tables import read_table
from breakline.plans.warehouse import TablePaths, build_breakout_tables, read_daily_table, upsert_daily
from breakline.session import materialize, new_work_dir
from breakline.sources import tables as TB
from breakline.streaming.scoring import read_breakouts, upsert_breakouts


def minute_bar_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single minute bars that break out from their ticker's last 20 bars."""
    return I.minute_bar_alerts(current_bars(spark, tables_dir))


def first_breakout_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first bar at which each day so far was a breakout, and whether it held to the end."""
    return I.first_breakout_signals(current_bars(spark, tables_dir))


def roll_up_candles(spark: SparkSession, tables_dir: str, candles: str | None = None) -> DataFrame:
    """Store five-minute candles in ``candles`` and build hourly and daily ones from them."""
    target = candles or new_work_dir(spark, "candles")
    five = C.merge_candles(C.bar_candles(current_bars(spark, tables_dir)), 5)
    keys = ["ticker", "datetime"]
    TB.upsert(spark, target, five, keys=keys, partition_col="month", partition_expr=F.trunc(wall_date("datetime"), "month"))
    return C.roll_up(spark.read.parquet(target).select(*C.CANDLE_COLUMNS), [5, 60, 1440])


def fill_gaps(spark: SparkSession, paths: TablePaths, history: DataFrame) -> DataFrame:
    """Add the bars of ``history`` that the intraday table lacks and rescore what they change.

    Returns (ticker, datetime, n_added) per day with added bars. The table's own
    bars stay as they are. A second run adds nothing.
    """
    keys = ["ticker", "datetime"]
    # Stored bars would look missing while a swap is unfinished.
    TB.finish_swaps(spark, paths.intraday)
    stored = spark.read.parquet(paths.intraday).select(*keys)
    lacking = history.join(stored, [history[key].eqNullSafe(stored[key]) for key in keys], "left_anti")
    missing = materialize(lacking.withColumn("received_at", F.lit(None).cast("timestamp")))
    added = materialize(missing.groupBy("ticker", day_start("datetime").alias("datetime")).agg(F.count("*").alias("n_added")))
    if added.isEmpty():
        return added
    TB.upsert(
        spark, paths.intraday, missing.select(*B.LANDED_COLUMNS), keys=keys, partition_col="day",
        partition_expr=wall_date("datetime"), tiebreak=B.VERSION_ORDER, batch_wins=False, new_keys=True,
    )
    # Bars are summed up before days are chosen, so that only daily rows are shuffled. The merge reads its batch several times.
    daily = B.daily_ohlcv(spark.read.parquet(paths.intraday).drop("day", "received_at"))
    upsert_daily(spark, paths.daily, materialize(daily.join(added, keys, "left_semi")))
    # Every later score may rest on a changed day.
    since = added.groupBy("ticker").agg(F.min("datetime").alias("_since"))
    scored = S.detect_breakouts(read_daily_table(spark, paths.daily).join(since.select("ticker"), "ticker", "left_semi"))
    upsert_breakouts(spark, paths.breakouts, scored.join(since, "ticker").where("datetime >= _since").drop("_since"))
    return added


def repair_feed_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the tables from the feed, fill their gaps from the downloaded history, and return the scored days."""
    paths = TablePaths.fresh(spark, "repair")
    build_breakout_tables(spark, read_table(spark, tables_dir, "minute_bars"), paths)
    added = fill_gaps(spark, paths, extend_history(spark, tables_dir).drop("origin"))
    scored = read_breakouts(spark, paths.breakouts).join(added, ["ticker", "datetime"], "left")
    return scored.withColumn("n_added", F.coalesce("n_added", F.lit(0)))


# Reference SQL.

_RULE = """{move} > 0 AND {move} >= {largest} AND (abs({mean}) < 1e-9 OR 100 * ({move} - {mean}) / {mean} > 100 + 1e-6)
 AND abs({volumes}) >= 1e-9 AND 100 * (volume - {volumes}) / {volumes} > 50 + 1e-6"""

MINUTE_BAR_ALERTS_SQL = f"""WITH {CURRENT_BARS_CTE},
framed AS (
  SELECT *, closev - openv AS o_to_c, avg(closev - openv) OVER means AS oc_mean, avg(volume) OVER means AS vol_mean,
         max(closev - openv) OVER (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS largest
  FROM current_bars WINDOW means AS (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, datetime, closev, volume, o_to_c, CASE WHEN abs(oc_mean) < 1e-9 THEN 0 ELSE oc_mean END AS oc_mean, vol_mean
FROM framed WHERE {_RULE.format(move="o_to_c", largest="largest", mean="oc_mean", volumes="vol_mean")}"""

FIRST_BREAKOUT_SIGNALS_SQL = f"""WITH {CURRENT_BARS_CTE},{daily_cte("current_bars")},
placed AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY datetime) AS place FROM daily),
running AS (
  SELECT ticker, datetime, CAST(CAST(datetime AS DATE) AS TIMESTAMP) AS day,
         first_value(openv IGNORE NULLS) OVER so_far AS opened, last_value(closev IGNORE NULLS) OVER so_far AS closed,
         sum(volume) OVER so_far AS volume
  FROM current_bars WINDOW so_far AS (PARTITION BY ticker, CAST(datetime AS DATE) ORDER BY datetime
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
earlier AS (
  SELECT d.ticker, d.datetime AS day, any_value(d.closev) AS day_close, coalesce(sum(e.o_to_c), 0) AS moves, count(e.o_to_c) AS n_moves,
         max(e.o_to_c) FILTER (WHERE e.place >= d.place - 9) AS best, coalesce(sum(e.volume), 0) AS volumes, count(e.volume) AS n_volumes
  FROM placed d LEFT JOIN placed e ON e.ticker = d.ticker AND e.place BETWEEN d.place - 19 AND d.place - 1
  GROUP BY d.ticker, d.datetime),
compared AS (
  SELECT r.*, day_close, closed - opened AS move, coalesce(best, closed - opened) AS largest,
         (moves + closed - opened) / (n_moves + 1) AS mean, (volumes + r.volume) / (n_volumes + 1) AS vol_mean
  FROM running r JOIN earlier e ON e.ticker = r.ticker AND e.day = r.day),
judged AS (SELECT *, coalesce({_RULE.format(move="move", largest="largest", mean="mean", volumes="vol_mean")}, false) AS signal FROM compared)
SELECT ticker, day AS datetime, min(datetime) FILTER (WHERE signal) AS first_signal,
       arg_min(closed, datetime) FILTER (WHERE signal) AS signal_closev, any_value(day_close) AS closev, arg_max(signal, datetime) AS held
FROM judged GROUP BY ticker, day HAVING bool_or(signal)"""

ROLL_UP_CANDLES_SQL = f"""WITH {CURRENT_BARS_CTE},
placed AS (
  SELECT b.*, CAST(m.minutes AS INTEGER) AS minutes, time_bucket(to_minutes(m.minutes), b.datetime, TIMESTAMP '2000-01-01') AS start
  FROM current_bars b, (VALUES (5), (60), (1440)) AS m(minutes))
SELECT ticker, minutes, start AS datetime, arg_min(openv, datetime) FILTER (WHERE openv IS NOT NULL) AS openv, max(highv) AS highv,
       min(lowv) AS lowv, arg_max(closev, datetime) FILTER (WHERE closev IS NOT NULL) AS closev, CAST(sum(volume) AS BIGINT) AS volume,
       arg_max(closev, datetime) FILTER (WHERE closev IS NOT NULL) - arg_min(openv, datetime) FILTER (WHERE openv IS NOT NULL) AS o_to_c
FROM placed GROUP BY ticker, minutes, start"""

REPAIR_FEED_FROM_HISTORY_SQL = f"""WITH {EXTENDED_CTE},{CURRENT_BARS_CTE},
added AS (SELECT e.* FROM extended e ANTI JOIN current_bars c ON c.ticker = e.ticker AND c.datetime = e.datetime),
filled AS (
  SELECT ticker, datetime, openv, highv, lowv, closev, volume FROM current_bars
  UNION ALL SELECT ticker, datetime, openv, highv, lowv, closev, volume FROM added),
{daily_cte("filled")},{scored_cte()}
SELECT s.*, coalesce(n.n_added, 0) AS n_added
FROM scored s LEFT JOIN (SELECT ticker, CAST(datetime AS DATE) AS day, count(*) AS n_added FROM added GROUP BY ALL) n
  ON n.ticker = s.ticker AND n.day = CAST(s.datetime AS DATE)"""
