"""The batch flagship and its tables: intraday, daily and breakouts.

``build_breakout_tables`` runs the whole batch path and leaves three keyed
Parquet tables behind. Every write is a merge on the table's key, so running
it again on the same input leaves all three unchanged, and a retried job
after a lost executor cannot duplicate a key. ``refresh_breakouts`` scores
newly landed days from the stored history without touching stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breakline.operators import bars as B
from breakline.operators import revisions
from breakline.operators import signals as S
from breakline.plans.ingest import load_intraday
from breakline.plans.scoring import SCORED_CTES
from breakline.plans.tables import read_table
from breakline.schemas import DAILY_COLUMNS
from breakline.session import new_work_dir
from breakline.sources import tables as TB
from breakline.streaming.scoring import read_breakouts, upsert_breakouts


@dataclass(frozen=True)
class TablePaths:
    intraday: str
    daily: str
    breakouts: str

    @staticmethod
    def fresh(spark: SparkSession, name: str = "warehouse") -> "TablePaths":
        root = new_work_dir(spark, name)
        return TablePaths(f"{root}/intraday", f"{root}/daily", f"{root}/breakouts")


def _month(col: str = "datetime"):
    return F.trunc(F.to_date(col), "month")


def upsert_daily(spark: SparkSession, target: str, daily: DataFrame) -> None:
    TB.upsert(
        spark,
        target,
        daily.select(*DAILY_COLUMNS),
        keys=["ticker", "datetime"],
        partition_col="month",
        partition_expr=_month(),
    )


def read_daily_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*DAILY_COLUMNS)


def build_breakout_tables(spark: SparkSession, landed: DataFrame, paths: TablePaths) -> None:
    """Landed bars -> intraday table -> daily table -> breakouts table.

    Each stage reads the table the previous one wrote, so lineage is cut at
    every table and a lost executor only redoes the current stage.
    """
    load_intraday(spark, paths.intraday, landed)
    intraday = spark.read.parquet(paths.intraday).drop("day", "received_at")
    upsert_daily(spark, paths.daily, B.daily_ohlcv(intraday))
    upsert_breakouts(spark, paths.breakouts, S.detect_breakouts(read_daily_table(spark, paths.daily)))


def batch_detect_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch flagship: the landed feed to a keyed table of scored days."""
    paths = TablePaths.fresh(spark)
    build_breakout_tables(spark, read_table(spark, tables_dir, "minute_bars"), paths)
    return read_breakouts(spark, paths.breakouts)


def breakout_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the breakouts table said the night each day appeared, and what it says now."""
    return revisions.breakout_revisions(read_table(spark, tables_dir, "minute_bars"))


def refresh_breakouts(spark: SparkSession, breakouts: str, new_daily: DataFrame, mean_rows: int = S.MEAN_ROWS) -> None:
    """Score new daily rows from the stored history and merge them in.

    For each ticker with new days, its last ``mean_rows - 1`` stored rows
    before its first new day and all stored rows since then fill the frames,
    so a late day is scored as in a full run. Only the new days are written;
    stored days keep the scores they had. A ticker without stored rows starts
    its frames fresh.
    """
    keys = ["ticker", "datetime"]
    firsts = new_daily.groupBy("ticker").agg(F.min("datetime").alias("_first"))
    stored = read_breakouts(spark, breakouts).select(*DAILY_COLUMNS).join(new_daily.select(*keys), on=keys, how="left_anti")
    before = F.col("datetime") < F.col("_first")
    recent = Window.partitionBy("ticker", before).orderBy(F.col("datetime").desc())
    history = (
        stored.join(firsts, on="ticker", how="inner")
        .withColumn("_rank", F.row_number().over(recent))
        .where(~before | (F.col("_rank") < mean_rows))
        .select(*DAILY_COLUMNS)
    )
    scored = S.detect_breakouts(history.unionByName(new_daily.select(*DAILY_COLUMNS)))
    new_scored = scored.join(new_daily.select(*keys), on=keys, how="left_semi")
    upsert_breakouts(spark, breakouts, new_scored)


# Reference SQL: every first load scored from the daily rows known that night.

BREAKOUT_REVISIONS_SQL = f"""{SCORED_CTES},
landed AS (
  SELECT ticker, timezone('UTC', datetime) AS t, openv, highv, lowv, closev, volume,
         timezone('UTC', received_at) AS received FROM minute_bars),
loads AS (SELECT DISTINCT ticker, CAST(t AS DATE) AS day, CAST(received AS DATE) AS load FROM landed),
ranked AS (
  SELECT l.*, o.day, o.load,
         row_number() OVER (PARTITION BY l.ticker, l.t, o.load
                            ORDER BY received DESC, volume DESC NULLS LAST, closev DESC NULLS LAST,
                                     openv DESC NULLS LAST, highv DESC NULLS LAST, lowv DESC NULLS LAST) AS rn
  FROM landed l JOIN loads o ON o.ticker = l.ticker AND o.day = CAST(l.t AS DATE) AND CAST(l.received AS DATE) <= o.load),
versions AS (
  SELECT ticker, day, load, arg_max(closev, t) FILTER (WHERE closev IS NOT NULL) AS closev,
         arg_max(closev, t) FILTER (WHERE closev IS NOT NULL) - arg_min(openv, t) FILTER (WHERE openv IS NOT NULL) AS move,
         CAST(sum(volume) AS BIGINT) AS volume
  FROM ranked WHERE rn = 1 GROUP BY ticker, day, load),
firsts AS (SELECT ticker, day, min(load) AS first_load FROM versions GROUP BY ticker, day),
known AS (
  SELECT f.ticker, f.day, f.first_load, v.day AS other, arg_max(v, v.load) AS v
  FROM firsts f JOIN versions v ON v.ticker = f.ticker AND v.day <= f.day AND v.load <= f.first_load
  GROUP BY f.ticker, f.day, f.first_load, v.day),
placed AS (SELECT *, row_number() OVER (PARTITION BY ticker, day ORDER BY other DESC) AS place FROM known),
first_frames AS (
  SELECT ticker, day, first_load, arg_max(v, other) AS own, avg(v.move ORDER BY other) AS mean_move,
         max(v.move) FILTER (WHERE place <= 10) AS max_move, avg(v.volume ORDER BY other) AS mean_volume
  FROM placed WHERE place <= 20 GROUP BY ticker, day, first_load)
SELECT s.ticker, s.datetime, f.first_load, f.own.closev AS first_closev, f.own.volume AS first_volume,
       coalesce(f.own.move > 0 AND f.own.move = f.max_move
                AND (f.mean_move = 0 OR 100 * (f.own.move - f.mean_move) / nullif(f.mean_move, 0) > 100)
                AND 100 * (f.own.volume - f.mean_volume) / nullif(f.mean_volume, 0) > 50, false) AS first_breakout,
       s.closev, s.volume, s.breakout
FROM scored s JOIN first_frames f ON f.ticker = s.ticker AND f.day = CAST(s.datetime AS DATE)"""
