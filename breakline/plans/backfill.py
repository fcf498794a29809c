"""The downloader's jobs: plan missing weekdays, extend and export history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.functions.dates import wall_date
from breakline.operators import backfill as BF
from breakline.operators import bars as B
from breakline.operators import signals as S
from breakline.plans.ingest import _PAGE_BARS, ARCHIVE_CTE, RESUME_CTE
from breakline.plans.scoring import CURRENT_BARS_CTE, daily_cte, scored_cte
from breakline.plans.tables import read_table
from breakline.session import materialize, new_work_dir
from breakline.sources import archive, csv_files, vendor
from breakline.sources import tables as TB

# "Today": downloads stop the day before it for open-ended watchlist rows.
AS_OF = "2025-01-02"


def backfill_plan(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Weekdays still to download. With ``as_of``, none from that day on, whatever the watchlist asks for."""
    resume = archive.resume_points(archive.scan_archive_bars(read_table(spark, tables_dir, "archive_bars")))
    plan = BF.backfill_plan(read_table(spark, tables_dir, "watchlist"), resume, as_of or AS_OF)
    return plan.where(F.col("day") < F.lit(as_of).cast("date")) if as_of else plan


def download_day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BF.download_day_status(read_table(spark, tables_dir, "vendor_pages"))


def unfilled_plan_days(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    return BF.unfilled_plan_days(backfill_plan(spark, tables_dir, as_of), read_table(spark, tables_dir, "vendor_pages"))


def extend_history(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    return BF.extend_history(
        read_table(spark, tables_dir, "watchlist"),
        archive.scan_archive_bars(read_table(spark, tables_dir, "archive_bars")),
        vendor.page_bars(read_table(spark, tables_dir, "vendor_pages")),
        backfill_plan(spark, tables_dir, as_of),
    )


def backfill_history(
    spark: SparkSession, tables_dir: str, as_of: str | None = None, files: str | None = None
) -> DataFrame:
    """The whole download job: plan, extend, and write one CSV per watched ticker.

    Files go to the folder ``files``, replacing those of an earlier run, or by
    default to a new one below the shared root. A watched ticker without bars
    gets a file holding only the header. Returns the extended bars.
    """
    history = materialize(extend_history(spark, tables_dir, as_of).drop("origin"))
    target = files or new_work_dir(spark, "history_csv")
    watched = read_table(spark, tables_dir, "watchlist").select("ticker").distinct()
    csv_files.write_files_per_key(spark, csv_files.bar_csv_lines(history, tickers=watched), target)
    return history


def rerun_backfill(
    spark: SparkSession,
    tables_dir: str,
    files: str | None = None,
    first_as_of: str = "2024-12-30",
    as_of: str = AS_OF,
) -> DataFrame:
    """Download up to one day, then again up to a later one, into the same folder.

    Returns how each ticker's file grew: its bars after both runs and its
    latest bar time.
    """
    folder = files or new_work_dir(spark, "history_csv")
    backfill_history(spark, tables_dir, first_as_of, folder)
    before = materialize(csv_files.bars_per_file(spark, folder).select("ticker", F.col("bars").alias("first_bars")))
    backfill_history(spark, tables_dir, as_of, folder)
    after = csv_files.bars_per_file(spark, folder)
    return after.join(before, on="ticker", how="left").select("ticker", "first_bars", "bars", "last_bar")


def reconcile_history_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the intraday table disagrees with the downloaded history, per ticker and day."""
    current = B.current_bars(read_table(spark, tables_dir, "minute_bars"))
    return BF.reconcile_history(extend_history(spark, tables_dir), current)


def breakouts_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score breakouts over the extended history, stored as the intraday table."""
    target = new_work_dir(spark, "history_intraday")
    TB.upsert(
        spark,
        target,
        extend_history(spark, tables_dir).drop("origin"),
        keys=["ticker", "datetime"],
        partition_col="day",
        partition_expr=wall_date("datetime"),
    )
    stored = spark.read.parquet(target).drop("day")
    return S.detect_breakouts(B.daily_ohlcv(stored))


def missing_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays inside each ticker's history with no current bar."""
    current = B.current_bars(read_table(spark, tables_dir, "minute_bars")).drop("received_at")
    return BF.missing_weekdays(B.daily_ohlcv(current))


def write_bars_csv(spark: SparkSession, tables_dir: str, files: str | None = None) -> DataFrame:
    """Export current bars as one headed CSV file per ticker into ``files``; returns the lines."""
    current = B.current_bars(read_table(spark, tables_dir, "minute_bars")).drop("received_at")
    lines = materialize(csv_files.bar_csv_lines(current))
    csv_files.write_files_per_key(spark, lines, files or new_work_dir(spark, "bars_csv"))
    return lines


# Reference SQL.

PLAN_CTE = f"""
bounds AS (
  SELECT w.ticker, coalesce(r.last_day, w.start_day) + 1 AS first_day,
         least(coalesce(w.end_day, DATE '{AS_OF}'), DATE '{AS_OF}') - 1 AS last_day
  FROM watchlist w LEFT JOIN resume r ON r.ticker = w.ticker),
plan_days AS (
  SELECT DISTINCT ticker, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM bounds WHERE first_day <= last_day),
plan AS (
  SELECT ticker, day, CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) AS start_at,
         CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) + 86399 AS end_at
  FROM plan_days WHERE isodow(day) <= 5)"""

BACKFILL_PLAN_SQL = f"WITH {ARCHIVE_CTE},{RESUME_CTE},{PLAN_CTE} SELECT * FROM plan"

EXTENDED_CTE = f"""{ARCHIVE_CTE},{RESUME_CTE},{PLAN_CTE},{_PAGE_BARS},
candidates AS (
  SELECT ticker, datetime, openv, highv, lowv, closev, volume, 1 AS prio, CAST(NULL AS TIMESTAMP) AS fetched,
         CAST(NULL AS BIGINT) AS page, CAST(NULL AS INTEGER) AS item, -line_no AS neg_line
  FROM archive WHERE ticker IN (SELECT ticker FROM watchlist)
  UNION ALL
  SELECT b.ticker, b.datetime, b.openv, b.highv, b.lowv, b.closev, b.volume, 0, b.fetched_at, b.page_id, b.item_no,
         CAST(NULL AS BIGINT)
  FROM page_bars b JOIN plan p ON p.ticker = b.ticker AND p.day = CAST(b.datetime AS DATE)),
extended AS (
  SELECT ticker, datetime, openv, highv, lowv, closev, volume,
         CASE WHEN prio = 1 THEN 'archive' ELSE 'fresh' END AS origin
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, datetime
                                     ORDER BY prio DESC, fetched DESC NULLS LAST, page DESC NULLS LAST,
                                              item DESC NULLS LAST, neg_line DESC NULLS LAST) AS rn
        FROM candidates) AS c
  WHERE rn = 1)"""

EXTEND_HISTORY_SQL = f"WITH {EXTENDED_CTE} SELECT * FROM extended"

BACKFILL_HISTORY_SQL = f"WITH {EXTENDED_CTE} SELECT * EXCLUDE (origin) FROM extended"

_FILE_CTE = """files AS (
  SELECT w.ticker, count(e.datetime) AS bars, date_trunc('second', max(e.datetime)) AS last_bar
  FROM (SELECT DISTINCT ticker FROM watchlist) AS w LEFT JOIN extended e ON e.ticker = w.ticker GROUP BY w.ticker)"""

RERUN_BACKFILL_SQL = f"""
WITH first_run AS (WITH {EXTENDED_CTE.replace(AS_OF, "2024-12-30")},{_FILE_CTE} SELECT * FROM files),
last_run AS (WITH {EXTENDED_CTE},{_FILE_CTE} SELECT * FROM files)
SELECT l.ticker, f.bars AS first_bars, l.bars, l.last_bar FROM last_run l JOIN first_run f ON f.ticker = l.ticker"""

RECONCILE_HISTORY_WITH_FEED_SQL = f"""WITH {EXTENDED_CTE},{CURRENT_BARS_CTE}
SELECT e.ticker, CAST(e.datetime AS DATE) AS day, count(*) AS n_history,
       count(*) FILTER (WHERE c.ticker IS NULL) AS n_missing,
       count(*) FILTER (WHERE c.ticker IS NOT NULL AND (e.openv, e.highv, e.lowv, e.closev, e.volume)
                        IS DISTINCT FROM (c.openv, c.highv, c.lowv, c.closev, c.volume)) AS n_different
FROM extended e LEFT JOIN current_bars c ON c.ticker = e.ticker AND c.datetime = e.datetime
GROUP BY e.ticker, CAST(e.datetime AS DATE)"""

BREAKOUTS_FROM_HISTORY_SQL = f"WITH {EXTENDED_CTE},{daily_cte('extended')},{scored_cte()} SELECT * FROM scored"

DOWNLOAD_DAY_STATUS_SQL = f"""WITH {_PAGE_BARS},
outcomes AS (
  SELECT ticker, day, count(*) AS n_requests,
         count(*) FILTER (WHERE is_ok) AS n_ok,
         count(*) FILTER (WHERE NOT is_ok AND is_obj AND s_num = 429) AS n_retry,
         count(*) FILTER (WHERE NOT is_ok AND NOT (is_obj AND coalesce(s_num = 429, false))) AS n_error,
         timezone('UTC', max(fetched_at)) AS last_fetched
  FROM pages GROUP BY ticker, day),
bar_days AS (
  SELECT b.ticker, p.day, count(DISTINCT b.datetime) AS n_bars
  FROM page_bars b JOIN pages p ON p.page_id = b.page_id
  WHERE CAST(b.datetime AS DATE) = p.day GROUP BY b.ticker, p.day)
SELECT o.ticker, o.day, o.n_requests, o.n_ok, o.n_retry, o.n_error, coalesce(b.n_bars, 0) AS n_bars,
       o.n_ok > 0 AS usable, o.last_fetched
FROM outcomes o LEFT JOIN bar_days b ON b.ticker = o.ticker AND b.day = o.day"""

UNFILLED_PLAN_DAYS_SQL = f"""WITH {ARCHIVE_CTE},{RESUME_CTE},{PLAN_CTE},{_PAGE_BARS}
SELECT pl.ticker, pl.day, pl.start_at, pl.end_at,
       (SELECT count(*) FROM pages p WHERE p.ticker = pl.ticker AND p.day = pl.day) AS n_attempts
FROM plan pl
WHERE NOT EXISTS (SELECT 1 FROM pages p WHERE p.ticker = pl.ticker AND p.day = pl.day AND p.is_ok)"""

WRITE_BARS_CSV_SQL = f"""WITH {CURRENT_BARS_CTE},
lines AS (
  SELECT DISTINCT ticker, CAST(1 AS BIGINT) AS line_no, 'ticker,timestamp,open,high,low,close,volume' AS line
  FROM current_bars
  UNION ALL
  SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY datetime) + 1 AS BIGINT) AS line_no,
         concat_ws(',', ticker, strftime(datetime, '%Y-%m-%d %H:%M:%S'),
                   coalesce(printf('%.6f', openv), ''), coalesce(printf('%.6f', highv), ''),
                   coalesce(printf('%.6f', lowv), ''), coalesce(printf('%.6f', closev), ''),
                   coalesce(CAST(volume AS VARCHAR), '')) AS line
  FROM current_bars)
SELECT * FROM lines"""

MISSING_WEEKDAYS_SQL = f"""WITH {CURRENT_BARS_CTE},
have AS (SELECT DISTINCT ticker, CAST(datetime AS DATE) AS day FROM current_bars),
spans AS (SELECT ticker, min(day) AS first_day, max(day) AS last_day FROM have GROUP BY ticker),
calendar AS (
  SELECT ticker, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT c.ticker, c.day FROM calendar c
WHERE isodow(c.day) <= 5 AND NOT EXISTS (SELECT 1 FROM have h WHERE h.ticker = c.ticker AND h.day = c.day)"""
