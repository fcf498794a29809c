"""Dashboard reports over the scored table, computed for all tickers at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breakline.operators import reports as R
from breakline.plans.scoring import SCORED_CTES, detect_breakouts
from breakline.plans.tables import read_table
from breakline.session import materialize

# "Today" for reports that fall back to the current date.
AS_OF = "2025-01-02"
# Ticker shown by the single-ticker history report.
HISTORY_TICKER = "QZV"
# Period of the date-range report, both ends included.
PERIOD_START = "2024-03-01 00:00:00"
PERIOD_END = "2024-03-31 00:00:00"

_SCORED_COLS = (
    "ticker, datetime, openv, highv, lowv, closev, volume, o_to_c, oc_20d_mean, oc_perc_20d_mean, "
    "maxoc_prev10d, vol_20d_mean, vol_perc_20d_mean, breakout"
)
_SCORED_COLS_S = ", ".join(f"s.{c.strip()}" for c in _SCORED_COLS.split(","))

LIST_TICKERS_SQL = f"{SCORED_CTES} SELECT DISTINCT ticker FROM scored ORDER BY ticker"

_OVERVIEW_AGG = """
  SELECT ticker,
         first(openv ORDER BY datetime) AS first_open,
         last(closev ORDER BY datetime) AS last_close,
         CAST(max(datetime) AS DATE) AS last_date,
         count(*) FILTER (WHERE breakout) AS n_breakouts,
         coalesce(list(strftime(datetime, '%d/%m/%Y') ORDER BY datetime) FILTER (WHERE breakout),
                  CAST([] AS VARCHAR[])) AS dates,
         min(closev) AS min_close, max(closev) AS max_close
  FROM scored GROUP BY ticker"""

TICKER_OVERVIEW_SQL = f"""{SCORED_CTES}, ov AS ({_OVERVIEW_AGG})
SELECT ticker, first_open, last_close,
       (last_close - first_open) / nullif(first_open, 0) * 100 AS change_pct,
       last_date, n_breakouts
FROM ov"""



def _fixed2_sql(x: str) -> str:
    """Two decimals, half away from zero, from the shortest decimal form."""
    magnitude = f"CAST(round(CAST(CAST(abs({x}) AS VARCHAR) AS DECIMAL(38,16)), 2) AS DECIMAL(38,2))"
    sign = f"CASE WHEN starts_with(CAST({x} AS VARCHAR), '-') THEN '-' ELSE '' END"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE {sign} || CAST({magnitude} AS VARCHAR) END"


OVERVIEW_TEXT_SQL = f"""{SCORED_CTES}, ov AS ({_OVERVIEW_AGG}),
t AS (SELECT ticker, first_open, last_close,
             (last_close - first_open) / nullif(first_open, 0) * 100 AS change_pct, last_date FROM ov)
SELECT ticker, strftime(last_date, '%d/%m/%Y') AS last_date_text,
       {_fixed2_sql('first_open')} AS open_text, {_fixed2_sql('last_close')} AS close_text,
       {_fixed2_sql('change_pct')} || '%' AS change_text
FROM t"""

CLOSE_RANGE_SQL = f"{SCORED_CTES} SELECT ticker, min(closev) AS min_close, max(closev) AS max_close FROM scored GROUP BY ticker"

BREAKOUT_DATES_SQL = f"{SCORED_CTES}, ov AS ({_OVERVIEW_AGG}) SELECT ticker, dates FROM ov"

DASHBOARD_OVERVIEW_SQL = f"""{SCORED_CTES}, ov AS ({_OVERVIEW_AGG})
SELECT ticker, first_open, last_close,
       (last_close - first_open) / nullif(first_open, 0) * 100 AS change_pct,
       last_date, dates, min_close, max_close
FROM ov ORDER BY ticker"""

EDGE_ROWS_SQL = f"""{SCORED_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY datetime) AS up_rank,
            row_number() OVER (PARTITION BY ticker ORDER BY datetime DESC) AS down_rank
  FROM scored)
SELECT ticker, 'first' AS edge, datetime, openv, highv, lowv, closev, volume, o_to_c, breakout FROM ranked WHERE up_rank = 1
UNION ALL
SELECT ticker, 'last' AS edge, datetime, openv, highv, lowv, closev, volume, o_to_c, breakout FROM ranked WHERE down_rank = 1"""

_ANCHOR_CTE = f"""
anchors AS (
  SELECT ticker,
         coalesce(CAST(min(datetime) FILTER (WHERE breakout) AS DATE), DATE '{AS_OF}') AS anchor,
         bool_or(breakout) AS has_breakout
  FROM scored GROUP BY ticker)"""

DEFAULT_ANCHOR_SQL = f"{SCORED_CTES},{_ANCHOR_CTE} SELECT ticker, anchor, has_breakout FROM anchors"

TRAILING_DAYS_SQL = f"""{SCORED_CTES}
SELECT {_SCORED_COLS} FROM (
  SELECT *, max(datetime) OVER (PARTITION BY ticker) AS latest FROM scored) AS t
WHERE datetime >= latest - INTERVAL 30 DAY"""

SLICE_PERIOD_SQL = f"""{SCORED_CTES}
SELECT * FROM scored
WHERE datetime BETWEEN TIMESTAMP '{PERIOD_START}' AND TIMESTAMP '{PERIOD_END}'"""

BREAKOUT_CONTEXT_SQL = f"""{SCORED_CTES},
anchors AS (SELECT ticker, CAST(datetime AS DATE) AS anchor FROM scored WHERE breakout)
SELECT a.ticker, a.anchor, {_SCORED_COLS_S.replace('s.ticker, ', '')}
FROM anchors a JOIN scored s
  ON s.ticker = a.ticker
 AND CAST(s.datetime AS DATE) BETWEEN a.anchor - INTERVAL 30 DAY AND a.anchor + INTERVAL 30 DAY"""

CANDLE_SERIES_SQL = f"""{SCORED_CTES}
SELECT ticker, datetime, openv, highv, lowv, closev, volume, openv <= closev AS up FROM scored"""

MOVE_SERIES_SQL = f"""{SCORED_CTES}
SELECT ticker, datetime, o_to_c, maxoc_prev10d, o_to_c > 0 AS positive FROM scored"""

DEVIATION_SERIES_SQL = f"""{SCORED_CTES}
SELECT ticker, datetime, CASE WHEN oc_perc_20d_mean > 200 THEN 200.0 WHEN oc_perc_20d_mean < -200 THEN -200.0 ELSE oc_perc_20d_mean END AS move_dev,
       100.0 AS move_threshold, vol_perc_20d_mean AS volume_dev, 50.0 AS volume_threshold
FROM scored"""

DASHBOARD_BREAKOUT_CONTEXT_SQL = f"""{SCORED_CTES},{_ANCHOR_CTE}
SELECT a.ticker, a.anchor, s.datetime, s.openv, s.highv, s.lowv, s.closev, s.volume, s.breakout,
       s.openv <= s.closev AS up, s.o_to_c > 0 AS positive,
       CASE WHEN s.oc_perc_20d_mean > 200 THEN 200.0 WHEN s.oc_perc_20d_mean < -200 THEN -200.0 ELSE s.oc_perc_20d_mean END AS move_dev, s.vol_perc_20d_mean AS volume_dev
FROM anchors a JOIN scored s
  ON s.ticker = a.ticker
 AND CAST(s.datetime AS DATE) BETWEEN a.anchor - INTERVAL 30 DAY AND a.anchor + INTERVAL 30 DAY"""

BREAKOUT_FOLLOW_THROUGH_SQL = f"""{SCORED_CTES},
priced AS (SELECT ticker, CAST(datetime AS DATE) AS day, closev, breakout FROM scored WHERE closev <> 0),
pairs AS (
  SELECT p.day - a.day AS day_offset, a.breakout, 100 * (p.closev - a.closev) / a.closev AS change
  FROM priced a JOIN priced p ON p.ticker = a.ticker AND p.day BETWEEN a.day - 30 AND a.day + 30)
SELECT day_offset, count(*) AS n_all, avg(change) AS mean_all_pct, count(*) FILTER (WHERE breakout) AS n_breakouts,
       avg(change) FILTER (WHERE breakout) AS mean_breakout_pct
FROM pairs GROUP BY day_offset"""

_LOCAL_INSTANT = "timezone('UTC', timezone('America/Sao_Paulo', datetime)) AS local_instant"

DASHBOARD_HISTORY_SQL = f"{SCORED_CTES} SELECT *, {_LOCAL_INSTANT} FROM scored ORDER BY datetime, ticker"

DASHBOARD_TICKER_HISTORY_SQL = (
    f"{SCORED_CTES} SELECT *, {_LOCAL_INSTANT} FROM scored WHERE ticker = '{HISTORY_TICKER}' ORDER BY datetime"
)


def list_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker with a bar has a scored day, so the bars' ticker column is all it takes."""
    return R.list_tickers(read_table(spark, tables_dir, "minute_bars"))


def ticker_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.ticker_overview(detect_breakouts(spark, tables_dir))


def close_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.close_range(detect_breakouts(spark, tables_dir))


def breakout_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.breakout_dates(detect_breakouts(spark, tables_dir))


def dashboard_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dashboard_overview(detect_breakouts(spark, tables_dir))


def overview_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.overview_text(R.ticker_overview(detect_breakouts(spark, tables_dir)))


def edge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.edge_rows(detect_breakouts(spark, tables_dir))


def default_anchor(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return R.default_anchor(detect_breakouts(spark, tables_dir), as_of)


def trailing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.trailing_days(detect_breakouts(spark, tables_dir), days=30)


def slice_period(
    spark: SparkSession, tables_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    return R.slice_period(detect_breakouts(spark, tables_dir), start, end)


def breakout_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The scored days feed both the anchors and the rows around them.
    return R.breakout_context(materialize(detect_breakouts(spark, tables_dir)), days=30)


def breakout_follow_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether breakouts last: mean price changes on the 30 days before and after."""
    return R.breakout_follow_through(materialize(detect_breakouts(spark, tables_dir)))


def candle_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.candle_series(detect_breakouts(spark, tables_dir))


def move_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.move_series(detect_breakouts(spark, tables_dir))


def deviation_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.deviation_series(detect_breakouts(spark, tables_dir))


def dashboard_breakout_context(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    # The scored days feed both the default anchors and the rows around them.
    return R.dashboard_breakout_context(materialize(detect_breakouts(spark, tables_dir)), as_of, days=30)


def dashboard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dashboard_history(detect_breakouts(spark, tables_dir))


def dashboard_ticker_history(spark: SparkSession, tables_dir: str, ticker: str = HISTORY_TICKER) -> DataFrame:
    return R.dashboard_ticker_history(detect_breakouts(spark, tables_dir), ticker)
