"""Jobs over the landed feed, history files, download responses and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breakline.functions.dates import wall_date
from breakline.operators import audits
from breakline.operators import bars as B
from breakline.operators import signals as S
from breakline.plans.scoring import daily_cte, scored_cte
from breakline.plans.tables import read_table
from breakline.session import new_work_dir
from breakline.sources import archive, messages, vendor
from breakline.sources import tables as TB


def scan_archive_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.scan_archive_bars(read_table(spark, tables_dir, "archive_bars"))


def bar_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.bar_counts_per_file(read_table(spark, tables_dir, "archive_bars"))


def resume_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.resume_points(scan_archive_bars(spark, tables_dir))


def classify_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor.classify_pages(read_table(spark, tables_dir, "vendor_pages"))


def decode_bar_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor.decode_bar_pages(read_table(spark, tables_dir, "vendor_pages"))


def decode_ticker_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor.decode_ticker_info(read_table(spark, tables_dir, "ticker_pages"))


def latest_ticker_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The instrument dimension: each ticker's latest successful lookup."""
    return vendor.latest_ticker_info(read_table(spark, tables_dir, "ticker_pages"))


def bar_counts_per_ticker_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bar_counts_per_ticker_day(read_table(spark, tables_dir, "minute_bars"))


def select_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.select_tickers(read_table(spark, tables_dir, "minute_bars"), read_table(spark, tables_dir, "watchlist"))


def duplicate_bar_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.duplicate_bar_audit(read_table(spark, tables_dir, "minute_bars"))


def validate_minute_bars(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Flag bad landed rows and write them to the ``quarantine`` table (by default a new one)."""
    flagged = B.validate_minute_bars(read_table(spark, tables_dir, "minute_bars"))
    target = quarantine or new_work_dir(spark, "bar_quarantine")
    TB.write_table(flagged, target)
    return spark.read.parquet(target)


def decode_bar_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Decode messages; undecodable ones go to the ``quarantine`` table (by default a new one)."""
    raw = read_table(spark, tables_dir, "bar_messages")
    good, bad = messages.split_messages(raw)
    TB.write_table(bad, quarantine or new_work_dir(spark, "message_quarantine"))
    return good


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.quarantine_bad_messages(read_table(spark, tables_dir, "bar_messages"))


def encode_bar_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.encode_bar_messages(read_table(spark, tables_dir, "minute_bars"))


def message_counts_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.message_counts_per_topic(read_table(spark, tables_dir, "bar_messages"))


def late_bar_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = messages.decode_bar_messages(read_table(spark, tables_dir, "bar_messages"))
    return audits.late_bar_audit(decoded)


def breakouts_from_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Score breakouts from raw messages in batch, without lateness losses.

    Undecodable messages are set aside in the ``quarantine`` table; the latest
    published message of each bar wins.
    """
    raw = read_table(spark, tables_dir, "bar_messages")
    good, bad = messages.split_messages(raw)
    TB.write_table(bad, quarantine or new_work_dir(spark, "message_quarantine"))
    return S.detect_breakouts(B.daily_ohlcv(messages.latest_message_bars(good)))


def current_bars_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed feed into the keyed intraday table and read it back.

    The table is partitioned by day and merged on ``(ticker, datetime)``, so
    loading the same rows again leaves it unchanged.
    """
    target = new_work_dir(spark, "intraday")
    load_intraday(spark, target, read_table(spark, tables_dir, "minute_bars"))
    return spark.read.parquet(target).drop("day")


def load_intraday(spark: SparkSession, target: str, landed: DataFrame) -> None:
    """Merge landed rows into the intraday table at ``target``.

    The merge itself applies the current-bar rule -- per key, the latest
    received version, then the largest values -- to the landed rows and the
    stored ones together, so one exchange both picks the current bars and
    lays them out by day.
    """
    TB.upsert(
        spark,
        target,
        landed.select(*B.LANDED_COLUMNS),
        keys=["ticker", "datetime"],
        partition_col="day",
        partition_expr=wall_date("datetime"),
        tiebreak=B.VERSION_ORDER,
        batch_wins=False,
    )


# Reference SQL for the jobs above.

_PAGE_FLAGS = """
pages AS (
  SELECT *, is_obj AND (s_raw IS NULL OR s_num IN (0, 200)) AND (d_type IS NULL OR d_type IN ('ARRAY', 'NULL')) AS is_ok
  FROM (
    SELECT *,
           CASE WHEN is_obj THEN json_extract_string(body, '$.status') END AS s_raw,
           CASE WHEN is_obj THEN TRY_CAST(json_extract_string(body, '$.status') AS DOUBLE) END AS s_num,
           CASE WHEN is_obj THEN json_type(body, '$.data') END AS d_type
    FROM (SELECT * EXCLUDE (jb), jb AS body, coalesce(json_type(jb) = 'OBJECT', false) AS is_obj
          FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM vendor_pages) AS r) AS v
  ) AS f)"""

CLASSIFY_PAGES_SQL = f"""WITH {_PAGE_FLAGS}
SELECT page_id, ticker, day, page_no,
       CASE WHEN is_ok THEN 'ok' WHEN is_obj AND s_num = 429 THEN 'retry' ELSE 'error' END AS outcome,
       CAST(CASE WHEN is_ok THEN coalesce(json_array_length(body, '$.data'), 0) END AS INTEGER) AS n_bars
FROM pages"""

_PAGE_BARS = f"""{_PAGE_FLAGS},
entries AS (
  SELECT page_id, ticker, fetched_at, generate_subscripts(arr, 1) AS item_no, unnest(arr) AS e
  FROM (SELECT page_id, ticker, fetched_at, json_extract(body, '$.data[*]') AS arr FROM pages WHERE is_ok) AS p),
page_bars AS (
  SELECT page_id, CAST(item_no AS INTEGER) AS item_no, ticker,
         timezone('UTC', to_timestamp(CAST(json_extract_string(e, '$.t') AS BIGINT))) AS datetime,
         CAST(json_extract_string(e, '$.o') AS DOUBLE) AS openv,
         CAST(json_extract_string(e, '$.h') AS DOUBLE) AS highv,
         CAST(json_extract_string(e, '$.l') AS DOUBLE) AS lowv,
         CAST(json_extract_string(e, '$.c') AS DOUBLE) AS closev,
         CAST(json_extract_string(e, '$.v') AS BIGINT) AS volume,
         timezone('UTC', fetched_at) AS fetched_at
  FROM entries WHERE json_extract_string(e, '$.t') IS NOT NULL)"""

DECODE_BAR_PAGES_SQL = f"""WITH {_PAGE_BARS}
SELECT page_id, item_no, ticker, datetime, openv, highv, lowv, closev, volume FROM page_bars"""

DECODE_TICKER_INFO_SQL = """
SELECT ticker, timezone('UTC', fetched_at) AS fetched_at,
       json_extract_string(body, '$.data[0].ticker') AS record_ticker,
       json_extract_string(body, '$.data[0].currency') AS currency,
       json_extract_string(body, '$.data[0].security') AS security,
       json_extract_string(body, '$.data[0].mic') AS mic,
       json_extract_string(body, '$.data[0].asset_type') AS asset_type,
       json_extract_string(body, '$.data[0].cik') AS cik,
       json_extract_string(body, '$.data[0].composite_figi') AS composite_figi,
       json_extract_string(body, '$.data[0].share_figi') AS share_figi,
       json_extract_string(body, '$.data[0].lei') AS lei
FROM ticker_pages
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
  AND json_array_length(body, '$.data') >= 1"""

ARCHIVE_CTE = """
archive AS (
  SELECT file_name, line_no, split_part(file_name, '_', 1) AS ticker,
         strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS datetime,
         open AS openv, high AS highv, low AS lowv, close AS closev, volume
  FROM archive_bars)"""

SCAN_ARCHIVE_BARS_SQL = f"WITH {ARCHIVE_CTE} SELECT * FROM archive"

RESUME_CTE = """
resume AS (
  SELECT ticker, CAST(max(datetime) AS DATE) AS last_day, CAST(max(datetime) AS DATE) + 1 AS resume_day
  FROM archive GROUP BY ticker)"""

RESUME_POINTS_SQL = f"WITH {ARCHIVE_CTE},{RESUME_CTE} SELECT * FROM resume"

BAR_COUNTS_PER_FILE_SQL = """
SELECT file_name, split_part(file_name, '_', 1) AS ticker, count(*) AS n_lines,
       count(DISTINCT timestamp) AS n_bars,
       min(strptime(timestamp, '%Y-%m-%d %H:%M:%S')) AS first_bar,
       max(strptime(timestamp, '%Y-%m-%d %H:%M:%S')) AS last_bar
FROM archive_bars GROUP BY file_name"""

_LANDED = """
landed AS (
  SELECT ticker, timezone('UTC', datetime) AS datetime, openv, highv, lowv, closev, volume,
         timezone('UTC', received_at) AS received_at
  FROM minute_bars)"""

BAR_COUNTS_PER_TICKER_DAY_SQL = f"""WITH {_LANDED}
SELECT ticker, CAST(datetime AS DATE) AS day, count(*) AS n_rows, count(DISTINCT datetime) AS n_bars,
       count(*) FILTER (WHERE received_at > datetime + INTERVAL 1 HOUR) AS n_late
FROM landed GROUP BY ticker, CAST(datetime AS DATE)"""

SELECT_TICKERS_SQL = f"""WITH {_LANDED}
SELECT * FROM landed WHERE ticker IN (SELECT ticker FROM watchlist WHERE ticker IS NOT NULL)"""

VALIDATE_MINUTE_BARS_SQL = f"""WITH {_LANDED},
checked AS (
  SELECT *, list_filter([
      CASE WHEN openv IS NULL OR highv IS NULL OR lowv IS NULL OR closev IS NULL OR volume IS NULL THEN 'null_value' END,
      CASE WHEN highv < lowv THEN 'high_below_low' END,
      CASE WHEN openv <= 0 OR highv <= 0 OR lowv <= 0 OR closev <= 0 THEN 'non_positive_price' END,
      CASE WHEN volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS problems
  FROM landed)
SELECT * FROM checked WHERE len(problems) > 0"""

DUPLICATE_BAR_AUDIT_SQL = f"""WITH {_LANDED}
SELECT ticker, datetime, count(*) AS n_rows,
       count(DISTINCT {{'o': openv, 'h': highv, 'l': lowv, 'c': closev, 'v': volume}}) AS n_versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM landed GROUP BY ticker, datetime HAVING count(*) >= 2"""

_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _num_ok(field: str) -> str:
    return f"(json_type(jv, '$.{field}') IS NULL OR json_type(jv, '$.{field}') = 'NULL' OR json_type(jv, '$.{field}') IN {_NUMERIC})"


DECODED_CTE = f"""
msg AS (
  SELECT topic, msg_partition, msg_offset, timezone('UTC', published_at) AS published_at, value,
         CASE WHEN json_valid(value) THEN value END AS jv
  FROM bar_messages),
msg_obj AS (SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS is_obj FROM msg),
checked AS (
  SELECT *, is_obj AND coalesce(
      json_type(jv, '$.ticker') = 'VARCHAR' AND length(json_extract_string(jv, '$.ticker')) > 0
      AND json_type(jv, '$.datetime') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(jv, '$.datetime'), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
      AND TRY_CAST(json_extract_string(jv, '$.datetime') AS TIMESTAMP) IS NOT NULL
      AND {_num_ok('openv')} AND {_num_ok('highv')} AND {_num_ok('lowv')} AND {_num_ok('closev')}
      AND {_num_ok('volume')}
      AND (json_type(jv, '$.volume') IS NULL OR json_type(jv, '$.volume') = 'NULL'
           OR CAST(json_extract_string(jv, '$.volume') AS DOUBLE) % 1 = 0), false) AS is_valid
  FROM msg_obj),
decoded AS (
  SELECT topic, msg_partition, msg_offset, published_at,
         json_extract_string(jv, '$.ticker') AS ticker,
         nullif(json_extract_string(jv, '$.description'), '') AS description,
         CAST(json_extract_string(jv, '$.datetime') AS TIMESTAMP) AS datetime,
         CAST(json_extract_string(jv, '$.openv') AS DOUBLE) AS openv,
         CAST(json_extract_string(jv, '$.highv') AS DOUBLE) AS highv,
         CAST(json_extract_string(jv, '$.lowv') AS DOUBLE) AS lowv,
         CAST(json_extract_string(jv, '$.closev') AS DOUBLE) AS closev,
         CAST(CAST(json_extract_string(jv, '$.volume') AS DOUBLE) AS BIGINT) AS volume
  FROM checked WHERE is_valid)"""

DECODE_BAR_MESSAGES_SQL = f"WITH {DECODED_CTE} SELECT * FROM decoded"

QUARANTINE_BAD_MESSAGES_SQL = f"""WITH {DECODED_CTE}
SELECT topic, msg_partition, msg_offset, published_at, value FROM checked WHERE NOT is_valid"""

MESSAGE_COUNTS_PER_TOPIC_SQL = f"""WITH {DECODED_CTE},
firsts AS (
  SELECT topic, msg_partition, value, count(*) AS n FROM checked WHERE is_valid
  GROUP BY topic, msg_partition, value),
copies AS (SELECT topic, msg_partition, sum(n - 1) AS n_copies FROM firsts GROUP BY topic, msg_partition),
spans AS (
  SELECT topic, msg_partition, min(datetime) AS first_bar, max(datetime) AS last_bar
  FROM decoded GROUP BY topic, msg_partition),
counts AS (
  SELECT topic, msg_partition, count(*) AS n_messages, count(*) FILTER (WHERE is_valid) AS n_valid
  FROM checked GROUP BY topic, msg_partition)
SELECT c.topic, c.msg_partition, c.n_messages, c.n_valid, CAST(coalesce(p.n_copies, 0) AS BIGINT) AS n_copies,
       s.first_bar, s.last_bar
FROM counts c
LEFT JOIN copies p ON p.topic = c.topic AND p.msg_partition = c.msg_partition
LEFT JOIN spans s ON s.topic = c.topic AND s.msg_partition = c.msg_partition"""

LATE_BAR_AUDIT_SQL = f"""WITH {DECODED_CTE},
seen AS (
  SELECT d.*, (SELECT max(CAST(e.datetime AS DATE)) FROM decoded e WHERE e.published_at < d.published_at) AS seen_day
  FROM decoded d)
SELECT topic, msg_partition, msg_offset, ticker, datetime, published_at, seen_day
FROM seen WHERE CAST(datetime AS DATE) < seen_day"""

MESSAGE_BARS_CTE = """
message_bars AS (
  SELECT ticker, datetime, openv, highv, lowv, closev, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, datetime
                                 ORDER BY published_at DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM decoded) AS r
  WHERE rn = 1)"""

BREAKOUTS_FROM_MESSAGES_SQL = (
    f"WITH {DECODED_CTE},{MESSAGE_BARS_CTE},{daily_cte('message_bars')},{scored_cte()} SELECT * FROM scored"
)

LATEST_MESSAGE_BARS_SQL = f"WITH {DECODED_CTE},{MESSAGE_BARS_CTE} SELECT * FROM message_bars"

LANDED_BARS_SQL = f"WITH {_LANDED} SELECT ticker, datetime, openv, highv, lowv, closev, volume FROM landed"

LATEST_TICKER_INFO_SQL = f"""
WITH info AS ({DECODE_TICKER_INFO_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) AS rn FROM info) AS r
WHERE rn = 1"""
