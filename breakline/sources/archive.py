"""Downloaded history files: one CSV per ticker, named ``<TICKER>_1min_*.csv``.

The lines arrive as a table of ``(file_name, line_no, timestamp, open, ...)``.
The ticker is taken from the file name, whatever the line itself holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.functions.dates import wall_date
from breakline.functions.text import before_first

BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


ARCHIVE_FIELDS = ["timestamp", "open", "high", "low", "close", "volume"]


def read_archive_files(spark, folder: str, tickers: list[str] | None = None) -> DataFrame:
    """History lines from ``<TICKER>_1min_*.csv`` files directly in ``folder``.

    Returns one row per data line: ``file_name``, ``line_no`` (the header is
    line 1) and the typed fields, bound by each file's header; a value that
    does not parse fails the job. With ``tickers``, only those tickers'
    files are read (the filter is on the file name).
    """
    from breakline.operators.sequence import number_within
    from breakline.sources.csv_files import read_headed_csv

    rows = read_headed_csv(spark, f"{folder.rstrip('/')}/*_1min_*.csv", ARCHIVE_FIELDS)
    if tickers is not None:
        rows = rows.where(ticker_from_file("_file").isin(list(tickers)))
    numbered = number_within(rows, ["_file"], ["_block"], ["_seq"], "line_no", start=2)
    return numbered.select(
        F.col("_file").alias("file_name"),
        "line_no",
        "timestamp",
        F.col("open").cast("double").alias("open"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("close").cast("double").alias("close"),
        F.col("volume").cast("long").alias("volume"),
    )


def ticker_from_file(file_name: str = "file_name"):
    """Ticker encoded in a history file name: the text before the first '_'."""
    return before_first(file_name, "_")


def parse_bar_time(text: str = "timestamp"):
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse; a bad value fails the job."""
    return F.to_timestamp(text, BAR_TIME_FORMAT)


def scan_archive_bars(lines: DataFrame) -> DataFrame:
    """History lines as typed minute bars, repeated lines included."""
    return lines.select(
        "file_name",
        "line_no",
        ticker_from_file().alias("ticker"),
        parse_bar_time().alias("datetime"),
        F.col("open").cast("double").alias("openv"),
        F.col("high").cast("double").alias("highv"),
        F.col("low").cast("double").alias("lowv"),
        F.col("close").cast("double").alias("closev"),
        F.col("volume").cast("long").alias("volume"),
    )


def bar_counts_per_file(lines: DataFrame) -> DataFrame:
    """Lines, distinct bar times and the span of times per history file."""
    t = parse_bar_time()
    counts = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("timestamp").alias("n_bars"),
        F.min(t).alias("first_bar"),
        F.max(t).alias("last_bar"),
    )
    return counts.select("file_name", ticker_from_file().alias("ticker"), "n_lines", "n_bars", "first_bar", "last_bar")


def resume_points(archive: DataFrame) -> DataFrame:
    """Last archived day per ticker and the next calendar day.

    The last day is that of the ticker's largest bar time, not of its last
    line, so lines out of order do not matter.
    """
    return (
        archive.groupBy("ticker")
        .agg(wall_date(F.max("datetime")).alias("last_day"))
        .select("ticker", "last_day", F.date_add("last_day", 1).alias("resume_day"))
    )
