"""The aggregation job's first half: close each ticker's calendar day.

Bars are grouped into one-day tumbling windows on event time under a
zero-delay watermark and emitted once, in append mode, when the watermark
passes the end of the day. The newest day therefore stays open until a
later bar arrives. Bars that arrive after their day was closed are dropped
by Spark; ``late_drops`` counts them per ticker and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from breakline.functions.dates import day_start
from breakline.schemas import COUNTED_DAILY, DAILY, DECODED_MESSAGE
from breakline.sources import tables as TB

DAY = "1 day"


def with_event_time(bars: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Declare ``datetime`` as event time with a watermark ``delay``."""
    return bars.withWatermark("datetime", delay)


def stream_daily_ohlcv(bars: DataFrame) -> DataFrame:
    """Daily OHLCV per ticker over a watermarked bar stream.

    The same rules as the batch roll-up. A first aggregate keeps the latest
    published version of each bar, so a bar that is sent again or corrected
    counts once; the second rolls the bars up: first non-null open, last
    non-null close, high, low, summed volume, ``o_to_c``. ``n_messages``
    counts every message taken, repeats included.
    """
    version = F.struct("published_at", "msg_partition", "msg_offset")
    latest = (
        bars.groupBy("ticker", F.unix_micros("datetime").alias("t"), F.window("datetime", DAY).alias("w"))
        .agg(F.max_by(F.struct("openv", "highv", "lowv", "closev", "volume"), version).alias("b"), F.count(F.lit(1)).alias("n"))
        .select("ticker", "t", F.window_time("w").alias("day_time"), "b.*", "n")
    )
    return (
        latest.groupBy("ticker", F.window("day_time", DAY).alias("w"))
        .agg(
            F.min_by("openv", F.when(F.col("openv").isNotNull(), F.col("t"))).alias("openv"),
            F.max("highv").alias("highv"),
            F.min("lowv").alias("lowv"),
            F.max_by("closev", F.when(F.col("closev").isNotNull(), F.col("t"))).alias("closev"),
            F.sum("volume").alias("volume"),
            F.sum("n").alias("n_messages"),
        )
        .select(
            "ticker",
            F.col("w.start").alias("datetime"),
            "openv",
            "highv",
            "lowv",
            "closev",
            "volume",
            (F.col("closev") - F.col("openv")).alias("o_to_c"),
            "n_messages",
        )
    )


def read_merged(spark: SparkSession, merged: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DECODED_MESSAGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(merged)


def start_daily(
    spark: SparkSession,
    merged: str,
    daily: str,
    checkpoint: str,
    delay: str = "0 seconds",
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Merged bar stream -> daily table (Parquet file sink, append mode).

    The state holds one row per ticker and bar of the open days;
    ``state_partitions`` sizes its store (read at the first start and kept
    in the checkpoint).
    """
    bars = with_event_time(read_merged(spark, merged, files_per_batch), delay)
    writer = (
        stream_daily_ohlcv(bars)
        .writeStream.format("parquet")
        .option("path", daily)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return start_with_partitions(spark, writer, state_partitions)


def start_with_partitions(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer`` with its state store split into ``state_partitions``."""
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def read_daily(spark: SparkSession, daily: str) -> DataFrame:
    if not TB.path_exists(spark, daily):
        return spark.createDataFrame([], DAILY)
    return spark.read.schema(DAILY).parquet(daily)


def late_drops(spark: SparkSession, merged: str, daily: str) -> DataFrame:
    """(ticker, day, n_dropped): messages that came after their day was closed.

    The daily window writes how many messages it took for each day. What the
    merged stream holds beyond that, for a day no later than the newest closed
    one, was refused. Both are durable tables, so restarts change nothing. Run
    it when the daily window has caught up with the merged stream.
    """
    taken = spark.read.schema(COUNTED_DAILY).parquet(daily).select("ticker", "datetime", "n_messages")
    newest = taken.agg(F.max("datetime").alias("_newest"))
    sent = spark.read.schema(DECODED_MESSAGE).parquet(merged)
    return (
        sent.groupBy("ticker", day_start("datetime").alias("datetime")).agg(F.count(F.lit(1)).alias("_sent"))
        .join(F.broadcast(newest), F.col("datetime") <= F.col("_newest"))
        .join(taken, on=["ticker", "datetime"], how="left")
        .select(
            "ticker",
            F.to_date("datetime").alias("day"),
            (F.col("_sent") - F.coalesce("n_messages", F.lit(0))).alias("n_dropped"),
        )
        .where(F.col("n_dropped") > 0)
    )
