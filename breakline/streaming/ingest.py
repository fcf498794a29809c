"""The ingestion job: bar topics to the merged bar stream and the intraday table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from breakline.schemas import DECODED_MESSAGE
from breakline.sources import messages
from breakline.sources import tables as TB

# Version order of bars on the intraday table: the latest published message
# wins, then the larger partition, then the larger offset.
MESSAGE_VERSION = ["published_at", "msg_partition", "msg_offset"]
INTRADAY_COLUMNS = ["ticker", "datetime", "openv", "highv", "lowv", "closev", "volume"]


@dataclass(frozen=True)
class IngestPaths:
    """Where the ingestion job keeps its tables and checkpoints."""

    merged: str
    quarantine: str
    intraday: str
    checkpoints: str


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_merged_stream(
    raw: DataFrame, paths: IngestPaths, available_now: bool = True, interval: str = "1 second"
) -> list[StreamingQuery]:
    """Valid bars -> merged bar stream, undecodable messages -> quarantine.

    Both are Parquet file sinks, which commit each micro-batch exactly once
    through their metadata logs.
    """
    decoded = messages.with_decoded(raw)
    good = decoded.where("_valid").select(*messages.POSITION_COLUMNS, *messages.typed_bar_columns())
    bad = decoded.where(~F.col("_valid")).select(*messages.POSITION_COLUMNS, "value")
    q_merged = _trigger(
        good.writeStream.format("parquet")
        .option("path", paths.merged)
        .option("checkpointLocation", f"{paths.checkpoints}/merged")
        .outputMode("append"),
        available_now,
        interval,
    ).start()
    q_bad = _trigger(
        bad.writeStream.format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", f"{paths.checkpoints}/quarantine")
        .outputMode("append"),
        available_now,
        interval,
    ).start()
    return [q_merged, q_bad]


def start_intraday_merge(
    spark: SparkSession, paths: IngestPaths, available_now: bool = True, interval: str = "1 second"
) -> StreamingQuery:
    """Merged bar stream -> keyed intraday table, merged per micro-batch.

    The merge keeps, per ``(ticker, datetime)``, the latest published
    version, so replaying a micro-batch after a failure changes nothing.
    """
    merged = spark.readStream.schema(DECODED_MESSAGE).parquet(paths.merged)
    return _trigger(
        merged.writeStream.foreachBatch(_intraday_merger(paths.intraday)).option(
            "checkpointLocation", f"{paths.checkpoints}/intraday"
        ),
        available_now,
        interval,
    ).start()


def start_ingestion(
    raw: DataFrame, paths: IngestPaths, available_now: bool = True, interval: str = "1 second"
) -> list[StreamingQuery]:
    """Start the three ingestion queries over the raw message stream ``raw``.

    1. valid bars -> merged bar stream (Parquet file sink, exactly once);
    2. undecodable messages -> quarantine (Parquet file sink);
    3. merged bar stream -> keyed intraday table, merged per micro-batch.

    With ``available_now`` each query processes what is there and stops;
    otherwise it runs on a processing-time trigger of ``interval``.
    """
    q_merged, q_bad = start_merged_stream(raw, paths, available_now, interval)
    spark = raw.sparkSession
    if available_now:
        # The table merge reads the merged stream; let its files exist first.
        q_merged.awaitTermination()
    else:
        fs, folder = TB.hadoop_path(spark, paths.merged)
        fs.mkdirs(folder)
    return [q_merged, q_bad, start_intraday_merge(spark, paths, available_now, interval)]


# The streamed intraday table is partitioned by the hour of the bar: a live
# micro-batch touches the current hour (and a few late ones), so a merge
# rewrites a small slice of the day rather than the whole day.
INTRADAY_PARTITION = "bar_hour"


def _bar_hour():
    return F.date_format("datetime", "yyyy-MM-dd-HH")


def _intraday_merger(target: str):
    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        TB.upsert(
            spark,
            target,
            batch.select(*INTRADAY_COLUMNS, *MESSAGE_VERSION),
            keys=["ticker", "datetime"],
            partition_col=INTRADAY_PARTITION,
            partition_expr=_bar_hour(),
            tiebreak=MESSAGE_VERSION,
            batch_wins=False,
        )

    return merge


def read_intraday(spark: SparkSession, target: str) -> DataFrame:
    """The intraday table's bars."""
    if not TB.path_exists(spark, target):
        return spark.createDataFrame([], DECODED_MESSAGE).select(*INTRADAY_COLUMNS)
    return spark.read.schema(DECODED_MESSAGE).parquet(target).select(*INTRADAY_COLUMNS)


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish, raising their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
