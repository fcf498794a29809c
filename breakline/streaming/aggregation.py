"""The aggregation job: the daily window and scoring, linked by the daily table.

Spark rejects row-count frames on a stream and a stateful Python operator
after a streaming aggregate, so the job is two queries: the first closes
days into a durable daily table (exactly once, file sink), the second reads
that table as a stream and keeps the breakouts table scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from breakline.sources.tables import hadoop_path
from breakline.streaming.daily import start_daily
from breakline.streaming.scoring import start_scoring


@dataclass(frozen=True)
class AggregationPaths:
    merged: str
    daily: str
    breakouts: str
    checkpoints: str


def start_aggregation(
    spark: SparkSession,
    paths: AggregationPaths,
    delay: str = "0 seconds",
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the daily window and the scoring query over the merged bar stream."""
    q_daily = start_daily(
        spark,
        paths.merged,
        paths.daily,
        f"{paths.checkpoints}/daily",
        delay=delay,
        files_per_batch=files_per_batch,
        available_now=available_now,
        state_partitions=state_partitions,
    )
    if available_now:
        q_daily.awaitTermination()
    else:
        fs, folder = hadoop_path(spark, paths.daily)
        fs.mkdirs(folder)
    q_score = start_scoring(
        spark,
        paths.daily,
        paths.breakouts,
        f"{paths.checkpoints}/scoring",
        available_now=available_now,
        state_partitions=state_partitions,
    )
    return [q_daily, q_score]
