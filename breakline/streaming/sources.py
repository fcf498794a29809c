"""Reading bar topics as a stream.

On a cluster the topics live on a Kafka broker; in tests and replays a
folder of Parquet files holding the same ``(topic, partition, offset, value,
published_at)`` rows stands in for it. Both give the same raw message
schema, so everything downstream is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.schemas import RAW_MESSAGE


def read_message_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw messages from Parquet files appearing in ``folder``, oldest first."""
    reader = spark.readStream.schema(RAW_MESSAGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def read_message_topics(spark: SparkSession, servers: str, pattern: str, **options: str) -> DataFrame:
    """Raw messages from Kafka topics matching ``pattern``, from the earliest offset.

    Needs the Spark Kafka connector on the class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribePattern", pattern)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("published_at"),
    )


def publish_to_topics(messages: DataFrame, servers: str, **options: str) -> None:
    """Publish ``(topic, msg_key, value)`` rows to Kafka in one batch write.

    Needs the Spark Kafka connector on the class path.
    """
    writer = (
        messages.select("topic", F.col("msg_key").alias("key"), "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
