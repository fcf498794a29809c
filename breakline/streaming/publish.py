"""Publishing the job's own topics: the merged bars, and each day as it closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from breakline.functions.text import topic_of
from breakline.schemas import DAILY
from breakline.sources.messages import message_value
from breakline.streaming.daily import read_merged

MERGED_TOPIC = "STOCKS"
DAILY_TOPIC_PREFIX = "DIARIO_"

TOPIC_MESSAGE = "topic string, msg_key string, datetime timestamp, value string"


def merged_messages(bars: DataFrame) -> DataFrame:
    """One message per decoded bar, all on one topic."""
    return bars.select(
        F.lit(MERGED_TOPIC).alias("topic"), F.col("ticker").alias("msg_key"), "datetime", message_value().alias("value")
    )


def daily_messages(daily: DataFrame) -> DataFrame:
    """One message per closed day, on the daily topic of its ticker."""
    topic = F.concat(F.lit(DAILY_TOPIC_PREFIX), F.upper(topic_of("ticker")))
    value = message_value(extra=("o_to_c",))
    return daily.select(topic.alias("topic"), F.col("ticker").alias("msg_key"), "datetime", value.alias("value"))


def start_publishing(
    spark: SparkSession,
    merged: str,
    daily: str,
    topics: str,
    checkpoints: str,
    servers: str | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Publish the merged bar stream and the daily table as they grow.

    Messages go to Parquet files below ``topics``, each exactly once across
    restarts. With ``servers`` they go to those Kafka brokers instead, where a
    batch that is cut off may be sent again (needs the Spark Kafka connector).
    """
    days = spark.readStream.schema(DAILY).parquet(daily)
    queries = []
    for name, messages in (("merged", merged_messages(read_merged(spark, merged))), ("daily", daily_messages(days))):
        if servers is None:
            writer = messages.writeStream.format("parquet").option("path", f"{topics}/{name}")
        else:
            keyed = messages.select("topic", F.col("msg_key").alias("key"), "value")
            writer = keyed.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
        writer = writer.option("checkpointLocation", f"{checkpoints}/publish-{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
        queries.append(writer.start())
    return queries


def read_published(spark: SparkSession, topics: str) -> DataFrame:
    """All messages published to files below ``topics``."""
    merged, daily = (spark.read.schema(TOPIC_MESSAGE).parquet(f"{topics}/{name}") for name in ("merged", "daily"))
    return merged.unionByName(daily)
