"""One merged bar stream in which every feed keeps its own clock.

Spark has one watermark for a whole query, so a feed that runs ahead makes the
bars of slower feeds late. Here the latest event time of each feed is kept as
state of its own: a bar is late only if its own feed has already passed the
bar's day. One source serves all feeds, however many there are, and an idle feed
holds nobody back.

As with Spark's watermark, a clock moves between micro-batches: the bars of
one micro-batch are judged by what came before it, in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from breakline.functions.dates import day_start
from breakline.schemas import DECODED_MESSAGE
from breakline.session import ship_package
from breakline.streaming.daily import start_with_partitions

#: A merged bar with its feed's clock when it came, and whether its day was over by then.
CLOCKED = T.StructType([*DECODED_MESSAGE.fields, T.StructField("feed_clock", T.TimestampType()), T.StructField("late", T.BooleanType())])


def _read_clock(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Put the feed's clock beside its bars, then move it on."""
    before = state.get[0] if state.exists else None
    latest = before
    for batch in batches:
        newest = int(batch["_t"].max())
        latest = newest if latest is None else max(latest, newest)
        yield batch.drop(columns="_t").assign(_clock=pd.array([before] * len(batch), dtype="Int64"))
    if latest is not None:
        state.update((latest,))


def on_own_clocks(bars: DataFrame, feed: str = "topic", delay: str = "0 seconds") -> DataFrame:
    """Add ``feed_clock`` and ``late`` to a stream of decoded messages.

    ``feed_clock`` is the latest bar time of the feed, less ``delay``, in earlier
    micro-batches, and null for its first. A feed's bars pass through one task in
    bounded pieces; only its clock is kept.
    """
    ship_package(bars.sparkSession)
    texts = bars.select(*DECODED_MESSAGE.names).withColumn("_t", F.unix_micros("datetime"))
    # Whole numbers with gaps would lose digits on the way through pandas.
    exact = texts.withColumn("volume", F.col("volume").cast("string"))
    kept = [T.StructField("volume", T.StringType()) if f.name == "volume" else f for f in DECODED_MESSAGE.fields]
    clocked = exact.groupBy(feed).applyInPandasWithState(
        _read_clock, T.StructType([*kept, T.StructField("_clock", T.LongType())]), "latest bigint", "append", GroupStateTimeout.NoTimeout
    )
    clock = F.timestamp_micros("_clock") - F.expr(f"INTERVAL {delay}")
    late = F.coalesce(day_start("datetime") < day_start("feed_clock"), F.lit(False))
    return clocked.withColumn("volume", F.col("volume").cast("long")).withColumn("feed_clock", clock).withColumn("late", late).drop("_clock")


def start_own_clocks(
    bars: DataFrame,
    merged: str,
    checkpoint: str,
    feed: str = "topic",
    delay: str = "0 seconds",
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Decoded messages of all feeds -> merged bar stream in ``merged``, late bars marked, each exactly once."""
    writer = on_own_clocks(bars, feed, delay).writeStream.format("parquet").option("path", merged).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return start_with_partitions(bars.sparkSession, writer, state_partitions)
