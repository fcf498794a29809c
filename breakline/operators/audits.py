"""Audits over a global publication order.

"What had been seen before this message?" is a running maximum over all
messages in publish order. A window without a partition would put every
message in one task. Instead, messages are reduced to one maximum per publish
time, those to one per second, and those to one per day. Each level only orders
what lies inside one unit of the next, so no window holds more than a million
rows, even when a bulk replay publishes everything within a minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakline.functions.dates import wall_date


def running_max_before(df: DataFrame, order_ts: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the max of ``value`` over rows with a strictly smaller ``order_ts``.

    Rows with equal ``order_ts`` do not see each other. Null when no earlier
    row has a value.
    """
    keyed = df.withColumn("_k", F.unix_micros(order_ts))
    times = keyed.groupBy("_k").agg(F.max(value).alias("_max")).withColumn("_second", F.floor(F.col("_k") / 1_000_000))
    seconds = times.groupBy("_second").agg(F.max("_max").alias("_max")).withColumn("_day", F.floor(F.col("_second") / 86_400))
    days = seconds.groupBy("_day").agg(F.max("_max").alias("_max"))

    def before(unit: str, *inside: str):
        earlier = Window.partitionBy(*inside).orderBy(unit).rowsBetween(Window.unboundedPreceding, -1)
        return F.max("_max").over(earlier)

    known = days.select("_day", before("_day").alias("_prior"))
    for rows, unit, whole in ((seconds, "_second", "_day"), (times, "_k", "_second")):
        own = rows.withColumn("_own", before(unit, whole)).join(known, on=whole)
        known = own.select(unit, F.greatest("_prior", "_own").alias("_prior"))
    return keyed.join(known, on="_k", how="left").withColumnRenamed("_prior", out).drop("_k")


def late_bar_audit(decoded: DataFrame) -> DataFrame:
    """Valid messages whose bar day is before a day already seen.

    ``seen_day`` is the latest bar day among messages (of any topic)
    published strictly earlier; these are the bars a zero-delay daily
    window would refuse.
    """
    with_day = decoded.withColumn("_day", wall_date("datetime"))
    seen = running_max_before(with_day, "published_at", "_day", "seen_day")
    return seen.where(F.col("_day") < F.col("seen_day")).select(
        "topic", "msg_partition", "msg_offset", "ticker", "datetime", "published_at", "seen_day"
    )
