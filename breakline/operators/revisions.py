"""What the breakouts table said when a day first appeared, and what it says now.

The feed lands in nightly loads. A late or corrected bar changes its own day
and every later score that rests on it, so a day's first score can differ from
its present one.
"""

from __future__ import annotations

from bisect import bisect_right, insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakline.functions.dates import wall_date
from breakline.operators import bars as B
from breakline.operators import signals as S
from breakline.session import materialize, ship_package
from breakline.streaming.scoring import clean_number, frame_values

_FRAMES = "oc_20d_mean double, maxoc_prev10d double, vol_20d_mean double"


def daily_versions(landed: DataFrame) -> DataFrame:
    """Daily rows of each ticker-day as they stood after every ``load`` with bars of that day.

    A bar stands from its own load until the next one that brings it again, so
    it counts for every load of its day between the two. Most days arrive in
    one load. Bars are shuffled and sorted once, by ticker and day.
    """
    day, load = wall_date("datetime").alias("_day"), wall_date("received_at")
    rows = landed.select(*B.LANDED_COLUMNS, day, load.alias("_load"))
    loads = rows.select("ticker", "_day", F.col("_load").alias("load")).distinct()
    latest = B.latest_by(rows.repartition("ticker", "_day"), ["ticker", "_day", "datetime", "_load"], B.VERSION_ORDER)
    again = F.lead("_load").over(Window.partitionBy("ticker", "_day", "datetime").orderBy("_load"))
    stands = (F.col("_load") <= F.col("load")) & (F.col("_again").isNull() | (F.col("load") < F.col("_again")))
    known = latest.withColumn("_again", again).join(loads, on=["ticker", "_day"]).where(stands)
    return B.daily_ohlcv(known, keys=("ticker", "load"))


def first_frames(versions: pd.DataFrame) -> pd.DataFrame:
    """Replay one ticker's loads; rolling values of each day right after the load that brought it."""
    known: dict = {}
    days: list = []
    out = []
    for load, rows in versions.sort_values("datetime").groupby("load", sort=True):
        new = [day for day in rows["datetime"] if day not in known]
        for day in new:
            insort(days, day)
        for day, move, volume in zip(rows["datetime"], rows["o_to_c"], rows["volume"]):
            known[day] = clean_number(move), clean_number(volume)
        for day in new:
            end = bisect_right(days, day)
            moves, volumes = zip(*(known[d] for d in days[max(0, end - S.MEAN_ROWS) : end]))
            out.append((rows["ticker"].iloc[0], day, load, *frame_values(list(moves), list(volumes))))
    names = ["ticker", "datetime", "load", "oc_20d_mean", "maxoc_prev10d", "vol_20d_mean"]
    return pd.DataFrame(out, columns=names)


def breakout_revisions(landed: DataFrame) -> DataFrame:
    """Each ticker-day's close, volume and flag after its first load and after the last one.

    Only daily rows are grouped by ticker: a group is bounded by the calendar.
    """
    ship_package(landed.sparkSession)
    versions = materialize(daily_versions(landed))
    keys = ["ticker", "datetime"]
    framed = (
        versions.select(*keys, "load", "o_to_c", "volume")
        .groupBy("ticker")
        .applyInPandas(first_frames, f"ticker string, datetime timestamp, load date, {_FRAMES}")
    )
    first = S.flag_breakouts(S.volume_deviation(S.move_deviation(versions.join(framed, on=[*keys, "load"]))))
    now = S.detect_breakouts(B.latest_by(versions, keys, ["load"]))
    return now.select(*keys, "closev", "volume", "breakout").join(
        first.select(
            *keys,
            F.col("load").alias("first_load"),
            F.col("closev").alias("first_closev"),
            F.col("volume").alias("first_volume"),
            F.col("breakout").alias("first_breakout"),
        ),
        on=keys,
    ).select(*keys, "first_load", "first_closev", "first_volume", "first_breakout", "closev", "volume", "breakout")
