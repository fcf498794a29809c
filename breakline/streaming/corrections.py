"""Days that stay open to corrections, and scores that follow them.

The daily window of ``breakline.streaming.daily`` closes a day once and refuses
what comes later. Here no bar is too late. The first query keeps, per ticker and
day, the latest version of each bar as state, and writes a new version of the
day whenever a bar changes it. The second reads those versions, keeps each
ticker's days in order, and scores a changed day and the days whose frames hold
it again. Both continue from their checkpoints.

State grows with the bars of a day and the days of a ticker, never with the
number of messages, as a bar that is sent again replaces itself.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from breakline.functions.dates import day_start
from breakline.operators.signals import MEAN_ROWS, apply_rule
from breakline.schemas import BAR_VALUE_COLUMNS, DAILY, DAILY_COLUMNS, SCORED_COLUMNS
from breakline.session import ship_package
from breakline.sources import messages
from breakline.sources import tables as TB
from breakline.streaming.daily import start_with_partitions
from breakline.streaming.scoring import FRAMED, clean_number, frame_values

REVISION = T.StructField("revision", T.LongType())
DAY_VERSION = T.StructType([*DAILY.fields, REVISION])
#: A bar's time and version, each in whole microseconds or positions.
_VERSION = ["t", "published", "msg_partition", "msg_offset"]
#: All bars of a day are two blocks of numbers, column after column: versions as int64, values as float64 with NaN for null.
_DAY_STATE = "versions binary, bar_values binary, day array<double>, revision bigint"
_TICKER_STATE = ", ".join(["days array<bigint>", *(f"{c} array<double>" for c in (*BAR_VALUE_COLUMNS, "o_to_c")), "revision array<bigint>"])


def _candle(bars: pd.DataFrame) -> list[float | None]:
    """Open, high, low, close and volume of bars in time order, nulls skipped."""

    def pick(column: str, choose) -> float | None:
        values = bars[column].dropna()
        return clean_number(choose(values)) if len(values) else None

    choices = [lambda v: v.iloc[0], pd.Series.max, pd.Series.min, lambda v: v.iloc[-1], pd.Series.sum]
    return [pick(column, choose) for column, choose in zip(BAR_VALUE_COLUMNS, choices)]


def _unpacked(block: bytes, columns: list[str], kind: type) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(columns, np.frombuffer(block, kind).reshape(len(columns), -1))))


def _packed(bars: pd.DataFrame, columns: list[str], kind: type) -> bytes:
    return b"".join(bars[c].to_numpy(kind).tobytes() for c in columns)


def revise_day(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new bars of one ticker-day; a new version of the day if any of its values changed."""
    frames, before, revision = [], None, 0
    if state.exists:
        versions, values, before, revision = state.get
        frames = [pd.concat([_unpacked(versions, _VERSION, np.int64), _unpacked(values, BAR_VALUE_COLUMNS, np.float64)], axis=1)]
    frames += [b[[*_VERSION, *BAR_VALUE_COLUMNS]].astype(dict.fromkeys(BAR_VALUE_COLUMNS, "float64")) for b in batches if len(b)]
    bars = pd.concat(frames, ignore_index=True).sort_values(_VERSION, kind="stable").drop_duplicates("t", keep="last")
    day = _candle(bars)
    changed = before is None or day != list(before)
    revision += changed
    state.update((_packed(bars, _VERSION, np.int64), _packed(bars, BAR_VALUE_COLUMNS, np.float64), day, revision))
    if changed:
        move = None if day[0] is None or day[3] is None else day[3] - day[0]
        yield _rows([(key[0], key[1], *day, move, revision)], [*DAILY_COLUMNS, "revision"])


def _rows(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=names)
    out["datetime"] = pd.to_datetime(out["datetime"], unit="us") if out["datetime"].dtype.kind == "i" else out["datetime"]
    return out.astype({c: "Int64" if c in ("volume", "revision") else "Float64" for c in names[2:]})


def rescore_ticker(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new versions of one ticker's days; every day whose frame holds a changed one, with its rolling values."""
    known = {day: values for day, *values in zip(*state.get)} if state.exists else {}
    changed = set()
    for batch in batches:
        for t, *values, revision in batch[["t", *BAR_VALUE_COLUMNS, "o_to_c", "revision"]].itertuples(index=False):
            if t not in known or revision > known[t][-1]:
                known[int(t)] = [*map(clean_number, values), int(revision)]
                changed.add(int(t))
    days = sorted(known)
    state.update(tuple(map(list, zip(*((day, *known[day]) for day in days)))))
    places = (bisect_left(days, day) for day in changed)
    touched = sorted({i for place in places for i in range(place, min(place + MEAN_ROWS, len(days)))})
    out = []
    for i in touched:
        frame = [known[day] for day in days[max(0, i + 1 - MEAN_ROWS) : i + 1]]
        *values, revision = known[days[i]]
        out.append((key[0], days[i], *values, *frame_values([v[-2] for v in frame], [v[-3] for v in frame]), revision))
    if out:
        yield _rows(out, [*FRAMED.names, "revision"])


def day_versions(bars: DataFrame) -> DataFrame:
    """A stream of day versions from a stream of decoded messages."""
    ship_package(bars.sparkSession)
    keyed = bars.select(
        "ticker",
        day_start("datetime").alias("day"),
        F.unix_micros("datetime").alias("t"),
        F.unix_micros("published_at").alias("published"),
        F.col("msg_partition").cast("long").alias("msg_partition"),
        "msg_offset",
        *BAR_VALUE_COLUMNS[:4],
        F.col("volume").cast("double").alias("volume"),
    )
    return keyed.groupBy("ticker", "day").applyInPandasWithState(revise_day, DAY_VERSION, _DAY_STATE, "append", GroupStateTimeout.NoTimeout)


def start_day_versions(
    raw: DataFrame, days: str, quarantine: str, checkpoints: str, available_now: bool = True, state_partitions: int | None = None
) -> list[StreamingQuery]:
    """Raw messages -> versions of days in ``days``; undecodable ones -> ``quarantine``. Both are appended exactly once."""
    queries = []
    for name, rows, path in (
        ("days", day_versions(messages.decode_bar_messages(raw)), days),
        ("set-aside", messages.quarantine_bad_messages(raw), quarantine),
    ):
        writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoints}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
        queries.append(start_with_partitions(raw.sparkSession, writer, state_partitions))
    return queries


def start_rescoring(
    spark: SparkSession, days: str, breakouts: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Day versions -> breakouts table, with the revision of each day."""
    ship_package(spark)
    versions = spark.readStream.schema(DAY_VERSION).parquet(days).withColumn("t", F.unix_micros("datetime"))
    framed = versions.groupBy("ticker").applyInPandasWithState(
        rescore_ticker, T.StructType([*FRAMED.fields, REVISION]), _TICKER_STATE, "append", GroupStateTimeout.NoTimeout
    )

    def merge(batch: DataFrame, epoch_id: int) -> None:
        keys = ["ticker", "datetime"]
        month = F.trunc(F.to_date("datetime"), "month")
        TB.upsert(batch.sparkSession, breakouts, batch, keys=keys, partition_col="month", partition_expr=month)

    writer = apply_rule(framed, extra=("revision",)).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return start_with_partitions(spark, writer, state_partitions)


def read_revised_breakouts(spark: SparkSession, breakouts: str) -> DataFrame:
    return spark.read.parquet(breakouts).select(*SCORED_COLUMNS, "revision")
