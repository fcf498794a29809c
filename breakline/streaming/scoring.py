"""The scoring half of the aggregation job: keep the breakouts table current.

Spark does not allow row-count frames on a stream, so the three rolling
values are kept as state per ticker by ``applyInPandasWithState``: the last
19 ``(o_to_c, volume)`` pairs and the last day scored. Each micro-batch's
new days of a ticker are sorted, days at or before the last scored one are
ignored, and each new day is scored against the stored pairs. Only the three
rolling values come from Python; deviations and the flag are the same Spark
columns the batch path uses. A null still takes a place in a frame but is
left out of its mean and maximum, and sums run in frame order, so the values
equal the batch window's to the last bit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from breakline.operators.signals import MAX_ROWS, MEAN_ROWS, apply_rule
from breakline.schemas import DAILY, DAILY_COLUMNS, SCORED_COLUMNS
from breakline.streaming.daily import start_with_partitions
from breakline.session import ship_package
from breakline.sources import tables as TB

FRAMED = T.StructType(
    DAILY.fields
    + [
        T.StructField("oc_20d_mean", T.DoubleType()),
        T.StructField("maxoc_prev10d", T.DoubleType()),
        T.StructField("vol_20d_mean", T.DoubleType()),
    ]
)
STATE = T.StructType(
    [
        T.StructField("moves", T.ArrayType(T.DoubleType())),
        T.StructField("volumes", T.ArrayType(T.DoubleType())),
        T.StructField("last_micros", T.LongType()),
    ]
)


def clean_number(v) -> float | None:
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


def _mean(values: list) -> float | None:
    total, n = 0.0, 0
    for v in values:
        if v is not None:
            total += v
            n += 1
    return total / n if n else None


def _max(values: list) -> float | None:
    present = [v for v in values if v is not None]
    return max(present) if present else None


def _micros(ts: pd.Series) -> pd.Series:
    return ts.astype("datetime64[us]").astype("int64")


def frame_values(
    moves: list, volumes: list, mean_rows: int = MEAN_ROWS, max_rows: int = MAX_ROWS
) -> tuple[float | None, float | None, float | None]:
    """Rolling values of the last row of ``moves``/``volumes`` (oldest first)."""
    return (
        _mean(moves[-mean_rows:]),
        _max(moves[-max_rows:]),
        _mean(volumes[-mean_rows:]),
    )


def score_ticker(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Score one ticker's new days against its stored trailing rows."""
    moves, volumes, last = ([], [], None)
    if state.exists:
        stored = state.get
        moves, volumes, last = list(stored[0]), list(stored[1]), stored[2]
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf["_us"] = _micros(pdf["datetime"])
    if last is not None:
        pdf = pdf[pdf["_us"] > last]
    pdf = pdf.sort_values("_us", kind="stable").drop_duplicates("_us", keep="last")
    if pdf.empty:
        return
    out_mean, out_max, out_vol = [], [], []
    for move, volume in zip(pdf["o_to_c"].tolist(), pdf["volume"].tolist()):
        moves.append(clean_number(move))
        volumes.append(clean_number(volume))
        m, x, v = frame_values(moves, volumes)
        out_mean.append(m)
        out_max.append(x)
        out_vol.append(v)
        moves, volumes = moves[-(MEAN_ROWS - 1) :], volumes[-(MEAN_ROWS - 1) :]
    state.update((moves, volumes, int(pdf["_us"].iloc[-1])))
    out = pdf[DAILY_COLUMNS].copy()
    out["oc_20d_mean"] = pd.array(out_mean, dtype="Float64")
    out["maxoc_prev10d"] = pd.array(out_max, dtype="Float64")
    out["vol_20d_mean"] = pd.array(out_vol, dtype="Float64")
    yield out


def stream_breakouts(daily: DataFrame) -> DataFrame:
    """Scored rows from a stream of closed daily rows."""
    ship_package(daily.sparkSession)
    framed = daily.groupBy("ticker").applyInPandasWithState(
        score_ticker, FRAMED, STATE, "append", GroupStateTimeout.NoTimeout
    )
    return apply_rule(framed)


def upsert_breakouts(spark: SparkSession, target: str, scored: DataFrame) -> None:
    """Merge scored rows into the breakouts table on ``(ticker, datetime)``."""
    TB.upsert(
        spark,
        target,
        scored.select(*SCORED_COLUMNS),
        keys=["ticker", "datetime"],
        partition_col="month",
        partition_expr=F.trunc(F.to_date("datetime"), "month"),
    )


def read_breakouts(spark: SparkSession, target: str) -> DataFrame:
    from breakline.schemas import SCORED

    return spark.read.schema(SCORED).parquet(target).select(*SCORED_COLUMNS)


def start_scoring(
    spark: SparkSession,
    daily_dir: str,
    breakouts: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Daily table (read as a stream) -> breakouts table, upserted per batch.

    The state holds one small row per ticker, so ``state_partitions`` lets
    the state store be sized by the number of tickers rather than by the
    session's shuffle partitions. Spark reads the setting when the query
    first starts and keeps it in the checkpoint; later restarts reuse it.
    """
    daily = spark.readStream.schema(DAILY).parquet(daily_dir)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        upsert_breakouts(batch.sparkSession, breakouts, batch)
        batch.unpersist()

    writer = stream_breakouts(daily).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return start_with_partitions(spark, writer, state_partitions)
