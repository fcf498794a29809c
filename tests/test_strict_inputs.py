"""Inputs that look valid but are not, and files that differ from the usual layout."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from breakline.functions.numbers import fixed2_half_up
from breakline.sources import messages
from breakline.sources import tables as TB

GOOD = '{"ticker":"AB","datetime":"2024-01-02 09:30:00","openv":1.5,"volume":1.149700E4}'
BAD = [
    GOOD + " x",
    GOOD.replace('"AB"', "123"),
    GOOD.replace('"AB"', '{"a":1}'),
    GOOD.replace('"', "'"),
    GOOD.replace("1.5", '"NaN"'),
    GOOD.replace("1.149700E4", "1e30"),
    GOOD.replace("1.149700E4", "1.5"),
    "",
    None,
]


def _messages(spark, values):
    rows = [("AB", 0, i, dt.datetime(2024, 1, 2), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, published_at timestamp, value string")


def test_only_strict_messages_decode(spark):
    df = _messages(spark, [GOOD, *BAD])
    (bar,) = messages.decode_bar_messages(df).collect()
    assert (bar.ticker, bar.openv, bar.volume, bar.closev) == ("AB", 1.5, 11497, None)
    assert messages.quarantine_bad_messages(df).count() == len(BAD)


def test_two_decimals_round_once(spark):
    df = spark.createDataFrame([(0.004999999999999999,), (2.675,), (-0.001,), (1e20,)], "x double")
    assert [r[0] for r in df.select(fixed2_half_up(F.col("x"))).collect()] == ["0.00", "2.68", "-0.00", "1" + "0" * 20 + ".00"]


LINE = "AB,2024-01-02 09:30:00,1,2,0.5,1.5,10"


def test_interrupted_swap_is_repeated(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")

    def merge(rows):
        batch = spark.createDataFrame(rows, "k long, v string")
        TB.upsert(spark, path, batch, ["k"], "p", (F.col("k") % 2).cast("int"))

    merge([(1, "a"), (2, "a"), (3, "a")])
    swap = TB._swap_in

    def die(spark, stage, path, schema, partition_col):
        fs, folder = TB.hadoop_path(spark, f"{path}/p=1")
        fs.delete(folder, True)
        raise RuntimeError("stopped between delete and rename")

    monkeypatch.setattr(TB, "_swap_in", die)
    with pytest.raises(RuntimeError):
        merge([(1, "b")])
    monkeypatch.setattr(TB, "_swap_in", swap)
    merge([(2, "c")])
    assert {(r.k, r.v) for r in spark.read.parquet(path).collect()} == {(1, "b"), (2, "c"), (3, "a")}
