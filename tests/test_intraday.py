"""Alerts, early signals and candles on small days worked out by hand."""

import datetime as dt
from pyspark.sql import functions as F

from breakline.operators import candles as C
from breakline.operators import intraday as I
from breakline.plans.intraday import fill_gaps
from breakline.plans.warehouse import TablePaths, build_breakout_tables
from breakline.schemas import BAR
from breakline.streaming.scoring import read_breakouts


def at(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def flat(ticker, t, move=1.0, volume=100):
    return (ticker, t, 10.0, 20.0, 5.0, 10.0 + move, volume)


def test_single_bar_stands_out(spark):
    rows = [flat("A", at(1, 10, i)) for i in range(19)] + [flat("A", at(4, 10), 5.0, 400), flat("A", at(4, 11), 5.0, 100)]
    got = I.minute_bar_alerts(spark.createDataFrame(rows, BAR), rows_per_slice=19).collect()
    # 24 / 20 moved on average, 115 / 1 traded; 5 is 317 % above 1.2, 400 is 248 % above 115.
    assert [(r.datetime, r.o_to_c, r.oc_mean, r.vol_mean) for r in got] == [(at(4, 10), 5.0, 1.2, 115.0)]


def test_signal_that_does_not_hold(spark):
    days = [flat("A", at(d, 16)) for d in range(1, 6)]
    last = [flat("A", at(6, 10), 0.5, 10), flat("A", at(6, 11), 9.0, 500), flat("A", at(6, 12), 0.1, 10)]
    held = [("B", *row[1:]) for row in days + last[:2]]
    got = {r.ticker: r for r in I.first_breakout_signals(spark.createDataFrame(days + last + held, BAR)).collect()}
    assert (got["A"].first_signal, got["A"].signal_closev, got["A"].closev, got["A"].held) == (at(6, 11), 19.0, 10.1, False)
    assert (got["B"].datetime, got["B"].held) == (at(6, 0), True)


def test_candles_from_candles_with_gaps(spark):
    rows = [
        ("A", at(1, 9, 58), None, 3.0, 1.0, None, None),
        ("A", at(1, 10, 1), 2.0, None, None, None, 5),
        ("A", at(1, 10, 7), 4.0, 9.0, 0.5, 6.0, 7),
        ("A", at(1, 10, 59), None, None, None, None, None),
    ]
    five = C.merge_candles(C.bar_candles(spark.createDataFrame(rows, BAR)), 5)
    got = {(r.minutes, r.datetime): tuple(r)[3:] for r in C.roll_up(five, [5, 60, 1440]).collect()}
    assert got[60, at(1, 10)] == (2.0, 9.0, 0.5, 6.0, 12, 4.0)
    assert got[60, at(1, 9)] == (None, 3.0, 1.0, None, None, None)
    assert got[1440, at(1, 0)] == (2.0, 9.0, 0.5, 6.0, 12, 4.0)
    assert got[5, at(1, 10, 55)] == (None,) * 6
    seven = C.merge_candles(C.bar_candles(spark.createDataFrame(rows[2:3], BAR)), 7).first()
    assert seven.datetime == at(1, 10, 2)  # 86 windows of 7 minutes after midnight


def test_gaps_are_filled_without_rewriting_stored_bars(spark, tmp_path):
    stored = [flat("A", at(1, 10)), ("A", at(1, 11), None, None, None, None, None), flat("A", at(4, 10)), ("A", None, 1.0, 1.0, 1.0, 1.0, 1)]
    landed = spark.createDataFrame(stored + stored[:1], BAR).withColumn("received_at", F.lit(at(5, 0)))
    paths = TablePaths(*(str(tmp_path / name) for name in ("intraday", "daily", "breakouts")))
    build_breakout_tables(spark, landed, paths)
    files = set((tmp_path / "intraday").rglob("*.parquet"))
    # Held by the table with other values, or without a time; then bars that it lacks, one of them twice.
    held = [flat("A", at(1, 11), 7.0), flat("A", at(4, 10), 7.0), ("A", None, 2.0, 2.0, 2.0, 2.0, 2)]
    lacking = [flat("A", at(1, 12), 3.0), flat("B", at(2, 10)), flat("B", at(2, 10))]
    history = spark.createDataFrame(held + lacking, BAR)
    added = fill_gaps(spark, paths, history)
    assert sorted(map(tuple, added.collect())) == [("A", at(1, 0), 1), ("B", at(2, 0), 2)]
    assert files < set((tmp_path / "intraday").rglob("*.parquet"))
    bars = spark.read.parquet(paths.intraday).select(*BAR.names)
    assert set(map(tuple, bars.collect())) == {*stored, *lacking} and bars.count() == 6
    days = {(r.ticker, r.datetime): (r.o_to_c, r.volume) for r in read_breakouts(spark, paths.breakouts).where("datetime is not null").collect()}
    assert days == {("A", at(1, 0)): (3.0, 200), ("A", at(4, 0)): (1.0, 100), ("B", at(2, 0)): (1.0, 100)}
    assert fill_gaps(spark, paths, history).isEmpty() and spark.read.parquet(paths.intraday).count() == 6
