"""Every feed is judged by its own clock, from one source."""

import datetime as dt

from breakline.schemas import DECODED_MESSAGE
from breakline.streaming.clocks import CLOCKED, start_own_clocks
from breakline.streaming.daily import read_merged
from breakline.streaming.ingest import run_to_end


def bar(ticker, offset, day, hour=10, volume=1):
    t = dt.datetime(2024, 1, day, hour)
    return (ticker, 0, offset, dt.datetime(2024, 1, 20), ticker, None, t, 1.0, None, 0.5, 1.5, volume)


def test_fast_feed_makes_no_other_feed_late(spark, tmp_path):
    root = str(tmp_path)
    large = 2**60 + 1
    slices = [
        [bar("A", 0, 1), bar("A", 1, 10), bar("B", 0, 1, volume=large), bar("B", 1, 1, volume=None)],
        [bar("A", 2, 10, 9), bar("A", 3, 9), bar("B", 2, 2)],
        [bar("B", 3, 1), bar("B", 4, 3), bar("C", 0, 1)],
    ]
    for k, rows in enumerate(slices):
        spark.createDataFrame(rows, DECODED_MESSAGE).coalesce(1).write.mode("append").parquet(f"{root}/bars")
        if k:  # the last slice comes after a stop
            bars = read_merged(spark, f"{root}/bars", files_per_batch=1)
            run_to_end([start_own_clocks(bars, f"{root}/merged", f"{root}/ck", state_partitions=2)])
    got = spark.read.schema(CLOCKED).parquet(f"{root}/merged").collect()
    assert sorted(tuple(r)[:-2] for r in got if r.volume) == sorted(r for s in slices for r in s if r[-1])
    assert len(got) == sum(map(len, slices))
    assert {(r.ticker, r.msg_offset) for r in got if r.late} == {("A", 3), ("B", 3)}
    clocks = {(r.ticker, r.msg_offset): r.feed_clock for r in got}
    assert clocks["C", 0] is None and clocks["B", 4] == dt.datetime(2024, 1, 2, 10)
