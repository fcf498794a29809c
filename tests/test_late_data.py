"""The daily window on a hand-worked run of five micro-batches.

One merged feed, one file per micro-batch, zero delay, January 2024:

batch 0: A 1st 10:00 (1), B 1st 10:00 (1)   opens the 1st
batch 1: A 2nd 12:00 (2)                     moves the watermark past the 1st
batch 2: B 1st 11:00 (10)                    still accepted; the 1st is emitted
batch 3: B 1st 12:00 (100), A 2nd 09:00 (20) B's bar is dropped; A's becomes the open
batch 4: A 3rd 10:00 (3)                     closes the 2nd; the 3rd stays open
"""

import datetime as dt

from breakline.schemas import DECODED_MESSAGE
from breakline.streaming import daily as D
from breakline.streaming.ingest import run_to_end

BATCHES = [
    [("A", dt.datetime(2024, 1, 1, 10), 1), ("B", dt.datetime(2024, 1, 1, 10), 1)],
    [("A", dt.datetime(2024, 1, 2, 12), 2)],
    [("B", dt.datetime(2024, 1, 1, 11), 10)],
    [("B", dt.datetime(2024, 1, 1, 12), 100), ("A", dt.datetime(2024, 1, 2, 9), 20)],
    [("A", dt.datetime(2024, 1, 3, 10), 3)],
]


def _write_batches(spark, folder):
    offset = 0
    for i, batch in enumerate(BATCHES):
        rows = []
        for ticker, t, volume in batch:
            published = dt.datetime(2024, 1, 5) + dt.timedelta(minutes=i)
            rows.append((ticker, 0, offset, published, ticker, None, t, 1.0 + offset, 2.0, 0.5, 1.5 + offset, volume))
            offset += 1
        spark.createDataFrame(rows, DECODED_MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def test_daily_window_and_late_drops(spark, tmp_path):
    merged = str(tmp_path / "merged")
    _write_batches(spark, merged)
    window = D.start_daily(spark, merged, str(tmp_path / "daily"), str(tmp_path / "ck1"), files_per_batch=1)
    run_to_end([window])
    refused = sum(op["numRowsDroppedByWatermark"] for p in window.recentProgress for op in p["stateOperators"])
    assert refused == 1
    days = {(r.ticker, r.datetime.day): r for r in D.read_daily(spark, str(tmp_path / "daily")).collect()}
    assert {k: r.volume for k, r in days.items()} == {("A", 1): 1, ("B", 1): 11, ("A", 2): 22}
    # The late 09:00 bar of the 2nd becomes the day's open.
    assert days[("A", 2)].openv == 1.0 + 5
    assert _drops(spark, merged, str(tmp_path / "daily")) == [("B", 1, 1)]


def _drops(spark, merged, daily):
    return sorted((r.ticker, r.day.day, r.n_dropped) for r in D.late_drops(spark, merged, daily).collect())


def test_restart_adds_only_the_closed_day(spark, tmp_path):
    merged = str(tmp_path / "merged")
    _write_batches(spark, merged)
    out, ck = str(tmp_path / "daily"), str(tmp_path / "ck")
    run_to_end([D.start_daily(spark, merged, out, ck, files_per_batch=1)])
    extra = [("A", 0, 99, dt.datetime(2024, 1, 6), "A", None, dt.datetime(2024, 1, 4, 10), 1.0, 1.0, 1.0, 1.0, 7)]
    spark.createDataFrame(extra, DECODED_MESSAGE).coalesce(1).write.mode("append").parquet(merged)
    run_to_end([D.start_daily(spark, merged, out, ck, files_per_batch=1)])
    got = sorted((r.ticker, r.datetime.day, r.volume) for r in D.read_daily(spark, out).collect())
    assert got == [("A", 1, 1), ("A", 2, 22), ("A", 3, 3), ("B", 1, 11)]

    late = [("C", 0, 100 + i, dt.datetime(2024, 1, 7), "C", None, dt.datetime(2024, 1, 2, 10), 1.0, 1.0, 1.0, 1.0, 7) for i in (0, 1)]
    spark.createDataFrame(late, DECODED_MESSAGE).coalesce(1).write.mode("append").parquet(merged)
    again = D.start_daily(spark, merged, out, ck, files_per_batch=1)
    run_to_end([again])
    # Bars refused before and after restarts both count, for a ticker without any closed day too.
    assert _drops(spark, merged, out) == [("B", 1, 1), ("C", 2, 2)]
