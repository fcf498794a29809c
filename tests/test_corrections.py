"""Late and corrected bars reopen their day and every score that rests on it."""

import datetime as dt
import json

from breakline.operators import bars as B
from breakline.operators import signals as S
from breakline.schemas import RAW_MESSAGE
from breakline.sources import messages
from breakline.streaming import corrections as C
from breakline.streaming.ingest import run_to_end
from breakline.streaming.sources import read_message_files


def message(offset, published, day, hour, close, volume=100, ticker="A"):
    value = {"ticker": ticker, "datetime": f"2024-01-{day:02d} {hour:02d}:00:00", "openv": 10.0, "highv": 20.0, "lowv": 5.0, "closev": close, "volume": volume}
    return (ticker, 0, offset, json.dumps(value), dt.datetime(2024, 2, published))


def run(spark, root):
    raw = read_message_files(spark, f"{root}/topics", files_per_batch=1)
    run_to_end(C.start_day_versions(raw, f"{root}/days", f"{root}/bad", f"{root}/ck", state_partitions=2))
    run_to_end([C.start_rescoring(spark, f"{root}/days", f"{root}/breakouts", f"{root}/ck/scores", state_partitions=2)])
    return {(r.ticker, r.datetime.day): r for r in C.read_revised_breakouts(spark, f"{root}/breakouts").collect()}


def test_corrections_equal_a_full_run(spark, tmp_path):
    root = str(tmp_path)
    first = [message(k, 1, 1 + k, 16, 11.0) for k in range(25)] + [message(0, 1, 3, 16, 12.0, ticker="B"), ("A", 0, 90, "{", dt.datetime(2024, 2, 1))]
    # A correction of day 3, a copy of day 4, a late bar before day 5's, a day that was missing altogether.
    second = [message(30, 2, 3, 16, 18.0, 900), message(31, 2, 4, 16, 11.0), message(32, 2, 5, 9, None, 7), message(33, 2, 28, 16, 30.0, 999)]
    older = [message(5, 1, 3, 16, 1.0)]  # an older version that arrives last changes nothing
    seen = []
    for rows in (first, second, older):
        spark.createDataFrame(rows, RAW_MESSAGE).coalesce(1).write.mode("append").parquet(f"{root}/topics")
        seen += rows
        got = run(spark, root)  # every round starts anew from the checkpoints
        bars = messages.latest_message_bars(messages.decode_bar_messages(spark.createDataFrame(seen, RAW_MESSAGE)))
        want = {(r.ticker, r.datetime.day): tuple(r) for r in S.detect_breakouts(B.daily_ohlcv(bars)).collect()}
        assert {k: tuple(r)[:-1] for k, r in got.items()} == want
    assert {k: r.revision for k, r in got.items() if r.revision != 1} == {("A", 3): 2, ("A", 5): 2}
    assert got["A", 28].breakout
    assert spark.read.parquet(f"{root}/bad").count() == 1
