"""CSV files and streaming queries against their batch counterparts."""

import json
import os

import pyarrow as pa
from pyspark.sql import functions as F

from breakline.operators import bars as B
from breakline.operators import signals as S
from breakline.plans.tables import read_table
from breakline.streaming import scoring as SC
from tests.conftest import tables_dir


def test_stream_scoring_equals_batch_across_restarts(spark, tmp_path):
    bars = B.current_bars(read_table(spark, tables_dir("sf0.001"), "minute_bars")).drop("received_at")
    daily = B.daily_ohlcv(bars).persist()
    days = sorted(r[0] for r in daily.select("datetime").distinct().collect())
    cut = days[len(days) // 2]
    root = str(tmp_path)
    for part in (daily.where(F.col("datetime") < cut), daily.where(F.col("datetime") >= cut)):
        part.write.mode("append").parquet(f"{root}/daily")
        q = SC.start_scoring(spark, f"{root}/daily", f"{root}/breakouts", f"{root}/ckpt")
        q.awaitTermination()
    # A replayed old day is ignored by the per-ticker state.
    daily.where(F.col("datetime") < cut).limit(3).write.mode("append").parquet(f"{root}/daily")
    SC.start_scoring(spark, f"{root}/daily", f"{root}/breakouts", f"{root}/ckpt").awaitTermination()
    streamed = SC.read_breakouts(spark, f"{root}/breakouts")
    batch = S.detect_breakouts(daily)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_second_flagship_run_leaves_tables_unchanged(spark, tmp_path):
    from breakline.plans.warehouse import TablePaths, build_breakout_tables

    landed = read_table(spark, tables_dir("sf0.001"), "minute_bars")
    paths = TablePaths(str(tmp_path / "i"), str(tmp_path / "d"), str(tmp_path / "b"))
    build_breakout_tables(spark, landed, paths)
    before = {p: sorted(map(tuple, spark.read.parquet(p).collect())) for p in (paths.intraday, paths.daily, paths.breakouts)}
    build_breakout_tables(spark, landed, paths)
    after = {p: sorted(map(tuple, spark.read.parquet(p).collect())) for p in (paths.intraday, paths.daily, paths.breakouts)}
    assert before == after


def test_history_files_read_back_as_the_line_table(spark, tmp_path):
    from breakline.sources.archive import read_archive_files

    lines = read_table(spark, tables_dir("sf0.001"), "archive_bars")
    folder = tmp_path / "archive"
    folder.mkdir()
    for (name,) in lines.select("file_name").distinct().collect():
        rows = lines.where(F.col("file_name") == name).orderBy("line_no").collect()
        body = ["timestamp,open,high,low,close,volume"]
        body += [f"{r.timestamp},{r.open!r},{r.high!r},{r.low!r},{r.close!r},{r.volume}" for r in rows]
        (folder / name).write_text("\n".join(body) + "\n")
    (folder / "notes.txt").write_text("not a history file\n")
    back = read_archive_files(spark, str(folder))
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
    one = lines.select("file_name").first()[0].split("_")[0]
    only = read_archive_files(spark, str(folder), tickers=[one])
    assert only.select("file_name").distinct().count() == 1
