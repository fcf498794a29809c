"""The command line: a batch job, and the two streaming entry points."""

from pyspark.sql import functions as F

from breakline.__main__ import main
from breakline.operators.signals import detect_breakouts
from breakline.plans.tables import read_table
from breakline.sources import messages
from breakline.streaming.daily import read_daily
from breakline.streaming.ingest import read_intraday
from breakline.streaming.scoring import read_breakouts
from tests.conftest import tables_dir


def test_batch_job_writes_its_result(spark, tmp_path):
    out = str(tmp_path / "scored")
    assert main(["job", "breakout_days", "--tables", tables_dir("sf0.001"), "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).where("breakout").count() > 0


def test_ingest_then_aggregate(spark, tmp_path):
    raw = read_table(spark, tables_dir("sf0.001"), "bar_messages")
    topics, root = str(tmp_path / "topics"), str(tmp_path / "live")
    for lo, hi in (("2000-01-01", "2024-12-10"), ("2024-12-10", "2100-01-01")):
        part = raw.where((F.col("published_at") >= F.lit(lo).cast("timestamp")) & (F.col("published_at") < F.lit(hi).cast("timestamp")))
        part.coalesce(1).write.mode("append").parquet(topics)
        assert main(["ingest", "--root", root, "--message-dir", topics, "--once"], spark=spark) == 0
        assert main(["aggregate", "--root", root, "--once"], spark=spark) == 0

    want = messages.latest_message_bars(messages.decode_bar_messages(raw))
    got = read_intraday(spark, f"{root}/intraday")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    daily = read_daily(spark, f"{root}/daily")
    assert daily.count() > 0
    scored = read_breakouts(spark, f"{root}/breakouts")
    batch = detect_breakouts(daily)
    assert scored.exceptAll(batch).count() == 0 and batch.exceptAll(scored).count() == 0


def test_job_parameters_name_the_last_day_and_the_files(spark, tmp_path):
    out, files = str(tmp_path / "history"), tmp_path / "files"
    files.mkdir()
    args = ["job", "backfill_history", "--tables", tables_dir("sf0.001"), "--out", out, "--set", f"files={files}"]
    assert main([*args, "--set", "as_of=2024-12-30"], spark=spark) == 0
    watched = {r[0] for r in read_table(spark, tables_dir("sf0.001"), "watchlist").select("ticker").collect()}
    assert {p.name for p in files.glob("*.csv")} == {f"{t}.csv" for t in watched}
    lines = sum(len(p.read_text().splitlines()) - 1 for p in files.glob("*.csv"))
    assert lines == spark.read.parquet(out).count() > 0
