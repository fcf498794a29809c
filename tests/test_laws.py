"""Properties and worked examples of the operators, on small made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from breakline.functions.numbers import fixed2_half_up
from breakline.operators import audits
from breakline.operators import backfill as BF
from breakline.operators import bars as B
from breakline.plans import ingest
from breakline.plans.tables import read_table
from breakline.sources import messages
from breakline.sources import tables as TB
from tests.conftest import tables_dir

T0 = dt.datetime(2024, 1, 2, 9, 30)
LANDED = "ticker string, datetime timestamp, openv double, highv double, lowv double, closev double, volume bigint, received_at timestamp"


def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_current_bars_is_a_fixed_point_with_unique_keys(spark):
    landed = read_table(spark, odd_dir(), "minute_bars")
    once = B.current_bars(landed)
    twice = B.current_bars(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == landed.select("ticker", "datetime").distinct().count()


def test_current_bars_latest_received_then_largest_values(spark):
    rows = [
        ("A", T0, 1.0, 1.0, 1.0, 1.0, 5, T0),
        ("A", T0, 2.0, 2.0, 2.0, 2.0, None, T0 + dt.timedelta(seconds=5)),
        ("A", T0, 3.0, 3.0, 3.0, 3.0, 7, T0 + dt.timedelta(seconds=5)),
        ("A", T0, 3.0, 3.0, 3.0, 3.0, 7, T0 + dt.timedelta(seconds=5)),
    ]
    out = B.current_bars(spark.createDataFrame(rows, LANDED)).collect()
    assert len(out) == 1 and out[0].volume == 7 and out[0].openv == 3.0


def test_daily_rollup_open_close_and_swap(spark):
    rows = [
        ("A", dt.datetime(2024, 1, 2, 23, 59), 10.5, 13.0, 10.0, 12.0, 200, T0),
        ("A", dt.datetime(2024, 1, 2, 0, 0), 10.0, 11.0, 9.5, 10.5, 100, T0),
        ("A", dt.datetime(2024, 1, 2, 0, 1), None, 11.0, 9.6, None, None, T0),
    ]
    bars = B.current_bars(spark.createDataFrame(rows, LANDED)).drop("received_at")
    day = B.daily_ohlcv(bars).collect()[0]
    assert (day.openv, day.highv, day.lowv, day.closev, day.volume, day.o_to_c) == (10.0, 13.0, 9.5, 12.0, 300, 2.0)
    swapped = B.daily_ohlcv(bars, swap_high_low=True).collect()[0]
    assert (swapped.highv, swapped.lowv) == (9.5, 13.0)


def test_daily_volume_is_conserved(spark):
    landed = read_table(spark, odd_dir(), "minute_bars")
    current = B.current_bars(landed)
    daily = B.daily_ohlcv(current)
    a = {r[0]: r[1] for r in current.groupBy("ticker").agg(F.sum("volume")).collect()}
    b = {r[0]: r[1] for r in daily.groupBy("ticker").agg(F.sum("volume")).collect()}
    assert a == b


def test_decode_and_quarantine_cover_every_message_once(spark):
    raw = read_table(spark, odd_dir(), "bar_messages")
    good, bad = messages.split_messages(raw)
    keys = ["topic", "msg_partition", "msg_offset"]
    assert good.count() + bad.count() == raw.count()
    assert good.select(*keys).intersect(bad.select(*keys)).count() == 0


def test_message_rules(spark):
    # Made-up messages: valid ones first, then invalid ones.
    values = [
        '{"ticker":"A","datetime":"2024-01-02 09:30:00","openv":1,"volume":1.149700E4}',
        '{"ticker":"A","datetime":"2024-01-02 09:30:00.5","closev":null,"extra":1,"description":""}',
        '{"ticker":"","datetime":"2024-01-02 09:30:00"}',
        '{"ticker":"A","datetime":"2024-01-02T09:30:00"}',
        '{"ticker":"A","datetime":"2024-01-02 09:30:00","openv":"x"}',
        '{"ticker":"A","datetime":"2024-01-02 09:30:00","volume":1.5}',
        '{"ticker":"A","datetime":"2024-01-02 09:3',
        "",
    ]
    raw = spark.createDataFrame(
        [("A", 0, i, v, T0) for i, v in enumerate(values)],
        "topic string, msg_partition int, msg_offset bigint, value string, published_at timestamp",
    )
    good = messages.decode_bar_messages(raw).orderBy("msg_offset").collect()
    assert [r.msg_offset for r in good] == [0, 1]
    assert good[0].volume == 11497 and good[1].description is None
    assert good[1].datetime == dt.datetime(2024, 1, 2, 9, 30, 0, 500000)


def test_encode_then_decode_round_trip(spark):
    landed = read_table(spark, odd_dir(), "minute_bars").drop("received_at")
    encoded = messages.encode_bar_messages(landed).select(
        "topic", F.lit(0).alias("msg_partition"), F.lit(0).cast("long").alias("msg_offset"), "value",
        F.current_timestamp().alias("published_at"),
    )
    decoded = messages.decode_bar_messages(encoded).select(*landed.columns)
    truncated = landed.withColumn("datetime", F.date_trunc("millisecond", "datetime"))
    assert decoded.exceptAll(truncated).count() == 0 and truncated.exceptAll(decoded).count() == 0


def test_running_max_before_matches_brute_force(spark):
    rows = [(i, T0 + dt.timedelta(seconds=(i * 7) % 13), (i * 5) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, ts timestamp, v int")
    got = {r.id: r.seen for r in audits.running_max_before(df, "ts", "v", "seen").collect()}
    for i, ts, _ in rows:
        earlier = [v for _, t, v in rows if t < ts]
        assert got[i] == (max(earlier) if earlier else None)


def test_fixed_two_decimals_half_up(spark):
    values = [0.125, 2.675, -0.001, -0.0, 1e-9, 123.0, None, -2.675, 1e25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(fixed2_half_up(F.col("x"))).collect()]
    assert got == ["0.13", "2.68", "-0.00", "-0.00", "0.00", "123.00", None, "-2.68", "10000000000000000000000000.00"]


def test_backfill_plan_examples(spark):
    watch = spark.createDataFrame(
        [("A", dt.date(2023, 1, 1), dt.date(2024, 1, 9)), ("A", dt.date(2023, 1, 1), dt.date(2024, 1, 9)),
         ("B", dt.date(2023, 1, 1), dt.date(2024, 1, 9)), ("C", dt.date(2024, 1, 5), None)],
        "ticker string, start_day date, end_day date",
    )
    resume = spark.createDataFrame(
        [("A", dt.date(2024, 1, 4), dt.date(2024, 1, 5)), ("B", dt.date(2024, 1, 8), dt.date(2024, 1, 9))],
        "ticker string, last_day date, resume_day date",
    )
    plan = BF.backfill_plan(watch, resume, "2024-01-10").orderBy("ticker", "day").collect()
    assert [(r.ticker, r.day) for r in plan] == [
        ("A", dt.date(2024, 1, 5)), ("A", dt.date(2024, 1, 8)), ("C", dt.date(2024, 1, 8)), ("C", dt.date(2024, 1, 9)),
    ]
    assert plan[0].start_at == 1704412800 and plan[0].end_at == 1704412800 + 86399


def test_upsert_is_idempotent_and_batch_wins(spark, tmp_path):
    target = str(tmp_path / "t")
    first = spark.createDataFrame([("A", T0, 1.0), ("B", T0, 2.0)], "ticker string, datetime timestamp, v double")
    second = spark.createDataFrame([("A", T0, 9.0)], "ticker string, datetime timestamp, v double")
    day = F.to_date("datetime")
    for batch in (first, second, second):
        TB.upsert(spark, target, batch, ["ticker", "datetime"], "day", day)
    got = sorted((r.ticker, r.v) for r in spark.read.parquet(target).collect())
    assert got == [("A", 9.0), ("B", 2.0)]


def test_extend_history_laws(spark):
    folder = tables_dir("sf0.01")
    from breakline.plans import backfill

    ext = backfill.extend_history(spark, folder)
    assert ext.count() == ext.select("ticker", "datetime").distinct().count()
    archived_days = ext.where("origin = 'archive'").select("ticker", F.to_date("datetime").alias("d")).distinct()
    fresh_days = ext.where("origin = 'fresh'").select("ticker", F.to_date("datetime").alias("d")).distinct()
    assert archived_days.intersect(fresh_days).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_intraday_reload_leaves_table_unchanged(spark, scale, tmp_path):
    landed = read_table(spark, tables_dir(scale), "minute_bars")
    target = str(tmp_path / "intraday")
    ingest.load_intraday(spark, target, landed)
    before = spark.read.parquet(target).collect()
    ingest.load_intraday(spark, target, landed)
    after = spark.read.parquet(target).collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_scores_ignore_input_order_and_partitioning(spark):
    from breakline.operators.signals import detect_breakouts

    landed = read_table(spark, odd_dir(), "minute_bars")
    shuffled = landed.repartition(7).orderBy(F.rand(seed=3))
    a = detect_breakouts(B.daily_ohlcv(B.current_bars(landed)))
    b = detect_breakouts(B.daily_ohlcv(B.current_bars(shuffled)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_later_days_never_change_earlier_scores(spark):
    from breakline.operators.signals import detect_breakouts

    current = B.current_bars(read_table(spark, odd_dir(), "minute_bars"))
    cut = dt.datetime(2024, 2, 1)
    full = detect_breakouts(B.daily_ohlcv(current)).where(F.col("datetime") < F.lit(cut))
    prefix = detect_breakouts(B.daily_ohlcv(current.where(F.col("datetime") < F.lit(cut))))
    assert full.exceptAll(prefix).count() == 0 and prefix.exceptAll(full).count() == 0


def test_tickers_are_scored_independently(spark):
    from breakline.operators.signals import detect_breakouts

    daily = B.daily_ohlcv(B.current_bars(read_table(spark, odd_dir(), "minute_bars")))
    one = daily.select("ticker").distinct().orderBy("ticker").first()[0]
    alone = detect_breakouts(daily.where(F.col("ticker") == one))
    together = detect_breakouts(daily).where(F.col("ticker") == one)
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0


def test_message_text_rules(spark):
    import json

    rows = [
        ("IFMY.B", dt.datetime(2024, 1, 2, 9, 30), 10.5, None, 9.25, 10.0, 100, T0),
        ("AAA", dt.datetime(2024, 1, 2, 9, 30, 0, 250000), 1.0, 2.0, 0.5, 1.5, None, T0),
    ]
    out = messages.encode_bar_messages(spark.createDataFrame(rows, LANDED)).orderBy("msg_key").collect()
    first, second = json.loads(out[0].value), json.loads(out[1].value)
    assert (out[0].topic, out[0].msg_key) == ("AAA", "AAA")
    assert (out[1].topic, out[1].msg_key) == ("IFMY", "IFMY.B")
    assert first["datetime"] == "2024-01-02 09:30:00.250" and "volume" not in first
    assert second["datetime"] == "2024-01-02 09:30:00" and "highv" not in second
    assert second["volume"] == 100 and isinstance(second["volume"], int) and "description" not in second
