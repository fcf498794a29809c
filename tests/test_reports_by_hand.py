"""Reports and chart series on a few scored days worked out by hand."""

import datetime as dt

import pytest

from breakline.operators import reports as R
from breakline.operators.audits import running_max_before
from breakline.schemas import SCORED


def day(month, number):
    return dt.datetime(2024, month, number)


def scored_row(ticker, when, opened, closed, breakout=False, move_pct=10.0):
    move = closed - opened
    return (ticker, when, opened, closed + 1, opened - 1, closed, 100, move, 1.0, move_pct, 4.0, 50.0, 100.0, breakout)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        scored_row("A", day(1, 1), 10.0, 12.0),
        scored_row("A", day(1, 31), 12.0, 16.0, True, 900.0),
        scored_row("A", day(3, 1), 16.0, 15.0, False, -300.0),
        scored_row("A", day(3, 2), 15.0, 15.0, True, None),
        scored_row("A", day(4, 2), 15.0, 5.0),
        scored_row("B", day(2, 1), 4.0, 4.0),
    ]
    return spark.createDataFrame(rows, SCORED)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_overview(scored):
    columns = ("ticker", "first_open", "last_close", "change_pct", "last_date", "n_breakouts")
    assert rows(R.ticker_overview(scored), *columns) == [
        ("A", 10.0, 5.0, -50.0, dt.date(2024, 4, 2), 2),
        ("B", 4.0, 4.0, 0.0, dt.date(2024, 2, 1), 0),
    ]
    assert rows(R.close_range(scored), "*") == [("A", 5.0, 16.0), ("B", 4.0, 4.0)]
    assert rows(R.breakout_dates(scored), "*") == [("A", ["31/01/2024", "02/03/2024"]), ("B", [])]


def test_context_holds_thirty_days_either_side(scored):
    # 30 January days before the 31st; 1 March is day 30 after it, 2 March day 31; 2 April is 31 days after 2 March.
    assert rows(R.breakout_context(scored), "anchor", "datetime") == [
        (dt.date(2024, 1, 31), day(1, 1)),
        (dt.date(2024, 1, 31), day(1, 31)),
        (dt.date(2024, 1, 31), day(3, 1)),
        (dt.date(2024, 3, 2), day(3, 1)),
        (dt.date(2024, 3, 2), day(3, 2)),
    ]
    assert rows(R.trailing_days(scored), "ticker", "datetime") == [("A", day(4, 2)), ("B", day(2, 1))]
    assert rows(R.trailing_days(scored, 31), "ticker", "datetime")[0] == ("A", day(3, 2))


def test_edges_and_anchor(scored):
    assert rows(R.edge_rows(scored), "ticker", "edge", "datetime") == [
        ("A", "first", day(1, 1)), ("A", "last", day(4, 2)), ("B", "first", day(2, 1)), ("B", "last", day(2, 1)),
    ]
    assert rows(R.default_anchor(scored, "2024-05-05"), "*") == [
        ("A", dt.date(2024, 1, 31), True), ("B", dt.date(2024, 5, 5), False),
    ]


def test_chart_series(scored):
    assert [up for *_, up in rows(R.candle_series(scored), "ticker", "datetime", "up")] == [True, True, False, True, False, True]
    moves = rows(R.move_series(scored), "ticker", "datetime", "o_to_c", "maxoc_prev10d", "positive")
    assert [m[2:] for m in moves][:4] == [(2.0, 4.0, True), (4.0, 4.0, True), (-1.0, 4.0, False), (0.0, 4.0, False)]
    deviations = rows(R.deviation_series(scored), "ticker", "datetime", "move_dev", "move_threshold", "volume_dev")
    assert [d[2:] for d in deviations][:4] == [(10.0, 100.0, 100.0), (200.0, 100.0, 100.0), (-200.0, 100.0, 100.0), (None, 100.0, 100.0)]


def test_running_maximum_over_a_bulk_replay(spark):
    start = dt.datetime(2024, 1, 1, 23, 59, 59)
    steps = [0, 0, 1, 2, 1_000_000, 1_000_001, 90_000_000_000, 90_000_000_001]  # microseconds; the last two are a day later
    values = [5, 7, 1, 9, 2, 20, 3, 1]
    df = spark.createDataFrame([(start + dt.timedelta(microseconds=s), v) for s, v in zip(steps, values)], "at timestamp, v int")
    got = running_max_before(df, "at", "v", "seen").orderBy("at", "v").collect()
    assert [r.seen for r in got] == [None, None, 7, 7, 9, 9, 20, 20]
