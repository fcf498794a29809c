"""Worked cases for the breakout rule on one ticker's daily rows."""

import datetime as dt

import pytest

from breakline.operators.signals import detect_breakouts, flag_breakouts
from breakline.schemas import DAILY


def _daily(spark, rows):
    start = dt.datetime(2024, 1, 1)
    data = [
        ("AAA", start + dt.timedelta(days=i), 10.0, None, None, 10.0 + oc, vol, float(oc))
        for i, (oc, vol) in enumerate(rows)
    ]
    return spark.createDataFrame(data, DAILY)


def _rep(n, oc, vol):
    return [(oc, vol)] * n


CASES = [
    ("plain breakout", _rep(19, 1, 100) + [(5, 300)], 316.67, 5, 172.73, True),
    ("oldest of 21 forgotten", [(-100, 100)] + _rep(19, 1, 100) + [(5, 300)], 316.67, 5, 172.73, True),
    ("move at threshold", _rep(2, 1, 100) + [(4, 400)], 100, 4, 100, False),
    ("volume at threshold", _rep(2, 1, 150) + [(7, 300)], 133.33, 7, 50, False),
    ("negative mean", _rep(2, -10, 100) + [(5, 400)], -200, 5, 100, False),
    ("zero move mean", _rep(2, -1, 100) + [(2, 400)], None, 2, 100, True),
    ("zero volume mean", _rep(2, 1, 0) + [(7, 0)], 133.33, 7, None, False),
    ("first row", [(5, 300)], 0, 5, 0, False),
    ("second row", [(-1, 100), (3, 400)], 200, 3, 60, True),
    ("tie with maximum", [(6, 100)] + _rep(2, -3, 100) + [(6, 500)], 300, 6, 150, True),
    ("larger move inside frame", [(9, 100)] + _rep(8, 0, 100) + [(6, 600)], 300, 9, 300, False),
    ("larger move just outside", [(9, 100)] + _rep(9, 0, 100) + [(6, 600)], 340, 6, 312.5, True),
]


def _round(x):
    return None if x is None else round(x, 2)


@pytest.mark.parametrize("name,rows,move_dev,max10,vol_dev,flag", CASES, ids=[c[0] for c in CASES])
def test_worked_case(spark, name, rows, move_dev, max10, vol_dev, flag):
    last = detect_breakouts(_daily(spark, rows)).orderBy("datetime").collect()[-1]
    assert _round(last.oc_perc_20d_mean) == move_dev
    assert last.maxoc_prev10d == max10
    assert _round(last.vol_perc_20d_mean) == vol_dev
    assert last.breakout is flag


def test_stricter_thresholds_are_a_subset(spark):
    # The second spike is 122 percent over its mean move and 51 percent over
    # its mean volume: a breakout under the default thresholds only.
    rows = _rep(19, 1, 100) + [(5, 300)] + _rep(10, 1, 100) + [(3, 180)]
    scored = detect_breakouts(_daily(spark, rows))
    strict = flag_breakouts(scored, move_pct=200, volume_pct=100)
    loose = {r.datetime for r in scored.where("breakout").collect()}
    tight = {r.datetime for r in strict.where("breakout").collect()}
    assert tight <= loose
    assert len(tight) == 1 and len(loose) == 2


def test_null_move_keeps_its_place(spark):
    rows = [(1, 100)] * 9 + [(None, 100), (2, 100)]
    data = _daily(spark, [(0 if oc is None else oc, v) for oc, v in rows])
    from pyspark.sql import functions as F

    data = data.withColumn("o_to_c", F.when(F.col("o_to_c") == 0, None).otherwise(F.col("o_to_c")))
    last = detect_breakouts(data).orderBy("datetime").collect()[-1]
    # Ten non-null moves over eleven rows: the 20-row mean skips the null.
    assert last.oc_20d_mean == pytest.approx(11 / 10)
