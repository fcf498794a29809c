"""Scores against a brute-force statement of the rule, on generated days."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from breakline.operators.signals import detect_breakouts
from breakline.schemas import DAILY, DAILY_COLUMNS
from breakline.streaming.scoring import score_ticker

# Moves and volumes in quarters keep every sum exact in any order.
moves = st.one_of(st.none(), st.integers(-40, 40).map(lambda q: q / 4))
volumes = st.one_of(st.none(), st.integers(0, 50).map(lambda q: q * 25))
days = st.lists(st.tuples(moves, volumes), min_size=1, max_size=45)


def _mean(values):
    present = [v for v in values if v is not None]
    return sum(present) / len(present) if present else None


def brute_force(rows):
    """The rule spelled out row by row."""
    out = []
    for i, (move, volume) in enumerate(rows):
        f20, f10 = rows[max(0, i - 19) : i + 1], rows[max(0, i - 9) : i + 1]
        m = _mean([r[0] for r in f20])
        v = _mean([r[1] for r in f20])
        present10 = [r[0] for r in f10 if r[0] is not None]
        x = max(present10) if present10 else None
        dev = 100 * (move - m) / m if move is not None and m not in (None, 0) else None
        vdev = 100 * (volume - v) / v if volume is not None and v not in (None, 0) else None
        flag = (
            move is not None
            and move > 0
            and x is not None
            and move == x
            and ((dev is not None and dev > 100) or m == 0)
            and vdev is not None
            and vdev > 50
        )
        out.append((m, x, v, dev, vdev, bool(flag)))
    return out


def _frame(rows):
    start = dt.datetime(2024, 1, 1)
    return [
        ("T", start + dt.timedelta(days=i), 1.0, None, None, None, None if vol is None else int(vol), move)
        for i, (move, vol) in enumerate(rows)
    ]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=days)
def test_spark_rule_equals_brute_force(spark, rows):
    got = detect_breakouts(spark.createDataFrame(_frame(rows), DAILY)).orderBy("datetime").collect()
    want = brute_force(rows)
    for g, (m, x, v, dev, vdev, flag) in zip(got, want):
        assert (g.oc_20d_mean, g.maxoc_prev10d, g.vol_20d_mean) == (m, x, v)
        assert (g.oc_perc_20d_mean, g.vol_perc_20d_mean, g.breakout) == (dev, vdev, flag)


class _State:
    """Holds a ticker's state between calls, like Spark's GroupState."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


@settings(max_examples=200, deadline=None)
@given(rows=days, cuts=st.lists(st.integers(1, 44), max_size=6), replay=st.booleans())
def test_state_function_equals_brute_force(rows, cuts, replay):
    pdf = pd.DataFrame(_frame(rows), columns=DAILY_COLUMNS)
    pdf["volume"] = pdf["volume"].astype("float64")
    bounds = sorted({c for c in cuts if c < len(rows)} | {0, len(rows)})
    state, got = _State(), []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        chunk = pdf.iloc[lo:hi]
        batches = [chunk.iloc[::-1]]
        if replay and lo > 0:
            # An already scored day arriving again is ignored.
            batches.append(pdf.iloc[lo - 1 : lo])
        for out in score_ticker(("T",), iter(batches), state):
            got.extend(out[["oc_20d_mean", "maxoc_prev10d", "vol_20d_mean"]].itertuples(index=False, name=None))
    want = [(m, x, v) for m, x, v, *_ in brute_force(rows)]
    assert [tuple(None if pd.isna(a) else a for a in g) for g in got] == want
