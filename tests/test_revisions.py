"""First and present scores of days whose bars arrive late, worked by hand."""

import datetime as dt
import re

from breakline.operators.reports import breakout_follow_through
from breakline.operators.revisions import breakout_revisions, daily_versions
from breakline.schemas import BAR, SCORED
from pyspark.sql import types as T


LANDED = T.StructType([*BAR.fields, T.StructField("received_at", T.TimestampType())])


def _bar(day, close, volume, received, hour=10):
    t = dt.datetime(2024, 1, day, hour)
    return ("A", t, 10.0, 20.0, 5.0, close, volume, dt.datetime(2024, 1, received, 23))


def test_first_scores_ignore_what_came_later(spark):
    landed = [
        _bar(1, 9.0, 10, received=1),
        _bar(3, 14.0, 100, received=3),
        # The 2nd lands after the 3rd, with a larger move; then the 3rd is corrected.
        _bar(2, 30.0, 10, received=4),
        _bar(3, 13.0, 90, received=5),
    ]
    rows = breakout_revisions(spark.createDataFrame(landed, LANDED)).orderBy("datetime").collect()
    got = [(r.datetime.day, r.first_load.day, r.first_closev, r.first_volume, r.first_breakout, r.closev, r.volume, r.breakout) for r in rows]
    assert got == [
        (1, 1, 9.0, 10, False, 9.0, 10, False),
        (2, 4, 30.0, 10, False, 30.0, 10, False),
        (3, 3, 14.0, 100, True, 13.0, 90, False),
    ]


def test_a_bar_stands_until_a_load_brings_it_again(spark):
    first = _bar(1, 11.0, 1, received=1)
    nameless = (None, *_bar(1, 50.0, 50, received=1)[1:])
    timeless = ("A", None, *_bar(1, 50.0, 50, received=1)[2:])
    unreceived = (*_bar(1, 50.0, 50, received=1)[:-1], None)
    landed = [
        first, first, nameless, timeless, unreceived,
        _bar(1, 12.0, 2, received=3, hour=9),
        # Two versions in one load: the larger volume wins. The last correction has no values.
        _bar(1, 13.0, 40, received=5), _bar(1, 14.0, 30, received=5),
        _bar(1, None, None, received=6),
    ]
    versions = daily_versions(spark.createDataFrame(landed, LANDED))
    got = sorted((r.load.day, r.closev, r.volume) for r in versions.collect())
    assert got == [(1, 11.0, 1), (3, 11.0, 3), (5, 13.0, 42), (6, 12.0, 2)]
    # Bars are shuffled by day, and not once more by their time and load.
    assert not re.search(r"hashpartitioning\(ticker#\d+, datetime#", versions._jdf.queryExecution().executedPlan().toString())


def test_follow_through_of_one_breakout(spark):
    def scored(day, close, breakout):
        return ("A", dt.datetime(2024, 1, day), 1.0, 1.0, 1.0, close, 1, 0.0, None, None, None, None, None, breakout)

    days = spark.createDataFrame([scored(1, 10.0, True), scored(2, 12.0, False), scored(3, None, True), scored(4, 0.0, True)], SCORED)
    got = {r.day_offset: tuple(r)[1:] for r in breakout_follow_through(days).collect()}
    assert got[0] == (2, 0.0, 1, 0.0)
    assert got[1] == (1, 20.0, 1, 20.0)
    assert got[-1][0] == 1 and got[-1][2:] == (0, None) and set(got) == {-1, 0, 1}
