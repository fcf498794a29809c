"""Each job with a reference SQL constant returns the same rows as DuckDB."""

import pytest

from breakline.plans import backfill, ingest, intraday, reports, scoring, warehouse
from tests.conftest import tables_dir
from tests.oracle import assert_same

ORDERED = {"list_tickers", "dashboard_overview", "dashboard_history", "dashboard_ticker_history"}
# Reference SQL shared by jobs whose inputs are built by other code; compared elsewhere.
SHARED = {"landed_bars", "latest_message_bars"}


def _cases():
    for mod in (scoring, reports, ingest, backfill, warehouse, intraday):
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL"):
                name = attr[:-4].lower()
                if name in SHARED:
                    continue
                yield pytest.param(mod, name, attr, id=name)


@pytest.mark.parametrize("mod,name,attr", list(_cases()))
def test_matches_reference(spark, mod, name, attr):
    job = getattr(mod, name)
    folder = tables_dir("sf0.01")
    assert_same(job(spark, folder), getattr(mod, attr), folder, ordered=name in ORDERED)


def test_intraday_table_matches_current_bars(spark):
    folder = tables_dir("sf0.01")
    assert_same(ingest.current_bars_table(spark, folder), scoring.CURRENT_BARS_SQL, folder)


ODD = [
    "detect_breakouts", "backfill_plan", "decode_bar_messages", "late_bar_audit",
    "minute_bar_alerts", "first_breakout_signals", "roll_up_candles", "repair_feed_from_history",
]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, name):
    """The copy with nulls, repeated rows and repeated keys agrees too."""
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    mod = next(m for m in (scoring, ingest, backfill, intraday) if hasattr(m, name.upper() + "_SQL"))
    assert_same(getattr(mod, name)(spark, folder), getattr(mod, name.upper() + "_SQL"), folder)
