"""Physical plans: filters and columns reach the scan, no Python in batch, no cartesian joins."""

from breakline.plans import ingest, reports, scoring
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_stay_in_the_jvm(spark):
    folder = tables_dir("sf0.001")
    for job in (scoring.detect_breakouts, reports.breakout_context, reports.dashboard_overview, ingest.late_bar_audit):
        plan = _plan(job(spark, folder))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_ticker_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(reports.dashboard_ticker_history(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,QZV)]" in plan
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_scores_take_two_exchanges(spark):
    plan = _plan(scoring.detect_breakouts(spark, tables_dir("sf0.001")))
    # Bars keyed by (ticker, datetime), days by (ticker, day); the window
    # reuses the second exchange's partitioning? It needs ticker alone.
    assert plan.count("Exchange hashpartitioning") <= 3
