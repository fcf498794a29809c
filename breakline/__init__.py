"""breakline: minute price bars to daily candles and breakout scores, on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions with readers and
writers at the edges:

* ``breakline.sources``   -- decode history files, download responses, bar
  messages and CSV folders; write CSV files, keyed tables and quarantines.
* ``breakline.operators`` -- current bars, daily OHLCV, rolling indicators and
  the breakout rule, reports, audits and the backfill planner.
* ``breakline.plans``     -- whole jobs over a folder of tables, each a function
  of ``(spark, tables_dir)`` returning a DataFrame.
* ``breakline.streaming`` -- the same work as Structured Streaming queries.
"""

__all__ = ["schemas", "session"]
