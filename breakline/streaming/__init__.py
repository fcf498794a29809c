"""Structured Streaming jobs: ingestion, the daily window and stateful scoring.

The jobs are linked by durable tables, as in a deployment where ingestion
and aggregation run separately:

* ingestion reads the bar topics, appends every valid bar to the merged bar
  stream (a file sink, exactly once), quarantines undecodable messages, and
  merges the merged stream into the keyed intraday table;
* aggregation closes each ticker's calendar day under a zero-delay watermark
  into the daily table, and scoring reads the daily table as a stream and
  keeps the breakouts table current with per-ticker state.

Every query has its own checkpoint, so each can stop and resume
independently without losing or repeating rows.
"""
