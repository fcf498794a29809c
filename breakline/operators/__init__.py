"""DataFrame-to-DataFrame operators: bars, signals, reports, audits, backfill."""
