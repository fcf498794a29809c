"""Whole jobs over a folder of tables.

Each public function takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from ``tables_dir`` and returns a lazy DataFrame. Jobs that also write
tables do so below the shared folder named by ``spark.checkpoint.dir``.
Constants ending in ``_SQL`` state the same results in portable SQL over the
same tables and serve as reference answers in tests.
"""
