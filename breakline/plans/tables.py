"""Reading the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breakline.session import use_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, ``<tables_dir>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
