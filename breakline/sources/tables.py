"""Keyed Parquet tables: plain writes and upserts.

A keyed table is a Parquet folder partitioned by a coarse date column. An
upsert touches only the partitions that the batch falls in: it reads those
partitions (pruned at planning time), lets the batch win on each key, writes
the merged partitions to a staging folder inside the table and swaps them in
with a dynamic partition overwrite. A run that dies during the swap leaves a
complete staging folder, from which the next upsert repeats it. Re-running the same upsert gives the same table, so a micro-batch or job
that is retried after a lost executor or driver leaves no duplicate keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path`` (any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created earlier in the same run."""
    fs, hpath = hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    partition_col: str,
    partition_expr: Column,
    tiebreak: list[str] | None = None,
    batch_wins: bool = True,
    new_keys: bool = False,
) -> None:
    """Merge ``batch`` into the table at ``path`` on ``keys``.

    With ``batch_wins`` a key in both takes the batch's values; otherwise the
    row largest in ``tiebreak`` wins wherever it comes from (versioned rows,
    such as messages ordered by publication). Other keys keep their own.
    Within the batch the row largest in ``tiebreak`` wins (nulls lowest), so
    the result does not depend on row order. ``partition_expr`` computes the
    table's partition column from a row. With ``new_keys`` the caller has just
    left out of ``batch`` every key that the table holds, so its rows are
    added as files of their own and stored rows are neither read nor rewritten.
    """
    tiebreak = tiebreak or []
    order = ["_pri", *tiebreak] if batch_wins else [*tiebreak, "_pri"]
    batch = batch.withColumn(partition_col, partition_expr)
    columns = batch.columns
    alone = _latest(batch.withColumn("_pri", F.lit(1)), keys, order, columns, partition_col)
    if not path_exists(spark, path):
        write_table(alone, path, [partition_col], mode="errorifexists")
        return
    finish_swaps(spark, path)
    if new_keys:
        write_table(alone, path, [partition_col], mode="append")
        return
    # Partition values of the batch: one per hour, day or month it spans, so
    # the list is bounded by the calendar, and the filter prunes the table to
    # those partitions at planning time.
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not touched:
        return
    existing = (
        spark.read.schema(batch.schema)
        .parquet(path)
        .where(F.col(partition_col).isin(touched))
        .select(*columns)
    )
    merged = _latest(
        existing.withColumn("_pri", F.lit(0)).unionByName(batch.withColumn("_pri", F.lit(1))),
        keys,
        order,
        columns,
        partition_col,
    )
    stage = f"{path.rstrip('/')}/{_STAGE}{uuid.uuid4().hex[:12]}"
    merged.write.partitionBy(partition_col).parquet(stage)
    _swap_in(spark, stage, path, batch.schema, partition_col)
    remove_own_folder(spark, stage)


_STAGE = "_merge-"
_APPLIED = "_APPLIED"


def _swap_in(spark: SparkSession, stage: str, path: str, schema: StructType, partition_col: str) -> None:
    """Replace the table's partitions by those of a complete staging folder."""
    merged = spark.read.schema(schema).parquet(stage)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def finish_swaps(spark: SparkSession, path: str) -> None:
    """Repeat swaps that an earlier run staged completely but may not have finished.

    Staging folders of other runs are marked as applied, not deleted.
    """
    fs, table = hadoop_path(spark, path)
    for status in fs.listStatus(table):
        folder = status.getPath()
        if not folder.getName().startswith(_STAGE):
            continue
        complete, applied = (hadoop_path(spark, f"{folder}/{name}")[1] for name in ("_SUCCESS", _APPLIED))
        if fs.exists(complete) and not fs.exists(applied):
            staged = spark.read.parquet(str(folder))
            _swap_in(spark, str(folder), path, staged.schema, staged.columns[-1])
            fs.create(applied).close()


def _latest(df: DataFrame, keys: list[str], order: list[str], columns: list[str], partition_col: str) -> DataFrame:
    """The winning row per key, laid out for writing partition by partition.

    Rows are range-partitioned on ``(partition_col, *keys)``; the partition
    column is a function of the keys, so ranking within ``keys`` plus it
    changes nothing, and the one exchange serves both the merge and the
    file layout: each task writes a contiguous run of partitions (a large
    partition is split between tasks) instead of every task writing a file
    into every partition.
    """
    group = [*keys, partition_col]
    rest = [c for c in columns if c not in group and c not in order]
    ranking = [F.col(c).desc_nulls_last() for c in [*order, *rest]]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*ranking))
    return (
        df.repartitionByRange(partition_col, *keys)
        .withColumn("_rank", rank)
        .where(F.col("_rank") == 1)
        .select(*columns)
    )
