"""Shared plumbing: run a function of one text over a column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from breakline.session import new_work_dir, ship_package


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(rows: DataFrame) -> DataFrame:
    """``rows`` written once as Parquet in the shared folder and read back: smaller than a checkpoint for large tables."""
    folder = new_work_dir(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def per_text(spark: SparkSession, fn: Callable[[bytes], Any], result: pa.DataType, text: Column) -> Column:
    """Apply ``fn`` to the UTF-8 bytes of each text; a null text counts as empty.

    A struct ``result`` takes tuples. Only the text column travels to Python,
    and a task holds one Arrow batch of it at a time.
    """
    ship_package(spark)

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([fn(t.as_py() or b"") for t in texts], type=result)

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, from_arrow_type(result))(text.cast("binary"))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def per_text_numbers(spark: SparkSession, fn: Callable[[bytes], np.ndarray], text: Column) -> Column:
    """Like ``per_text`` for functions that return an array of 64-bit numbers, built without Python objects."""
    ship_package(spark)

    def batch(texts: pa.Array) -> pa.Array:
        parts = [fn(t.as_py() or b"") for t in texts]
        offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *parts]))

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, "array<bigint>")(text.cast("binary"))
