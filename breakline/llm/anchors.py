"""Anchors: few positions of a text that equal passages have in common.

The anchor of a window is the place in it whose short gram has the smallest
hash. Equal windows have equal anchors at equal places, and neighbouring
windows mostly share theirs, so long repeats are found by comparing a small
part of all positions: windows whose anchor occurs once in the corpus occur
once themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.llm.texts import per_text_numbers
from breakline.session import materialize

_HIGH = np.uint64(0xFFFFFFFF00000000)
_TAG_BITS, _SIZE_BITS = 14, 9


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchor_runs(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, anchor position) of each run of windows with one anchor.

    ``width`` grams lie in a window; of equal hashes the first one counts.
    """
    keys = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)
    position = (_sliding_min(keys, width) & ~_HIGH).astype(np.int64)
    first = np.flatnonzero(np.r_[True, position[1:] != position[:-1]])
    return first, np.diff(np.r_[first, len(position)]), position[first]


def tag(data: bytes) -> int:
    """Tells the texts of repeated doc_ids apart."""
    return zlib.crc32(data) & ((1 << _TAG_BITS) - 1)


def pack(first, tagged, back, count):
    """A place in one number: first window, text tag, distance to the anchor, number of windows."""
    return (((first << _TAG_BITS | tagged) << _SIZE_BITS) | back) << _SIZE_BITS | count


def unpack(place):
    size = (1 << _SIZE_BITS) - 1
    rest = place >> 2 * _SIZE_BITS
    return rest >> _TAG_BITS, rest & ((1 << _TAG_BITS) - 1), place >> _SIZE_BITS & size, place & size


Runs = tuple[np.ndarray, np.ndarray]


def shared_anchors(docs: DataFrame, find: Callable[[bytes], Runs]) -> tuple[DataFrame, DataFrame]:
    """``docs`` (doc_id, text) with ``shared``, and the anchors that occur again.

    ``find`` gives the anchors and packed places of a text. ``shared`` holds
    the (anchor, n) of a document that occur n > 1 times in the corpus.
    """
    found = per_text_numbers(docs.sparkSession, lambda data: find(data)[0], docs["text"])
    runs = docs.where("doc_id is not null").select("doc_id", F.explode(found).alias("anchor"))
    again = materialize(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    shared = runs.join(again, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "n")).alias("shared"))
    return docs.join(shared, "doc_id", "left"), again


def shared_runs(texts: pa.Array, shared: pa.Array, find: Callable[[bytes], Runs]) -> Iterator[tuple[bytes, Runs, np.ndarray]]:
    """For each text its bytes, its runs of windows with a shared anchor, and how often each anchor occurs."""
    known, ends = shared.flatten(), shared.offsets.to_numpy() - shared.offsets[0].as_py()
    anchors, times = known.field("anchor").to_numpy(), known.field("n").to_numpy()
    for k, text in enumerate(texts):
        wanted, first = np.unique(anchors[ends[k] : ends[k + 1]], return_index=True)
        data = (text.as_py() or b"") if len(wanted) else b""
        found, places = find(data)
        own = np.isin(found, wanted)
        found, places = found[own], places[own]
        yield data, (found, places), times[ends[k] : ends[k + 1]][first][np.searchsorted(wanted, found)]


def sized(placed: DataFrame, condition: str) -> DataFrame:
    """``placed`` with only those shared anchors whose number ``n`` fulfils ``condition``."""
    return placed.withColumn("shared", F.expr(f"filter(shared, s -> s.n {condition})"))


def sealed(rows: DataFrame) -> DataFrame:
    """The same rows behind a generator, which keeps filters on them from reaching the scan of the texts.

    All branches then read the texts through one plan, and Spark shuffles them once.
    """
    return rows.select(F.explode(F.array(F.struct("*"))).alias("r")).select("r.*")
