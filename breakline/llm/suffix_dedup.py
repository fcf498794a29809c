"""Removal of long repeated strings by external induced suffix sorting.

A byte belongs to a repeat if a 400-byte string over it starts anywhere else in
the corpus too. Sorting all suffixes would show that: a suffix repeats as far
as it agrees with a neighbour. Induced sorting sorts few of them and derives
the others:

1. Only the suffixes at anchors are sorted, dealt by the anchor's own bytes.
   Spark's disk-backed shuffle and sort hold the suffix tuples, so a shard may
   be far larger than memory.
2. Neighbours in that order give the common-prefix values.
3. One byte to the left, the order follows from the byte in front and the order
   just found, and so does each common prefix: one more than the smallest
   between the two suffixes. This recurses until the windows that belong to the
   anchor are done.

An anchor that very many places share needs no order: its windows are counted,
which adds up before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.llm import anchors
from breakline.llm.texts import read_table

LENGTH = 400
GRAM_BYTES = 32
#: Anchored suffixes above which an anchor's windows are counted instead of sorted.
MAX_GROUP = 10_000
_BATCH_BYTES = 8 << 20

_REACH = LENGTH - GRAM_BYTES + 1
_BYTE_HASH = anchors.mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_SEGMENT = 1 << 20


def find_anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Anchors and places of all 400-byte windows of a text, a segment at a time."""
    values, places, tagged = [np.empty(0, np.int64)], [np.empty(0, np.int64)], anchors.tag(data)
    for start in range(0, len(data) - LENGTH + 1, _SEGMENT):
        grams = _BYTE_HASH[np.frombuffer(data[start : start + _SEGMENT + LENGTH - 1], np.uint8)]
        step = 1
        while step < GRAM_BYTES:
            grams = grams[:-step] * np.uint64(0x9FB21C651E98DF25 + 2 * step) + grams[step:]
            grams ^= grams >> np.uint64(29)
            step *= 2
        first, count, position = anchors.anchor_runs(grams, _REACH)
        values.append(grams[position].view(np.int64))
        places.append(anchors.pack(first + start, tagged, position - first, count))
    return np.concatenate(values), np.concatenate(places)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, text, shared): each shared run's suffix from the anchor on, and the bytes in front of the anchor."""
    names = ["doc_id", "anchor", "suffix", "front", "place"]
    for batch in batches:
        ids, rows, size = batch.column(0), [], 0

        def taken() -> pa.RecordBatch:
            owners, *columns = zip(*rows)
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int64())
            return pa.RecordBatch.from_arrays([ids.take(pa.array(owners)), *map(pa.array, columns, kinds)], names=names)

        for owner, (data, (anchor, place), _) in enumerate(anchors.shared_runs(batch.column(1), batch.column(2), find_anchors)):
            for value, packed in zip(anchor.tolist(), place.tolist()):
                first, _, back, count = anchors.unpack(packed)
                at = first + back
                rows.append((owner, value, data[at : first + count - 1 + LENGTH], data[first:at], packed))
                size += count + LENGTH
                if size > _BATCH_BYTES:
                    yield taken()
                    rows, size = [], 0
        if rows:
            yield taken()


def _matrix(strings: list[bytes], width: int) -> np.ndarray:
    padded = b"".join(s.ljust(width, b"\0") for s in strings)
    return np.frombuffer(padded, np.uint8).reshape(len(strings), width)


def _common_prefixes(suffixes: list[bytes], group: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix with the one before it, 0 where a group begins."""
    rows, sizes = _matrix(suffixes, LENGTH), np.array([len(s) for s in suffixes])
    common = np.zeros(len(suffixes), np.int64)
    differ = rows[1:] != rows[:-1]
    same = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    common[1:] = np.where(group[1:] == group[:-1], np.minimum(same, np.minimum(sizes[1:], sizes[:-1])), 0)
    return common


def _range_min(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Smallest of ``values[start:stop]`` for each pair, from minima over powers of two."""
    levels, span = [values], 1
    widest = int((stop - start).max(initial=1))
    while 2 * span <= widest:
        levels.append(np.minimum(levels[-1][:-span], levels[-1][span:]))
        span *= 2
    level = np.frexp((stop - start).astype(float))[1] - 1
    out = np.empty(len(start), values.dtype)
    for k, minima in enumerate(levels):
        own = level == k
        out[own] = np.minimum(minima[start[own]], minima[stop[own] - (1 << k)])
    return out


def induce(suffixes: list[bytes], fronts: list[bytes], group: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each anchored suffix, which starts 0, 1, 2 ... bytes to its left repeat for ``length`` bytes.

    ``suffixes`` are sorted within their groups.
    """
    n, depth = len(suffixes), max(map(len, fronts), default=0)
    common = _common_prefixes(suffixes, group)
    front = _matrix([f[::-1] for f in fronts], depth) if depth else np.empty((n, 0), np.uint8)
    reach = np.array([len(f) for f in fronts])
    repeats = np.zeros((n, depth + 1), bool)
    order = np.arange(n)
    for left in range(depth + 1):
        if left:
            alive = np.flatnonzero(reach[order] >= left)
            byte = group[order[alive]].astype(np.int64) << 8 | front[order[alive], left - 1]
            rank = alive[np.argsort(byte, kind="stable")]
            byte = np.sort(byte, kind="stable")
            together = np.flatnonzero(byte[1:] == byte[:-1]) + 1
            carried = np.zeros(len(rank), np.int64)
            carried[together] = 1 + _range_min(common, rank[together - 1] + 1, rank[together] + 1)
            order, common = order[rank], carried
        long = common >= length
        repeats[order[long], left] = True
        repeats[order[np.flatnonzero(long) - 1], left] = True
    return repeats


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, place, begin, end) of the repeated strings, ``begin`` and ``end`` in bytes of the text.

    Takes rows in the order of anchor and suffix. A group that a batch cuts waits
    for its rest; groups are never above ``MAX_GROUP`` rows.
    """
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        group = rows.column("anchor").to_numpy()
        whole = int(np.searchsorted(group == group[-1], True))
        held = rows.slice(whole)
        if whole:
            yield from _found(rows.slice(0, whole))
    if held is not None:
        yield from _found(held)


def _found(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Repeats among whole groups."""
    places, values = rows.column("place").to_numpy(), rows.column("anchor").to_numpy()
    group = np.cumsum(np.r_[False, values[1:] != values[:-1]])
    repeats = induce(rows.column("suffix").to_pylist(), rows.column("front").to_pylist(), group)
    edge = np.zeros((len(places), 1), np.int8)
    turns = np.diff(np.hstack([edge, repeats.astype(np.int8), edge]), axis=1)
    (row, near), (_, far) = np.nonzero(turns == 1), np.nonzero(turns == -1)
    first, _, back, _ = anchors.unpack(places[row])
    columns = [rows.column("doc_id").take(pa.array(row)), places[row], first + back - far + 1, first + back - near + LENGTH]
    yield pa.RecordBatch.from_arrays([columns[0], *map(pa.array, columns[1:])], names=["doc_id", "place", "begin", "end"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each 400-byte window of a run, with the place where it begins."""
    for batch in batches:
        for start in range(0, len(batch), 1_000):
            rows = batch.slice(start, 1_000)
            owners, begins, digests = [], [], []
            columns = (rows.column(name) for name in ("suffix", "front", "place"))
            for k, (suffix, front, place) in enumerate(zip(*columns)):
                data = front.as_py() + suffix.as_py()
                n = len(data) - LENGTH + 1
                first = anchors.unpack(place.as_py())[0]
                owners += [k] * n
                begins += range(first, first + n)
                digests += [xxhash.xxh128_digest(data[i : i + LENGTH]) for i in range(n)]
            owner = pa.array(owners, pa.int64())
            taken = [rows.column("doc_id").take(owner), rows.column("place").take(owner)]
            yield pa.RecordBatch.from_arrays([*taken, pa.array(begins, pa.int64()), pa.array(digests, pa.binary())], names=["doc_id", "place", "begin", "window"])


def repeated_strings(docs: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """(doc_id, place, begin, end): strings of ``docs`` of which every 400 bytes start elsewhere too."""
    placed, again = anchors.shared_anchors(docs, find_anchors)
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = f"doc_id {kind}, place long, begin long, end long"

    def runs(sizes: str) -> DataFrame:
        rows = anchors.sized(placed, sizes).select("doc_id", F.col("text").cast("binary").alias("text"), "shared")
        return rows.mapInArrow(_suffixes, f"doc_id {kind}, anchor long, suffix binary, front binary, place long")

    order = ["anchor", "suffix", "front", "doc_id", "place"]
    few = runs(f"<= {max_group}").repartition("anchor").sortWithinPartitions(*order).mapInArrow(_repeats, spans)
    if again.where(F.col("n") > max_group).isEmpty():
        return few

    many = runs(f"> {max_group}").mapInArrow(_windows, f"doc_id {kind}, place long, begin long, window binary")
    again = many.groupBy("window").agg(F.count("*").alias("times")).where("times > 1")
    counted = anchors.sealed(many.join(again, "window")).select("doc_id", "place", "begin", (F.col("begin") + LENGTH).alias("end"))
    return few.unionByName(counted)


def _without(texts: pa.Array, found: pa.Array) -> pa.Array:
    """(bytes, bytes removed, removed runs, kept bytes) of each text."""
    out = []
    for text, spans in zip(texts, found):
        data, spans = text.as_py() or b"", spans.as_py() or ()
        own, kept, at, runs = anchors.tag(data) if spans else 0, [], 0, 0
        for begin, end in sorted((s["begin"], s["end"]) for s in spans if anchors.unpack(s["place"])[1] == own):
            if begin > at or not runs:
                kept.append(data[at:begin])
                runs += 1
            at = max(at, end)
        rest = b"".join(kept) + data[at:]
        out.append((len(data), len(data) - len(rest), runs, rest))
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


_without.__annotations__ = {"texts": pa.Array, "found": pa.Array, "return": pa.Array}


def remove_repeated_strings(docs: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    ``kept`` holds the bytes under no 400-byte string that also starts
    elsewhere, in this text or another; all copies go. Null and empty texts
    have no bytes, texts under 400 bytes stay whole. Rows that repeat an id
    count as texts of their own. A row without doc_id neither loses bytes nor
    makes others lose any.
    """
    texts = docs.select("doc_id", "text")
    span = F.collect_set(F.struct("place", "begin", "end"))
    found = repeated_strings(texts, max_group).groupBy("doc_id").agg(span.alias("found"))
    without = F.arrow_udf(_without, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    joined = texts.join(found, "doc_id", "left")
    return joined.select("doc_id", without(F.col("text").cast("binary"), "found").alias("w")).select("doc_id", "w.*")


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document, and a digest of the bytes kept."""
    kept = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
