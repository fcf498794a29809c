"""Removal of passages that an earlier document holds.

A passage is a window of consecutive words. Windows are dealt by a prefix, the
words at their anchor, and within a prefix equal windows come together by sorting
64-bit hashes of all their words, a third of the size of the words. The smallest
doc_id among equal windows keeps the words. No tree is built; two windows could
only be confused within one prefix.

A prefix that too many windows share is lengthened up to the whole window. Of
such a group only the smallest doc_id matters, and that is aggregated before the
shuffle: a passage that a third of all documents hold costs one row per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.llm import anchors
from breakline.llm.texts import read_table

WINDOW_WORDS = 13
PREFIX_WORDS = 4
#: Suffix runs above which a prefix is lengthened.
MAX_GROUP = 100_000


def _paths(words: list[bytes], depth: int) -> np.ndarray:
    """Fingerprints of the first ``depth`` words of every suffix that has as many."""
    n = len(words) - depth + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    paths = hashes[:n].copy()
    for k in range(1, depth):
        paths = paths * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n + k]
    return anchors.mix(paths)


def find_anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Anchors and places of all windows of a text's words."""
    words = data.split()
    if len(words) < WINDOW_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams = _paths(words, PREFIX_WORDS)
    first, count, position = anchors.anchor_runs(grams, WINDOW_WORDS - PREFIX_WORDS + 1)
    return grams[position].view(np.int64), anchors.pack(first, anchors.tag(data), 0, count)


def _suffixes(texts: pa.Array, shared: pa.Array) -> pa.Array:
    """The runs of each text whose prefix others share, with the paths of their suffixes."""
    runs, paths, sizes, lengths = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [0]
    for data, (anchor, place), n in anchors.shared_runs(texts, shared, find_anchors):
        lengths.append(len(anchor))
        if len(anchor):
            first, _, _, count = anchors.unpack(place)
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            paths.append(_paths(data.split(), WINDOW_WORDS)[np.repeat(first, count) + within])
            sizes.append(count)
            runs.append((anchor, n, place))
    columns = [np.concatenate(c) for c in zip(*runs)] if runs else [np.empty(0, np.int64)] * 3
    ends = np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int32)
    lists = pa.ListArray.from_arrays(ends, np.concatenate(paths).view(np.int64))
    rows = pa.StructArray.from_arrays([*map(pa.array, columns), lists], ["anchor", "n", "place", "paths"])
    return pa.ListArray.from_arrays(np.cumsum(lengths, dtype=np.int32), rows)


def repeated_leaves(group: np.ndarray, doc: np.ndarray, path: np.ndarray) -> np.ndarray:
    """Which suffixes (group, doc, path) share their path with a smaller doc of the group.

    Sorting lists the leaves of each group's subtree. Those below one node of
    the window's depth are neighbours, the smallest doc first.
    """
    order = np.lexsort((doc, path, group))
    node = np.r_[True, (path[order][1:] != path[order][:-1]) | (group[order][1:] != group[order][:-1])][: len(order)]
    smallest = doc[order][np.flatnonzero(node)][np.cumsum(node) - 1]
    repeated = np.zeros(len(order), bool)
    repeated[order] = doc[order] > smallest
    return repeated


def _subtrees(groups: pa.Array) -> pa.Array:
    """The runs of each group that have repeated suffixes, with the bits of these suffixes."""
    runs = groups.flatten()
    group = np.repeat(np.arange(len(groups)), np.diff(groups.offsets.to_numpy()))
    ids = runs.field("doc_id")
    doc = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
    paths = runs.field("paths")
    sizes = np.diff(paths.offsets.to_numpy())
    run = np.repeat(np.arange(len(runs)), sizes)
    repeated = repeated_leaves(group[run], doc[run], paths.flatten().to_numpy())
    bit = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    mask = np.bincount(run[repeated], weights=1 << bit[repeated], minlength=len(runs)).astype(np.int32)
    found = mask > 0
    kept = pa.array(found)
    fields = {"doc_id": ids.filter(kept), "place": runs.field("place").filter(kept), "mask": pa.array(mask[found])}
    offsets = np.r_[0, np.cumsum(np.bincount(group[found], minlength=len(groups)))].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields)))


_suffixes.__annotations__ = {"texts": pa.Array, "shared": pa.Array, "return": pa.Array}
_subtrees.__annotations__ = {"groups": pa.Array, "return": pa.Array}


def repeated_windows(docs: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """(doc_id, place, mask): windows of ``docs`` whose words also start in a document of smaller id."""
    suffixes = F.arrow_udf(_suffixes, "array<struct<anchor:bigint,n:bigint,place:bigint,paths:array<bigint>>>")
    placed, again = anchors.shared_anchors(docs, find_anchors)

    def runs(sizes: str) -> DataFrame:
        found = suffixes(F.col("text").cast("binary"), "shared")
        return anchors.sized(placed, sizes).select("doc_id", F.explode(found).alias("r")).select("doc_id", "r.*")

    kind = docs.schema["doc_id"].dataType.simpleString()
    subtrees = F.arrow_udf(_subtrees, f"array<struct<doc_id:{kind},place:bigint,mask:int>>")
    group = F.collect_list(F.struct("doc_id", "place", "paths"))
    small = runs(f"<= {max_group}").groupBy("anchor").agg(group.alias("g")).select(F.explode(subtrees("g")).alias("f"))
    if again.where(F.col("n") > max_group).isEmpty():
        return small.select("f.*")

    large = runs(f"> {max_group}").select("doc_id", "place", F.posexplode("paths").alias("i", "path"))
    owners = large.groupBy("path").agg(F.min("doc_id").alias("owner"))
    later = anchors.sealed(large.join(owners, "path")).where("doc_id > owner")
    masks = later.groupBy("doc_id", "place").agg(F.bit_or(F.expr("shiftleft(1, i)")).alias("mask"))
    return small.select("f.*").unionByName(masks)


def _without(texts: pa.Array, found: pa.Array) -> pa.Array:
    """(number of words, number removed, kept words) of each text."""
    out = []
    runs, ends = found.flatten(), found.offsets.to_numpy() - found.offsets[0].as_py()
    first, tagged, _, _ = anchors.unpack(runs.field("place").to_numpy())
    masks = runs.field("mask").to_numpy()
    for k, text in enumerate(texts):
        data = text.as_py() or b""
        words = kept = data.split()
        if ends[k] < ends[k + 1]:
            own = np.arange(ends[k], ends[k + 1])
            own = own[tagged[own] == anchors.tag(data)]
            gone = np.zeros(len(words) + 1, np.int32)
            for i in range(WINDOW_WORDS - PREFIX_WORDS + 1):
                starts = first[own[masks[own] >> i & 1 == 1]] + i
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + WINDOW_WORDS, -1)
            kept = [word for word, over in zip(words, np.cumsum(gone).tolist()) if not over]
        out.append((len(words), len(words) - len(kept), b" ".join(kept)))
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())]))


_without.__annotations__ = {"texts": pa.Array, "found": pa.Array, "return": pa.Array}


def remove_repeated_passages(docs: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``.

    ``kept`` holds the words that no window of 13 shares with a document of
    smaller id, joined by spaces. Null and empty texts have no words; texts
    under 13 words stay whole. Rows of equal doc_id do not remove words from
    each other, and a row without doc_id neither loses words nor removes any.
    """
    texts = docs.select("doc_id", "text")
    found = repeated_windows(texts, max_group).groupBy("doc_id").agg(F.collect_list(F.struct("place", "mask")).alias("found"))
    without = F.arrow_udf(_without, "struct<n_words:bigint,n_removed:bigint,kept:binary>")
    joined = texts.join(found, "doc_id", "left")
    return joined.select("doc_id", without(F.col("text").cast("binary"), "found").alias("w")).select("doc_id", "w.*")


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of the words kept."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
