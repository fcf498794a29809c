"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Documents whose 64-bit fingerprints differ in at most three bits are linked,
and linked documents form one group.

Two fingerprints that close agree on at least two of five bit blocks, so every
pair meets in the shard of some pair of blocks. A BK-tree over each shard
finds the links: children hang on their Hamming distance to the parent, and a
search follows only the edges that can lead to a fingerprint within the
radius. Shards hold distinct fingerprints, so a document copied a billion
times is one entry. A shard above ``MAX_SHARD`` entries is cut again by
further bits, without losing a pair, until it is small; sixteen undecided bits
bound the last level at 65,536 entries.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.llm.components import connected_components
from breakline.llm.texts import free_name, per_text, read_table
from breakline.session import materialize

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
MAX_SHARD = 2_000


def fingerprint(data: bytes) -> int:
    """Signed 64-bit SimHash of the lower-cased text's word shingles; 0 without words."""
    words = data.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    space, digest = b" ".join, xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        stop = min(n, start + (1 << 16))
        hashes = np.fromiter(
            (digest(space(words[i : i + SHINGLE_WORDS]), HASH_SEED) for i in range(start, stop)), "<u8", stop - start
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def tree_links(fingerprints: list[int], radius: int = RADIUS) -> list[tuple[int, int]]:
    """All pairs within ``radius`` bits that join two groups not yet joined.

    Inserts one fingerprint after another into a BK-tree and searches the tree
    for it first. Links that would close a cycle add nothing to the groups and
    are left out, so a shard yields fewer links than it has fingerprints.
    """
    mask = (1 << 64) - 1
    group: dict[int, int] = {}

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    children: dict[int, dict[int, int]] = {}
    links = []
    top = None
    for new in fingerprints:
        if new in group:
            continue
        group[new], stack = new, [] if top is None else [top]
        while stack:
            node = stack.pop()
            distance = ((node ^ new) & mask).bit_count()
            if distance <= radius and (a := root(node)) != (b := root(new)):
                group[a] = b
                links.append((node, new))
            stack += [child for edge, child in children[node].items() if abs(edge - distance) <= radius]
        children[new], node = {}, top
        while node is not None:
            edge = ((node ^ new) & mask).bit_count()
            if edge not in children[node]:
                children[node][edge] = new
                break
            node = children[node][edge]
        top = new if top is None else top
    return links


def _bits(positions: list[int]) -> int:
    value = sum(1 << p for p in positions)
    return value - (1 << 64) if value >> 63 else value


def _parts(positions: list[int], n: int) -> list[list[int]]:
    return [list(map(int, part)) for part in np.array_split(positions, n)]


def shard_masks(depth: int, radius: int = RADIUS) -> list[tuple[int, int]]:
    """(mask, finer mask) pairs of one level; the masks of level 0 refine 0.

    Close fingerprints agree on all bits of at least one mask of every level:
    ``radius`` differences leave two of ``radius + 2`` blocks untouched, and
    one of ``radius + 1`` parts of the bits a mask leaves open.
    """
    blocks = _parts(list(range(64)), radius + 2)
    level = [(0, a + b) for a, b in combinations(blocks, 2)]
    for _ in range(depth):
        level = [
            (_bits(chosen), chosen + part)
            for _, chosen in level
            for part in _parts([p for p in range(64) if p not in chosen], radius + 1)
        ]
    return [(coarse, _bits(chosen)) for coarse, chosen in level]


def fingerprint_links(fingerprints: DataFrame, max_shard: int = MAX_SHARD) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` values within the radius."""
    spark = fingerprints.sparkSession
    pair = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))

    def grow(shards: pa.Array) -> pa.Array:
        return pa.array([tree_links(s.as_py()) for s in shards], type=pair)

    grow.__annotations__ = {"shards": pa.Array, "return": pa.Array}
    tree = F.arrow_udf(grow, "array<struct<a:bigint,b:bigint>>")
    first = F.array(*[F.lit(mask).cast("long") for _, mask in shard_masks(0)])
    placed = fingerprints.select("fp", F.explode(first).alias("mask"))
    found, depth = None, 0
    while True:
        placed = placed.withColumn("shard", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = materialize(placed.groupBy("mask", "shard").count().where("count > 1"))
        last = depth == 3
        small = sizes if last else sizes.where(F.col("count") <= max_shard)
        links = (
            placed.join(small, ["mask", "shard"], "left_semi")
            .groupBy("mask", "shard")
            .agg(F.sort_array(F.collect_list("fp")).alias("members"))
            .select(F.explode(tree("members")).alias("link"))
            .select("link.a", "link.b")
        )
        found = links if found is None else found.unionByName(links)
        large = sizes.where(F.col("count") > max_shard)
        if last or large.isEmpty():
            return found.distinct()
        depth += 1
        finer = spark.createDataFrame(shard_masks(depth), "mask long, finer long")
        placed = (
            placed.join(large, ["mask", "shard"], "left_semi")
            .join(F.broadcast(finer), "mask")
            .select("fp", F.col("finer").alias("mask"))
            .distinct()
        )


def near_duplicate_groups(docs: DataFrame, max_shard: int = MAX_SHARD) -> DataFrame:
    """(doc_id, fp, component_id): the group of every document of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links. A null or
    wordless text has fingerprint 0 and is linked like any other; repeated rows
    are kept; a null doc_id joins its group but never names it unless all ids
    in the group are null. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    prints = materialize(docs.select("doc_id", per_text(spark, fingerprint, pa.int64(), docs["text"]).alias("fp")))
    firsts = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    members = connected_components(fingerprint_links(firsts.select("fp"), max_shard))
    named = firsts.join(members, firsts["fp"] == members["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # The per-fingerprint side is unique, so a fingerprint that a third of all
    # documents share is a skewed probe side, which adaptive execution splits.
    return prints.join(named.join(smallest, "component").select("fp", "component_id"), "fp", "left").select(
        "doc_id", "fp", "component_id"
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Equal rows under that id are one document and stay once. Documents without
    an id cannot be told apart, so a group of only such documents stays whole,
    but for equal texts.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"))
    chosen = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keep, n = free_name(docs, "keep_id"), free_name(docs, "n")
    ids = materialize(chosen.groupBy(F.col("doc_id").alias(keep)).agg(F.count("*").alias(n)))

    def rows(condition: str) -> DataFrame:
        return docs.join(ids.where(condition), docs["doc_id"].eqNullSafe(ids[keep]), "left_semi")

    # Only ids that repeat need their texts compared.
    if ids.where(f"{n} > 1").isEmpty():
        return rows(f"{n} = 1")
    return rows(f"{n} = 1").unionByName(rows(f"{n} > 1").dropDuplicates(["doc_id", "text"]))
