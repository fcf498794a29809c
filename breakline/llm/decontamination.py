"""Benchmark decontamination by greedy string tiling.

A document that contains most of a benchmark item, in whatever order, would
let a model learn the answers. Shared runs of words are seeds that pair a
document with an item. For each pair the longest common run of unmarked words
is marked as a tile, again and again, with running Karp-Rabin hashes finding
the runs; the share of the item's words under tiles is its coverage.

Seeds are joined by Spark, so neither the benchmark nor the corpus has to fit
anywhere. Before that, a bitmap of fixed size tells which seeds of a document
may be in the benchmark at all; few others travel. Copies of a document are
tiled once.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.llm.texts import free_name, per_text_numbers, read_table, written

MIN_TILE_WORDS = 5
MIN_COVERAGE = 0.8

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_BASE, _PRIME = 1_000_003, (1 << 61) - 1

#: A seed has one bit for each of these parts of its hash in a bitmap of 8 MB.
_SHIFTS, _BITS = (0, 19, 38), 26
_BUCKET = 32_768


def _words(data: bytes) -> list[bytes]:
    return WORD.findall(data.lower())


def seeds(data: bytes) -> np.ndarray:
    """A hash of each run of ``MIN_TILE_WORDS`` words, or of all words where there are fewer."""
    words = _words(data)
    length = min(MIN_TILE_WORDS, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) - length + 1 if words else 0, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(_BASE) + hashes[i : i + len(runs)]
    return runs.view(np.int64)


def _free_runs(marked: bytearray, length: int) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(rb"\x00{%d,}" % length, marked)]


def _rolling(codes: list[int], marked: bytearray, length: int):
    """(start, Karp-Rabin hash) of each window of unmarked words."""
    top = pow(_BASE, length, _PRIME)
    for start, end in _free_runs(marked, length):
        value = 0
        for i in range(start, end):
            value = (value * _BASE + codes[i] - (codes[i - length] * top if i - start >= length else 0)) % _PRIME
            if i - start >= length - 1:
                yield i - length + 1, value


def tile(item: list[bytes], text: list[bytes], shortest: int = MIN_TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (item start, text start, length), the longest first.

    The search length starts at the item's length and halves down to
    ``shortest``. At each length, matches are extended as far as they go and
    marked from the longest down; a match that an earlier tile has cut is
    looked for again before the length falls.
    """
    numbers: dict[bytes, int] = {}
    a = [numbers.setdefault(w, len(numbers) + 1) for w in item]
    b = [numbers.get(w, 0) for w in text]
    marked_a, marked_b = bytearray(len(a)), bytearray(bytes(1 if code == 0 else 0 for code in b))
    tiles, length = [], max(shortest, len(a))
    while True:
        places: dict[int, list[int]] = {}
        for start, value in _rolling(a, marked_a, length):
            places.setdefault(value, []).append(start)
        matches, ends = [], {}
        for j, value in _rolling(b, marked_b, length):
            for i in places.get(value, ()):
                if ends.get(i - j, -1) > j:  # inside the match found before on this diagonal
                    continue
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and not (marked_a[i + n] or marked_b[j + n]):
                    n += 1
                ends[i - j] = j + n
                if n >= length:
                    matches.append((n, i, j))
        cut = False
        for n, i, j in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
            if any(marked_a[i : i + n]) or any(marked_b[j : j + n]):
                cut = True
                continue
            marked_a[i : i + n] = marked_b[j : j + n] = b"\x01" * n
            tiles.append((i, j, n))
        if not cut:
            if length == shortest:
                return tiles
            length = max(shortest, length // 2)


class SharedSeeds:
    """The distinct seeds of a text that have all their bits in a compressed bitmap."""

    def __init__(self, packed: bytes):
        self.packed, self.bits = packed, None

    def __call__(self, data: bytes) -> np.ndarray:
        if self.bits is None:
            self.bits = np.frombuffer(zlib.decompress(self.packed), np.uint8)
        found = seeds(data).view(np.uint64)
        for shift in _SHIFTS:
            slot = found >> np.uint64(shift) & np.uint64((1 << _BITS) - 1)
            found = found[(self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
        return np.unique(found).view(np.int64)


def _bitmap(places: DataFrame) -> bytes:
    """The compressed bitmap of all ``seed`` values."""
    slots = [F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit((1 << _BITS) - 1)) for shift in _SHIFTS]
    slot = places.select(F.explode(F.array(*slots)).alias("slot"))
    parts = slot.groupBy(F.expr(f"cast(slot div {_BUCKET} as int)")).agg(F.bitmap_construct_agg(F.col("slot") % _BUCKET))
    bits = bytearray((1 << _BITS) // 8)
    for bucket, part in parts.toLocalIterator():
        start = bucket * (_BUCKET // 8)
        bits[start : start + len(part)] = part
    return zlib.compress(bits, 1)


def match(text: bytes, item: bytes, min_coverage: float) -> tuple[float, int, int] | None:
    """(coverage, tiles, longest tile) of an item in a text, or None below ``min_coverage``."""
    shared = np.isin(seeds(item), seeds(text))
    words = _words(item)
    shortest = min(MIN_TILE_WORDS, len(words))
    # Tiles consist of shared seeds, so the words under seeds bound the coverage.
    reachable = np.zeros(len(words), bool)
    for i in range(shortest):
        reachable[i : i + len(shared)] |= shared
    if not words or reachable.sum() < min_coverage * len(words):
        return None
    lengths = [n for _, _, n in tile(words, _words(text), shortest)]
    coverage = sum(lengths) / len(words)
    return (coverage, len(lengths), max(lengths)) if lengths and coverage >= min_coverage else None


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def _leaking(docs: DataFrame, benchmark: DataFrame, min_coverage: float) -> tuple[DataFrame, DataFrame]:
    """(doc_id, key) of the documents that share a seed, and (key, item_id, coverage, n_tiles, longest_tile) of their texts."""
    spark = docs.sparkSession
    text = F.col("text").cast("binary")
    named = benchmark.select(F.col("item_id").cast("long").alias("item_id"), text_key(text).alias("item_key")).distinct()
    items = benchmark.select(text_key(text).alias("item_key"), text.alias("item")).where("item is not null").distinct()
    found = items.select("item_key", per_text_numbers(spark, seeds, items["item"]).alias("seeds"))
    one = found.select("item_key", F.size("seeds").alias("n_seeds"), F.explode("seeds").alias("seed"))
    places = written(one.groupBy("item_key", "n_seeds", "seed").agg(F.count("*").alias("n")))

    hits = per_text_numbers(spark, SharedSeeds(_bitmap(places)), docs["text"])
    # An explode drops the others without hashing their words again for a filter.
    found = F.when(F.size(hits) > 0, F.array(F.struct(text.alias("text"), hits.alias("seeds"))))
    near = docs.select("doc_id", F.explode(found).alias("d")).select("doc_id", "d.*")
    near = written(near.withColumn("key", text_key(F.col("text"))))

    # A tile of n words holds n - 4 seeds of its item, a fifth of its words at least.
    enough = F.sum("n") * MIN_TILE_WORDS >= min_coverage * F.first("n_seeds")
    each = near.select("key", F.explode("seeds").alias("seed")).distinct()
    pairs = each.join(places, "seed").groupBy("key", "item_key").agg(enough.alias("enough")).where("enough")

    def tiled(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        kind = pa.struct([("coverage", pa.float64()), ("n_tiles", pa.int64()), ("longest_tile", pa.int64())])
        return pa.array([match(t.as_py(), i.as_py(), min_coverage) for t, i in zip(texts, wanted)], kind)

    tiled.__annotations__ = {"texts": pa.Array, "wanted": pa.Array, "return": pa.Array}
    tiles = F.arrow_udf(tiled, "struct<coverage:double,n_tiles:bigint,longest_tile:bigint>")
    texts = near.join(pairs.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    both = pairs.join(texts, "key").join(items, "item_key")
    tiled_pairs = written(both.select("key", "item_key", tiles("text", "item").alias("t"))).where("t is not null")
    leaks = tiled_pairs.join(named, "item_key").select("key", "item_id", "t.*")
    return near.select("doc_id", "key"), leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, n_tiles, longest_tile), a row per document and item it gives away.

    A null or empty text leaks nothing. An item with fewer than
    ``MIN_TILE_WORDS`` words is too short to be told from ordinary text, so it
    is reported only where a document consists of it. Repeated documents are
    reported alike, a repeated item once. An empty table gives an empty result.
    """
    near, leaks = _leaking(docs, benchmark, min_coverage)
    return near.join(leaks, "key").drop("key")


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that give away a benchmark item."""
    _, leaks = _leaking(docs, read_table(spark, tables_dir, "benchmark"), MIN_COVERAGE)
    leaked = free_name(docs, "leaked")
    texts = written(leaks.select(F.col("key").alias(leaked)).distinct())
    return docs.join(texts, text_key(docs["text"]) == texts[leaked], "left_anti")
