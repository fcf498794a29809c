"""Phrase collocations by dynamic itemset counting.

A phrase can only be frequent if the phrases inside it are. Instead of one pass
over the corpus per phrase length, lengths are interleaved: the corpus is cut
into shards that are scanned in turn, round after round. After each scan, longer
phrases whose both subphrases have reached the threshold by now are activated
and counted from the next scan on, until each has seen every shard once. Words
so start with the first shard, pairs with the second, triples with the third.

Executors learn what is active from bitmaps of a fixed size. A bit that two
phrases share lets a phrase be counted too early, never too late, and which scans
count it follows from the bitmaps alone, so every phrase is counted exactly once
per shard. Counts are keyed by the hashes of a phrase's words and add up before
each shuffle; no language, however large, is ever held in one task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breakline.llm.texts import read_table, written
from breakline.session import ship_package

MIN_COUNT = 10
MAX_LENGTH = 3
#: A phrase inside a longer one is dropped where the longer one makes up this percentage of it.
ABSORBED_PERCENT = 50
TOP = 2_000
SHARDS = 2
NO_LANGUAGE = "und"

_BITS = 26
_BUCKET = 32_768
_SEGMENT = 6 << 20
_NEVER = 255
_CUT = b"\xff"  # no UTF-8 text holds this byte
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _CUT * 10)
_GAP = re.compile(rb"[ \t\xff]")
_COUNTED = "lang string, word binary, w1 long, w2 long, w3 long, started int, n long"
_KEYS = ["lang", "word", "w1", "w2", "w3", "started"]


def _slot(w1: np.ndarray, w2: np.ndarray | None = None) -> np.ndarray:
    slot = w1 >> np.uint64(64 - _BITS)
    return slot if w2 is None else slot ^ (w2 >> np.uint64(17) & np.uint64((1 << _BITS) - 1))


def _slot_column(w1: str, w2: str | None = None) -> Column:
    """Equal to ``_slot``."""
    slot = F.shiftrightunsigned(w1, 64 - _BITS)
    return slot if w2 is None else slot.bitwiseXOR(F.shiftrightunsigned(w2, 17).bitwiseAND(F.lit((1 << _BITS) - 1)))


def _started(slots: np.ndarray, bitmaps: dict[int, np.ndarray]) -> np.ndarray:
    """The first scan whose bitmap has each slot."""
    first = np.full(len(slots), _NEVER, np.uint8)
    byte, bit = (slots >> np.uint64(3)).astype(np.int64), (slots & np.uint64(7)).astype(np.uint8)
    for scan in sorted(bitmaps, reverse=True):
        first[(bitmaps[scan][byte] >> bit & 1).astype(bool)] = scan
    return first


def _segments(texts: list[bytes], size: int) -> Iterator[tuple[list[bytes], int]]:
    """Words and piece ends of the texts in bounded parts, with the number of words repeated from the part before."""
    data, start, before = _CUT.join(texts), 0, []
    while start < len(data):
        gap = _GAP.search(data, start + size)
        end = gap.start() if gap else len(data)
        words = data[start:end].replace(_CUT, b" \xff ").split()
        yield before + words, len(before)
        before, start = (before + words)[1 - MAX_LENGTH :], end


class Scan:
    """Counts the active phrases in (lang, text) rows."""

    def __init__(self, number: int, shards: int, words, pairs, segment: int):
        """``words`` and ``pairs`` are broadcast: compressed bitmaps by the scan from which they hold."""
        self.number, self.shards, self.packed, self.segment = number, shards, (words, pairs), segment

    def _due(self, started: np.ndarray) -> np.ndarray:
        return (started <= self.number) & (started.astype(np.int16) + self.shards > self.number)

    def _count(self, lang: str, words: list[bytes], repeated: int) -> Iterator[pa.RecordBatch]:
        coded = pa.array(words, pa.binary()).dictionary_encode()
        ids, known = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        salt = lang.encode() + b"\0"
        hashes = np.fromiter((xxhash.xxh64_intdigest(salt + w) for w in known), np.uint64, len(known))
        cut = np.fromiter((w == _CUT for w in known), bool, len(known))
        if self.number < self.shards:
            n = np.bincount(ids[repeated:], minlength=len(known))
            n[cut] = 0
            own = np.flatnonzero(n)
            word = coded.dictionary.take(pa.array(own))
            yield _counted(n[own], hashes[own], lang=pa.array([lang] * len(own), pa.string()), word=word)
            yield _counted(n.sum(keepdims=True), None, lang=pa.array([lang]))
        if not self.words:
            return
        active = _started(_slot(hashes), self.words)
        active[cut] = _NEVER
        due = self._due(np.maximum(active[ids[:-1]], active[ids[1:]]))
        due[: max(0, repeated - 1)] = False
        keys, n = np.unique(ids[:-1][due].astype(np.int64) << 21 | ids[1:][due], return_counts=True)
        a, b = keys >> 21, keys & (1 << 21) - 1
        yield _counted(n, hashes[a], hashes[b], started=np.maximum(active[a], active[b]))
        if not self.pairs:
            return

        def pair_started(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            started = _started(_slot(hashes[a], hashes[b]), self.pairs)
            started[cut[a] | cut[b]] = _NEVER
            return started

        pair = pair_started(ids[:-1], ids[1:])
        due = self._due(np.maximum(pair[:-1], pair[1:]))
        keys, n = np.unique(
            (ids[:-2][due].astype(np.int64) << 21 | ids[1:-1][due]) << 21 | ids[2:][due], return_counts=True
        )
        a, b, c = keys >> 42, keys >> 21 & (1 << 21) - 1, keys & (1 << 21) - 1
        yield _counted(n, hashes[a], hashes[b], hashes[c], started=np.maximum(pair_started(a, b), pair_started(b, c)))

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        self.words, self.pairs = (
            {scan: np.frombuffer(zlib.decompress(bits), np.uint8) for scan, bits in packed.value.items()} for packed in self.packed
        )
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.setdefault(lang, []).append((text.as_py() or b"").lower().translate(_ENDS))
            for lang, own in texts.items():
                for words, repeated in _segments(own, self.segment):
                    yield from self._count(lang, words, repeated)


def _counted(n: np.ndarray, *hashes: np.ndarray | None, lang=None, word=None, started=None) -> pa.RecordBatch:
    """A batch of counts; columns that do not apply are null."""
    numbers = [None if h is None else pa.array(h.view(np.int64)) for h in (*hashes, None, None)[:3]]
    since = pa.array(np.zeros(len(n), np.int32) if started is None else started.astype(np.int32))
    columns = [lang, word, *numbers, since, pa.array(n.astype(np.int64))]
    kinds = [pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    full = [pa.nulls(len(n), kind) if c is None else c for c, kind in zip(columns, kinds)]
    return pa.RecordBatch.from_arrays(full, names=[*_KEYS, "n"])


def _with_bits(bits: dict[int, np.ndarray], scan: int, slots: DataFrame) -> None:
    """Add the bitmap that holds from ``scan`` on, if ``slots`` bring any new bit."""
    bucket = F.expr(f"cast(slot div {_BUCKET} as int)").alias("bucket")
    found = slots.groupBy(bucket).agg(F.bitmap_construct_agg(F.col("slot") % _BUCKET).alias("bits"))
    last = bits[max(bits)] if bits else np.zeros((1 << _BITS) // 8, np.uint8)
    now = last.copy()
    for bucket, part in found.toLocalIterator():
        at = bucket * (_BUCKET // 8)
        now[at : at + len(part)] |= np.frombuffer(part, np.uint8)
    if (now != last).any():
        bits[scan] = now


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, shards: int = SHARDS) -> DataFrame:
    """Counts of all words and of the phrases of 2 and 3 words that occur ``min_count`` times in their language.

    A row with only ``lang`` holds the number of words in that language, one
    with ``word`` a word and its hash ``w1``; phrases have the hashes of their words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"),
        F.col("text").cast("binary").alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"),
    )
    words: dict[int, np.ndarray] = {}
    pairs: dict[int, np.ndarray] = {}
    counts, scan = None, 0
    while True:
        live = [spark.sparkContext.broadcast({k: zlib.compress(b, 1) for k, b in bits.items()}) for bits in (words, pairs)]
        shard = texts.where(F.col("shard") == scan % shards).select("lang", "text")
        found = shard.mapInArrow(Scan(scan, shards, *live, _SEGMENT), _COUNTED)
        every = found if counts is None else found.unionByName(counts)
        whole = every.groupBy(*_KEYS).agg(F.sum("n").alias("n"))
        # A phrase that has seen every shard has its final count.
        unfinished = F.col("started") + shards > scan + 1
        counts = written(whole.where(unfinished | (F.col("n") >= min_count) | (F.col("lang").isNotNull() & F.col("word").isNull())))
        for sent in live:
            sent.destroy()
        scan += 1
        enough = counts.where(F.col("n") >= min_count)
        if scan <= shards:
            _with_bits(words, scan, enough.where("word is not null").select(_slot_column("w1").alias("slot")))
        _with_bits(pairs, scan, enough.where("w2 is not null and w3 is null").select(_slot_column("w1", "w2").alias("slot")))
        if scan >= shards + max([0, *words, *pairs]):
            return counts


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)) in exact arithmetic."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", (F.lit(1_000_000).cast("decimal(7,0)") * (a * a)).cast("decimal(38,0)"), left * right)


def collocations(
    docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, absorbed_percent: int = ABSORBED_PERCENT, shards: int = SHARDS
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language that occur together most surely.

    ``a`` counts the phrase, ``l`` and ``r`` its parts on either side of its
    weakest cut, ``n`` all words of the language. Phrases do not cross
    punctuation or line ends. A document without language counts under ``und``; null and empty
    texts hold no words; repeated rows count as often as they occur. An empty
    table gives an empty result.
    """
    counts = count_phrases(docs, min_count, shards)
    word = counts.where("word is not null").select("lang", F.col("word").cast("string").alias("word"), "w1", "n")
    total = counts.where("lang is not null and word is null").select("lang", F.col("n").alias("n"))
    two = counts.where("w2 is not null and w3 is null").select("w1", "w2", F.col("n").alias("a"))
    three = counts.where("w3 is not null").select("w1", "w2", "w3", F.col("n").alias("a"))

    def named(df: DataFrame, key: str, k: int) -> DataFrame:
        parts = [F.col("w1").alias(key), F.col("word").alias(f"word{k}"), F.col("n").alias(f"n{k}")]
        return df.join(word.select(*parts, *(["lang"] if k == 1 else [])), key)

    inside = F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p")
    longer = three.select("a", inside).groupBy("p.w1", "p.w2").agg(F.max("a").alias("longer"))
    free = F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))
    pairs = named(named(two.join(longer, ["w1", "w2"], "left").where(free), "w1", 1), "w2", 2).select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r")
    )
    first = two.withColumnRenamed("a", "n12")
    last = two.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("n23"))
    triples = named(named(named(three.join(first, ["w1", "w2"]).join(last, ["w2", "w3"]), "w1", 1), "w2", 2), "w3", 3)
    early = _score(F.col("a"), F.col("n1"), F.col("n23")) <= _score(F.col("a"), F.col("n12"), F.col("n3"))
    triples = triples.select(
        "lang",
        F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"),
        "a",
        F.when(early, F.col("n1")).otherwise(F.col("n12")).alias("l"),
        F.when(early, F.col("n23")).otherwise(F.col("n3")).alias("r"),
    )
    scored = pairs.unionByName(triples).withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]

    def leading(df: DataFrame, *group: Column | str) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best)).cast("long")).where(F.col("rank") <= top)

    # The leaders of a language are among those of its parts.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    leaders = leading(leading(scored, "lang", part).drop("rank"), "lang")
    return leaders.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading collocations of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
