"""Byte-level BPE encoding and decoding through a SentencePiece model.

The merge ranks of a byte-level vocabulary are written out as a SentencePiece
BPE model: every byte becomes one letter, a piece scores its negative rank, so
the best merge is the one of the lowest rank, and normalisation changes
nothing. Texts are split by the vocabulary's pattern and each part is encoded
by itself; decoding looks the pieces up again.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.llm.texts import free_name, read_table
from breakline.session import ship_package

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes 0 to 255 become the letters from U+0100 on.
_LETTERS = {byte: chr(0x100 + byte) for byte in range(256)}
_CACHED_PARTS = 50_000
_CACHED_LETTERS = 32
#: Text that a worker encodes at a time, unless one text is longer.
_PART_BYTES = 2 << 20


def _letters(data: bytes) -> str:
    return data.decode("latin-1").translate(_LETTERS)


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in ranked]


def _field(number: int, value: bytes | int) -> bytes:
    """One protocol buffer field: a whole number or length-delimited bytes."""

    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out += bytes([n & 127 | 128])
            n >>= 7
        return out + bytes([n])

    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model; piece 0 is the unknown piece, piece r + 1 has rank r."""
    unknown = _field(1, _field(1, b"<unknown>") + _field(3, 2))
    pieces = [
        _field(1, _field(1, _letters(token).encode()) + b"\x15" + struct.pack("<f", -rank))
        for rank, token in enumerate(tokens)
    ]
    trainer = _field(2, _field(3, 2) + _field(4, len(tokens) + 1) + _field(41, 2**64 - 1) + _field(42, 2**64 - 1))
    normaliser = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return unknown + b"".join(pieces) + trainer + normaliser


class _Parts(dict):
    """The ids of each part of a text as 32-bit numbers; short parts are encoded when first asked for and kept."""

    def __init__(self, model: bytes):
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, part: str) -> bytes:
        ids = array("i", [piece - 1 for piece in self.encode(_letters(part.encode()))]).tobytes()
        if len(part) <= _CACHED_LETTERS:
            if len(self) >= _CACHED_PARTS:
                self.clear()
            self[part] = ids
        return ids


@lru_cache(maxsize=2)
def _encoder(model: bytes, split: str) -> Callable[[bytes], bytes]:
    """A function from a text to its ids, kept by a Python worker from task to task."""
    find, parts = regex.compile(split).findall, _Parts(model)
    return lambda data: b"".join(map(parts.__getitem__, find(data.decode("utf-8", "replace"))))


class BytePairs:
    """Encodes text columns to token ids and ids back to bytes."""

    def __init__(self, path: str | None = None, split: str = SPLIT):
        """``path`` defaults to ``VOCABULARY`` in the folder that TOKENIZER_DIR names."""
        self.tokens = read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        self.model, self.split = sentencepiece_model(self.tokens), split

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of token ids; a null or empty text has none."""
        ids = [_encoder(self.model, self.split)(text.as_py() or b"") for text in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for."""
        pieces = pa.array(self.tokens, pa.binary()).take(ids.flatten())
        ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())].astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, pieces), b"")

    def round_trip(self, spark: SparkSession, text: Column) -> Column:
        """Token ids of a text column and the bytes they decode to: struct<ids, decoded>."""
        ship_package(spark)

        def part(texts: pa.Array) -> pa.Array:
            ids = self.encode(texts)
            return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                step = max(1, len(texts) * _PART_BYTES // max(1, texts.nbytes))
                for start in range(0, len(texts), step):
                    yield part(texts.slice(start, step))
                    # Workers outlive their tasks and would keep the memory.
                    pa.default_memory_pool().release_unused()

        both.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(both, "struct<ids:array<int>,decoded:binary>")(text.cast("binary"))


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    pairs = BytePairs()
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", pairs.round_trip(spark, docs["text"]).alias("t")).select("doc_id", "t.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their token ids in place of the text.

    ``exact`` tells whether the ids decode to the very text.
    """
    pairs = BytePairs()
    ids, exact, both = free_name(docs, "token_ids"), free_name(docs, "exact"), free_name(docs, "both")
    encoded = docs.withColumn(both, pairs.round_trip(spark, docs["text"]))
    same = F.col(both)["decoded"] == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumns({ids: F.col(both)["ids"], exact: same}).drop("text", both)
