"""Hard negatives for contrastive training, by a secondary-sort shuffle.

For every anchor and each of its nearest rows of the same label (positives),
the nearest rows of other labels are wanted that are similar, but not so similar
that they may be mislabelled: their score lies between two shares of the
positive's score.

Anchors are scored against all rows in blocks. The scores are dealt by anchor
and sorted by the packed key (anchor, descending score, positives first, id), so
one pass over a sorted stream is enough: a positive opens its window, rows of
other labels that fall into open windows are handed out, and nothing of an
anchor is held but its few open windows.

Of each block only those scores travel that can be among the first of the whole
table. That takes two passes: positives first, then, with their windows known,
the rows inside them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breakline.session import materialize, ship_package

N_POSITIVES = 5
N_NEGATIVES = 10
#: Smallest and largest negative score, in percent of the positive's score.
WINDOW = (30, 90)
#: Components become whole numbers of this many parts of one, so that scores are exact.
SCALE = 256

#: Vector components in one block.
_BLOCK = 1 << 18
_LARGEST = (1 << 63) - 1
_PACKED = "width int, ids binary, labels binary, vectors binary, positives binary"
_SCORED = "array<struct<anchor_id:bigint,descending:bigint,negative:boolean,id:bigint>>"
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding as doubles) of the rows that have a label and only finite components."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    return vectors.where(whole).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), parts.alias("embedding"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of equally long vectors, each ordered by id, from (vec_id, label, embedding, positives)."""
    for batch in batches:
        ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
        vectors, known = batch.column(2), batch.column(3)
        widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        out = []
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            own = own[np.argsort(ids[own], kind="stable")]
            values = np.floor(SCALE * vectors.take(pa.array(own)).flatten().to_numpy().reshape(len(own), width))
            scores = known.take(pa.array(own)).flatten().to_numpy().reshape(len(own), -1)
            step = max(1, _BLOCK // max(1, int(width)))
            for k in range(0, len(own), step):
                part = slice(k, k + step)
                out.append((int(width), *(a[part].tobytes() for a in (ids[own], labels[own], values, scores))))
        columns = zip(*out) if out else [()] * 5
        kinds = [pa.int32(), *[pa.binary()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=_names(_PACKED))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


class Block:
    """Ids, labels, whole-numbered vectors and known positive scores, without exact repeats of a row."""

    def __init__(self, width: int, ids: bytes, labels: bytes, vectors: bytes, positives: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.vectors = np.frombuffer(vectors, np.float64).reshape(len(self.ids), width)
        self.positives = np.frombuffer(positives, np.int64).reshape(len(self.ids), -1)
        if (self.ids[1:] == self.ids[:-1]).any():
            seen = {(i, n, v.tobytes()): k for k, (i, n, v) in enumerate(zip(self.ids, self.labels, self.vectors))}
            first = np.array(sorted(seen.values()))
            self.ids, self.labels = self.ids[first], self.labels[first]
            self.vectors, self.positives = self.vectors[first], self.positives[first]

    def scores(self, other: Block) -> np.ndarray:
        """Exact inner products with the rows of ``other``; those beyond 64 bits count as the largest number."""
        largest = [np.abs(b.vectors).max(initial=0) for b in (self, other)]
        if largest[0] * largest[1] * self.vectors.shape[1] < 2**53:
            return (self.vectors @ other.vectors.T).astype(np.int64)
        mine, theirs = (np.vectorize(int, otypes=[object])(b.vectors) for b in (self, other))
        return np.clip(mine @ theirs.T, -_LARGEST, _LARGEST).astype(np.int64)


def first_of(scores: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` largest scores where ``among`` holds, ties by position."""
    own = np.flatnonzero(among)
    if len(own) > n:
        least = np.partition(scores[own], len(own) - n)[len(own) - n]
        own = own[scores[own] >= least]
    return own[np.argsort(-scores[own], kind="stable")][:n]


def _nearest(rows: Block, anchors: Block, n: int) -> Iterator[tuple]:
    """The block's first positives of each anchor."""
    for anchor, label, scores in zip(anchors.ids, anchors.labels, anchors.scores(rows)):
        for k in first_of(scores, (rows.labels == label) & (rows.ids != anchor), n):
            yield anchor, -scores[k], False, rows.ids[k]


def _inside(rows: Block, anchors: Block, n: int, window: tuple[int, int]) -> Iterator[tuple]:
    """The block's first negatives in each window of each anchor, every one once."""
    low, high = window
    for anchor, label, best, scores in zip(anchors.ids, anchors.labels, anchors.positives, anchors.scores(rows)):
        other, found = (rows.labels != label) & (rows.ids != anchor), set()
        for score in set(best.tolist()):
            near = other & (scores >= -(-low * score // 100)) & (scores <= high * score // 100)
            found.update(first_of(scores, near, n).tolist())
        for k in found:
            yield anchor, -scores[k], True, rows.ids[k]


class Windows:
    """Reads (anchor, descending, negative, id) in order and hands out each positive's negatives."""

    def __init__(self, n_positives: int, n_negatives: int, window: tuple[int, int]):
        self.n_positives, self.n_negatives, self.window = n_positives, n_negatives, window

    def _mined(self, rows: Iterator[tuple[int, int, bool, int]]) -> Iterator[tuple]:
        anchor, before, open_windows, n_seen = None, None, [], 0
        for row in rows:
            if row == before:  # a repeated row
                continue
            before = row
            if row[0] != anchor:
                anchor, open_windows, n_seen = row[0], [], 0
            score, other = -row[1], row[3]
            if not row[2]:
                if n_seen < self.n_positives:
                    n_seen += 1
                    open_windows.append([other, score, 0])
                continue
            for opened in open_windows:
                positive, best, n = opened
                if n < self.n_negatives and self.window[0] * best <= 100 * score <= self.window[1] * best:
                    opened[2] = n + 1
                    yield anchor, positive, n + 1, other, best, score

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        held: list[tuple] = []
        for mined in self._mined(rows):
            held.append(mined)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names=_names(_MINED))
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names=_names(_MINED))


def _scored(rows: DataFrame, anchors: DataFrame, score: Callable[[Block, Block], Iterator[tuple]]) -> DataFrame:
    """What ``score`` finds in each pair of a row block and an anchor block."""
    kind = pa.struct([("anchor_id", pa.int64()), ("descending", pa.int64()), ("negative", pa.bool_()), ("id", pa.int64())])

    def batch(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = ((Block(**r.as_py()), Block(**a.as_py())) for r, a in zip(left, right))
        return pa.array([[(int(a), int(d), bool(n), int(i)) for a, d, n, i in score(*pair)] for pair in pairs], pa.list_(kind))

    batch.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    blocks = [df.mapInArrow(_pack, _PACKED).select(F.struct("*").alias(name)) for df, name in ((rows, "r"), (anchors, "a"))]
    pairs = blocks[0].crossJoin(materialize(blocks[1])).where("r.width = a.width")
    return pairs.select(F.explode(F.arrow_udf(batch, _SCORED)("r", "a")).alias("s")).select("s.*")


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    n_positives: int = N_POSITIVES,
    n_negatives: int = N_NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of the rows for which ``anchors`` holds.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    left aside. Rows with a null id or label, a null vector or a component that
    is null or not finite take no part; vectors of different length never meet.
    Equal scores go by the smaller id. Equal rows count once; rows that share an
    id but not a vector are candidates of their own, and the one with the smallest
    vector is the anchor. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    columns = ["vec_id", "label", "embedding", "positives"]
    rows = usable(vectors).withColumn("positives", F.array().cast("array<bigint>"))
    one = F.min(F.struct("label", "embedding", "positives")).alias("v")
    chosen = materialize(rows.where(anchors).groupBy("vec_id").agg(one).select("vec_id", "v.*"))
    n_blocks = 1 + (chosen.agg(F.sum(F.size("embedding"))).first()[0] or 0) // _BLOCK

    near = _scored(rows, chosen.coalesce(n_blocks), lambda r, a: _nearest(r, a, n_positives)).distinct()
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy("descending", "id"))
    positives = materialize(near.withColumn("place", place).where(F.col("place") <= n_positives).drop("place"))

    # A score of -1 stands for no positive: its window is empty.
    best = F.concat(F.collect_list(-F.col("descending")), F.array_repeat(F.lit(-1).cast("long"), n_positives))
    best = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.slice(best, 1, n_positives).alias("positives"))
    asking = chosen.drop("positives").join(best, "vec_id").select(*columns)
    far = _scored(rows, asking.coalesce(n_blocks), lambda r, a: _inside(r, a, n_negatives, window))

    order = ["anchor_id", "descending", "negative", "id"]
    stream = positives.unionByName(far).repartition("anchor_id").sortWithinPartitions(*order).select(*order)
    return stream.mapInArrow(Windows(n_positives, n_negatives, window), _MINED)
