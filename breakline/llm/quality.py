"""Quality rules: text statistics judged by robust multivariate outlier detection.

Each document becomes a vector of transformed text statistics. For every
language and source the minimum covariance determinant estimate finds the
centre and spread of the tightest three quarters of its documents; a document
whose Mahalanobis distance from that centre is too large is rejected. Length
is not part of the vector: a long text is no worse for being long, and texts
too short to judge fail a fixed rule.

The estimate is refined by concentration steps over all documents. A step
sums moments per group and distance band, so a source that holds a third of
the corpus costs a few hundred partial sums. Statistics are whole numbers of
thousandths and sums are exact: a repeated or recomputed task cannot change
a verdict.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breakline.llm.texts import free_name, per_text, read_table, written
from breakline.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES_TYPE = pa.struct([(name, pa.int64()) for name in MEASURES])

SCALE = 1000
CORE_SHARE = 0.75
STEPS = 6
MIN_GROUP = 200
#: What chance alone makes of each statistic in a short text, in thousandths: the
#: mean length of 50 words, one symbol or repeated line in 100 words, one repeated
#: phrase. Added to the spread of a group; else its most even three quarters would
#: condemn a short text for a single repeated line.
CHANCE = (55, 100, 100, 150)
#: A covariance fitted to the tightest three quarters of normal vectors is this much too small.
CORE_FACTOR = 1.486
#: Squared distance that a normal four-dimensional vector exceeds once in a hundred thousand.
MAX_DISTANCE = 28.47
BANDS_PER_DOUBLING = 16

_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(sorted(set(range(256)) - set(_SYMBOLS)))
_CONTINUATION = bytes(range(0x80, 0xC0))
_SIZE = len(CHANCE)
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]


def measure_text(data: bytes) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of one text: words are separated by ASCII white space."""
    words = data.split()
    word_chars = len(b"".join(words).translate(None, _CONTINUATION))
    symbols = len(data.translate(None, _NOT_SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = 0
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    if len(set(windows)) < len(windows):
        seen, covered_to = Counter(windows), 0
        for start, window in enumerate(windows):
            if seen[window] > 1:
                repeats += start + WINDOW_WORDS - max(start, covered_to)
                covered_to = start + WINDOW_WORDS
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), repeats


def _base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def _vector(m: Column) -> Column:
    """Word length, and the shares of symbols, repeated lines and repeated words."""
    words = F.greatest(m["n_words"], F.lit(1))
    parts = (
        F.log1p(m["word_chars"] / words),
        F.sqrt(m["n_symbols"] / words),
        F.sqrt(m["n_dup_lines"] / words),
        m["n_repeat_words"] / words,
    )
    return F.array(*[F.round(SCALE * part).cast("long") for part in parts])


def _distance(x: Column, centre: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance; ``precision`` holds the upper triangle, off-diagonals doubled."""
    off = [x[i] - centre[i] for i in range(_SIZE)]
    return sum((precision[k] * off[i] * off[j] for k, (i, j) in enumerate(_PAIRS)), F.lit(0.0))


def _estimate(moments: pa.Array) -> pa.Array:
    """Centre and inverse covariance from (count, sums, sums of products)."""
    out = []
    for row in moments:
        n, *sums = map(int, row.as_py())
        cov = np.zeros((_SIZE, _SIZE))
        for (i, j), product in zip(_PAIRS, sums[_SIZE:]):
            cov[i, j] = cov[j, i] = CORE_FACTOR * float(n * product - sums[i] * sums[j]) / float(n * n)
        inverse = np.linalg.inv(cov + np.diag(np.square(CHANCE, dtype=float)))
        out.append(([s / n for s in sums[:_SIZE]], [float(inverse[i, j]) * (1 if i == j else 2) for i, j in _PAIRS]))
    return pa.array(out, type=pa.struct([("centre", pa.list_(pa.float64())), ("precision", pa.list_(pa.float64()))]))


_estimate.__annotations__ = {"moments": pa.Array, "return": pa.Array}


def _moments() -> list[Column]:
    """Exact sums of count, values and products over weighted rows of ``x``."""
    x, weight = F.col("x"), F.col("count").cast("decimal(18,0)")
    values = [F.lit(1), *[x[i] for i in range(_SIZE)], *[x[i] * x[j] for i, j in _PAIRS]]
    return [F.sum((v.cast("decimal(18,0)") * weight).cast("decimal(38,0)")).alias(f"m{k}") for k, v in enumerate(values)]


_N_MOMENTS = 1 + _SIZE + len(_PAIRS)


def _fit(sums: DataFrame) -> DataFrame:
    estimate = F.arrow_udf(_estimate, "struct<centre:array<double>,precision:array<double>>")
    fitted = estimate(F.array(*[F.col(f"m{k}").cast("string") for k in range(_N_MOMENTS)]))
    return materialize(sums.select("pool", fitted.alias("fit")))


def _pools(measured: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lang, source, pool) twice: the pool that judges a source, and all pools that its documents belong to.

    A source with too few documents is judged by its whole language, a
    language with too few by all documents.
    """
    sizes = measured.groupBy("lang", "source").count()
    own = F.concat(F.lit("source "), F.to_json(F.struct("lang", "source")))
    language = F.concat(F.lit("language "), F.to_json(F.struct("lang")))
    levels = F.posexplode(F.array(own, language, F.lit("all"))).alias("level", "pool")
    member = materialize(sizes.select("lang", "source", "count", levels))
    enough = member.groupBy("pool").agg(F.sum("count").alias("members")).where(F.col("members") >= MIN_GROUP)
    judging = member.join(enough, "pool").groupBy("lang", "source").agg(F.min_by("pool", "level").alias("pool"))
    judging = materialize(judging)
    return judging, materialize(member.join(judging.select("pool").distinct(), "pool").select("lang", "source", "pool"))


def _with_pool(docs: DataFrame, pools: DataFrame) -> DataFrame:
    p = pools.select(F.col("lang").alias("_pool_lang"), F.col("source").alias("_pool_source"), F.col("pool").alias("_pool"))
    match = docs["lang"].eqNullSafe(p["_pool_lang"]) & docs["source"].eqNullSafe(p["_pool_source"])
    return docs.join(p, match).drop("_pool_lang", "_pool_source")


def fit_sources(measured: DataFrame) -> DataFrame:
    """(lang, source, fit) from rows of (lang, source, measures) over all documents.

    Documents that fail the fixed rules take no part. A pool with fewer than
    ``MIN_GROUP`` documents has no fit.
    """
    sound = measured.where(~_base_failed(F.col("measures")))
    judging, members = _pools(sound)
    rows = materialize(
        _with_pool(sound, members).groupBy(F.col("_pool").alias("pool"), _vector(F.col("measures")).alias("x")).count()
    )
    sums = _moments()
    fits = _fit(rows.groupBy("pool").agg(*sums).where(F.col("m0") >= MIN_GROUP))
    for _ in range(STEPS):
        distance = _distance(F.col("x"), F.col("fit.centre"), F.col("fit.precision"))
        band = F.floor(F.log2(F.greatest(distance, F.lit(1e-6))) * BANDS_PER_DOUBLING)
        bands = rows.join(fits, "pool").groupBy("pool", band.alias("band")).agg(*sums)
        inner = Window.partitionBy("pool").orderBy("band")
        whole = Window.partitionBy("pool")
        before = F.sum("m0").over(inner) - F.col("m0")
        core = bands.withColumn("inside", before < CORE_SHARE * F.sum("m0").over(whole)).where("inside")
        total = [F.sum(f"m{k}").cast("decimal(38,0)").alias(f"m{k}") for k in range(_N_MOMENTS)]
        fits = _fit(core.groupBy("pool").agg(*total))
    # Written as a file, its size is known: Spark sends it to the documents as long as it is small.
    return written(judging.join(fits, "pool").select("lang", "source", "fit"))


def judge(measured: DataFrame, fits: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed``, ``distance`` and ``kept``.

    A document of a pool without a fit is judged by the fixed rules alone.
    """
    f = fits.select(F.col("lang").alias("_fit_lang"), F.col("source").alias("_fit_source"), F.col("fit").alias("_fit"))
    match = measured["lang"].eqNullSafe(f["_fit_lang"]) & measured["source"].eqNullSafe(f["_fit_source"])
    distance = _distance(_vector(F.col("measures")), F.col("_fit.centre"), F.col("_fit.precision"))
    return (
        measured.join(f, match, "left")
        .withColumn("base_failed", _base_failed(F.col("measures")))
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))
        .drop("_fit_lang", "_fit_source", "_fit")
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, measures) of every document; a null text has no words."""
    measures = per_text(docs.sparkSession, measure_text, MEASURES_TYPE, docs["text"])
    return docs.select("doc_id", "lang", "source", measures.alias("measures"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    measured = materialize(measure_documents(read_table(spark, tables_dir, "documents")))
    judged = judge(measured, fit_sources(measured))
    return judged.select("doc_id", "measures.*", "base_failed", "kept", "distance")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; the others stay as they are."""
    row = free_name(docs, "row")
    fits = fit_sources(materialize(measure_documents(docs)))
    measures = per_text(spark, measure_text, MEASURES_TYPE, docs["text"])
    whole = docs.select("lang", "source", F.struct("*").alias(row), measures.alias("measures"))
    return judge(whole, fits).where("kept").select(f"{row}.*")
