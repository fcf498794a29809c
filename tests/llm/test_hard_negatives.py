"""Hard negatives against a brute-force search over small made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from breakline.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def brute(rows, is_anchor, n_positives=5, n_negatives=10):
    usable = {}
    for i, v, label, _ in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = ([math.floor(256 * x) for x in v], label)
    out = []
    for a, (va, la) in usable.items():
        if not is_anchor(a):
            continue
        scored = [(-sum(x * y for x, y in zip(va, v)), i, label) for i, (v, label) in usable.items() if i != a and len(v) == len(va)]
        scored.sort()
        for ps, p, _ in [s for s in scored if s[2] == la][:n_positives]:
            inside = [s for s in scored if s[2] != la and 30 * -ps <= 100 * -s[0] <= 90 * -ps]
            out += [(a, p, k, s[1], -ps, -s[0]) for k, s in enumerate(inside[:n_negatives], 1)]
    return sorted(out)


def made_up_rows(n, width=4, seed=3):
    rng = random.Random(seed)
    rows = [(i, [round(rng.uniform(-0.2, 1), 1) for _ in range(width)], rng.randrange(3), "r") for i in range(n)]
    same = [0.5] * width  # many equal vectors: ties go by id
    return rows + [(n + i, same, i % 2, "r") for i in range(n // 3)]


@pytest.mark.parametrize("parts", [1, 7])
def test_equals_brute_force(spark, parts):
    rows = made_up_rows(300)
    rows += [
        (1000, None, 1, "r"), (1001, [0.1, None, 0.2, 0.3], 1, "r"), (1002, [float("nan")] * 4, 1, "r"),
        (1003, [float("inf")] * 4, 1, "r"), (1004, [0.9] * 4, None, "r"), (1010, [0.4, 0.4], 1, "r"),
        (1020, [0.3, 0.5], 1, "r"), (1021, [0.2, 0.3], 2, "r"), (1030, [], 2, "r"), (1040, [0.0] * 4, 2, "r"),
        (1050, [0.0] * 4, 2, "r"), (1060, [3e9, 1.0, 1.0, 2e9], 2, "r"),
    ]
    df = spark.createDataFrame(rows + rows[:40], SCHEMA).repartition(parts)
    got = mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute([(i, None if v is None else [None if x is None else _single(x) for x in v], n, r) for i, v, n, r in rows], lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want


def _single(x):
    import numpy as np

    return float(np.float32(x))


def test_empty_table_and_no_anchor(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    df = spark.createDataFrame(made_up_rows(20), SCHEMA)
    assert mine_hard_negatives(df, F.lit(False)).count() == 0
