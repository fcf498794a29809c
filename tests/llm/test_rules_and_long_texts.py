"""Every licence rule fires on a sample of its own, and texts with very many matches take one pass."""

import re
import time

import pytest
from pyspark.sql import functions as F

from breakline.llm import licenses, personal_data, secret_scan, simhash


def sample(expression: str) -> str:
    """A text that the rule's expression matches: first choices, optional parts left in."""
    expression = re.sub(r"\[([^]^])[^]]*\]", r"\1", expression.replace("[^ ]+", "x"))
    expression = re.sub(r"\.\{1,(\d+)\}\??", " some words", expression)
    before = None
    while before != expression:
        before, expression = expression, re.sub(r"\(\?:([^()|]*)[^()]*\)(?:\?|\{0,\d+\})?", r"\1", expression)
    return expression.replace("?", "")


RULES = [rule for _, rules in licenses.GATED_RULES for rule in rules]


@pytest.mark.parametrize("rule", RULES, ids=lambda r: f"{r.label}-{r.keyword.decode()}")
def test_rule_fires_behind_its_keyword(rule):
    text = sample(rule.pattern.pattern.decode()[len("(?<= )(?:") : -len(")(?= )")].replace("\\", ""))
    line = f" {' '.join(text.split())} ".encode()
    assert rule.pattern.search(line), line
    assert rule.keyword in line


def test_spdx_lines():
    for name, label in (("MIT", "mit"), ("Zlib", "zlib"), ("EPL-2.0", "epl-2.0"), ("0BSD", "0bsd")):
        assert label in licenses.scan_text(f"// SPDX-License-Identifier: {name}\nint x;".encode())[5].split(",")


def test_many_addresses_take_seconds(spark):
    # Made-up addresses and credentials.
    n = 50_000
    text = " ".join(f"user{i}@mail.example" for i in range(n))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begun = time.monotonic()
    spans = df.select("doc_id", personal_data.known_spans(F.col("text"), "email").alias("s")).where("doc_id = 1").first().s
    assert time.monotonic() - begun < 30
    assert len(spans) == n and all(text[s.start : s.end] == s.value for s in spans[:: n // 50])


def test_personal_data_is_replaced(spark):
    # A made-up number and addresses, more of them than are appended at once.
    rows = [(1, "é" + " ".join(f"user{i}@mail.example" for i in range(600)) + "\U0001f600"), (2, "é +1 234 567 8901 b"), (3, None)]
    clean = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "é" + " ".join(["[email]"] * 600) + "\U0001f600", 2: "é [phone] b", 3: None}


def test_many_secrets_take_seconds():
    scan = secret_scan.SecretScan(secret_scan.log_ratios({}))
    scan.looks_random = lambda run: True
    text = " ".join(f"password=hunter{i:06d}x {i:016d}zz" for i in range(20_000)).encode()
    begun = time.monotonic()
    spans = scan(text)
    assert time.monotonic() - begun < 10
    assert [kind for kind, _, _ in spans] == ["assign", "random"] * 20_000
    assert sum(n for *_, n in secret_scan.labelled_pairs(text)) == 20_000 * (12 + 17)


def test_columns_named_like_helpers_stay(spark):
    rows = spark.createDataFrame([(1, "a b", 7, 8), (2, "a b", 7, 8)], "doc_id long, text string, keep_id long, n long")
    assert [tuple(r) for r in simhash.drop_near_duplicates(spark, rows, "").collect()] == [(1, "a b", 7, 8)]
