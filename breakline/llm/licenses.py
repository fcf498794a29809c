"""Licence scan: ordered signature rules over a document's words.

Every rule of ``license_rules`` is a regular expression that runs only on
texts containing its keyword. Where detections overlap, one that lies inside
another of a higher tier, or inside a longer one of its own tier, is
suppressed: "GNU General Public License version 3" is one statement, not
three. The base phrases are never suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.llm.license_rules import RULES
from breakline.llm.texts import per_text, read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that are always reported, at every place.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: From the strongest tier to the weakest, with the confidence of one detection.
TIERS = {"text": 0.95, "notice": 0.9, "base": 0.7, "name": 0.6, "hint": 0.2}

SCAN_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
        ("detections", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


class Rule(NamedTuple):
    label: str
    tier: str
    keyword: bytes
    pattern: re.Pattern[bytes]


def _rule(label: str, tier: str, keyword: str, expression: str) -> Rule:
    return Rule(label, tier, keyword.encode(), re.compile(f"(?<= )(?:{expression})(?= )".encode()))


BASE_RULES = [_rule(label, "base", phrase, re.escape(phrase)) for phrase, label in BASE_PHRASES.items()]


def _grouped(rules: list[Rule]) -> list[tuple[bytes, list[Rule]]]:
    keywords = dict.fromkeys(rule.keyword for rule in rules)
    return [(word, [rule for rule in rules if rule.keyword == word]) for word in keywords]


GATED_RULES = _grouped(BASE_RULES + [_rule(*line.split("|", 3)) for line in RULES.strip().splitlines()])


def resolve(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Drop each detection inside another of a higher tier, or inside a longer one of its own tier."""
    kept: list[tuple[int, int, Rule]] = []
    starts: list[int] = []
    reach: list[int] = []  # the furthest end among detections up to each start
    for tier in TIERS:
        own = sorted((f for f in found if f[2].tier == tier), key=lambda f: (f[0], -f[1]))
        furthest, passed = -1, []
        for start, end, rule in own:
            k = bisect_right(starts, start)
            if tier == "base" or (end > furthest and not (k and reach[k - 1] >= end)):
                passed.append((start, end, rule))
            furthest = max(furthest, end)
        kept += passed
        starts, reach, furthest = [], [], -1
        for start, end, _ in sorted(kept, key=lambda f: f[0]):
            furthest = max(furthest, end)
            starts.append(start)
            reach.append(furthest)
    return sorted(kept, key=lambda f: (f[0], f[1], f[2].label))


def scan_text(data: bytes) -> tuple:
    """The ``SCAN_TYPE`` fields of one text; detections count words from 0, end exclusive."""
    words = WORD.findall(data.lower())
    line = b" " + b" ".join(words) + b" "
    found = [
        (match.start(), match.end(), rule)
        for keyword, rules in GATED_RULES
        if keyword in line
        for rule in rules
        for match in rule.pattern.finditer(line)
    ]
    detections, base, at, word = [], [], 0, -1
    doubt = 1.0
    for start, end, rule in resolve(found):
        word += line.count(b" ", at, start)
        at = start
        detections.append((rule.label, word, word + 1 + line.count(b" ", start, end)))
        if rule.tier == "base":
            base.append((word, rule.label))
        doubt *= 1 - TIERS[rule.tier]
    return (
        len(words),
        len(base),
        base[0][0] if base else None,
        base[-1][0] if base else None,
        ",".join(sorted({label for _, label in base})),
        ",".join(sorted({label for label, _, _ in detections})),
        1 - doubt,
        detections,
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, licence fields, detections) for every row of ``docs``.

    A null or empty text has no words, no labels and score 0; repeated rows are
    scanned alike.
    """
    scan = per_text(docs.sparkSession, scan_text, SCAN_TYPE, docs["text"])
    return docs.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents")).drop("detections")
