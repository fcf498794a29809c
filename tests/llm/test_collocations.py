"""Collocations against a plain count of every phrase."""

import collections
import random
import re

import pytest

from breakline.llm import collocations as C

SCHEMA = "doc_id long, lang string, text string, row string"


def brute(rows, top, min_count=10):
    f, n = collections.Counter(), collections.Counter()
    for _, lang, text, _ in rows:
        lang = lang or "und"
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                f.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    longest = collections.Counter()
    for (lang, *w), a in found.items():
        if len(w) == 3:
            for inner in ((lang, *w[:2]), (lang, *w[1:])):
                longest[inner] = max(longest[inner], a)
    out = collections.defaultdict(list)
    for p, a in found.items():
        if 100 * longest[p] >= 50 * a:
            continue
        cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[0], *p[k:]]), k) for k in range(2, len(p))]
        score, k = min(cuts)
        out[p[0]].append((-score, -a, " ".join(p[1:]).encode(), f[p[:k]], f[p[0], *p[k:]]))
    return sorted(
        (lang, k, phrase.decode(), -a, left, right, n[lang], -score)
        for lang, rows in out.items()
        for k, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    )


def made_up_rows():
    rng = random.Random(7)
    words = ["The", "the", "of", "new", "york", "é", "É", "世界", "a\x00b", "x y", "no-one"] + [f"w{i}" for i in range(60)]
    rows = []
    for i in range(160):
        parts = rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=rng.randrange(80))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", "\x0b", "!"]) for w in parts)
        rows.append((i, rng.choice(["en", "en", "de", None, "und"]), text, "r"))
    same = (900, "en", "new york city hall opens late and late and late", "r")  # repeated rows count each time
    return rows + [same] * 12 + [(901, "fr", None, "r"), (902, "fr", "", "r"), (903, None, " \t ", "r"), (904, "en", "a " * 500, "r")]


@pytest.mark.parametrize("shards, segment", [(2, 6 << 20), (3, 50)])
def test_equals_plain_counts(spark, monkeypatch, shards, segment):
    monkeypatch.setattr(C, "_SEGMENT", segment)
    rows = made_up_rows()
    got = C.collocations(spark.createDataFrame(rows, SCHEMA), top=150, shards=shards)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute(rows, 150)


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
