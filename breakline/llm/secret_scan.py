"""Secret scan: known credential forms, and strings that look random.

Known forms are matched by pattern. For other strings two character Markov
models, one of random strings and one of ordinary identifiers, compete: a
string is reported when its log-likelihood ratio favours the random model by
more than the odds against meeting a credential. Strings without digits could
be long words or names joined from words, so there every pair of letters must
speak for the random model on average. The models are trained on
labelled strings of the corpus itself: values of known credentials against
ordinary words and identifiers.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.llm.texts import per_text, read_table

#: Kinds in the order in which they are listed where they start together.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
MIN_VALUE = 8

#: A string judged by the models: at least this long, with letters.
RUN = re.compile(rb"[A-Za-z0-9_+/=-]{16,}")
MIN_RUN = 16
#: Log of the odds against a string of this kind being a credential.
MIN_LOG_RATIO = 10.0
#: Mean log ratio of a letter pair that a string without digits must exceed too; rare compounds reach about 1.
MIN_PAIR_RATIO = 1.5
#: Documents whose strings train the models: those with the smallest hashed ids.
TRAINING_DOCUMENTS = 5_000
_IDENTIFIER = re.compile(r"[A-Za-z0-9_+/=-]{6,}")

SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
LABELLED_TYPE = pa.list_(pa.struct([("random", pa.bool_()), ("pair", pa.binary()), ("n", pa.int64())]))


def known_secrets(data: bytes) -> list[tuple[int, str, int, int]]:
    """(start, kind, end, start of the value) in code points."""
    low = data.lower()
    text = data.decode("utf-8", "replace")
    found = []
    if any(word in low for word in ASSIGN_WORDS):
        found += [(m.start(), "assign", m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if b"AKIA" in data:
        found += [(m.start(), "access", m.end(), m.start()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), "hex", m.end(), m.start()) for m in HEX.finditer(text)]


def labelled_pairs(data: bytes) -> list[tuple[bool, bytes, int]]:
    """How often two characters follow each other in a text's credentials (random) and in its other identifiers."""
    text, found = data.decode("utf-8", "replace"), sorted(known_secrets(data))
    counts: Counter[tuple[bool, str]] = Counter()

    def count(random: bool, word: str) -> None:
        counts.update((random, word[i : i + 2]) for i in range(len(word) - 1))

    at = 0
    for start, _, end, value in [*found, (len(text), "", len(text), len(text))]:
        for word in _IDENTIFIER.findall(text, at, max(at, start)):
            count(False, word)
        count(True, text[value:end])
        at = max(at, end)
    return [(random, pair.encode(), n) for (random, pair), n in counts.items()]


def log_ratios(counts: dict[tuple[bool, bytes], int]) -> dict[bytes, float]:
    """Log-likelihood ratio, random against ordinary, of each character following another.

    Both models start from an equal chance of all characters, so that they are
    defined, if weak, without any training string.
    """
    alphabet = [bytes([c]) for c in range(33, 127) if RUN.fullmatch(bytes([c]) * MIN_RUN)]
    ratios = {}
    for a in alphabet:
        totals = {label: sum(counts.get((label, a + b), 0) for b in alphabet) for label in (True, False)}
        for b in alphabet:
            # Random strings differ in alphabet only, so their model leans more on the equal chance.
            random = (counts.get((True, a + b), 0) + 10.0) / (totals[True] + 10.0 * len(alphabet))
            ordinary = (counts.get((False, a + b), 0) + 0.1) / (totals[False] + 0.1 * len(alphabet))
            ratios[a + b] = math.log(random / ordinary)
    return ratios


def train(docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> dict[bytes, float]:
    """Log ratios trained on the strings of at most ``max_documents`` documents.

    The driver receives one count per label and character pair.
    """
    order = F.xxhash64("doc_id")
    sample = docs.select("doc_id").distinct().orderBy(order, "doc_id").limit(max_documents)
    pairs = per_text(docs.sparkSession, labelled_pairs, LABELLED_TYPE, docs["text"])
    rows = docs.join(sample, "doc_id", "left_semi").select(F.explode(pairs).alias("p")).groupBy("p.random", "p.pair").agg(F.sum("p.n"))
    return log_ratios({(r[0], bytes(r[1])): r[2] for r in rows.collect()})


class SecretScan:
    """All spans (kind, start, end) of one text, by start and then kind."""

    def __init__(self, ratios: dict[bytes, float]):
        self.ratios = ratios

    def looks_random(self, run: bytes) -> bool:
        words = re.findall(rb"[a-z]+", run.lower())
        if not words:
            return False
        if re.search(rb"[0-9]", run):
            return sum(self.ratios[run[i : i + 2]] for i in range(len(run) - 1)) > MIN_LOG_RATIO
        # Capitals and separators inside a name are no sign of chance.
        ratios = [self.ratios[w[i : i + 2]] for w in words for i in range(len(w) - 1)]
        return sum(ratios) > max(MIN_LOG_RATIO, MIN_PAIR_RATIO * len(ratios))

    def __call__(self, data: bytes) -> list[tuple[str, int, int]]:
        found = [(start, kind, end) for start, kind, end, _ in known_secrets(data)]
        if any(len(w) >= MIN_RUN and RUN.search(w) for w in data.split()):
            starts = sorted(start for start, _, _ in found)
            reach = list(accumulate((end for _, _, end in sorted(found)), max))
            at, chars = 0, 0
            for m in RUN.finditer(data):
                if self.looks_random(m[0]):
                    chars += len(data[at : m.start()].decode("utf-8", "replace"))
                    at = m.start()
                    end = chars + len(m[0])
                    before = bisect_left(starts, end)
                    if not before or reach[before - 1] <= chars:
                        found.append((chars, "random", end))
        found.sort(key=lambda f: (f[0], KINDS.index(f[1])))
        return [(kind, start, end) for start, kind, end in found]


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row; ``spans`` holds (kind, start, end) in code points, end exclusive.

    A null or empty text has no spans; repeated rows are scanned alike. An
    empty table gives an empty result.
    """
    scan = SecretScan(train(docs))
    return docs.select("doc_id", per_text(docs.sparkSession, scan, SPANS_TYPE, docs["text"]).alias("spans"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, their digest, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    spans = F.col("spans")

    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(of):
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter(spans, lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(count, KINDS[:-1]),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        count(KINDS[-1]),
    )


class Redaction:
    """A text with each secret replaced by ``mark``."""

    def __init__(self, scan: SecretScan, mark: str = "<secret>"):
        self.scan, self.mark = scan, mark

    def __call__(self, data: bytes) -> str | None:
        spans = self.scan(data)
        if not spans:
            return None
        text, parts, at = data.decode("utf-8", "replace"), [], 0
        for _, start, end in spans:
            if start >= at:
                parts += [text[at:start], self.mark]
            at = max(at, end)
        return "".join(parts) + text[at:]


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the secrets inside texts; documents without any stay as they are."""
    redacted = per_text(spark, Redaction(SecretScan(train(docs))), pa.string(), docs["text"])
    text = F.coalesce(redacted, F.col("text"))
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))
    return changed
