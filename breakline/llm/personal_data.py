"""Personal data: known forms, and terms that give away whom a text is about.

Addresses, cards and phone numbers are protected entities. Removing them is not
enough where the words around them name the same person each time, so the
corpus is asked how strongly a term reveals an entity. Where documents with
entity e hold term t near it, t discloses the share

    log(N n(e,t) / (n(e) n(t))) / log(N / n(e))

of what e's name tells: 0 if the two meet by chance, 1 if the term occurs with
nothing else. Terms above a threshold are removed or generalised with the
entity, in the documents that name it; the same word elsewhere stays.

Everything is DataFrame and SQL functions. Expressions never start a search
inside a run that an earlier start has ruled out, so a text of a million digits
costs one pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.llm.texts import read_table
from breakline.session import materialize

#: Kinds in the order in which they are listed; ``term`` spans come from co-occurrence.
KINDS = ("email", "ip", "card", "phone")

#: Equal to the plain forms, but a run of characters is tried from its start only.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for the kind's pattern to be worth running.
GATES = {"email": r"@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": PATTERNS["card"], "phone": r"\+[0-9]"}

TERM = r"\p{L}{2,}+"
CONTEXT_CHARS = 80
#: Different surroundings in which a term must meet an entity to count as evidence.
MIN_CONTEXTS = 3
MAX_DISCLOSURE = 0.8

#: Matches that are appended to one array before it joins the others.
_CHUNK = 256
_MATCHES = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: Column | str) -> Column:
    """All matches as (start, end, value) in code points, from what stands between them."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))

    def place(at: Column, pair: Column) -> Column:
        start = at + F.length(pair["gap"])
        return F.struct(start.alias("start"), (start + F.length(pair["value"])).alias("end"), pair["value"].alias("value"))

    return _placed(F.arrays_zip(gaps.alias("gap"), values.alias("value")), place, _MATCHES)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _placed(items: Column, place: Callable[[Column, Column], Column], kind: str) -> Column:
    """``place(at, item)`` for each item in turn, ``at`` being the largest ``end`` before it.

    Appending copies an array, so items are appended to short arrays, and those
    to the result: a text with a hundred thousand matches takes seconds.
    """

    def add(done: Column, item: Column) -> Column:
        def joined(new: Column) -> Column:
            return F.struct(F.greatest(done["at"], new["end"]).alias("at"), F.concat(done["found"], F.array(new)).alias("found"))

        return _bound(place(done["at"], item), joined)

    def extend(done: Column, chunk: Column) -> Column:
        part = F.aggregate(chunk, F.struct(done["at"].alias("at"), F.array().cast(kind).alias("found")), add)
        return _bound(part, lambda p: F.struct(p["at"].alias("at"), F.concat(done["found"], F.array(p["found"])).alias("found")))

    def whole(every: Column) -> Column:
        chunks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(every) - 1) / _CHUNK).cast("int")), lambda k: F.slice(every, k * _CHUNK + 1, F.lit(_CHUNK))
        )
        zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found"))
        found = F.aggregate(chunks, zero, extend, lambda done: F.flatten(done["found"]))
        return F.when(F.size(every) > 0, found).otherwise(F.array().cast(kind))

    return _bound(items, whole)


def _luhn(digits: Column) -> Column:
    def weight(i: Column) -> Column:
        digit = F.substring(digits, -i, 1).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + weight(i))
    return total % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """What a match must fulfil beyond its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return (F.length(digits) <= 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def known_spans(text: Column, kind: str) -> Column:
    """Personal data of one kind in ``text``; null counts as empty."""
    found = F.filter(matches(text, PATTERNS[kind]), lambda m: _holds(kind, m["value"]))
    return F.when(text.rlike(GATES[kind]), found).otherwise(F.array().cast(_MATCHES))


def _scanned(docs: DataFrame) -> DataFrame:
    """(doc_id, text, text_key, one column of spans per kind); doc_id and text_key name a text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = [known_spans(text, kind).alias(kind) for kind in KINDS]
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), *spans)


def _neighbours(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, entity, context, term): terms near personal data; one null where there are none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    every = F.concat(*[known_spans(text, kind) for kind in KINDS])
    near = docs.where(text.rlike("[0-9@]")).select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.explode(every).alias("e"))
    # One character more on each side tells whether the outermost word is cut; a cut word is not a term.
    begin = F.greatest(F.col("e.start") - CONTEXT_CHARS - 1, F.lit(0))
    before = F.substring(F.col("text"), begin + 1, F.col("e.start") - begin)
    after = F.substring(F.col("text"), F.col("e.end") + 1, F.lit(CONTEXT_CHARS + 1))
    sides = near.select("doc_id", "text_key", F.lower("e.value").alias("entity"), before.alias("before"), after.alias("after"))
    whole = [
        F.when(F.length(side) > CONTEXT_CHARS, F.regexp_replace(side, cut, "")).otherwise(F.col(side))
        for side, cut in (("before", r"\A\p{L}++"), ("after", r"(?<!\p{L})\p{L}++\z"))
    ]
    terms = F.concat(*[F.regexp_extract_all(side, F.lit(TERM), F.lit(0)) for side in whole])
    context = F.xxhash64("before", "after").alias("context")
    return sides.select("doc_id", "text_key", "entity", context, F.explode_outer(terms).alias("term")).withColumn("term", F.lower("term"))


def disclosing_terms(docs: DataFrame, neighbours: DataFrame) -> DataFrame:
    """(entity, term, disclosure) of the terms that reveal an entity, from counts over all documents."""
    met = neighbours.where("term IS NOT NULL").groupBy("entity", "term", "context", "doc_id", "text_key").agg(F.lit(1).alias("one"))
    contexts = met.groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
    joint = contexts.groupBy("entity", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("n_contexts"))
    joint = materialize(joint.where(F.col("n_contexts") >= MIN_CONTEXTS))
    entities = neighbours.select("entity", "doc_id", "text_key").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    terms = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    n_docs = F.lit(float(docs.count()))
    counted = joint.join(entities, "entity").join(terms, "term")
    both = F.least("n_both", "n_entity", "n_term")
    surprise = F.log2(n_docs * both / (F.col("n_entity") * F.col("n_term")))
    whole = F.log2(n_docs / F.col("n_entity"))
    disclosure = F.when(whole > 0, surprise / whole).otherwise(0.0)
    return counted.select("entity", "term", disclosure.alias("disclosure")).where(F.col("disclosure") >= MAX_DISCLOSURE)


def _term_spans(found: DataFrame) -> DataFrame:
    """Add ``term``: all places in ``text`` of the words in ``wanted``, except inside known personal data."""
    words = F.regexp_extract_all("text", F.lit(TERM), F.lit(0))
    spelled = F.array_distinct(F.filter(words, lambda word: F.array_contains("wanted", F.lower(word))))
    found = found.withColumn("spelled", F.when(F.col("wanted").isNotNull(), spelled))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("spelled", "|"), F.lit(r")(?!\p{L})"))

    def apart(place: Column) -> Column:
        return ~F.exists(F.concat(*KINDS), lambda s: (s["start"] < place["end"]) & (place["start"] < s["end"]))

    places = F.when(F.size("spelled") > 0, F.filter(matches(F.col("text"), pattern), apart))
    return found.withColumn("term", F.coalesce(places, F.array().cast(_MATCHES)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, text, email, ip, card, phone, term): spans (start, end, value) of every row of ``docs``.

    A term that reveals an entity is listed wherever it stands in a text that
    holds the entity. A null or empty text has no spans. Repeated rows get
    equal spans. With an empty table, or no entity met often enough, there are
    no terms.
    """
    neighbours = materialize(_neighbours(docs))
    revealing = disclosing_terms(docs, neighbours).groupBy("entity").agg(F.collect_set("term").alias("terms"))
    wanted = (
        neighbours.select("entity", "doc_id", "text_key")
        .distinct()
        .join(revealing, "entity")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("wanted"))
    )
    scanned = _scanned(docs)
    same = scanned["doc_id"].eqNullSafe(wanted["_id"]) & (scanned["text_key"] == wanted["_key"])
    return _term_spans(scanned.join(wanted, same, "left")).select("doc_id", "text", *KINDS, "term")


def _marked(kind: str, mark: str) -> Column:
    return F.transform(
        kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(mark).alias("mark"))
    )


def sanitise(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with personal data generalised to its kind and revealing terms removed; a null text stays null."""
    marked = [
        _marked(kind, mark) for kind, mark in [*((kind, f"[{kind}]") for kind in KINDS), ("term", "[...]")]
    ]

    def cleaned(letters: Column) -> Column:
        def cut(at: Column, span: Column) -> Column:
            gap = F.array_join(F.slice(letters, at + 1, F.greatest(span["start"] - at, F.lit(0))), "")
            part = F.when(span["start"] >= at, F.concat(gap, span["mark"])).otherwise("")
            return F.struct(span["end"].alias("end"), part.alias("part"))

        def joined(parts: Column) -> Column:
            rest = F.slice(letters, F.array_max(parts["end"]) + 1, F.size(letters))
            return F.concat(F.array_join(parts["part"], ""), F.array_join(rest, ""))

        return _bound(_placed(F.col("spans"), cut, "array<struct<end:int,part:string>>"), joined)

    found = find_personal_data(docs).select("doc_id", "text", F.array_sort(F.concat(*marked)).alias("spans"))
    whole = _bound(F.regexp_extract_all("text", F.lit("(?s)."), F.lit(0)), cleaned)
    return found.select("doc_id", F.when(F.size("spans") == 0, F.col("text")).otherwise(whole).alias("text"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the known forms, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def listed(kinds: tuple[str, ...]) -> Column:
        def one(kind: str) -> Column:
            return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

        return F.array_join(F.concat(*map(one, kinds)), ",")

    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS]
    every = listed((*KINDS, "term")).alias("spans")
    return found.select("doc_id", *counts, F.sha2(listed(KINDS), 256).alias("base_sha256"), every)
