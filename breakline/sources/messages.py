"""JSON bar messages: decode, quarantine and encode.

A message is valid when its text is a JSON object with a non-empty
``ticker`` string, a ``datetime`` text ``yyyy-MM-dd HH:mm:ss`` with an
optional fraction of 1 to 6 digits, prices that are numbers (or absent or
null), and a ``volume`` that is absent, null or a whole number (decimal and
exponent spellings such as ``1.149700E4`` are accepted) that fits 64 bits.
Extra fields are ignored. Everything else goes to the quarantine table, so the valid and the
quarantined rows together cover every message exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakline.functions.text import topic_of
from breakline.operators.bars import latest_by

_DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

POSITION_COLUMNS = ["topic", "msg_partition", "msg_offset", "published_at"]


_NUMBERS = ["openv", "highv", "lowv", "closev", "volume"]
_NUMBER_OR_NULL = r"^(BIGINT|DECIMAL|DOUBLE|FLOAT|VOID)"


def one_json_value(text: str) -> Column:
    """Whether ``text`` is one JSON value with nothing after it, which the parser alone does not check."""
    return F.json_array_length(F.concat(F.lit("["), F.col(text), F.lit("]"))) == 1


def _fields() -> Column:
    """Each field of a parsed message with the JSON type it was written in."""
    names = ["ticker", "description", "datetime", *_NUMBERS]
    return F.struct(*[F.try_variant_get("_v", f"$.{name}", "variant").alias(name) for name in names])


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add ``_m`` (typed fields), ``_t`` (bar time) and ``_valid``.

    ``explode`` of one value keeps Spark from parsing the text again for
    every field that a later step asks for.
    """
    parsed = F.explode(F.array(F.when(one_json_value("value"), F.try_parse_json("value"))))
    raw = messages.select("*", parsed.alias("_v"))
    typed = F.struct(
        *[F.schema_of_variant(F.col(f"_f.{c}")).alias(f"{c}_type") for c in ["ticker", "datetime", *_NUMBERS]],
        *[F.try_variant_get(f"_f.{c}", "$", "string").alias(c) for c in ["ticker", "description", "datetime"]],
        *[F.try_variant_get(f"_f.{c}", "$", "double").alias(c) for c in _NUMBERS],
        F.try_variant_get("_f.volume", "$", "bigint").alias("units"),
    )
    m = F.col("_m")
    valid = (
        F.col("_v").isNotNull()
        & (m["ticker_type"] == "STRING")
        & (F.length(m["ticker"]) > 0)
        & (m["datetime_type"] == "STRING")
        & m["datetime"].rlike(_DATETIME_TEXT)
        & F.col("_t").isNotNull()
        & (m["volume"].isNull() | ((m["volume"] % 1 == 0) & m["units"].isNotNull()))
    )
    for c in _NUMBERS:
        valid = valid & F.coalesce(m[f"{c}_type"].rlike(_NUMBER_OR_NULL), F.lit(True))
    return (
        raw.withColumn("_f", _fields())
        .select("*", F.explode(F.array(typed)).alias("_m"))
        .withColumn("_t", m["datetime"].try_cast("timestamp"))
        .withColumn("_valid", F.coalesce(valid, F.lit(False)))
        .drop("_v", "_f")
    )


def typed_bar_columns() -> list[Column]:
    m = F.col("_m")
    return [
        m["ticker"].alias("ticker"),
        F.nullif(m["description"], F.lit("")).alias("description"),
        F.col("_t").alias("datetime"),
        m["openv"].alias("openv"),
        m["highv"].alias("highv"),
        m["lowv"].alias("lowv"),
        m["closev"].alias("closev"),
        m["units"].alias("volume"),
    ]


def decode_bar_messages(messages: DataFrame) -> DataFrame:
    """Valid messages as typed bars with their topic position."""
    return with_decoded(messages).where("_valid").select(*POSITION_COLUMNS, *typed_bar_columns())


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, unchanged, with their position."""
    return with_decoded(messages).where(~F.col("_valid")).select(*POSITION_COLUMNS, "value")


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode once and return ``(valid bars, quarantined messages)``.

    Callers that write both should persist the input or the decoded frame so
    the text is parsed once.
    """
    decoded = with_decoded(messages)
    good = decoded.where("_valid").select(*POSITION_COLUMNS, *typed_bar_columns())
    bad = decoded.where(~F.col("_valid")).select(*POSITION_COLUMNS, "value")
    return good, bad


def bar_datetime_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.SSS`` only when the fraction is non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    millis = F.date_format(ts, "SSS")
    return F.when(millis == "000", whole).otherwise(F.concat(whole, F.lit("."), millis))


def message_value(description: Column | None = None, extra: tuple[str, ...] = ()) -> Column:
    """The JSON text of a bar and ``extra`` columns; null fields (and an empty description) left out."""
    fields = [F.col("ticker").alias("ticker")]
    if description is not None:
        fields.append(F.nullif(description, F.lit("")).alias("description"))
    fields += [
        bar_datetime_text(F.col("datetime")).alias("datetime"),
        F.col("openv").alias("openv"),
        F.col("highv").alias("highv"),
        F.col("lowv").alias("lowv"),
        F.col("closev").alias("closev"),
        F.col("volume").cast("long").alias("volume"),
        *extra,
    ]
    return F.to_json(F.struct(*fields))


def encode_bar_messages(bars: DataFrame) -> DataFrame:
    """One message per bar, addressed to the topic of its ticker.

    The topic is the ticker up to its first dot (``XXXX.B`` publishes to
    ``XXXX``); the message key is the ticker. A pure projection: no shuffle.
    """
    return bars.select(
        topic_of("ticker").alias("topic"), F.col("ticker").alias("msg_key"), message_value().alias("value")
    )


def latest_message_bars(decoded: DataFrame) -> DataFrame:
    """One bar per ``(ticker, datetime)``: the latest published message wins.

    Ties on ``published_at`` go to the larger partition, then the larger
    offset, so the choice does not depend on arrival order.
    """
    values = ["openv", "highv", "lowv", "closev", "volume"]
    version = ["published_at", "msg_partition", "msg_offset"]
    return latest_by(
        decoded.select("ticker", "datetime", *version, *values), ["ticker", "datetime"], version
    ).select("ticker", "datetime", *values)


def message_counts_per_topic(messages: DataFrame) -> DataFrame:
    """Messages, valid ones, re-published copies and bar-time span per partition.

    A copy is a valid message whose text equals that of an earlier offset of
    the same topic and partition. Copies are counted by grouping on the text
    itself, so no message is compared with any other.
    """
    decoded = with_decoded(messages)
    per_text = decoded.groupBy("topic", "msg_partition", "value", "_valid").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_t").alias("t_min"),
        F.max("_t").alias("t_max"),
    )
    valid = F.col("_valid")
    return per_text.groupBy("topic", "msg_partition").agg(
        F.sum("n").alias("n_messages"),
        F.coalesce(F.sum(F.when(valid, F.col("n"))), F.lit(0)).cast("long").alias("n_valid"),
        F.coalesce(F.sum(F.when(valid, F.col("n") - 1)), F.lit(0)).cast("long").alias("n_copies"),
        F.min(F.when(valid, F.col("t_min"))).alias("first_bar"),
        F.max(F.when(valid, F.col("t_max"))).alias("last_bar"),
    )
