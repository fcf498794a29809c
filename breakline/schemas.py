"""Record layouts shared by batch and streaming code."""

from pyspark.sql import types as T

BAR_VALUE_COLUMNS = ["openv", "highv", "lowv", "closev", "volume"]
PRICE_COLUMNS = ["openv", "highv", "lowv", "closev"]

# A typed minute bar: the unit every source is conformed to.
BAR = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("openv", T.DoubleType()),
        T.StructField("highv", T.DoubleType()),
        T.StructField("lowv", T.DoubleType()),
        T.StructField("closev", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
BAR_COLUMNS = [f.name for f in BAR.fields]

# One row per ticker and calendar day.
DAILY = T.StructType(BAR.fields + [T.StructField("o_to_c", T.DoubleType())])
DAILY_COLUMNS = [f.name for f in DAILY.fields]
# The daily table as the streaming window writes it, with the messages taken per day.
COUNTED_DAILY = T.StructType(DAILY.fields + [T.StructField("n_messages", T.LongType())])

# A daily row with its rolling indicators and the breakout flag.
SCORED = T.StructType(
    DAILY.fields
    + [
        T.StructField("oc_20d_mean", T.DoubleType()),
        T.StructField("oc_perc_20d_mean", T.DoubleType()),
        T.StructField("maxoc_prev10d", T.DoubleType()),
        T.StructField("vol_20d_mean", T.DoubleType()),
        T.StructField("vol_perc_20d_mean", T.DoubleType()),
        T.StructField("breakout", T.BooleanType()),
    ]
)
SCORED_COLUMNS = [f.name for f in SCORED.fields]

# The JSON bar message as published per ticker topic. Volume is decoded as a
# double because producers write it as a decimal or in exponent form.
BAR_MESSAGE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("openv", T.DoubleType()),
        T.StructField("highv", T.DoubleType()),
        T.StructField("lowv", T.DoubleType()),
        T.StructField("closev", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

# A raw message as it sits on a topic (or in a file standing in for one).
RAW_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# A decoded message: bar fields plus its position on the topic.
DECODED_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("openv", T.DoubleType()),
        T.StructField("highv", T.DoubleType()),
        T.StructField("lowv", T.DoubleType()),
        T.StructField("closev", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

# A page of the bar-download service: epoch-second bars.
VENDOR_BAR = T.StructType(
    [
        T.StructField("t", T.LongType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]
)

# The instrument lookup record.
TICKER_INFO_FIELDS = [
    "ticker",
    "currency",
    "security",
    "mic",
    "asset_type",
    "cik",
    "composite_figi",
    "share_figi",
    "lei",
]
TICKER_INFO = T.StructType([T.StructField(n, T.StringType()) for n in TICKER_INFO_FIELDS])
