"""Schemas and column orders of the data model."""

from pyspark.sql import types as T

# A record of the position topic, as a message-log reader returns it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# Customer profiles: read by position, every field text.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("customerId", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("income", T.StringType()),
        T.StructField("spendingScore", T.StringType()),
    ]
)
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]
PROFILE_VALUES = PROFILE_COLUMNS[1:]

# A parsed position: the three payload fields and the key, all text.
POSITION_COLUMNS = ["customerId", "xCoordinate", "yCoordinate", "clientTimestamp"]

# Position joined with its profile, then the category: the published record.
ENRICHED_COLUMNS = POSITION_COLUMNS + PROFILE_VALUES
RECOMMENDATION_COLUMNS = ENRICHED_COLUMNS + ["productCategory"]

# Profile change feed (after-images).
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("income", T.StringType()),
        T.StructField("spendingScore", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)
CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]

# Tracker network readings, before they are published as messages.
READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("observed_at", T.TimestampType()),
    ]
)

# Keyed output message.
KEYED_MESSAGE_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)
