"""Declared schemas for every relation the jobs read or write.

Nothing is inferred: each table, payload and CSV file is read against one of
these types, so a changed upstream layout fails loudly instead of silently
reshaping the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One message of the post topic, as a broker (or a folder of topic files) keeps it.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The JSON envelope of a feed payload.  Only the members the jobs use are
# declared, which keeps the JSON parser from materialising anything else.
_ENVELOPE_MEMBERS = "id VARIANT, text STRING, lang VARIANT, created_at VARIANT"
# A payload and the end mark that follows it while it is parsed.
ENVELOPE_AND_END = f"ARRAY<STRUCT<data: STRUCT<{_ENVELOPE_MEMBERS}>, end: STRING>>"
# The same with the post's author.
AUTHORED_AND_END = f"ARRAY<STRUCT<data: STRUCT<{_ENVELOPE_MEMBERS}, author_id VARIANT>, end: STRING>>"

# Posts as the raw table keeps them.
RAW_POSTS = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("author_id", T.LongType()),
    ]
)

# Raw rows written by the ingest stream: one per topic message, traceable to it.
INGESTED_POSTS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("lang", T.StringType()),
    ]
)

# A post as one message delivered it, with that message's place in the topic.
DELIVERED_POSTS = T.StructType(
    RAW_POSTS.fields
    + [
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# Cleaned posts, in the column order the cleaning job writes.
PROCESSED_POSTS = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Scored posts.
PREDICTED_POSTS = T.StructType(PROCESSED_POSTS.fields + [T.StructField("sentiment", T.LongType())])

# The labelled corpus, typed as its six CSV columns.
CORPUS_ROWS = T.StructType(
    [
        T.StructField("label", T.IntegerType()),
        T.StructField("time", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# Raw corpus CSV files held as rows.
CORPUS_FILES = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("body", T.BinaryType())]
)

# Records of corpus files that could not be read as six typed fields.
CORPUS_QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("fields", T.IntegerType()),
        T.StructField("record", T.StringType()),
    ]
)

# The training table.
TRAINING = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("text", T.StringType())])

FILTER_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("tag", T.StringType()),
    ]
)

WORDPIECE_VOCAB = T.StructType(
    [T.StructField("token_id", T.IntegerType()), T.StructField("piece", T.StringType())]
)

# Topic messages set aside because their payload yields no post text.
QUARANTINED_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)

METRICS = T.StructType(
    [
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
    ]
)
