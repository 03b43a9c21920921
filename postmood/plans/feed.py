"""Batch views of the post topic: decoding, identity and quarantine.

These read the topic's retained messages as a table (``feed_messages``) and
apply exactly the per-message logic the ingest stream applies, so an operator
can inspect what the stream would write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators import envelope
from postmood.schemas import TOPIC_MESSAGE
from postmood.sources.tables import TableFolder
from postmood.sources.topic import Topic


def messages(spark: SparkSession, tables: str) -> DataFrame:
    return TableFolder(tables).read(spark, "feed_messages", TOPIC_MESSAGE)


def message_texts(spark, tables):
    """Each message's post text from its JSON envelope; bad payloads give NULL."""
    return envelope.parse_envelope(messages(spark, tables))


def message_identity(spark, tables):
    """Each message's stable post id, creation time and language."""
    return envelope.row_identity(messages(spark, tables))


def unreadable_messages(spark, tables):
    """Messages whose payload yields no post text, bytes unchanged."""
    return envelope.quarantine(messages(spark, tables))


def decoded_values(spark, tables):
    """Each message value decoded as UTF-8 (invalid bytes become U+FFFD)."""
    m = messages(spark, tables)
    return m.select(*envelope.POSITION, envelope.decode_value(F.col("value")).alias("value"))


def collect_feed(spark: SparkSession, feed: DataFrame, topic: Topic, keyword: str = "bitcoin",
                 language: str | None = "en") -> DataFrame:
    """Publish the feed payloads that match the rule to ``topic``, unchanged
    and without a key; returns the published messages."""
    hits = envelope.matching_messages(feed, keyword, language)
    topic.publish(hits)
    return hits.select(*envelope.POSITION, F.lit(None).cast("binary").alias("key"), "value")
