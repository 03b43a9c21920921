"""Structured Streaming jobs over the post topic.

The ingest stream reads the topic from the earliest offset, decodes each
message (``postmood.operators.envelope``), scrubs its text and appends one row
per message to the raw table.  The stream is stateless per message, so its
result does not depend on how it is cut into micro-batches.

Exactly-once output comes from two pieces:

* the checkpoint records which offsets each batch covers, so a restart
  resumes where the stream stopped and a batch that was written but not yet
  recorded as done is re-run with the same batch id and the same messages;
* the batch sink writes each batch into its own folder with overwrite, named
  for the query's id and the batch's number, so re-running a batch replaces its
  earlier output instead of adding to it.  The id stays with the checkpoint: a
  stream with a new one adds to the table and leaves earlier rows alone.
  Writing is proportional to the batch, never to the table.

Side outputs (the quarantine of unreadable payloads) are written by the same
``foreachBatch`` call, from one cached copy of the batch.  The copy holds a
message's payload only where it goes to the quarantine.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postmood.functions import text as tx
from postmood.functions.scoring import fixed_sentiment, utc_hour
from postmood.operators.envelope import POSITION, identify, matching_messages
from postmood.operators.model import Scorer
from postmood.operators.rules import rule_match
from postmood.schemas import INGESTED_POSTS
from postmood.sources.tables import JdbcTable, ParquetTable, newest_file
from postmood.sources.topic import Topic
from postmood.sources.versions import VersionedTable

INGEST_COLUMNS = INGESTED_POSTS.fieldNames()


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table written one micro-batch folder at a time.

    It may already hold rows, in files of its own or from other streams."""

    path: str

    def write_batch(self, df: DataFrame, batch_id: int, query_id: str = "batch") -> None:
        df.write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/{query_id}/{batch_id}")

    def read(self, spark: SparkSession, columns: list[str] | None = None) -> DataFrame:
        df = ParquetTable(self.path).read(spark)
        return df.select(*columns) if columns else df

    def read_latest(self, spark: SparkSession) -> DataFrame:
        """Only the batch finished last, for tables holding full snapshots.
        A batch that is still being written is passed over."""
        finished = newest_file(spark, f"{self.path.rstrip('/')}/*/*/_SUCCESS")
        if finished is None:
            raise FileNotFoundError(f"no batch written under {self.path}")
        return spark.read.parquet(finished.rpartition("/")[0])


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps as long as its checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def ingest_rows(messages: DataFrame) -> DataFrame:
    """One raw row per message: position, scrubbed text, id, timestamp, lang.

    The original ``value`` is kept for side outputs."""
    ident = identify(messages)
    return ident.select(
        *POSITION,
        tx.scrub_noise(F.col("text")).alias("text"),
        "id",
        "timestamp",
        "lang",
        "value",
        F.col("text").alias("raw_text"),
    )


def rule_ingest_rows(messages: DataFrame, keyword: str, language: str | None) -> DataFrame:
    """Ingest rows of messages whose unscrubbed text and language match the rule."""
    rows = ingest_rows(messages)
    return rows.where(tx.matches_rule(F.col("raw_text"), F.col("lang"), keyword, language))


def clean_score_rows(messages: DataFrame, scorer: Scorer | None = None,
                     max_chars: int = tx.MAX_CHARS) -> DataFrame:
    """Ingest rows normalised (NULL or too long dropped) and scored."""
    rows = ingest_rows(messages).select(*POSITION, "text", "id", "timestamp")
    cleaned = tx.normalize_frame(rows, max_chars=max_chars)
    if scorer is None:
        return cleaned.withColumn("sentiment", fixed_sentiment(F.col("text")))
    return scorer.classify(cleaned)


def start_batches(df: DataFrame, name: str, checkpoint: str, handler, trigger: str | None,
                  processing_time: str | None) -> StreamingQuery:
    """Start a stream that hands each micro-batch of ``df`` to ``handler``."""
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if trigger == "availableNow":
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def start_ingest(spark: SparkSession, topic: Topic, raw: BatchTable | VersionedTable | JdbcTable, checkpoint: str,
                 quarantine: BatchTable | None = None, keyword: str | None = None,
                 language: str | None = None, trigger: str | None = None,
                 processing_time: str | None = None, name: str = "ingest_posts") -> StreamingQuery:
    """Start the ingest stream into ``raw``, a folder of batches, a table under
    version control or a database table.  With ``quarantine``, messages
    that yield no text are also written there, from the same stream.  With a
    ``keyword``, only messages matching the keyword rule are ingested.

    ``trigger="availableNow"`` processes everything retained at start in a
    bounded run and stops; a later run from the same checkpoint reads only
    newer messages."""
    messages = topic.read_stream(spark)
    rows = ingest_rows(messages) if keyword is None else rule_ingest_rows(messages, keyword, language)
    unreadable = F.col("raw_text").isNull()
    rows = rows.select(*INGEST_COLUMNS, unreadable.alias("unreadable"), F.when(unreadable, F.col("value")).alias("value"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if quarantine is None:
            raw.write_batch(batch.select(*INGEST_COLUMNS), batch_id, query_id(spark, checkpoint))
            return
        batch.persist()
        try:
            raw.write_batch(batch.select(*INGEST_COLUMNS), batch_id, query_id(spark, checkpoint))
            quarantine.write_batch(batch.where("unreadable").select(*POSITION, "value"), batch_id, query_id(spark, checkpoint))
        finally:
            batch.unpersist()

    return start_batches(rows, name, checkpoint, handle, trigger, processing_time)


def start_collect(spark: SparkSession, feed: Topic, posts: Topic, checkpoint: str, keyword: str = "bitcoin",
                  language: str | None = "en", trigger: str | None = None, processing_time: str | None = None,
                  name: str = "collect_feed") -> StreamingQuery:
    """Publish each payload of ``feed`` that matches the keyword rule to ``posts``
    as it arrives, byte for byte and without a key.

    A restart goes on after the last recorded batch.  A batch that was published
    but not recorded is published again to a broker, and not to a folder."""
    hits = matching_messages(feed.read_stream(spark), keyword, language)

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts.publish_batch(batch, batch_id, query_id(spark, checkpoint))

    return start_batches(hits, name, checkpoint, handle, trigger, processing_time)


def start_clean_score(spark: SparkSession, topic: Topic, predictions: BatchTable, checkpoint: str,
                      scorer: Scorer | None = None, trigger: str | None = None,
                      processing_time: str | None = None, name: str = "clean_score_posts") -> StreamingQuery:
    """Parse, scrub, normalise and score each message; append per micro-batch."""
    rows = clean_score_rows(topic.read_stream(spark), scorer)

    def handle(batch: DataFrame, batch_id: int) -> None:
        predictions.write_batch(batch, batch_id, query_id(spark, checkpoint))

    return start_batches(rows, name, checkpoint, handle, trigger, processing_time)


def rule_match_rows(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per message and rule that its unscrubbed text and language match."""
    return rule_match(identify(messages), rules).select(*POSITION, "rule_id", "tag", "id", "timestamp")


def start_rule_match(spark: SparkSession, topic: Topic, rules: DataFrame, matches: BatchTable, checkpoint: str,
                     trigger: str | None = None, processing_time: str | None = None,
                     name: str = "match_rules") -> StreamingQuery:
    """Tag each message with every filter rule it satisfies; append per micro-batch."""
    rows = rule_match_rows(topic.read_stream(spark), rules)

    def handle(batch: DataFrame, batch_id: int) -> None:
        matches.write_batch(batch, batch_id, query_id(spark, checkpoint))

    return start_batches(rows, name, checkpoint, handle, trigger, processing_time)


def hourly_counts(scored: DataFrame) -> DataFrame:
    """Running rows, positive and negative per UTC hour of the post time."""
    return scored.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("sentiment") == 1).alias("positive"),
        F.count_if(F.col("sentiment") == 0).alias("negative"),
    )


def start_hourly_sentiment(spark: SparkSession, topic: Topic, snapshots: BatchTable, checkpoint: str,
                           scorer: Scorer | None = None, trigger: str | None = None,
                           processing_time: str | None = None,
                           name: str = "hourly_sentiment") -> StreamingQuery:
    """Keep hourly counts over the whole stream, late posts included.

    There is no watermark: a post counts in its hour however late it comes.
    The state holds one row per hour seen, so it grows with the time span,
    not with the message count.  Each batch writes the whole (small) result
    as a new snapshot folder, so a failure mid-write never leaves readers
    without a complete result; ``BatchTable.read_latest`` reads the newest.
    """
    counts = hourly_counts(clean_score_rows(topic.read_stream(spark), scorer))

    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_batch(batch, batch_id, query_id(spark, checkpoint))

    w = (
        counts.writeStream.queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
    )
    if trigger == "availableNow":
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded run to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
