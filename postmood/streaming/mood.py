"""Sudden turns of mood, reported while the topic streams.

An hour of posts is compared with the 24 hours before it as soon as it is
complete.  Posts may reach the topic up to 48 hours late, so an hour closes when
the topic has moved on that far.  Until then its counts are kept, and those of
the day before it: a few dozen rows, however long the stream runs.

Counting is done by Spark, and only counts by hour come to the driver.  Each
micro-batch leaves its reports and the counts to go on from in folders of its own.
A batch that is run again starts from the same counts, and replaces its reports.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postmood.functions import text as tx
from postmood.functions.scoring import fixed_sentiment, utc_hour
from postmood.operators.envelope import identify
from postmood.operators.model import Scorer
from postmood.sources.tables import path_exists
from postmood.sources.topic import Topic
from postmood.streaming.ingest import BatchTable, query_id, start_batches

HOUR = 3600
#: Hours that a post may be late, and hours that a baseline covers.
LATENESS, BASELINE = 48, 24
#: How far a share must lie from the baseline: 1.96 deviations, squared.
CHI_SQUARE = 3.84

TURNS = "hour timestamp, rows long, positive_share double, baseline_share double"
COUNTS = "hour long, rows long, positive long, clock double"


@dataclass
class OpenHours:
    """Posts and positive posts by hour (Unix seconds), and the newest broker time read."""

    counts: dict[int, tuple[int, int]] = field(default_factory=dict)
    clock: float = float("-inf")

    def closed(self, hour: int) -> bool:
        return hour + (1 + LATENESS) * HOUR <= self.clock

    def advance(self, batch: dict[int, tuple[int, int]], clock: float) -> list[tuple[int, int, float, float]]:
        """Add a batch; returns the hours that it closes and whose mood turned:
        hour, posts, positive share and that of the day before."""
        for hour, (rows, positive) in batch.items():
            if not self.closed(hour):  # a closed hour is never revised
                had = self.counts.get(hour, (0, 0))
                self.counts[hour] = (had[0] + rows, had[1] + positive)
        pending = [h for h in self.counts if not self.closed(h)]
        self.clock = max(self.clock, clock)
        turns = []
        for hour in sorted(h for h in pending if self.closed(h)):
            rows, positive = self.counts[hour]
            before = [self.counts.get(hour - k * HOUR, (0, 0)) for k in range(1, BASELINE + 1)]
            total = sum(n for n, _ in before)
            if total:
                share, usual = positive / rows, sum(p for _, p in before) / total
                if (share - usual) ** 2 * rows > CHI_SQUARE * usual * (1 - usual):
                    turns.append((hour, rows, share, usual))
        self.counts = {h: c for h, c in self.counts.items() if not self.closed(h + BASELINE * HOUR)}
        return turns


def hourly_posts(messages: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Scored posts of ``messages`` by hour (Unix seconds), late ones left out."""
    posts = identify(messages).where(F.unix_micros("broker_ts") - F.unix_micros("timestamp") <= LATENESS * HOUR * 1_000_000)
    cleaned = tx.scrub_then_normalize_frame(posts.select("text", "timestamp"))
    scored = scorer.classify(cleaned) if scorer else cleaned.withColumn("sentiment", fixed_sentiment(F.col("text")))
    return scored.groupBy(F.unix_seconds(utc_hour(F.col("timestamp"))).alias("hour")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("sentiment") == 1).alias("positive")
    )


def _hours_before(spark: SparkSession, counts: BatchTable, query: str, batch_id: int) -> OpenHours:
    folder = f"{counts.path.rstrip('/')}/{query}/{batch_id - 1}"
    if not path_exists(spark, folder):
        return OpenHours()
    rows = spark.read.schema(COUNTS).parquet(folder).collect()
    return OpenHours({r["hour"]: (r["rows"], r["positive"]) for r in rows if r["hour"] is not None}, rows[0]["clock"])


def start_mood_turns(spark: SparkSession, topic: Topic, turns: BatchTable, counts: BatchTable, checkpoint: str,
                     scorer: Scorer | None = None, trigger: str | None = None, processing_time: str | None = None,
                     name: str = "mood_turns") -> StreamingQuery:
    """Report each hour whose positive share departs clearly from the day before.

    The topic must arrive in order of broker time.  ``turns`` gets a row (hour,
    rows, positive_share, baseline_share) once such an hour closes, and never
    another for the same hour; ``counts`` keeps what the next batch goes on from."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        query = query_id(spark, checkpoint)
        open_hours = _hours_before(spark, counts, query, batch_id)
        by_hour = {r["hour"]: (r["rows"], r["positive"]) for r in hourly_posts(batch, scorer).collect()}
        newest = batch.agg(F.max(F.unix_micros("broker_ts"))).first()[0]
        found = open_hours.advance(by_hour, float("-inf") if newest is None else newest / 1_000_000)
        reported = [(dt.datetime.fromtimestamp(hour, dt.timezone.utc), *rest) for hour, *rest in found]
        turns.write_batch(spark.createDataFrame(reported, TURNS).coalesce(1), batch_id, query)
        # The row without an hour carries the clock when no hour is open.
        kept = [(None, 0, 0, open_hours.clock), *((h, *c, open_hours.clock) for h, c in open_hours.counts.items())]
        counts.write_batch(spark.createDataFrame(kept, COUNTS).coalesce(1), batch_id, query)

    return start_batches(topic.read_stream(spark), name, checkpoint, handle, trigger, processing_time)
