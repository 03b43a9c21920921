"""A table with one current row per post, kept up to date by a stream.

Posts are delivered again when they are edited.  Rewriting the table for each
micro-batch would cost far more than the batch, so the table has two halves:

* ``changes``: the posts of recent batches, each batch in a part of its own;
* ``base``: one row per post, from all batches before.

Readers put both together and take each post's newest delivery.  When the changes
have grown to a quarter of the base, they are merged into it, so all merging
together writes a few times what the stream delivers.

The newest of a set of deliveries stays the same if one of them is counted twice.
So it doesn't matter that a merge changes first the base and then the changes, and
a merge that was stopped between the two is simply done again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postmood.operators.envelope import delivered_posts, newest_deliveries
from postmood.schemas import DELIVERED_POSTS
from postmood.sources.topic import Topic
from postmood.sources.versions import Version, VersionedTable
from postmood.streaming.ingest import query_id, start_batches

MERGE_SHARE = 0.25


def _bytes(version: Version) -> int:
    return sum(part.bytes for part in version.parts.values())


@dataclass(frozen=True)
class LatestPosts:
    """The table; one stream at a time may write to it."""

    path: str
    merge_share: float = MERGE_SHARE

    @property
    def base(self) -> VersionedTable:
        return VersionedTable(f"{self.path}/base", DELIVERED_POSTS)

    @property
    def changes(self) -> VersionedTable:
        return VersionedTable(f"{self.path}/changes", DELIVERED_POSTS)

    def write_batch(self, posts: DataFrame, batch_id: int, query_id: str = "batch") -> None:
        """Add a micro-batch of delivered posts, at most once."""
        spark = posts.sparkSession
        self.changes.write_batch(newest_deliveries(posts), batch_id, query_id)
        if _bytes(self.changes.current(spark)) > self.merge_share * _bytes(self.base.current(spark)):
            self.merge(spark)

    def merge(self, spark: SparkSession) -> None:
        """Move all changes to the base."""
        changes, base = self.changes.current(spark), self.base.current(spark)
        self.base.replace(self._together(spark, changes, base), since=base)
        self.changes.swap(self.changes.read(spark).limit(0), changes.parts)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per post, with the columns of DELIVERED_POSTS."""
        # In this order: what leaves the changes later is still listed here, and
        # what has left them before is in the base.
        changes = self.changes.current(spark)
        return self._together(spark, changes, self.base.current(spark))

    def _together(self, spark: SparkSession, changes: Version, base: Version) -> DataFrame:
        """Only posts with changes are compared; the rest of the base is passed on."""
        new = newest_deliveries(self.changes.read(spark, version=changes))
        old, ids = self.base.read(spark, version=base), new.select("id")
        changed = old.join(ids, "id", "left_semi").select(*old.columns)
        same = old.join(ids, "id", "left_anti").select(*old.columns)
        return same.unionByName(newest_deliveries(new.unionByName(changed)))


def start_latest_posts(spark: SparkSession, topic: Topic, latest: LatestPosts, checkpoint: str,
                       trigger: str | None = None, processing_time: str | None = None,
                       name: str = "latest_posts") -> StreamingQuery:
    """Keep ``latest`` up to date with the topic.

    Messages without a post id of their own or without a text change nothing.  A
    message that is read late never replaces a newer one."""
    posts = delivered_posts(topic.read_stream(spark))

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest.write_batch(batch, batch_id, query_id(spark, checkpoint))

    return start_batches(posts, name, checkpoint, handle, trigger, processing_time)
