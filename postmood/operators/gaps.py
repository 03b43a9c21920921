"""Each post's previous one by the same author."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: An author's posts are dealt by such spans of time, in seconds.
SPAN = 3600


def author_gaps(posts: DataFrame, span: int = SPAN) -> DataFrame:
    """author_id, id, timestamp, previous_id and gap_seconds of every post.

    The previous post is the author's latest one strictly before, and of those
    the one with the largest id.  Posts without id, timestamp or author don't
    count, and rows equal in these three are one post.

    One author may hold much of the table, so posts are compared within an hour
    of their author's.  Only the first moment of each hour looks further back:
    to the last post of the author's previous busy hour, found among one row per
    author and hour."""
    named = posts.select("author_id", "id", "timestamp").where("author_id IS NOT NULL AND id IS NOT NULL AND timestamp IS NOT NULL")
    at = F.unix_micros("timestamp")
    dealt = named.distinct().withColumn("at", at).withColumn("span", F.floor(at / (span * 1_000_000)).cast("bigint"))
    last = F.struct("at", "id")
    earlier = Window.partitionBy("author_id", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    by_span = Window.partitionBy("author_id").orderBy("span")
    ends = named.select("author_id", at.alias("at"), "id").groupBy("author_id", F.floor(F.col("at") / (span * 1_000_000)).cast("bigint").alias("span")).agg(F.max(last).alias("end"))
    ends = ends.select("author_id", "span", F.lag("end").over(by_span).alias("before"))
    found = dealt.withColumn("inside", F.max(last).over(earlier)).join(ends, ["author_id", "span"], "left")
    previous = F.coalesce("inside", "before")
    return found.select(
        "author_id", "id", "timestamp", previous["id"].alias("previous_id"), ((F.col("at") - previous["at"]) / 1_000_000).alias("gap_seconds")
    )
