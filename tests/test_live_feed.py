"""Streams that publish, report and write to a database: whole, once, and after a restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from postmood.operators.envelope import matching_messages
from postmood.schemas import TOPIC_MESSAGE
from postmood.sources.tables import batch_statements
from postmood.sources.topic import FileTopic
from postmood.streaming import ingest as st
from postmood.streaming import mood


def forget_last_batch(checkpoint: str) -> None:
    """Undo the record of the last batch, as if the stream had died before it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))


def test_publishing_stream_equals_the_batch_and_survives_a_crash(spark, tables, scratch_dir):
    messages = spark.read.schema(TOPIC_MESSAGE).parquet(f"{tables}/feed_messages.parquet")
    feed = FileTopic(os.path.join(scratch_dir, "feed"), max_files_per_trigger=1)
    posts, checkpoint = FileTopic(os.path.join(scratch_dir, "posts")), os.path.join(scratch_dir, "checkpoint")
    for k in range(2):
        messages.where(F.col("partition") % 2 == k).repartition(2).write.mode("append").parquet(feed.path)
        st.run_to_end(st.start_collect(spark, feed, posts, checkpoint, trigger="availableNow"))
        forget_last_batch(checkpoint)
    st.run_to_end(st.start_collect(spark, feed, posts, checkpoint, trigger="availableNow"))
    got = posts.read(spark).select("key", "value").collect()
    assert {r["key"] for r in got} == {None}
    assert Counter(bytes(r["value"]) for r in got) == Counter(bytes(r["value"]) for r in matching_messages(messages).collect())


def test_database_batches_are_added_once():
    con = duckdb.connect()
    con.execute("CREATE TABLE posts (id BIGINT, text VARCHAR, author BIGINT); INSERT INTO posts VALUES (1, 'old', 5)")
    con.execute("CREATE TABLE posts_batches (stream VARCHAR, batch BIGINT, PRIMARY KEY (stream, batch))")
    con.execute("CREATE TABLE posts_s1 AS SELECT 2::BIGINT AS id, 'new' AS text")
    record, copy = batch_statements("posts", "posts_s1", ["text", "id"])
    for batch in (0, 0, 1):
        con.begin()
        try:
            con.execute(record, ["s1", batch])
            con.execute(copy)
            con.commit()
        except duckdb.ConstraintException:
            con.rollback()
    assert con.execute("SELECT * FROM posts ORDER BY id").fetchall() == [(1, "old", 5), (2, "new", None), (2, "new", None)]


def invented_feed() -> list[tuple]:
    """Made-up messages over nine days with a sudden turn, late and early posts."""
    draw, rows = random.Random(8), []
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    for k in range(4000):
        broker = start + dt.timedelta(minutes=3.3 * k)
        late = draw.choice([0, 0, 0, 1, 30, 47, 49, 60, -2])
        post = (broker - dt.timedelta(hours=late)).replace(microsecond=0)
        glad = draw.random() < (0.9 if post.day == 5 and post.hour < 3 else 0.3)
        data = {"id": str(k), "text": "hi hi" if glad else "aha", "created_at": post.strftime("%Y-%m-%dT%H:%M:%S.000Z")}
        rows.append(("posts", 0, k, broker, None, json.dumps({"data": data}).encode()))
    return rows


def plain_turns(rows: list[tuple]) -> list[tuple]:
    hours: dict[dt.datetime, list[int]] = {}
    for *_, broker, _, value in rows:
        data = json.loads(value)["data"]
        post = dt.datetime.fromisoformat(data["created_at"])
        if broker - post <= dt.timedelta(hours=48):
            hours.setdefault(post.replace(minute=0, second=0), []).append(data["text"] == "hi hi")
    newest, found = max(r[3] for r in rows), []
    for hour, own in hours.items():
        before = [p for k in range(1, 25) for p in hours.get(hour - dt.timedelta(hours=k), [])]
        if before and hour + dt.timedelta(hours=49) <= newest:
            share, usual = sum(own) / len(own), sum(before) / len(before)
            if (share - usual) ** 2 * len(own) > 3.84 * usual * (1 - usual):
                found.append((hour.replace(tzinfo=None), len(own), pytest.approx(share), pytest.approx(usual)))
    return sorted(found, key=lambda t: t[0])


@pytest.mark.parametrize("cuts", [[4000], [700, 2100, 2150, 4000]])
def test_mood_turns_do_not_depend_on_batches_or_crashes(spark, scratch_dir, cuts):
    rows = invented_feed()
    topic = FileTopic(os.path.join(scratch_dir, "topic"))
    turns, counts = st.BatchTable(os.path.join(scratch_dir, "turns")), st.BatchTable(os.path.join(scratch_dir, "counts"))
    checkpoint, done = os.path.join(scratch_dir, "checkpoint"), 0
    for cut in cuts:
        spark.createDataFrame(rows[done:cut], TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(topic.path)
        done = cut
        st.run_to_end(mood.start_mood_turns(spark, topic, turns, counts, checkpoint, trigger="availableNow"))
        forget_last_batch(checkpoint)
    st.run_to_end(mood.start_mood_turns(spark, topic, turns, counts, checkpoint, trigger="availableNow"))
    got = sorted((r["hour"].replace(tzinfo=None), r["rows"], r["positive_share"], r["baseline_share"]) for r in turns.read(spark).collect())
    want = plain_turns(rows)
    assert len(want) > 3 and got == want
    assert counts.read_latest(spark).count() < 90
