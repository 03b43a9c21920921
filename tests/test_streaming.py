"""The ingest stream: stream equals batch, restarts and replays add nothing."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from postmood.operators import envelope
from postmood.schemas import TOPIC_MESSAGE
from postmood.sources.tables import TableFolder
from postmood.sources.topic import FileTopic
from postmood.streaming import ingest as st


def _write_topic_part(spark, tables, path, lo, hi):
    msgs = TableFolder(tables).read(spark, "feed_messages", TOPIC_MESSAGE)
    part = msgs.where((F.col("partition") >= lo) & (F.col("partition") < hi))
    part.repartition(2).write.mode("append").parquet(path)


def _batch_ingest(spark, tables):
    msgs = TableFolder(tables).read(spark, "feed_messages", TOPIC_MESSAGE)
    return st.ingest_rows(msgs).select(*st.INGEST_COLUMNS)


def test_stream_equals_batch_and_restart_adds_nothing(spark, tables, scratch_dir):
    topic = FileTopic(os.path.join(scratch_dir, "topic"), max_files_per_trigger=1)
    raw = st.BatchTable(os.path.join(scratch_dir, "raw"))
    quarantine = st.BatchTable(os.path.join(scratch_dir, "quarantine"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    _write_topic_part(spark, tables, topic.path, 0, 2)
    st.run_to_end(st.start_ingest(spark, topic, raw, ckpt, quarantine=quarantine, trigger="availableNow"))
    first = raw.read(spark, st.INGEST_COLUMNS).count()
    _write_topic_part(spark, tables, topic.path, 2, 100)
    st.run_to_end(st.start_ingest(spark, topic, raw, ckpt, quarantine=quarantine, trigger="availableNow"))
    st.run_to_end(st.start_ingest(spark, topic, raw, ckpt, quarantine=quarantine, trigger="availableNow"))
    streamed = raw.read(spark, st.INGEST_COLUMNS)
    batch = _batch_ingest(spark, tables)
    assert 0 < first < streamed.count()
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    msgs = TableFolder(tables).read(spark, "feed_messages", TOPIC_MESSAGE)
    q = quarantine.read(spark, ["topic", "partition", "offset", "value"])
    assert q.exceptAll(envelope.quarantine(msgs)).count() == 0
    assert envelope.quarantine(msgs).exceptAll(q).count() == 0


def test_replayed_batch_replaces_itself(spark, tables, scratch_dir):
    raw = st.BatchTable(os.path.join(scratch_dir, "raw"))
    rows = _batch_ingest(spark, tables)
    raw.write_batch(rows, 0)
    raw.write_batch(rows, 0)
    assert raw.read(spark, st.INGEST_COLUMNS).count() == rows.count()


def test_streams_add_to_a_table_that_holds_rows(spark, tables, scratch_dir):
    topic = FileTopic(os.path.join(scratch_dir, "topic"))
    raw = st.BatchTable(os.path.join(scratch_dir, "raw"))
    _write_topic_part(spark, tables, topic.path, 0, 1)
    rows = _batch_ingest(spark, tables).limit(5)
    rows.write.parquet(raw.path)
    for checkpoint in ("first", "second"):
        st.run_to_end(st.start_ingest(spark, topic, raw, os.path.join(scratch_dir, checkpoint), trigger="availableNow"))
    assert raw.read(spark).count() == 5 + 2 * topic.read(spark).count()


def test_streamed_rule_matches_follow_the_rules(spark, tables, scratch_dir):
    topic = FileTopic(os.path.join(scratch_dir, "topic"), max_files_per_trigger=1)
    _write_topic_part(spark, tables, topic.path, 0, 100)
    rules = TableFolder(tables).read(spark, "filter_rules")
    matches = st.BatchTable(os.path.join(scratch_dir, "matches"))
    for _ in range(2):
        st.run_to_end(st.start_rule_match(spark, topic, rules, matches, os.path.join(scratch_dir, "ckpt"), trigger="availableNow"))
    got = sorted((r.partition, r.offset, r.rule_id) for r in matches.read(spark).collect())
    want = []
    for m in envelope.identify(topic.read(spark)).collect():
        tokens = {t.lower() for t in re.findall(r"[^\W]+", m.text or "")}
        want += [(m.partition, m.offset, r.rule_id) for r in rules.collect()
                 if r.keyword.lower() in tokens and r.lang in (None, m.lang)]
    assert want and got == sorted(want)


def test_latest_snapshot_passes_over_an_unfinished_one(spark, scratch_dir):
    table = st.BatchTable(os.path.join(scratch_dir, "snapshots"))
    for k in (9, 10):
        table.write_batch(spark.range(k), k)
    os.makedirs(os.path.join(table.path, "batch", "11", "_temporary"))
    assert table.read_latest(spark).count() == 10


def test_clean_score_stream_rows(spark, tables, scratch_dir):
    topic = FileTopic(os.path.join(scratch_dir, "topic"), max_files_per_trigger=1)
    _write_topic_part(spark, tables, topic.path, 0, 100)
    out = st.BatchTable(os.path.join(scratch_dir, "pred"))
    st.run_to_end(st.start_clean_score(spark, topic, out, os.path.join(scratch_dir, "ckpt"), trigger="availableNow"))
    got = out.read(spark, ["topic", "partition", "offset", "text", "id", "timestamp", "sentiment"])
    msgs = TableFolder(tables).read(spark, "feed_messages", TOPIC_MESSAGE)
    want = st.clean_score_rows(msgs)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where(F.length("text") > 280).count() == 0
