"""Results that no single SQL statement fixes, against plain versions of them."""

from __future__ import annotations

import bisect
import datetime as dt
import json
import os
from collections import Counter

import duckdb
import pytest
import regex
from pyspark.sql import functions as F

from postmood.operators import training as tr
from postmood.operators.envelope import POSITION
from postmood.plans import cleaning, feed, jobs
from postmood.plans.scoring import labelled_corpus
from postmood.plans.sql import fits_sql, normalize_sql
from postmood.schemas import PREDICTED_POSTS, TOPIC_MESSAGE
from postmood.sources.corpus_csv import parse_corpus_files
from postmood.sources.tables import ParquetTable
from postmood.sources.topic import FileTopic
from postmood.streaming import ingest as st

ONE_ROUND = tr.TrainConfig(max_rounds=1)


def normalized_posts(tables, where="text IS NOT NULL"):
    return f"(SELECT text FROM (SELECT {normalize_sql('text')} AS text FROM '{tables}/raw_posts.parquet') WHERE {where})"


def test_length_quantiles_have_about_their_rank(spark, tables):
    lengths = sorted(n for (n,) in duckdb.sql(f"SELECT length(text) FROM {normalized_posts(tables)}").fetchall())
    got = {r["p"]: r["value"] for r in cleaning.cleaned_length_quantiles(spark, tables).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999] and list(got.values()) == sorted(got.values())
    for p, value in got.items():
        first, last = bisect.bisect_left(lengths, value) + 1, bisect.bisect_right(lengths, value)
        assert first <= last and first - 0.01 * len(lengths) <= p * len(lengths) <= last + 0.01 * len(lengths)


def test_estimate_of_distinct_texts(spark, tables):
    kept, distinct = duckdb.sql(f"SELECT count(*), count(DISTINCT text) FROM {normalized_posts(tables, fits_sql('text'))}").fetchall()[0]
    got = cleaning.distinct_text_estimate(spark, tables).collect()
    assert len(got) == 1 and got[0]["kept_rows"] == kept
    assert got[0]["distinct_texts"] == pytest.approx(distinct, rel=0.05)


def about_bitcoin(value) -> bool:
    try:
        data = json.loads(bytes(value).decode("utf-8", "replace"))["data"]
        text, lang = data["text"], data["lang"]
    except (ValueError, KeyError, TypeError):
        return False
    return lang == "en" and isinstance(text, str) and "bitcoin" in regex.findall(r"[\p{L}\p{Nd}_]+", text.lower())


def test_collected_payloads_are_published_unchanged(spark, tables, scratch_dir):
    messages = spark.read.schema(TOPIC_MESSAGE).parquet(f"{tables}/feed_messages.parquet")
    posts = FileTopic(os.path.join(scratch_dir, "posts"))
    feed.collect_feed(spark, messages, posts)
    got = posts.read(spark).collect()
    want = Counter(bytes(r["value"]) for r in messages.collect() if r["value"] is not None and about_bitcoin(r["value"]))
    assert want and Counter(bytes(r["value"]) for r in got) == want
    assert {r["key"] for r in got} == {None} and len({tuple(r[c] for c in POSITION) for r in got}) == len(got)


def test_hourly_counts_include_late_and_repeated_posts(spark, tables, scratch_dir):
    messages = spark.read.schema(TOPIC_MESSAGE).parquet(f"{tables}/feed_messages.parquet")
    topic = FileTopic(os.path.join(scratch_dir, "topic"), max_files_per_trigger=1)
    hourly, checkpoint = st.BatchTable(os.path.join(scratch_dir, "hourly")), os.path.join(scratch_dir, "checkpoint")
    for late in (False, True):  # the older half arrives last
        old = F.col("offset") % 2 == 0
        messages.where(old if late else ~old).repartition(1).write.mode("append").parquet(topic.path)
        st.run_to_end(st.start_hourly_sentiment(spark, topic, hourly, checkpoint, trigger="availableNow"))
    want = {}
    for r in st.clean_score_rows(messages).select("timestamp", "sentiment").collect():
        n = want.setdefault(r["timestamp"].replace(minute=0, second=0, microsecond=0), [0, 0, 0])
        n[0] += 1
        n[2 - r["sentiment"]] += 1
    assert {r["hour"]: [r["rows"], r["positive"], r["negative"]] for r in hourly.read_latest(spark).collect()} == want


def copied(spark, tables, name, scratch_dir) -> ParquetTable:
    table = ParquetTable(os.path.join(scratch_dir, name))
    table.append(spark.read.parquet(f"{tables}/{name}.parquet"))
    return table


def test_the_latest_or_a_named_model_scores(spark, tables, scratch_dir):
    models, corpus = os.path.join(scratch_dir, "models"), labelled_corpus(spark, tables)
    right = jobs.train_and_evaluate(spark, corpus, os.path.join(scratch_dir, "right"), ONE_ROUND).model
    turned = corpus.withColumn("label", 1 - F.col("label"))
    wrong = jobs.train_and_evaluate(spark, turned, os.path.join(scratch_dir, "wrong"), ONE_ROUND).model
    tr.save_model(wrong, models, dt.date(2021, 12, 31))
    tr.save_model(right, models, dt.date(2022, 1, 1))
    processed = ParquetTable(f"{tables}/processed_posts.parquet")
    for version, model in ((None, right), ("sentiment_model_2021-12-31", wrong)):
        predicted = copied(spark, tables, "predicted_posts", os.path.join(scratch_dir, str(version)))
        known = {r["id"] for r in predicted.read(spark).select("id").collect()}
        got = jobs.incremental_score(spark, processed, predicted, models_dir=models, version=version)
        want = tr.PipelineScorer(model).classify(processed.read(spark)).select(*PREDICTED_POSTS.fieldNames()).collect()
        want = Counter(tuple(r) for r in want if r["id"] not in known)
        assert want and Counter(map(tuple, got.collect())) == want


def test_refresh_with_retraining_scores_with_the_new_model(spark, tables, scratch_dir):
    raw, processed, predicted = (copied(spark, tables, n, scratch_dir) for n in ("raw_posts", "processed_posts", "predicted_posts"))
    before, models = predicted.read(spark).count(), os.path.join(scratch_dir, "models")
    corpus = parse_corpus_files(spark.read.parquet(f"{tables}/corpus_files.parquet"))
    training = ParquetTable(os.path.join(scratch_dir, "training"))
    got = jobs.refresh(spark, raw, processed, predicted, retrain=True, corpus=corpus, training=training, models_dir=models, cfg=ONE_ROUND)
    assert os.listdir(models) == [tr.model_version()]
    again = tr.PipelineScorer(tr.load_model(spark, models)).classify(got.drop("sentiment")).select(*got.columns)
    assert got.count() and Counter(map(tuple, got.collect())) == Counter(map(tuple, again.collect()))
    everything = ParquetTable(predicted.path).read(spark)
    assert everything.count() == before + got.count()
    assert ParquetTable(processed.path).read(spark).join(everything, "id", "left_anti").where("id IS NOT NULL").count() == 0
