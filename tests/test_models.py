"""Tuning, continued training and models of the user's own."""

from __future__ import annotations

import os
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from postmood.functions import wordpiece as wp
from postmood.operators import training as tr
from postmood.operators import tuning
from postmood.operators.model import GivenModelScorer, padded_scores
from postmood.plans import jobs, scoring
from postmood.sources.tables import ParquetTable


@pytest.fixture(scope="module")
def corpus(spark, tables):
    return scoring.labelled_corpus(spark, tables)


def test_tuning_predicts_every_row_once_and_saves_the_winner(spark, corpus, scratch_dir):
    candidates = [tuning.Candidate(reg_param=100.0, max_iter=1), tuning.Candidate(reg_param=0.01, max_iter=10), tuning.Candidate(reg_param=0.01, max_iter=10)]
    report = tuning.tune_classifier(spark, corpus, candidates, scratch_dir)
    rows = report.candidates.orderBy("candidate").collect()
    assert {r["rows"] for r in rows} == {tr.two_class(corpus).count()}
    assert [r["best"] for r in rows] == [False, True, False] and rows[1]["accuracy"] == rows[2]["accuracy"] >= 0.8
    scorer = tr.PipelineScorer(tr.load_model(spark, scratch_dir))
    # Invented texts with only positive or only negative cue words.
    told = scorer.classify(spark.createDataFrame([("love it great",), ("hate it awful",)], "text string")).collect()
    assert [r["sentiment"] for r in told] == [1, 0]


def test_folds_follow_from_texts_alone(corpus):
    folds = corpus.select("text", tuning.fold(F.col("text")).alias("fold"))
    assert folds.groupBy("text").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    shares = [r["count"] for r in folds.distinct().groupBy("fold").count().collect()]
    assert len(shares) == 5 and max(shares) < 1.3 * min(shares)
    assert folds.exceptAll(corpus.repartition(7).select("text", tuning.fold(F.col("text")).alias("fold"))).count() == 0


def test_training_goes_on_from_the_saved_weights(spark, tables, corpus, scratch_dir):
    first = jobs.train_and_evaluate(spark, corpus, scratch_dir, tr.TrainConfig(max_rounds=3))
    updates = jobs.prepare_training_rows(spark.read.parquet(f"{tables}/corpus_updates.parquet"))
    new, held = tr.split(updates), tr.split(corpus.unionByName(updates)).where("is_validation")
    version = first.model_path.rsplit("/", 1)[-1]
    told = tuning.continue_training(spark, scratch_dir, version, new.where("not is_validation"), held)
    rounds = told.rounds.orderBy("round").collect()
    saved = tr.PipelineScorer(tr.load_model(spark, scratch_dir, version))
    right = saved.classify(tr.two_class(held)).agg(F.avg((F.col("sentiment") == F.col("label")).cast("double"))).first()[0]
    assert rounds[0]["round"] == 0 and rounds[0]["accuracy"] == pytest.approx(right)
    best = min(rounds, key=lambda r: r["val_loss"])
    assert [r["round"] for r in rounds if r["best"]] == [best["round"]] == [told.best_round]
    assert len(rounds) > 1 and best["accuracy"] >= 0.8
    assert told.model_path != first.model_path and tr.latest_model_path(spark, scratch_dir) == told.model_path


def test_one_more_step_on_the_same_rows_lowers_their_loss(spark, corpus, scratch_dir):
    first = jobs.train_and_evaluate(spark, corpus, scratch_dir, tr.TrainConfig(max_rounds=3))
    rows = tr.split(corpus).where("not is_validation")
    told = tuning.continue_training(spark, scratch_dir, first.model_path.rsplit("/", 1)[-1], rows, rows, max_rounds=1)
    before, after = told.rounds.orderBy("round").collect()
    assert after["val_loss"] < before["val_loss"]  # a new start would fall back to about 0.6


def stand_in():
    """A model made up for the test: means of numbers derived from the ids."""

    def score(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        n = mask.sum(axis=1)
        return np.stack([((k * ids % 11) * mask).sum(axis=1) / n for k in (7, 3)], axis=1)

    return score


def test_scores_do_not_depend_on_batches():
    draw = np.random.default_rng(1)
    posts = [draw.integers(5, 300, draw.integers(2, 40)) for _ in range(50)] + [None, np.array([2, 10, 3])]
    alone = [None if p is None else padded_scores(stand_in(), [p], 1)[0] for p in posts]
    assert padded_scores(stand_in(), posts, 7) == padded_scores(stand_in(), posts, 1000) == alone
    assert alone[-1] == pytest.approx([5.6666667, 7.6666667]) and padded_scores(stand_in(), [], 7) == []


def test_given_model_scores_unscored_posts(spark, tables, scratch_dir):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import this file
    encode = wp.encoder(spark, spark.read.parquet(f"{tables}/wordpiece_vocab.parquet"))
    predicted = ParquetTable(os.path.join(scratch_dir, "predicted"))
    predicted.append(scoring.predicted(spark, tables))
    before, unscored = predicted.read(spark).count(), scoring.unscored_rows(spark, tables)
    told = jobs.score_given_model(spark, ParquetTable(f"{tables}/processed_posts.parquet"), predicted, GivenModelScorer(stand_in, encode))
    assert told.select(*unscored.columns).exceptAll(unscored).count() == 0 and told.count() == unscored.count() > 0
    vocab = wp.load_vocab(spark.read.parquet(f"{tables}/wordpiece_vocab.parquet"))
    for r in told.limit(200).collect():
        pair = padded_scores(stand_in(), [np.array(wp.encode(r["text"], vocab))], 1)[0]
        assert [r["score_0"], r["score_1"]] == pytest.approx(pair) and r["sentiment"] == int(r["score_1"] > r["score_0"])
    assert predicted.read(spark).count() == before + told.count()
    assert jobs.score_given_model(spark, ParquetTable(f"{tables}/processed_posts.parquet"), predicted, GivenModelScorer(stand_in, encode)).count() == 0
