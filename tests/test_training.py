"""Model invariants: accuracy, determinism, save and load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postmood.operators import training as tr
from postmood.operators.metrics import classification_metrics
from postmood.plans import jobs
from postmood.plans.scoring import labelled_corpus


@pytest.fixture(scope="module")
def trained(spark, tables):
    models = os.path.join(spark.sparkContext.getCheckpointDir().replace("file:", ""), "models-test")
    return jobs.train_and_evaluate(spark, labelled_corpus(spark, tables), models), models


def test_accuracy_beats_majority(trained):
    report, _ = trained
    m = report.metrics.first()
    assert m.accuracy >= 0.85
    assert m.validation_rows > 0
    assert report.set_aside > 0


def test_best_round_is_kept(trained):
    report, _ = trained
    best = [r for r in report.rounds if r.best]
    assert len(best) == 1
    assert best[0].val_loss == min(r.val_loss for r in report.rounds)


def test_saved_model_scores_like_the_fitted_one(spark, tables, trained):
    report, models = trained
    loaded = tr.load_model(spark, models)
    data = tr.split(tr.two_class(labelled_corpus(spark, tables))).where("is_validation").select("text")
    a = tr.PipelineScorer(report.model).classify(data)
    b = tr.PipelineScorer(loaded).classify(data)
    assert a.exceptAll(b).count() == 0
    preds = a.groupBy("sentiment").count().collect()
    assert {r.sentiment for r in preds} == {0, 1}


def test_cue_words(spark, trained):
    report, _ = trained
    # Invented texts carrying only positive or only negative cue words.
    df = spark.createDataFrame([("love it great",), ("hate it awful",)], "text string")
    got = [r.sentiment for r in tr.PipelineScorer(report.model).classify(df).collect()]
    assert got == [1, 0]


def test_metrics_match_predictions(spark, tables, trained):
    report, _ = trained
    data = tr.split(tr.two_class(labelled_corpus(spark, tables))).where("is_validation")
    val = tr.PipelineScorer(report.model).classify(data).withColumnRenamed("sentiment", "prediction")
    assert classification_metrics(val).first().accuracy == pytest.approx(report.metrics.first().accuracy)
    assert val.where(~F.col("prediction").isin(0, 1)).count() == 0
