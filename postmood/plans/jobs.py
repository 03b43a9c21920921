"""The scheduled jobs: clean new posts, prepare the corpus, train, score.

Each job is source -> pure DataFrame transformations -> sink, on ``Table``
handles, and returns the rows it wrote.  Rows never pass through the driver;
only metrics and model weights do.

Incremental jobs first write the rows they are about to append to a run
folder under the cluster's shared folder.  That one write fixes the result
(later appends cannot change it), cuts the lineage so the join is not
recomputed, and means a failure before the append leaves the target untouched.
Steps of the refresh run strictly in order; any error stops the run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions import text as tx
from postmood.functions.scoring import argmax
from postmood.operators import training as tr
from postmood.operators.incremental import new_rows
from postmood.operators.metrics import classification_metrics
from postmood.operators.model import Scorer
from postmood.schemas import PREDICTED_POSTS, PROCESSED_POSTS, TRAINING
from postmood.sources.corpus_csv import ParsedCorpus
from postmood.sources.tables import Table, conform, materialize, scratch_path


def _stage_and_append(spark: SparkSession, rows: DataFrame, target: Table, purpose: str) -> DataFrame:
    staged = materialize(rows, scratch_path(spark, purpose))
    target.append(staged)
    return staged


def _stage_ids(ids: DataFrame) -> DataFrame:
    return materialize(ids, scratch_path(ids.sparkSession, "new-ids"))


def clean_new_posts(raw: DataFrame, processed: DataFrame, max_chars: int = tx.MAX_CHARS) -> DataFrame:
    """Raw rows whose id the processed table lacks, normalised and length-checked.

    Output columns: text, id, timestamp (the processed table's layout)."""
    todo = new_rows(raw.select("text", "id", "timestamp"), processed, stage=_stage_ids)
    todo = todo.where(F.col("text").isNotNull())
    return tx.normalize_frame(todo, max_chars=max_chars).select("text", "id", "timestamp")


def incremental_clean(spark: SparkSession, raw: Table, processed: Table,
                      max_chars: int = tx.MAX_CHARS) -> DataFrame:
    """Clean raw posts not yet processed and append them to ``processed``.

    Only a missing processed table counts as empty (the first run creates
    it); any other read failure propagates.  A rerun without new raw rows
    appends nothing."""
    raw_df = raw.read(spark).select("text", "id", "timestamp")
    known = processed.read_or_empty(spark, PROCESSED_POSTS)
    return _stage_and_append(spark, clean_new_posts(raw_df, known, max_chars), processed, "clean")


def score_new_posts(processed: DataFrame, predicted: DataFrame, scorer: Scorer) -> DataFrame:
    """Processed rows whose id the prediction table lacks, with their class."""
    todo = new_rows(processed.select("text", "id", "timestamp"), predicted, stage=_stage_ids)
    return scorer.classify(todo).select("text", "id", "timestamp", "sentiment")


def incremental_score(spark: SparkSession, processed: Table, predicted: Table,
                      scorer: Scorer | None = None, models_dir: str | None = None,
                      version: str | None = None) -> DataFrame:
    """Score processed posts not yet in ``predicted`` and append them there.

    The comparison is against the prediction table.  The model is an
    argument; without one, the latest saved version under ``models_dir`` (or
    the named ``version``) is loaded."""
    if scorer is None:
        if models_dir is None:
            raise ValueError("give a scorer or a models folder")
        scorer = tr.PipelineScorer(tr.load_model(spark, models_dir, version))
    src = processed.read_or_empty(spark, PROCESSED_POSTS)
    known = predicted.read_or_empty(spark, PREDICTED_POSTS)
    return _stage_and_append(spark, score_new_posts(src, known, scorer), predicted, "score")


def score_given_model(spark: SparkSession, processed: Table, predicted: Table, scorer: Scorer) -> DataFrame:
    """Score processed posts not yet in ``predicted``, append them there and
    return them with both class scores.

    Meant for a model of the user's own (``GivenModelScorer``), whose scores one
    wants to see."""
    known = predicted.read_or_empty(spark, PREDICTED_POSTS)
    todo = new_rows(processed.read_or_empty(spark, PROCESSED_POSTS), known, stage=_stage_ids)
    staged = materialize(scorer.logits(todo).select("text", "id", "timestamp", "logits"), scratch_path(spark, "score"))
    scores = [F.get("logits", F.lit(k)).alias(f"score_{k}") for k in (0, 1)]
    scored = staged.select("text", "id", "timestamp", *scores, argmax(F.col("logits")).alias("sentiment"))
    predicted.append(scored.select(*PREDICTED_POSTS.fieldNames()))
    return scored


def prepare_training_rows(corpus: DataFrame, max_chars: int = tx.MAX_CHARS) -> DataFrame:
    """label / 4 as a double and normalised text; NULL or long texts dropped."""
    rescaled = corpus.select((F.col("label") / F.lit(4)).cast("double").alias("label"), "text")
    return tx.normalize_frame(rescaled, max_chars=max_chars)


def prepare_training(spark: SparkSession, corpus: ParsedCorpus, training: Table,
                     quarantine: Table | None = None, max_chars: int = tx.MAX_CHARS) -> DataFrame:
    """Replace the training table from parsed corpus files.

    Malformed records go to ``quarantine`` with their file name; the
    training table is overwritten, not appended to."""
    if quarantine is not None:
        quarantine.replace(corpus.rejects)
    training.replace(prepare_training_rows(corpus.rows, max_chars))
    return conform(training.read(spark), TRAINING)


@dataclass
class TrainingReport:
    metrics: DataFrame
    rounds: list
    model_path: str
    set_aside: int
    model: object


def train_and_evaluate(spark: SparkSession, training: DataFrame, models_dir: str,
                       cfg: tr.TrainConfig = tr.TrainConfig(), day: dt.date | None = None) -> TrainingReport:
    """Split, fit with early stopping, report validation metrics, save a dated model.

    Rows whose label is not 0.0 or 1.0 are not trained on; their count is
    reported as ``set_aside``."""
    training = materialize(training, scratch_path(spark, "training"))
    set_aside = training.where(~F.coalesce(F.col("label").isin(0.0, 1.0), F.lit(False))).count()
    data = tr.split(tr.two_class(training), cfg.seed)
    fitted = tr.fit_with_early_stopping(
        data.where(~F.col("is_validation")), data.where(F.col("is_validation")), cfg
    )
    path = tr.save_model(fitted.model, models_dir, day)
    val = tr.PipelineScorer(fitted.model).classify(data.where(F.col("is_validation")))
    metrics = classification_metrics(val.withColumnRenamed("sentiment", "prediction")).select(
        "accuracy", "precision", "recall", F.col("rows").alias("validation_rows")
    )
    return TrainingReport(metrics, fitted.rounds, path, set_aside, fitted.model)


def refresh(spark: SparkSession, raw: Table, processed: Table, predicted: Table,
            scorer: Scorer | None = None, retrain: bool = False, corpus: ParsedCorpus | None = None,
            training: Table | None = None, models_dir: str | None = None,
            quarantine: Table | None = None, cfg: tr.TrainConfig = tr.TrainConfig()) -> DataFrame:
    """The scheduled run: clean, optionally retrain, then score.

    Steps run strictly in order and an error in any of them stops the run.
    With ``retrain`` the training table is rebuilt from ``corpus``, a new
    dated model is trained and saved, and scoring uses that saved model.
    Without it, posts are scored by ``scorer`` or the latest model saved under
    ``models_dir``.  Returns the rows appended to the prediction table."""
    if scorer is None and models_dir is None:
        raise ValueError("give a scorer or a models folder")
    incremental_clean(spark, raw, processed).count()
    if retrain:
        if corpus is None or training is None or models_dir is None:
            raise ValueError("retraining needs the corpus, a training table and a models folder")
        table = prepare_training(spark, corpus, training, quarantine)
        report = train_and_evaluate(spark, table, models_dir, cfg)
        scorer = tr.PipelineScorer(tr.load_model(spark, models_dir, report.model_path.rsplit("/", 1)[-1]))
    return incremental_score(spark, processed, predicted, scorer, models_dir)
