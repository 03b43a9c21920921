"""Choosing a classifier's settings, and training a saved one further.

Both work on features that are computed once and kept in the checkpoint folder;
only weights and counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators import training as tr

FOLDS = 5


@dataclass(frozen=True)
class Candidate:
    """Settings that a classifier can be trained with."""

    reg_param: float = 0.0
    max_iter: int = 32
    num_features: int = 1 << 18


def fold(text: Column, folds: int = FOLDS, seed: int = 0) -> Column:
    """The part of the rows that a text belongs to, 0 to ``folds`` - 1.

    It follows from seed and text alone, so equal texts share a fold and the order
    of rows doesn't matter."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:fold:"), text)), 1, 8), 16, 10).cast("bigint") % folds


def _regression(**settings) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=tr._FEATURES, labelCol="label", predictionCol=tr._PRED, probabilityCol=tr._PROB,
        rawPredictionCol=tr._RAW, family="binomial", **settings,
    )


def _featured(rows: DataFrame, stages: list, *columns: str | Column) -> DataFrame:
    found = PipelineModel(stages=stages).transform(tr._with_model_text(rows, "text"))
    return found.select("label", *columns, tr._FEATURES).checkpoint(eager=True)


@dataclass
class TuningReport:
    candidates: DataFrame
    best: Candidate
    model_path: str


def tune_classifier(spark: SparkSession, training: DataFrame, candidates: list[Candidate], models_dir: str,
                    folds: int = FOLDS, seed: int = 0, parallelism: int = 4, day: dt.date | None = None) -> TuningReport:
    """Compare ``candidates`` by cross-validation on ``training`` (label, text).

    Each row labelled 0.0 or 1.0 is predicted once per candidate, by a model
    that saw neither it nor an equal text.  ``candidates`` of the report counts
    these predictions and tells their accuracy; the highest wins, the first one
    on ties.  The winner is fitted again on all rows and saved as a new version.
    ``parallelism`` models are fitted at a time."""
    rows = tr.two_class(training)
    data = {n: _featured(rows, tr.feature_stages(tr.TrainConfig(num_features=n)), fold(F.col("text"), folds, seed).alias("fold"))
            for n in {c.num_features for c in candidates}}

    def fit(candidate: Candidate, rows: DataFrame) -> LogisticRegressionModel:
        return _regression(maxIter=candidate.max_iter, regParam=candidate.reg_param).fit(rows)

    def judged(task: tuple[Candidate, int]) -> tuple[int, int]:
        candidate, k = task
        rows = data[candidate.num_features]
        held = rows.where(F.col("fold") == k)
        if held.isEmpty():
            return 0, 0
        right = F.count_if(F.col(tr._PRED) == F.col("label"))
        return tuple(fit(candidate, rows.where(F.col("fold") != k)).transform(held).agg(F.count("*"), right).first())

    tasks = [(c, k) for c in candidates for k in range(folds)]
    with ThreadPoolExecutor(parallelism) as pool:
        counts = list(pool.map(inheritable_thread_target(spark)(judged), tasks))
    totals = [[sum(x) for x in zip(*counts[k * folds : (k + 1) * folds])] for k in range(len(candidates))]
    shares = [right / n if n else 0.0 for n, right in totals]
    best = shares.index(max(shares))
    table = spark.createDataFrame(
        [(k + 1, totals[k][0], shares[k], k == best) for k in range(len(candidates))], "candidate int, rows long, accuracy double, best boolean"
    )
    winner = candidates[best]
    stages = tr.feature_stages(tr.TrainConfig(num_features=winner.num_features))
    path = tr.save_new_model(spark, PipelineModel(stages=[*stages, fit(winner, data[winner.num_features])]), models_dir, day)
    return TuningReport(table, winner, path)


@dataclass
class ContinuedTraining:
    rounds: DataFrame
    best_round: int
    model_path: str


def continue_training(spark: SparkSession, models_dir: str, version: str | None, training: DataFrame, validation: DataFrame,
                      max_rounds: int = 8, patience: int = 3, steps: int = 1, reg_param: float = 0.0,
                      day: dt.date | None = None) -> ContinuedTraining:
    """Train a saved version further on ``training`` and save the best round's
    model as a new version; the earlier one stays.

    Round 0 is the saved model.  Each later round takes up to ``steps`` optimiser
    steps from the weights of the round before.  Rounds end as in
    ``early_stopping``.  Returns each round's log loss and accuracy on
    ``validation``."""
    *stages, start = tr.load_model(spark, models_dir, version).stages
    train, held = (_featured(tr.two_class(rows), stages) for rows in (training, validation))
    accuracies: list[float] = []
    last = start

    def judge(model: LogisticRegressionModel) -> float:
        # The probability of the true class, kept off zero as log loss asks for.
        true = F.greatest(F.get(tr.vector_to_array(F.col(tr._PROB)), F.col("label").cast("int")), F.lit(1e-15))
        loss, accuracy = model.transform(held).agg(F.avg(-F.log(true)), F.avg((F.col(tr._PRED) == F.col("label")).cast("double"))).first()
        accuracies.append(accuracy)
        return loss

    def fit_round(r: int):
        nonlocal last
        if r:
            regression = _regression(maxIter=steps, regParam=reg_param)
            # PySpark has no setter of its own for the initial model.
            regression._java_obj.setInitialModel(last._java_obj)
            last = regression.fit(train)
        return last, judge(last)

    rounds, best_round, best = tr.early_stopping(fit_round, max_rounds, patience, first=0)
    path = tr.save_new_model(spark, PipelineModel(stages=[*stages, best]), models_dir, day)
    table = spark.createDataFrame(
        [(r.round, r.val_loss, a, r.best) for r, a in zip(rounds, accuracies)], "round int, val_loss double, accuracy double, best boolean"
    )
    return ContinuedTraining(table, best_round, path)
