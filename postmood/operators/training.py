"""Training and serving the sentiment classifier with MLlib.

The classifier is a bag-of-words logistic regression: words -> hashed term
counts (sparse vectors) -> ``LogisticRegression``.  Training runs in rounds:
round ``r`` is the model after up to ``2 ** (r - 1)`` optimiser iterations from the
same start, so that all rounds together cost less than two of the last.  After each round the model is scored on
the validation rows.  Training stops after ``patience`` rounds without a
strictly lower validation log loss and keeps the best round's model.  Every
fit is deterministic for a given input, so a round's model is reproducible.

Everything here is distributed: features are computed by Spark ML
transformers and cut from their lineage once, fitting runs tree aggregations
over partitions, and only the coefficients and per-round metrics reach the
driver.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.operators.model import Scorer
from postmood.sources.tables import list_dirs

MODEL_PREFIX = "sentiment_model_"
# A saved version: the prefix, its day and, from a day's second model on, a number.
MODEL_NAME = re.compile(rf"^{MODEL_PREFIX}(\d{{4}}-\d{{2}}-\d{{2}})(?:\.(\d+))?$")
# Validation when md5(seed:text) starts below 0x33333333, about 20% of texts.
VALIDATION_BOUND = "33333333"

_TEXT = "__model_text"
_WORDS = "__words"
_FEATURES = "__features"
_RAW = "__raw"
_PROB = "__prob"
_PRED = "__pred"


def is_validation(text: Column, seed: int = 0) -> Column:
    """Repeatable ~20% validation flag keyed on the text itself.

    A hash of seed and text does not depend on partitioning, row order or the
    label, and puts equal texts on the same side."""
    return F.md5(F.concat(F.lit(f"{seed}:"), text)) < F.lit(VALIDATION_BOUND)


def split(df: DataFrame, seed: int = 0, text: str = "text") -> DataFrame:
    """``df`` with a boolean ``is_validation`` column."""
    return df.withColumn("is_validation", is_validation(F.col(text), seed))


def two_class(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows labelled 0.0 or 1.0; neutral and missing labels are set aside."""
    return df.where(F.col(label).isin(0.0, 1.0))


@dataclass
class TrainConfig:
    num_features: int = 1 << 18
    max_rounds: int = 8
    patience: int = 3
    seed: int = 0
    reg_param: float = 0.0


def feature_stages(cfg: TrainConfig):
    return [
        RegexTokenizer(inputCol=_TEXT, outputCol=_WORDS, pattern=r"[\p{L}\p{Nd}_']+", gaps=False,
                       toLowercase=True),
        HashingTF(inputCol=_WORDS, outputCol=_FEATURES, numFeatures=cfg.num_features),
    ]


def _with_model_text(df: DataFrame, text: str) -> DataFrame:
    return df.withColumn(_TEXT, F.coalesce(F.col(text), F.lit("")))


@dataclass
class RoundResult:
    round: int
    val_loss: float
    best: bool = False


@dataclass
class TrainedModel:
    model: PipelineModel
    rounds: list[RoundResult] = field(default_factory=list)
    best_round: int = 0


def early_stopping(fit_round, max_rounds: int, patience: int, first: int = 1):
    """Run ``fit_round(r) -> (model, val_loss)`` for r = ``first``, ... and stop
    after the first round that ends ``patience`` rounds in a row without a
    loss strictly below the best earlier one, or after ``max_rounds``.

    Returns the evaluated rounds (the earliest lowest-loss one flagged best),
    the best round number and its model."""
    best_loss, best_model, best_round, since_best = None, None, 0, 0
    rounds: list[RoundResult] = []
    for r in range(first, max_rounds + 1):
        model, loss = fit_round(r)
        rounds.append(RoundResult(r, loss))
        if best_loss is None or loss < best_loss:
            best_loss, best_model, best_round, since_best = loss, model, r, 0
        else:
            since_best += 1
            if since_best >= patience:
                break
    for rr in rounds:
        rr.best = rr.round == best_round
    return rounds, best_round, best_model


def fit_with_early_stopping(train: DataFrame, validation: DataFrame, cfg: TrainConfig = TrainConfig(),
                            text: str = "text", label: str = "label") -> TrainedModel:
    """Fit in rounds and keep the round with the lowest validation log loss.

    Labels must be 0.0 or 1.0.  Stops after the first round that ends
    ``cfg.patience`` rounds in a row without a loss strictly below the best
    earlier one, or after ``cfg.max_rounds``.
    """
    features = PipelineModel(stages=feature_stages(cfg))

    def prep(d: DataFrame) -> DataFrame:
        return features.transform(_with_model_text(d, text)).select(
            F.col(label).cast("double").alias(label), _FEATURES
        )

    train_f = prep(train).checkpoint(eager=True)
    val_f = prep(validation).checkpoint(eager=True)
    evaluator = MulticlassClassificationEvaluator(
        labelCol=label, predictionCol=_PRED, probabilityCol=_PROB, metricName="logLoss"
    )

    def fit_round(r: int):
        lr = LogisticRegression(
            featuresCol=_FEATURES, labelCol=label, predictionCol=_PRED, probabilityCol=_PROB,
            rawPredictionCol=_RAW, maxIter=2 ** (r - 1), regParam=cfg.reg_param,
            family="binomial",
        )
        m = lr.fit(train_f)
        return m, float(evaluator.evaluate(m.transform(val_f)))

    rounds, best_round, best_model = early_stopping(fit_round, cfg.max_rounds, cfg.patience)
    model = PipelineModel(stages=feature_stages(cfg) + [best_model])
    return TrainedModel(model, rounds, best_round)


class PipelineScorer(Scorer):
    """Scores with a fitted pipeline; logits are its raw class scores."""

    def __init__(self, model: PipelineModel):
        self.model = model

    def logits(self, df: DataFrame, text: str = "text") -> DataFrame:
        cols = df.columns
        out = self.model.transform(_with_model_text(df, text))
        return out.select(*cols, vector_to_array(F.col(_RAW)).alias("logits"))

    def classify(self, df: DataFrame, text: str = "text") -> DataFrame:
        cols = df.columns
        out = self.model.transform(_with_model_text(df, text))
        return out.select(*cols, F.col(_PRED).cast("bigint").alias("sentiment"))


def model_version(day: dt.date | None = None) -> str:
    return f"{MODEL_PREFIX}{(day or dt.date.today()).isoformat()}"


def save_model(model: PipelineModel, models_dir: str, day: dt.date | None = None) -> str:
    """Save under ``<models_dir>/sentiment_model_<YYYY-MM-DD>``; returns the path."""
    path = f"{models_dir.rstrip('/')}/{model_version(day)}"
    model.write().overwrite().save(path)
    return path


def save_new_model(spark, model: PipelineModel, models_dir: str, day: dt.date | None = None) -> str:
    """Save under the day's first free name, so that no earlier version is lost."""
    taken, name = set(list_dirs(spark, models_dir)), model_version(day)
    free = next(n for n in (name, *(f"{name}.{k}" for k in range(2, len(taken) + 3))) if n not in taken)
    path = f"{models_dir.rstrip('/')}/{free}"
    model.write().save(path)
    return path


def latest_model_path(spark, models_dir: str, version: str | None = None) -> str:
    """The named version, or the most recent dated one under ``models_dir``."""
    if version is not None:
        return f"{models_dir.rstrip('/')}/{version}"
    versions = [(m[1], int(m[2] or 1), m[0]) for d in list_dirs(spark, models_dir) if (m := MODEL_NAME.match(d))]
    if not versions:
        raise FileNotFoundError(f"no saved model under {models_dir}")
    return f"{models_dir.rstrip('/')}/{max(versions)[2]}"


def load_model(spark, models_dir: str, version: str | None = None) -> PipelineModel:
    return PipelineModel.load(latest_model_path(spark, models_dir, version))

