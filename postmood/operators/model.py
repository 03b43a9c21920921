"""Scoring models: the interface jobs score with, and the fixed stand-in.

A scorer turns a text column into two class scores (``logits``) and a class
(``sentiment``, the zero-based position of the larger score, first wins).
Jobs take the scorer as an argument, so the fixed stand-in, a trained MLlib
pipeline, or a user's own model are interchangeable.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.scoring import argmax, fixed_logits, fixed_sentiment


class Scorer:
    """Adds ``logits`` (ARRAY<DOUBLE>) and ``sentiment`` (BIGINT) to a frame."""

    def logits(self, df: DataFrame, text: str = "text") -> DataFrame:
        raise NotImplementedError

    def classify(self, df: DataFrame, text: str = "text") -> DataFrame:
        scored = self.logits(df, text)
        return scored.withColumn("sentiment", argmax(F.col("logits"))).drop("logits")


class FixedScorer(Scorer):
    """Deterministic stand-in: logits = [count of 'a', count of 'i'].

    Its whole-number scores make scoring jobs exactly checkable; it carries no
    sentiment knowledge.  Everything stays a built-in expression."""

    def logits(self, df: DataFrame, text: str = "text") -> DataFrame:
        return df.withColumn("logits", fixed_logits(F.col(text)))

    def classify(self, df: DataFrame, text: str = "text") -> DataFrame:
        return df.withColumn("sentiment", fixed_sentiment(F.col(text)))


#: A model of encoded posts: (input_ids, attention_mask) -> two scores per post.
TokenModel = Callable[[np.ndarray, np.ndarray], np.ndarray]


def padded_scores(model: TokenModel, encoded: list[np.ndarray], batch_size: int) -> list[list[float] | None]:
    """Scores of posts given as token ids, ``batch_size`` posts at a time.

    Posts of similar length share a batch, which is padded on the right to its
    longest, so that short posts don't pay for long ones.  NULL stays NULL."""
    scores: list[list[float] | None] = [None] * len(encoded)
    order = sorted((k for k, ids in enumerate(encoded) if ids is not None), key=lambda k: len(encoded[k]))
    for start in range(0, len(order), batch_size):
        rows = order[start : start + batch_size]
        ids = np.zeros((len(rows), max(len(encoded[k]) for k in rows)), dtype=np.int64)
        mask = np.zeros_like(ids)
        for i, k in enumerate(rows):
            ids[i, : len(encoded[k])] = encoded[k]
            mask[i, : len(encoded[k])] = 1
        for k, pair in zip(rows, np.asarray(model(ids, mask), dtype=np.float64).tolist(), strict=True):
            scores[k] = pair
    return scores


class GivenModelScorer(Scorer):
    """Scores with a model of the user's own, such as a pretrained transformer.

    ``load`` returns the model and runs once for each Python worker; ``encode``
    turns a text column into token ids (see ``functions.wordpiece.encoder``)."""

    def __init__(self, load: Callable[[], TokenModel], encode: Callable[[Column], Column], batch_size: int = 64):
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        name = uuid.uuid4()

        @F.pandas_udf("array<double>")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = ModelCache.get(name)
            if model is None:
                model = load()
                ModelCache.add(name, model)
            for encoded in batches:
                yield pd.Series(padded_scores(model, encoded.tolist(), batch_size), dtype=object)

        self.scores, self.encode = scores, encode

    def logits(self, df: DataFrame, text: str = "text") -> DataFrame:
        return df.withColumn("logits", self.scores(self.encode(F.col(text))))


def batch_score(df: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """Two class scores per row; empty input gives empty output."""
    return scorer.logits(df, text)


def attach_sentiment(df: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """Every row with its own predicted class as ``sentiment``.

    The class is computed from the row's own text inside the same projection,
    so it can never be attached to another row, whatever the partitioning."""
    return scorer.classify(df, text)
