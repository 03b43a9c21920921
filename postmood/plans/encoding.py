"""Model-input queries: the train/validation split and subword encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions import wordpiece as wp
from postmood.operators import training as tr
from postmood.plans.scoring import labelled_corpus, processed
from postmood.schemas import WORDPIECE_VOCAB
from postmood.sources.tables import TableFolder, materialize, scratch_path


def validation_split(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """The prepared corpus with a repeatable ~20% validation flag."""
    return tr.split(labelled_corpus(spark, tables), seed).select("label", "text", "is_validation")


def _encoder(spark, tables, max_tokens=wp.MAX_TOKENS):
    return wp.encoder(spark, TableFolder(tables).read(spark, "wordpiece_vocab", WORDPIECE_VOCAB), max_tokens)


def encoded_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Every processed post as [CLS] + subword ids + [SEP], unpadded."""
    enc = _encoder(spark, tables)
    return processed(spark, tables).select("id", "text", enc(F.col("text")).alias("input_ids"))


def padded_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Encoded posts padded to the longest encoding, with mask and segment ids.

    The encodings are computed once and read twice: for the longest length
    and for the padding."""
    padded = wp.pad_and_mask(materialize(encoded_posts(spark, tables), scratch_path(spark, "encoded")))
    return padded.select("id", "input_ids", "token_type_ids", "attention_mask")


def encoded_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Encoded training examples for every prepared corpus row, label kept."""
    enc = _encoder(spark, tables)
    rows = labelled_corpus(spark, tables).select("text", enc(F.col("text")).alias("input_ids"), "label")
    padded = wp.pad_and_mask(materialize(rows, scratch_path(spark, "encoded")))
    return padded.select("text", "input_ids", "token_type_ids", "attention_mask", F.col("label").alias("labels"))
