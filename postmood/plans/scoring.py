"""Join, scoring and evaluation queries over a folder of post tables.

Each function takes the session and the folder holding the tables and returns
a lazy DataFrame; the ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions import text as tx
from postmood.functions.scoring import argmax, fixed_logits, fixed_sentiment
from postmood.operators import incremental, reports
from postmood.operators.metrics import classification_metrics, confusion_counts
from postmood.operators.model import FixedScorer, attach_sentiment, batch_score
from postmood.operators.rules import rule_match
from postmood.plans.sql import fits_sql, fixed_sentiment_sql, normalize_sql, scrub_sql
from postmood.schemas import (
    CORPUS_ROWS,
    FILTER_RULES,
    PREDICTED_POSTS,
    PROCESSED_POSTS,
    RAW_POSTS,
)
from postmood.sources.tables import TableFolder


def _read(spark, tables, name, schema):
    return TableFolder(tables).read(spark, name, schema)


def raw3(spark, tables) -> DataFrame:
    return _read(spark, tables, "raw_posts", RAW_POSTS).select("text", "id", "timestamp")


def processed(spark, tables) -> DataFrame:
    return _read(spark, tables, "processed_posts", PROCESSED_POSTS)


def predicted(spark, tables) -> DataFrame:
    return _read(spark, tables, "predicted_posts", PREDICTED_POSTS)


def raw_vs_processed(spark, tables):
    """Raw posts left-joined to processed posts on id, flagged 'both' or 'left_only'."""
    return incremental.match_status_join(raw3(spark, tables), processed(spark, tables))


def unprocessed_rows(spark, tables):
    """Raw posts whose id is not yet in the processed table."""
    return incremental.new_rows(raw3(spark, tables), processed(spark, tables))


def unscored_rows(spark, tables):
    """Processed posts whose id is not yet in the prediction table."""
    return incremental.new_rows(processed(spark, tables), predicted(spark, tables))


def processed_logits(spark, tables):
    """Two class scores for every processed post, from the stand-in scorer."""
    return batch_score(processed(spark, tables), FixedScorer()).select("id", "text", "logits")


def processed_predictions(spark, tables):
    """The predicted class of every processed post: argmax of its scores."""
    return processed_logits(spark, tables).select("id", argmax(F.col("logits")).alias("prediction"))


def processed_with_sentiment(spark, tables):
    """Every processed post with its own class attached."""
    return attach_sentiment(processed(spark, tables), FixedScorer())


def hourly_sentiment(spark, tables):
    """Scored posts per UTC hour, split into positive and negative."""
    return reports.sentiment_by_hour(predicted(spark, tables))


def labelled_corpus(spark, tables) -> DataFrame:
    """Corpus rows with label / 4 and normalised text (280 limit, NULL dropped)."""
    corpus = _read(spark, tables, "corpus_rows", CORPUS_ROWS)
    rescaled = corpus.select((F.col("label") / F.lit(4)).cast("double").alias("label"), "text")
    return tx.normalize_frame(rescaled)


def training_table(spark, tables):
    """The training table built from the typed corpus rows."""
    return labelled_corpus(spark, tables)


def _fixed_predictions(spark, tables) -> DataFrame:
    two_class = labelled_corpus(spark, tables).where(F.col("label").isin(0.0, 1.0))
    return two_class.withColumn("prediction", fixed_sentiment(F.col("text")))


def fixed_scorer_metrics(spark, tables):
    """Accuracy, precision and recall of the stand-in scorer on the corpus."""
    return classification_metrics(_fixed_predictions(spark, tables))


def fixed_scorer_confusion(spark, tables):
    """True and false positives and negatives of the stand-in scorer."""
    return confusion_counts(_fixed_predictions(spark, tables))


def rule_matches(spark, tables):
    """Every (raw post row, filter rule) pair that matches."""
    raw = _read(spark, tables, "raw_posts", RAW_POSTS)
    rules = _read(spark, tables, "filter_rules", FILTER_RULES)
    return rule_match(raw, rules).select("rule_id", "tag", "id", "timestamp")


def rule_sentiment(spark, tables):
    """Per filter rule: matching posts that survive cleaning, and positive ones."""
    raw = _read(spark, tables, "raw_posts", RAW_POSTS)
    rules = _read(spark, tables, "filter_rules", FILTER_RULES)
    matched = rule_match(raw.select("text", "lang"), rules)
    cleaned = tx.scrub_then_normalize_frame(matched.select("rule_id", "text"))
    scored = cleaned.withColumn("sentiment", fixed_sentiment(F.col("text")))
    return reports.sentiment_by_rule(scored, rules)


RAW_VS_PROCESSED_SQL = """
SELECT r.text, r.id, r.timestamp, p.text AS text_y, p.timestamp AS timestamp_y,
  CASE WHEN p.m THEN 'both' ELSE 'left_only' END AS merge_status
FROM raw_posts r LEFT JOIN (SELECT *, true AS m FROM processed_posts) p ON r.id IS NOT DISTINCT FROM p.id
"""
UNPROCESSED_ROWS_SQL = """
SELECT text, id, timestamp FROM raw_posts r
WHERE NOT EXISTS (SELECT 1 FROM processed_posts p WHERE p.id IS NOT DISTINCT FROM r.id)
"""
UNSCORED_ROWS_SQL = """
SELECT text, id, timestamp FROM processed_posts r
WHERE NOT EXISTS (SELECT 1 FROM predicted_posts p WHERE p.id IS NOT DISTINCT FROM r.id)
"""
_A = "CAST(length(text) - length(replace(text, 'a', '')) AS DOUBLE)"
_I = "CAST(length(text) - length(replace(text, 'i', '')) AS DOUBLE)"
PROCESSED_LOGITS_SQL = f"SELECT id, text, [{_A}, {_I}] AS logits FROM processed_posts"
PROCESSED_PREDICTIONS_SQL = f"SELECT id, CAST(CASE WHEN {_I} > {_A} THEN 1 ELSE 0 END AS BIGINT) AS prediction FROM processed_posts"
PROCESSED_WITH_SENTIMENT_SQL = (
    f"SELECT text, id, timestamp, {fixed_sentiment_sql('text')} AS sentiment FROM processed_posts"
)
HOURLY_SENTIMENT_SQL = """
SELECT date_trunc('hour', timestamp) AS hour, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE sentiment = 1) AS BIGINT) AS positive,
  CAST(count(*) FILTER (WHERE sentiment = 0) AS BIGINT) AS negative,
  count(*) FILTER (WHERE sentiment = 1) / count(*) AS positive_share
FROM predicted_posts GROUP BY 1
"""
_LABELLED_SQL = f"""
SELECT label, t AS text FROM (
  SELECT CAST(label AS DOUBLE) / 4 AS label, {normalize_sql('text')} AS t FROM corpus_rows
) WHERE {fits_sql('t')}
"""
TRAINING_TABLE_SQL = _LABELLED_SQL
_FIXED_PREDICTIONS_SQL = f"""
SELECT label, {fixed_sentiment_sql('text')} AS prediction FROM ({_LABELLED_SQL}) WHERE label IN (0.0, 1.0)
"""
FIXED_SCORER_CONFUSION_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn
FROM ({_FIXED_PREDICTIONS_SQL})
"""
FIXED_SCORER_METRICS_SQL = f"""
SELECT coalesce(CAST(tp + tn AS DOUBLE) / nullif(tp + fp + tn + fn, 0), 0.0) AS accuracy,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
  CAST(tp + fp + tn + fn AS BIGINT) AS rows
FROM ({FIXED_SCORER_CONFUSION_SQL})
"""
_RULE_PAIRS_SQL = """
SELECT f.rule_id, f.tag, r.id, r.timestamp, r.text FROM
  (SELECT *, regexp_extract_all(lower(text), '[\\pL\\p{Nd}_]+') AS toks FROM raw_posts) r
  JOIN filter_rules f ON list_contains(r.toks, lower(f.keyword)) AND (f.lang IS NULL OR r.lang = f.lang)
"""
RULE_MATCHES_SQL = f"SELECT rule_id, tag, id, timestamp FROM ({_RULE_PAIRS_SQL})"
RULE_SENTIMENT_SQL = f"""
WITH m AS (SELECT rule_id, {normalize_sql(scrub_sql('text'))} AS t FROM ({_RULE_PAIRS_SQL})),
k AS (SELECT rule_id, {fixed_sentiment_sql('t')} AS s FROM m WHERE {fits_sql('t')})
SELECT f.rule_id, f.tag, CAST(count(k.rule_id) AS BIGINT) AS posts,
  CAST(coalesce(sum(k.s), 0) AS BIGINT) AS positive
FROM filter_rules f LEFT JOIN k ON k.rule_id = f.rule_id GROUP BY f.rule_id, f.tag
"""
