"""Audit queries over a folder of tables, with SQL that states the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.text import scrub_then_normalize_frame
from postmood.operators import audits, gaps, reports
from postmood.operators.envelope import given_id, post_data
from postmood.plans.scoring import TRAINING_TABLE_SQL, labelled_corpus
from postmood.plans.sql import fits_sql, normalize_sql, scrub_sql
from postmood.schemas import CORPUS_ROWS, TOPIC_MESSAGE
from postmood.sources.tables import TableFolder


def model_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Daily positive share and mean scores of each model version."""
    return audits.model_drift(TableFolder(tables).read(spark, "predicted_versions"))


MODEL_DRIFT_SQL = """
SELECT model_version, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (sentiment = 1) / count(*) AS positive_share,
       avg(score_0) AS mean_score_0, avg(score_1) AS mean_score_1
FROM predicted_versions GROUP BY ALL
"""


def mood_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Each hour's mood against the 24 hours before it."""
    return audits.mood_shifts(TableFolder(tables).read(spark, "predicted_posts"))


MOOD_SHIFTS_SQL = """
WITH own AS (
  SELECT to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour, count(*) AS n,
         count(*) FILTER (sentiment = 1) AS positive
  FROM predicted_posts WHERE timestamp IS NOT NULL GROUP BY 1
), compared AS (
  SELECT o.hour, o.n, o.positive / o.n AS share, coalesce(sum(b.n), 0)::BIGINT AS baseline_rows,
         sum(b.positive) / sum(b.n) AS baseline_share
  FROM own o LEFT JOIN own b ON epoch(b.hour) < epoch(o.hour) AND epoch(b.hour) >= epoch(o.hour) - 24 * 3600
  GROUP BY o.hour, o.n, o.positive
)
SELECT hour, n AS rows, share AS positive_share, baseline_rows, baseline_share, share - baseline_share AS shift
FROM compared
"""


def post_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Post ids by which of topic, raw, processed and prediction table hold them."""
    folder = TableFolder(tables)
    return audits.coverage(
        topic=folder.read(spark, "feed_messages", TOPIC_MESSAGE).select(given_id(post_data(F.col("value")))),
        raw=folder.read(spark, "raw_posts").select("id"),
        processed=folder.read(spark, "processed_posts").select("id"),
        predicted=folder.read(spark, "predicted_posts").select("id"),
    )


def corpus_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated records and conflicting labels in the corpus and its updates."""
    folder = TableFolder(tables)
    corpus = folder.read(spark, "corpus_rows", CORPUS_ROWS)
    return audits.corpus_duplicates(corpus.unionByName(folder.read(spark, "corpus_updates", CORPUS_ROWS)))


CORPUS_DUPLICATES_SQL = f"""
WITH records AS (
  SELECT *, count(*) AS copies
  FROM (SELECT * FROM corpus_rows UNION ALL SELECT * FROM corpus_updates) GROUP BY ALL
), texts AS (
  SELECT {normalize_sql('text')} AS cleaned, sum(copies)::BIGINT AS rows, (sum(copies) - count(*))::BIGINT AS repeated,
         coalesce(sum(copies) FILTER (label = 0), 0)::BIGINT AS negative,
         coalesce(sum(copies) FILTER (label = 4), 0)::BIGINT AS positive
  FROM records GROUP BY 1
)
SELECT *, negative > 0 AND positive > 0 AS conflicting FROM texts
WHERE repeated > 0 OR (negative > 0 AND positive > 0)
"""


def author_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw post with its author's previous one and the time between them."""
    return gaps.author_gaps(TableFolder(tables).read(spark, "raw_posts"))


AUTHOR_GAPS_SQL = """
WITH posts AS (
  SELECT DISTINCT author_id, id, timestamp FROM raw_posts
  WHERE author_id IS NOT NULL AND id IS NOT NULL AND timestamp IS NOT NULL
), moments AS (
  SELECT author_id, timestamp, max(id) AS id FROM posts GROUP BY ALL
), pairs AS (
  SELECT author_id, timestamp, lag(id) OVER w AS previous_id, lag(timestamp) OVER w AS previous
  FROM moments WINDOW w AS (PARTITION BY author_id ORDER BY timestamp)
)
SELECT author_id, id, timestamp, previous_id, (epoch_us(timestamp) - epoch_us(previous)) / 1000000 AS gap_seconds
FROM posts JOIN pairs USING (author_id, timestamp)
"""


def version_changes(spark: SparkSession, tables: str) -> DataFrame:
    """How many sentiments each pair of model versions tells differently."""
    return audits.version_changes(TableFolder(tables).read(spark, "predicted_versions"))


VERSION_CHANGES_SQL = """
WITH told AS (
  SELECT id, model_version AS version, min(sentiment) AS sentiment
  FROM predicted_versions GROUP BY ALL HAVING min(sentiment) = max(sentiment)
)
SELECT a.version AS older_version, b.version AS newer_version, count(*) AS posts,
       count(*) FILTER (a.sentiment = 0 AND b.sentiment = 1) AS to_positive,
       count(*) FILTER (a.sentiment = 1 AND b.sentiment = 0) AS to_negative,
       count(*) FILTER (a.sentiment != b.sentiment) / count(*) AS changed_share
FROM told a JOIN told b ON a.id = b.id AND b.version IS NOT NULL AND (a.version IS NULL OR a.version < b.version)
GROUP BY ALL
"""


def word_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """How much more often each word occurs in positive corpus posts than in negative ones."""
    return reports.word_sentiment(labelled_corpus(spark, tables))


WORD_SENTIMENT_SQL = f"""
WITH rows AS (SELECT label, text FROM ({TRAINING_TABLE_SQL}) WHERE label IN (0.0, 1.0)),
totals AS (SELECT count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n FROM rows),
words AS (SELECT label, unnest(list_distinct(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}_]+'))) AS word FROM rows),
counts AS (SELECT word, count(*) FILTER (label = 1) AS positive, count(*) FILTER (label = 0) AS negative FROM words GROUP BY word)
SELECT word, positive, negative, ((positive + 1) / (p + 2)) / ((negative + 1) / (n + 2)) AS ratio FROM counts, totals
"""


def trending_words(spark: SparkSession, tables: str) -> DataFrame:
    """The ten words of each day whose number of authors stands out most."""
    posts = TableFolder(tables).read(spark, "raw_posts").select("text", "timestamp", "author_id")
    return reports.trending_words(scrub_then_normalize_frame(posts))


TRENDING_WORDS_SQL = f"""
WITH said AS (
  SELECT DISTINCT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, author_id,
         unnest(regexp_extract_all(lower(t), '[\\p{{L}}\\p{{Nd}}_]+')) AS word
  FROM (SELECT {normalize_sql(scrub_sql('text'))} AS t, timestamp, author_id FROM raw_posts)
  WHERE {fits_sql('t')} AND timestamp IS NOT NULL AND author_id IS NOT NULL
), counts AS (
  SELECT day, word, count(*) AS authors FROM said GROUP BY ALL
), risen AS (
  SELECT *, coalesce(sum(authors) OVER (
    PARTITION BY word ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 7 AS usual
  FROM counts
), ranked AS (
  SELECT *, (authors - usual) / sqrt(usual + 1) AS rise,
         row_number() OVER (PARTITION BY day ORDER BY (authors - usual) / sqrt(usual + 1) DESC, authors DESC, word) AS rank
  FROM risen WHERE day >= (SELECT min(day) + 7 FROM said)
)
SELECT day, rank, word, authors, usual, rise FROM ranked WHERE rank <= 10
"""
