"""Text-cleaning reports over a folder of post tables.

Each function takes the session and the folder holding ``raw_posts.parquet``
(and friends) and returns a lazy DataFrame.  They show one cleaning step, or
one cleaner, applied to the whole raw table, and are what an operator runs to
see what a step does to today's data.  The ``*_SQL`` constants state the same
results in plain SQL over tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions import text as tx
from postmood.functions.scoring import fixed_sentiment
from postmood.operators import reports
from postmood.operators.rules import rule_filter
from postmood.plans.sql import WS_CHARS_SQL, fits_sql, fixed_sentiment_sql, normalize_sql, rule_sql, scrub_sql
from postmood.schemas import CORPUS_ROWS, RAW_POSTS
from postmood.sources.tables import TableFolder

KEYWORD = "bitcoin"
LANGUAGE = "en"


def raw_posts(spark: SparkSession, tables: str) -> DataFrame:
    return TableFolder(tables).read(spark, "raw_posts", RAW_POSTS)


def _step(spark: SparkSession, tables: str, fn) -> DataFrame:
    return raw_posts(spark, tables).select("id", fn(F.col("text")).alias("text"))


def scrubbed_texts(spark, tables):
    """The ingest scrub applied to every raw post."""
    return _step(spark, tables, tx.scrub_noise)


def trimmed_texts(spark, tables):
    return _step(spark, tables, tx.trim_spaces)


def texts_without_newlines(spark, tables):
    return _step(spark, tables, tx.remove_newlines)


def texts_without_edge_colons(spark, tables):
    return _step(spark, tables, tx.strip_colons)


def texts_without_edge_whitespace(spark, tables):
    return _step(spark, tables, tx.strip_whitespace)


def texts_without_urls(spark, tables):
    return _step(spark, tables, tx.remove_urls)


def texts_with_plain_ampersands(spark, tables):
    return _step(spark, tables, tx.unescape_ampersand)


def texts_without_mentions(spark, tables):
    return _step(spark, tables, tx.remove_mentions)


def texts_without_nbsp(spark, tables):
    return _step(spark, tables, tx.remove_nbsp)


def normalized_texts(spark, tables):
    """The normaliser on stored text, rows longer than 280 afterwards dropped."""
    return tx.normalize_frame(raw_posts(spark, tables).select("id", "text"))


def short_texts(spark, tables, max_chars: int = tx.MAX_CHARS):
    """Rows whose stored text has at most ``max_chars`` code points."""
    return raw_posts(spark, tables).where(tx.fits("text", max_chars)).select("id", "text")


def posts_with_text(spark, tables):
    """Raw posts whose text is present (empty and blank text kept)."""
    return raw_posts(spark, tables).where(F.col("text").isNotNull())


def rescaled_labels(spark, tables):
    """Corpus labels 0/2/4 rescaled to 0.0/0.5/1.0 next to the text."""
    corpus = TableFolder(tables).read(spark, "corpus_rows", CORPUS_ROWS)
    return corpus.select((F.col("label") / F.lit(4)).cast("double").alias("label"), "text")


def keyword_posts(spark, tables, keyword: str = KEYWORD, language: str = LANGUAGE):
    """Raw posts that mention ``keyword`` as a whole word and are in ``language``."""
    return rule_filter(raw_posts(spark, tables), keyword, language)


def bitcoin_positive_posts(spark, tables, keyword: str = KEYWORD, language: str = LANGUAGE):
    """Which English posts about bitcoin are positive: filter on the stored
    text, scrub, normalise, score, keep sentiment 1."""
    matched = rule_filter(raw_posts(spark, tables), keyword, language).select("id", "timestamp", "text")
    cleaned = tx.scrub_then_normalize_frame(matched)
    scored = cleaned.withColumn("sentiment", fixed_sentiment(F.col("text")))
    return scored.where(F.col("sentiment") == 1).select("id", "timestamp", "text", "sentiment")


def cleaned_scored_raw(spark, tables) -> DataFrame:
    """Raw posts scrubbed, normalised (280 limit) and scored."""
    cleaned = tx.scrub_then_normalize_frame(raw_posts(spark, tables))
    return reports.score_fixed(cleaned)


def author_sentiment(spark, tables):
    """Share of positive posts per author over the cleaned, scored raw posts."""
    return reports.author_sentiment(cleaned_scored_raw(spark, tables))


def clean_outcome_counts(spark, tables):
    """How many raw posts the normaliser keeps, and why the others go."""
    return reports.clean_outcome_counts(raw_posts(spark, tables))


def cleaned_length_quantiles(spark, tables):
    """Approximate quantiles of normalised length (before the length limit)."""
    texts = raw_posts(spark, tables).where(F.col("text").isNotNull())
    return reports.length_quantiles(tx.normalize_frame(texts.select("text"), max_chars=None))


def distinct_text_estimate(spark, tables):
    """Kept rows and estimated distinct normalised texts."""
    kept = tx.normalize_frame(raw_posts(spark, tables).select("text"))
    return reports.distinct_text_estimate(kept)


def top_repeated_texts(spark, tables, k: int = 20):
    """The most repeated scrubbed-and-normalised texts (spam, mass retweets)."""
    kept = tx.scrub_then_normalize_frame(raw_posts(spark, tables).select("text", "author_id"))
    return reports.top_repeated_texts(kept, k)


def top_authors(spark, tables, k: int = 20):
    return reports.top_authors(raw_posts(spark, tables), k)


def repeated_post_ids(spark, tables):
    return reports.repeated_post_ids(raw_posts(spark, tables))


def label_balance(spark, tables):
    return reports.label_balance(TableFolder(tables).read(spark, "corpus_rows", CORPUS_ROWS))


def _step_sql(expr: str) -> str:
    return f"SELECT id, {expr} AS text FROM raw_posts"


SCRUBBED_TEXTS_SQL = _step_sql(scrub_sql("text"))
TRIMMED_TEXTS_SQL = _step_sql("trim(text, ' ')")
TEXTS_WITHOUT_NEWLINES_SQL = _step_sql("replace(text, chr(10), '')")
TEXTS_WITHOUT_EDGE_COLONS_SQL = _step_sql("trim(text, ': ')")
TEXTS_WITHOUT_EDGE_WHITESPACE_SQL = _step_sql(f"trim(text, {WS_CHARS_SQL})")
TEXTS_WITHOUT_URLS_SQL = _step_sql(f"regexp_replace(text, '{tx.URL_PATTERN}', '', 'g')")
TEXTS_WITH_PLAIN_AMPERSANDS_SQL = _step_sql("replace(text, '&amp;', '&')")
TEXTS_WITHOUT_MENTIONS_SQL = _step_sql(f"regexp_replace(text, '{tx.MENTION_PATTERN}', '', 'g')")
TEXTS_WITHOUT_NBSP_SQL = _step_sql("replace(text, chr(160), '')")
NORMALIZED_TEXTS_SQL = (
    f"SELECT id, t AS text FROM (SELECT id, {normalize_sql('text')} AS t FROM raw_posts) WHERE {fits_sql('t')}"
)
SHORT_TEXTS_SQL = f"SELECT id, text FROM raw_posts WHERE {fits_sql('text')}"
POSTS_WITH_TEXT_SQL = "SELECT text, id, timestamp, lang, author_id FROM raw_posts WHERE text IS NOT NULL"
RESCALED_LABELS_SQL = "SELECT CAST(label AS DOUBLE) / 4 AS label, text FROM corpus_rows"
KEYWORD_POSTS_SQL = (
    "SELECT text, id, timestamp, lang, author_id FROM raw_posts "
    f"WHERE {rule_sql('text', 'lang', KEYWORD, LANGUAGE)}"
)
BITCOIN_POSITIVE_POSTS_SQL = f"""
WITH m AS (
  SELECT id, timestamp, {normalize_sql(scrub_sql('text'))} AS t
  FROM raw_posts WHERE {rule_sql('text', 'lang', KEYWORD, LANGUAGE)}
)
SELECT id, timestamp, t AS text, {fixed_sentiment_sql('t')} AS sentiment
FROM m WHERE {fits_sql('t')} AND {fixed_sentiment_sql('t')} = 1
"""
_CLEANED_SCORED_RAW_SQL = f"""
WITH c AS (SELECT author_id, {normalize_sql(scrub_sql('text'))} AS t FROM raw_posts)
SELECT author_id, t AS text, {fixed_sentiment_sql('t')} AS sentiment FROM c WHERE {fits_sql('t')}
"""
AUTHOR_SENTIMENT_SQL = f"""
SELECT author_id, CAST(count(*) AS BIGINT) AS posts,
  CAST(sum(sentiment) AS BIGINT) AS positive, sum(sentiment) / count(*) AS positive_share
FROM ({_CLEANED_SCORED_RAW_SQL}) WHERE author_id IS NOT NULL GROUP BY author_id
"""
CLEAN_OUTCOME_COUNTS_SQL = f"""
WITH c AS (SELECT {normalize_sql('text')} AS t FROM raw_posts)
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS null_text,
  CAST(count(*) FILTER (WHERE length(t) > 280) AS BIGINT) AS too_long,
  CAST(count(*) FILTER (WHERE length(t) <= 280) AS BIGINT) AS kept,
  CAST(count(*) FILTER (WHERE length(t) <= 280 AND t = '') AS BIGINT) AS empty
FROM c
"""
TOP_AUTHORS_SQL = """
SELECT author_id, posts, CAST(row_number() OVER (ORDER BY posts DESC, author_id) AS INTEGER) AS rank
FROM (SELECT author_id, CAST(count(DISTINCT id) AS BIGINT) AS posts FROM raw_posts
      WHERE author_id IS NOT NULL AND id IS NOT NULL GROUP BY author_id)
ORDER BY posts DESC, author_id LIMIT 20
"""
TOP_REPEATED_TEXTS_SQL = f"""
WITH c AS (SELECT author_id, {normalize_sql(scrub_sql('text'))} AS t FROM raw_posts),
g AS (SELECT t AS text, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT author_id) AS BIGINT) AS authors
      FROM c WHERE {fits_sql('t')} GROUP BY t)
SELECT text, copies, authors, CAST(row_number() OVER (ORDER BY copies DESC, text) AS INTEGER) AS rank
FROM g ORDER BY copies DESC, text LIMIT 20
"""
REPEATED_POST_IDS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT text) AS BIGINT) AS texts
FROM raw_posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
LABEL_BALANCE_SQL = """
SELECT label, CAST(count(*) AS BIGINT) AS rows, count(*) / (SELECT count(*) FROM corpus_rows) AS share
FROM corpus_rows GROUP BY label
"""
