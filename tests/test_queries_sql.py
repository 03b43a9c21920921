"""Each query with a SQL statement of its result is checked against DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from rowcompare import assert_same_rows
from postmood.plans import audits, cleaning, scoring

TABLES = ["raw_posts", "processed_posts", "predicted_posts", "corpus_rows", "feed_messages",
          "filter_rules", "wordpiece_vocab", "corpus_files", "corpus_updates", "predicted_versions"]

CHECKED = [
    (audits.model_drift, audits.MODEL_DRIFT_SQL),
    (audits.mood_shifts, audits.MOOD_SHIFTS_SQL),
    (audits.corpus_duplicates, audits.CORPUS_DUPLICATES_SQL),
    (audits.author_gaps, audits.AUTHOR_GAPS_SQL),
    (audits.version_changes, audits.VERSION_CHANGES_SQL),
    (audits.word_sentiment, audits.WORD_SENTIMENT_SQL),
    (audits.trending_words, audits.TRENDING_WORDS_SQL),
    (cleaning.scrubbed_texts, cleaning.SCRUBBED_TEXTS_SQL),
    (cleaning.trimmed_texts, cleaning.TRIMMED_TEXTS_SQL),
    (cleaning.texts_without_newlines, cleaning.TEXTS_WITHOUT_NEWLINES_SQL),
    (cleaning.texts_without_edge_colons, cleaning.TEXTS_WITHOUT_EDGE_COLONS_SQL),
    (cleaning.texts_without_edge_whitespace, cleaning.TEXTS_WITHOUT_EDGE_WHITESPACE_SQL),
    (cleaning.texts_without_urls, cleaning.TEXTS_WITHOUT_URLS_SQL),
    (cleaning.texts_with_plain_ampersands, cleaning.TEXTS_WITH_PLAIN_AMPERSANDS_SQL),
    (cleaning.texts_without_mentions, cleaning.TEXTS_WITHOUT_MENTIONS_SQL),
    (cleaning.texts_without_nbsp, cleaning.TEXTS_WITHOUT_NBSP_SQL),
    (cleaning.normalized_texts, cleaning.NORMALIZED_TEXTS_SQL),
    (cleaning.short_texts, cleaning.SHORT_TEXTS_SQL),
    (cleaning.posts_with_text, cleaning.POSTS_WITH_TEXT_SQL),
    (cleaning.rescaled_labels, cleaning.RESCALED_LABELS_SQL),
    (cleaning.keyword_posts, cleaning.KEYWORD_POSTS_SQL),
    (cleaning.bitcoin_positive_posts, cleaning.BITCOIN_POSITIVE_POSTS_SQL),
    (cleaning.author_sentiment, cleaning.AUTHOR_SENTIMENT_SQL),
    (cleaning.clean_outcome_counts, cleaning.CLEAN_OUTCOME_COUNTS_SQL),
    (cleaning.top_authors, cleaning.TOP_AUTHORS_SQL),
    (cleaning.top_repeated_texts, cleaning.TOP_REPEATED_TEXTS_SQL),
    (cleaning.repeated_post_ids, cleaning.REPEATED_POST_IDS_SQL),
    (cleaning.label_balance, cleaning.LABEL_BALANCE_SQL),
    (scoring.raw_vs_processed, scoring.RAW_VS_PROCESSED_SQL),
    (scoring.unprocessed_rows, scoring.UNPROCESSED_ROWS_SQL),
    (scoring.unscored_rows, scoring.UNSCORED_ROWS_SQL),
    (scoring.processed_logits, scoring.PROCESSED_LOGITS_SQL),
    (scoring.processed_predictions, scoring.PROCESSED_PREDICTIONS_SQL),
    (scoring.processed_with_sentiment, scoring.PROCESSED_WITH_SENTIMENT_SQL),
    (scoring.hourly_sentiment, scoring.HOURLY_SENTIMENT_SQL),
    (scoring.training_table, scoring.TRAINING_TABLE_SQL),
    (scoring.fixed_scorer_metrics, scoring.FIXED_SCORER_METRICS_SQL),
    (scoring.fixed_scorer_confusion, scoring.FIXED_SCORER_CONFUSION_SQL),
    (scoring.rule_matches, scoring.RULE_MATCHES_SQL),
    (scoring.rule_sentiment, scoring.RULE_SENTIMENT_SQL),
]


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


@pytest.mark.parametrize("query,sql", CHECKED, ids=[q.__name__ for q, _ in CHECKED])
def test_query_matches_sql(spark, tables, duck, query, sql):
    assert_same_rows(query(spark, tables), duck.execute(sql).fetchall())
