"""Monitoring reports over the post tables.

Every report is a grouped aggregate whose partial (map-side) aggregation runs
before the shuffle, so a hot key such as one bot author holding a tenth of all
rows sends at most one partial row per map task to its reducer.  Distinct
counts are planned by Spark as two aggregation levels keyed first by the
(group, value) pair, which spreads a hot group over many tasks.  Totals are
scalar subqueries, never a window over the whole frame; top-k reports use a
distributed take-ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions.scoring import fixed_sentiment, utc_hour
from postmood.functions.text import MAX_CHARS, lower_tokens, normalize
from postmood.operators.audits import utc_day


def sentiment_by_hour(scored: DataFrame, ts: str = "timestamp", sentiment: str = "sentiment") -> DataFrame:
    """Rows, positive, negative and positive share per UTC hour (NULL hour kept)."""
    return (
        scored.groupBy(utc_hour(F.col(ts)).alias("hour"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(sentiment) == 1).alias("positive"),
            F.count_if(F.col(sentiment) == 0).alias("negative"),
        )
        .withColumn("positive_share", F.col("positive") / F.col("rows"))
    )


def top_authors(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with most distinct post ids, ranked 1..k."""
    counts = (
        raw.where(F.col("author_id").isNotNull() & F.col("id").isNotNull())
        .groupBy("author_id")
        .agg(F.count_distinct("id").alias("posts"))
    )
    return _top_k(counts, [F.col("posts").desc(), F.col("author_id").asc()], k)


def _top_k(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy().limit()`` becomes a distributed take-ordered (each task keeps
    its own top k); the rank is then numbered over those k rows only."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def author_sentiment(cleaned_scored: DataFrame) -> DataFrame:
    """Posts, positive posts and positive share per non-NULL author."""
    return (
        cleaned_scored.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.count("*").alias("posts"), F.count_if(F.col("sentiment") == 1).alias("positive"))
        .withColumn("positive_share", F.col("positive") / F.col("posts"))
    )


def clean_outcome_counts(raw: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """How many raw rows the normaliser keeps, and why the others are dropped."""
    cleaned = raw.select(F.explode(F.array(normalize(F.col("text")))).alias("t"))
    too_long = F.col("t").isNotNull() & (F.length("t") > max_chars)
    kept = F.col("t").isNotNull() & (F.length("t") <= max_chars)
    agg = cleaned.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("t").isNull()).alias("null_text"),
        F.count_if(too_long).alias("too_long"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & (F.col("t") == "")).alias("empty"),
    )
    return agg.select("rows", "null_text", "too_long", "kept", "empty")


QUANTILES = [0.5, 0.9, 0.99, 0.999]


def length_quantiles(texts: DataFrame, probabilities=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of text length (code points), one row per p.

    ``percentile_approx`` merges per-partition sketches, so memory stays
    bounded by ``accuracy`` whatever the row count; its rank error is 1/accuracy.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = texts.agg(F.percentile_approx(F.length("text"), probs, accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("value"))).alias("z")).select(
        F.col("z.p").cast("double").alias("p"), F.col("z.value").cast("int").alias("value")
    )


def distinct_text_estimate(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact kept-row count and a HyperLogLog++ estimate of distinct texts."""
    return kept.agg(
        F.count("*").alias("kept_rows"),
        F.approx_count_distinct("text", rsd).cast("bigint").alias("distinct_texts"),
    )


def top_repeated_texts(kept: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most repeated texts with copies and distinct authors."""
    counts = kept.groupBy("text").agg(
        F.count("*").alias("copies"), F.count_distinct("author_id").alias("authors")
    )
    return _top_k(counts, [F.col("copies").desc(), F.col("text").asc()], k)


def repeated_post_ids(raw: DataFrame) -> DataFrame:
    """Non-NULL ids stored more than once, with copies and distinct texts."""
    return (
        raw.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count("*").alias("copies"), F.count_distinct("text").alias("texts"))
        .where(F.col("copies") > 1)
    )


def label_balance(corpus: DataFrame) -> DataFrame:
    """Rows and share per raw label value, NULL being one value."""
    total = corpus.select(F.count("*")).scalar()
    return corpus.groupBy("label").agg(F.count("*").alias("rows")).withColumn(
        "share", F.col("rows") / total
    )


def sentiment_by_rule(matched_clean_scored: DataFrame, rules: DataFrame) -> DataFrame:
    """Kept matched posts and positive ones per rule; rules without posts stay."""
    per_rule = matched_clean_scored.groupBy("rule_id").agg(
        F.count("*").alias("posts"), F.count_if(F.col("sentiment") == 1).alias("positive")
    )
    return (
        rules.select("rule_id", "tag")
        .join(per_rule, "rule_id", "left")
        .select(
            "rule_id",
            "tag",
            F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
            F.coalesce("positive", F.lit(0)).cast("bigint").alias("positive"),
        )
    )


def score_fixed(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the stand-in scorer's class as ``sentiment``."""
    return df.withColumn("sentiment", fixed_sentiment(F.col(text)))


def word_sentiment(labelled: DataFrame) -> DataFrame:
    """In how many positive and negative rows of ``labelled`` (label, text) each
    word occurs, and the smoothed ratio of its shares in both."""
    rows = labelled.where(F.col("label").isin(0.0, 1.0))
    totals = rows.select(F.struct(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n"))).scalar()
    counts = rows.select("label", F.explode(lower_tokens("text")).alias("word")).groupBy("word").agg(
        F.count_if(F.col("label") == 1).alias("positive"), F.count_if(F.col("label") == 0).alias("negative")
    )
    share = lambda count, total: (F.col(count) + 1) / (totals[total] + 2)
    return counts.withColumn("ratio", share("positive", "p") / share("negative", "n"))


def trending_words(cleaned: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """For each day the ``k`` words whose number of authors rose most above its
    mean over the ``days`` before, from ``cleaned`` (text, timestamp, author_id).

    rise = (authors - usual) / sqrt(usual + 1); ties go to more authors, then to
    the first word by code point.  The first ``days`` days only serve as a
    baseline.  Each day's count is added to the baseline of the days after it, so
    no task needs a word's whole history."""
    rows = cleaned.where("timestamp IS NOT NULL AND author_id IS NOT NULL")
    said = rows.select(utc_day(F.col("timestamp")).alias("day"), "author_id", F.explode(lower_tokens("text")).alias("word")).distinct()
    counts = said.groupBy("day", "word").agg(F.count("*").alias("authors"))
    ahead = counts.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days))))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("authors"))), F.lit(0))
    by_day = ahead.groupBy(F.date_add("day", F.col("ahead")).alias("day"), "word").agg(
        total(F.col("ahead") == 0).alias("authors"), (total(F.col("ahead") > 0) / days).alias("usual")
    )
    first = said.select(F.min("day")).scalar()
    risen = by_day.where((F.col("authors") > 0) & (F.col("day") >= F.date_add(first, days))).withColumn(
        "rise", (F.col("authors") - F.col("usual")) / F.sqrt(F.col("usual") + 1)
    )
    best = Window.partitionBy("day").orderBy(F.desc("rise"), F.desc("authors"), "word")
    return risen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("day", "rank", "word", "authors", "usual", "rise")
