"""Audits over several tables or a longer time: drift, sudden turns, lost posts
and repeated training records.

Like the monitoring reports these are grouped aggregates that shrink their input
before the shuffle.  None sorts or numbers the whole input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.scoring import utc_hour
from postmood.functions.text import normalize

BASELINE_HOURS = 24
NEGATIVE, POSITIVE = 0, 4


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def model_drift(scored: DataFrame) -> DataFrame:
    """Rows, positive share and mean class scores per model version and UTC day.

    A missing version or time is a group of its own."""
    return scored.groupBy("model_version", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("rows"),
        (F.count_if(F.col("sentiment") == 1) / F.count("*")).alias("positive_share"),
        F.avg("score_0").alias("mean_score_0"),
        F.avg("score_1").alias("mean_score_1"),
    )


def mood_shifts(scored: DataFrame, hours: int = BASELINE_HOURS) -> DataFrame:
    """Each hour's positive share against that of all posts in the ``hours`` before.

    Posts are counted by hour first.  Each hour then adds its counts to the
    baseline of the hours after it, so gaps in time need no special care and no
    task has to hold the whole time line."""
    own = (
        scored.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour(F.col("timestamp")).alias("hour"))
        .agg(F.count("*").alias("n"), F.count_if(F.col("sentiment") == 1).alias("positive"))
    )
    ahead = own.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(hours))))
    later = F.timestamp_seconds(F.unix_seconds("hour") + F.col("ahead") * 3600)
    is_own = F.col("ahead") == 0

    def total(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    counts = ahead.groupBy(later.alias("hour")).agg(
        total("n", is_own).alias("rows"),
        total("positive", is_own).alias("positive"),
        total("n", ~is_own).alias("baseline_rows"),
        total("positive", ~is_own).alias("baseline_positive"),
    )
    shares = counts.where("rows > 0").select(
        "hour",
        "rows",
        (F.col("positive") / F.col("rows")).alias("positive_share"),
        "baseline_rows",
        F.try_divide("baseline_positive", "baseline_rows").alias("baseline_share"),
    )
    return shares.withColumn("shift", F.col("positive_share") - F.col("baseline_share"))


def coverage(**ids: DataFrame) -> DataFrame:
    """How many different ids each combination of tables holds.

    Takes one single-column frame of ids for each table.  The result has a flag
    ``in_<name>`` for each, the number of ids with exactly these flags, and the
    smallest and largest of them.  NULL ids don't count."""
    flags = [f"in_{name}" for name in ids]
    tagged = [
        df.toDF("id").where("id IS NOT NULL").select("id", *[F.lit(flag == f"in_{name}").alias(flag) for flag in flags])
        for name, df in ids.items()
    ]
    by_id = reduce(DataFrame.unionByName, tagged).groupBy("id").agg(*[F.bool_or(flag).alias(flag) for flag in flags])
    return by_id.groupBy(*flags).agg(
        F.count("*").alias("ids"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )


def corpus_duplicates(corpus: DataFrame) -> DataFrame:
    """Cleaned texts with repeated records, or with both negative and positive labels.

    Equal records are counted first.  So a record repeated very often reaches the
    count by text as one row from each task."""
    records = corpus.groupBy(*corpus.columns).agg(F.count("*").alias("copies"))

    def labelled(label: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("label") == label, F.col("copies"))), F.lit(0))

    texts = records.groupBy(normalize("text").alias("text")).agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count("*")).alias("repeated"),
        labelled(NEGATIVE).alias("negative"),
        labelled(POSITIVE).alias("positive"),
    )
    return texts.withColumn("conflicting", (F.col("negative") > 0) & (F.col("positive") > 0)).where(
        "repeated > 0 OR conflicting"
    )


def version_changes(scored: DataFrame) -> DataFrame:
    """For every two model versions the posts that both told, and how many of them
    they told differently.

    A post counts for a version that always gave it one sentiment.  Versions are
    ordered as text, a missing one first."""
    version = F.struct(F.col("model_version").isNotNull().alias("named"), "model_version")
    told = scored.groupBy("id", version.alias("version")).agg(F.min("sentiment").alias("low"), F.max("sentiment").alias("high"))
    # A post has a row for each version, so its pairs are made from a short list.
    lists = told.where("low = high").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("version", F.col("low").alias("sentiment")))).alias("told"))
    pairs = F.flatten(F.transform("told", lambda a, i: F.transform(F.slice("told", i + 2, F.size("told")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    turned = lambda old, new: F.count_if((F.col("pair.a.sentiment") == old) & (F.col("pair.b.sentiment") == new))
    counts = lists.where("size(told) > 1").select(F.explode(pairs).alias("pair")).groupBy(
        F.col("pair.a.version.model_version").alias("older_version"), F.col("pair.b.version.model_version").alias("newer_version")
    ).agg(F.count("*").alias("posts"), turned(0, 1).alias("to_positive"), turned(1, 0).alias("to_negative"))
    return counts.withColumn("changed_share", (F.col("to_positive") + F.col("to_negative")) / F.col("posts"))
