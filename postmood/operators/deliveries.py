"""Compare a later delivery of labelled posts with the training corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.functions.text import normalize
from postmood.schemas import CORPUS_ROWS

NEGATIVE, POSITIVE = 0, 4


def join_records(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Join two tables, named ``a`` and ``b``, on equal records; NULL equals NULL."""
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in CORPUS_ROWS.fieldNames()]
    return rows.alias("a").join(others.alias("b"), reduce(lambda x, y: x & y, same), how)


def delivery_outcomes(corpus: DataFrame, delivery: DataFrame) -> DataFrame:
    """Each different record of ``delivery`` once, with its ``outcome``:

    * ``known``: the corpus has an equal record;
    * ``contested``: not known, and a record of either table gives the same cleaned
      text the opposite label (0 against 4);
    * ``added``: all others.

    A delivery is small beside the corpus.  So the corpus is first cut down to
    records and texts that the delivery has too; Spark then needn't shuffle it."""
    columns = CORPUS_ROWS.fieldNames()
    clean = lambda df: df.select(*columns, normalize("text").alias("cleaned"))
    corpus, new = corpus.select(*columns), delivery.select(*columns).distinct()
    known = join_records(corpus, new, "left_semi").distinct().withColumn("outcome", F.lit("known"))
    marked = join_records(clean(new), known, "left").select("a.*", "b.outcome")

    sided = lambda df: clean(df.where(F.col("label").isin(NEGATIVE, POSITIVE))).select("cleaned", "label")
    texts = sided(new).select("cleaned").distinct()
    labels = sided(corpus).join(texts, "cleaned", "left_semi").unionByName(sided(new)).groupBy("cleaned").agg(
        F.bool_or(F.col("label") == NEGATIVE).alias("negative"), F.bool_or(F.col("label") == POSITIVE).alias("positive")
    )
    both = labels.where("negative AND positive AND cleaned IS NOT NULL").select("cleaned", F.lit(True).alias("both"))
    contested = F.col("both") & F.col("label").isin(NEGATIVE, POSITIVE)
    outcome = F.coalesce("outcome", F.when(contested, "contested"), F.lit("added"))
    return marked.join(both, "cleaned", "left").select(*columns, outcome.alias("outcome"))
