"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, tables) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of the documents table:

1. languages: documents that no language model finds likely go;
2. lines: lines that a source repeats on many pages go;
3. near duplicates: the first document of each group stays;
4. benchmark: documents that hold a benchmark item go;
5. packing: where each piece of the documents left lies in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm import decontamination, language_id, line_dedup, near_dups, packing, queries
from postmood.llm.staging import staged
from postmood.sources.tables import TableFolder


def carried(docs: DataFrame, *columns: str) -> DataFrame:
    """What an operator needs of ``docs``, and whole rows in one column, so that
    none of its results can take the name of an input column."""
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"))


def in_known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    told = language_id.identify(carried(docs, "doc_id", "text"), language_id.learn_languages(docs))
    return told.where("not rejected").select("__row.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    left = line_dedup.drop_boilerplate(carried(docs, "doc_id", "text", "source"))
    return left.select(F.col("__row").withField("text", F.col("text")).alias("__row")).select("__row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    later = near_dups.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    found = decontamination.find_leaks(carried(docs, "doc_id", "text"), TableFolder(tables).read(spark, "benchmark"))
    return found.where("size(leaks) = 0").select("__row.*")


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return packing.pack_documents(docs, queries.word_tokenizer())


STAGES = [
    ("languages", in_known_language),
    ("lines", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in a folder of tables."""
    docs = TableFolder(tables).read(spark, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
