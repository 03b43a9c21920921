"""The corpus operators applied to a folder of tables (``<name>.parquet`` each)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm import clusters, coded, decontamination, html_text, language_id, line_dedup, near_dups, packing, personal_data, sharding, substring_dedup, vector_dups, whitening
from postmood.llm.staging import shared_folder
from postmood.sources.tables import TableFolder


def word_tokenizer() -> str:
    """The lower-casing word BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    dealt = sharding.shard_documents(TableFolder(tables).read(spark, "documents"), shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return line_dedup.drop_boilerplate(TableFolder(tables).read(spark, "documents"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    return packing.pack_documents(TableFolder(tables).read(spark, "documents"), word_tokenizer(), capacity=2048)


def coded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token ids, written to coded files and read back."""
    folder = f"{shared_folder(spark)}/corpus/coded-{uuid.uuid4().hex}"
    coded.write_documents(TableFolder(tables).read(spark, "documents"), word_tokenizer(), folder)
    return coded.read_coded(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an
    earlier document has."""
    left = substring_dedup.drop_repeats(TableFolder(tables).read(spark, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near duplicates; the first of each is kept."""
    found = near_dups.near_duplicates(TableFolder(tables).read(spark, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, told by models that four fifths of the
    labelled documents may teach; the others are held out to measure them."""
    docs = TableFolder(tables).read(spark, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.learn_languages(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", F.col("language").alias("lang_pred"), "score", "rejected"
    )


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    articles = html_text.extract_articles(TableFolder(tables).read(spark, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document, and where it lies there."""
    folder = TableFolder(tables)
    found = decontamination.find_leaks(folder.read(spark, "documents").select("doc_id", "text"), folder.read(spark, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's links to others of its label; the first of each group
    is kept."""
    found = vector_dups.link_vectors(TableFolder(tables).read(spark, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def clustered_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's cluster after three rounds with 16 centroids."""
    return clusters.cluster_vectors(TableFolder(tables).read(spark, "embeddings"), size=64, clusters=16, rounds=3)


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's place along the 16 leading components, whitened."""
    return whitening.whiten_vectors(TableFolder(tables).read(spark, "embeddings"), components=16)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document has personal data: counts and a digest of what has a
    plain form, and all spans as text."""
    found = personal_data.find_personal_data(TableFolder(tables).read(spark, "documents"))
    plain = F.filter("spans", lambda s: s.plain)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    counts = [F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
