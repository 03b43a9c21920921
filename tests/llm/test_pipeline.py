"""The whole pipeline on a small table made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from postmood.llm.tokens import WordEncoder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    draw, path = random.Random(1), str(tmp_path_factory.mktemp("tables"))
    word = lambda: "".join(draw.choice(["ka", "lo", "mi", "tu", "re", "sa"]) for _ in range(draw.randint(1, 4)))
    text = lambda n=60: " ".join(word() for _ in range(n))
    leak, copy, first = text(30), text(), text(80)
    texts = {k: text() + "\nsite menu" for k in range(1, 13)}  # one source repeats a line
    texts |= {20: copy, 21: copy, 22: first, 23: first + " ka", 30: f"{text()} {leak} {text()}", 40: None, 41: "", 42: "12 34 56"}
    rows = [(k, t, "en", f"s{k // 20}", len(t or ""), "mine", "own", 7) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, language string, leaks string, n_dropped int")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r["doc_id"]: r for r in docs.collect()})
    clean = {*range(1, 13), 20, 22}
    assert set(kept[0]) == set(kept[1]) == clean | {21, 23, 30}
    assert all("menu" not in r["text"] for r in kept[1].values()) and "menu" in kept[0][1]["text"]
    assert set(kept[2]) == clean | {30} and set(kept[3]) == clean
    assert {(r["language"], r["leaks"], r["n_dropped"]) for r in kept[3].values()} == {("mine", "own", 7)}
    packed = corpus_pipeline.run(spark, folder).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encode = WordEncoder(f.read()).encode
    assert {r["doc_id"]: r["length"] for r in packed} == {k: len(encode(r["text"].encode())) // 4 + 1 for k, r in kept[3].items()}


def test_an_empty_table_stays_empty(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
