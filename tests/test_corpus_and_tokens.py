"""Corpus CSV parsing, WordPiece encoding, metrics and the split."""

from __future__ import annotations

import csv
import io
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postmood.functions import wordpiece as wp
from postmood.operators import training as tr
from postmood.operators.metrics import classification_metrics
from postmood.plans import encoding
from postmood.sources.corpus_csv import parse_corpus_files, read_large_csv

INT = re.compile(r"^[+-]?[0-9]+$")


def test_golden_csv(spark):
    # Invented corpus records: doubled quotes, a trailing backslash, a quoted
    # line break, an empty field, 'NA', a bad label and a five-field record.
    body = (
        '"0","1","d","q","u","café, ""ok"""\n'
        '"4","2","d","q","u","end\\"\r\n'
        '"2","3","d","q","u","a\nb"\n'
        '"4","4","d","q","u",""\n'
        '"0","5","d","q","u","NA"\n'
        '"x","6","d","q","u","bad"\n'
        '"0","7","d","q","five"\n'
    ).encode("latin-1")
    files = spark.createDataFrame([("f.csv", body)], "file_name string, body binary")
    parsed = parse_corpus_files(files)
    got = sorted((r.time, r.label / 4, r.text) for r in parsed.rows.collect())
    assert got == [(1, 0.0, 'café, "ok"'), (2, 1.0, "end\\"), (3, 0.5, "a\nb"), (4, 1.0, None), (5, 0.0, "NA")]
    assert sorted((r.fields, r.record[:3]) for r in parsed.rejects.collect()) == [(5, '"0"'), (6, '"x"')]


def test_csv_edge_cases(spark):
    # Invented records: few fields, quotes inside a field, an empty first field, a lone CR, text after a closing quote.
    body = b'junk\n4,5,d,q,u,say "hi" now\n,1,d,q,u,t\n0,6,d,q,u,a\rb\r\n\n0,7,d,q,u,"a""b"c\n0,8,d,q,,"open, \n end'
    parsed = parse_corpus_files(spark.createDataFrame([("f", body)], "file_name string, body binary"))
    got = sorted((r.time, r.username, r.text) for r in parsed.rows.collect())
    assert got == [(5, "u", 'say "hi" now'), (6, "u", "a\rb"), (7, "u", 'a"bc'), (8, None, "open, \n end")]
    assert sorted((r.fields, r.record) for r in parsed.rejects.collect()) == [(1, "junk"), (6, ",1,d,q,u,t")]


@pytest.mark.parametrize("block", [7, 64, 1000])
def test_large_csv_is_the_same_wherever_it_is_divided(spark, scratch_dir, block):
    # Invented records with line breaks, doubled quotes and both line ends.
    texts = ['plain', '"a\nb"', '"say ""hi"",\n\n""\r\n"', 'in "the" middle', '"é\n,""x"', '', '"' + "long\n" * 40 + '"']
    body = "".join(
        f'{i % 5},{i},d,q,u,{texts[i % 7]}' + ("\r\n" if i % 2 else "\n") + ("bad,\"\n\"\n" if i % 9 == 0 else "") for i in range(60)
    ).encode("latin-1")
    with open(f"{scratch_dir}/corpus.csv", "wb") as f:
        f.write(body)
    whole = parse_corpus_files(spark.createDataFrame([("corpus.csv", body)], "file_name string, body binary"))
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        divided = read_large_csv(spark, f"{scratch_dir}/corpus.csv")
        rows, rejects = divided.rows.collect(), divided.rejects.collect()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert len(rows) == 60 and len(rejects) == 7
    assert sorted(rows, key=repr) == sorted(whole.rows.collect(), key=repr)
    assert sorted(rejects) == sorted(whole.rejects.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_csv_matches_python_reader(spark, tables, name):
    drop = os.path.join(os.path.dirname(tables), name)
    parsed = parse_corpus_files(spark.read.parquet(f"{drop}/corpus_files.parquet"))
    want_rows, want_rejects = [], []
    for r in pq.read_table(f"{drop}/corpus_files.parquet").to_pylist():
        for rec in csv.reader(io.StringIO(r["body"].decode("latin-1"), newline="")):
            if not rec:
                continue
            f = [x if x != "" else None for x in rec]
            ok = len(f) == 6 and all(v is not None and INT.match(v) for v in f[:2]) and -2**31 <= int(f[0]) < 2**31
            if ok:
                want_rows.append((r["file_name"], int(f[0]), int(f[1]), *f[2:]))
            else:
                want_rejects.append((r["file_name"], len(f)))
    assert sorted(map(tuple, parsed.rows.collect()), key=repr) == sorted(want_rows, key=repr)
    assert sorted(map(tuple, parsed.rejects.select("file_name", "fields").collect())) == sorted(want_rejects)


VOCAB = {p: i for i, p in enumerate("[PAD] [UNK] [CLS] [SEP] [MASK] love hate it bit ##coin ##s ! cafe".split())}


@pytest.mark.parametrize(
    "text,ids,mask",
    [
        ("Love it!", [2, 5, 7, 11, 3, 0], [1, 1, 1, 1, 1, 0]),
        ("bitcoins", [2, 8, 9, 10, 3, 0], [1, 1, 1, 1, 1, 0]),
        ("Café moon", [2, 12, 1, 3, 0, 0], [1, 1, 1, 1, 0, 0]),
        ("", [2, 3, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0]),
        ("love it hate it love", [2, 5, 7, 6, 7, 3], [1, 1, 1, 1, 1, 1]),
    ],
)
def test_golden_tokens(spark, text, ids, mask):
    vocab_df = spark.createDataFrame([(i, p) for p, i in VOCAB.items()], "token_id int, piece string")
    enc = wp.encoder(spark, vocab_df, max_tokens=6)
    df = spark.createDataFrame([(text,)], "text string").select(enc(F.col("text")).alias("input_ids"))
    row = wp.pad_and_mask(df, length=6).first()
    assert row.input_ids == ids and row.attention_mask == mask and row.token_type_ids == [0] * 6


def _words_by_character(text):
    """The splitting rules, one character at a time."""
    out, current = [], ""
    for ch in unicodedata.normalize("NFD", text.lower()) + " ":
        kind = unicodedata.category(ch)
        if kind == "Mn" or (kind in ("Cc", "Cf") and ch not in "\t\n\r"):
            continue
        alone = kind[0] == "P" or (ch.isascii() and ch.isprintable() and not ch.isalnum() and ch != " ")
        alone = alone or unicodedata.name(ch, "").startswith(("CJK UNIFIED IDEOGRAPH", "CJK COMPATIBILITY IDEOGRAPH"))
        if alone or ch in "\t\n\r" or kind[0] == "Z":
            out += [current] if current else []
            out += [ch] if alone else []
            current = ""
        else:
            current += ch
    return out


def test_words_follow_the_rules_character_by_character(tables):
    texts = pq.read_table(f"{tables}/raw_posts.parquet").column("text").to_pylist()
    odd = ["áb\u200bc d\x0be 漢字x ¡hola!", "\x00\x7f\t\r\n", "a\u2028b\u2029c", "x\U00030000y\U0002ceb0z\uf900", "a$b_c~"]
    for t in [x for x in texts if x] + odd:
        assert wp.basic_words(t) == _words_by_character(t)


def test_padded_encodings_have_one_length(spark, tables):
    padded = encoding.padded_posts(spark, tables)
    lengths = padded.select(F.size("input_ids").alias("n"), F.size("attention_mask").alias("m")).distinct().collect()
    assert len(lengths) == 1 and lengths[0].n == lengths[0].m
    longest = encoding.encoded_posts(spark, tables).select(F.max(F.size("input_ids"))).first()[0]
    assert lengths[0].n == longest <= wp.MAX_TOKENS


@pytest.mark.parametrize(
    "labels,preds,want",
    [
        ([1, 1, 1, 0, 0], [1, 0, 0, 1, 0], (0.4, 0.5, 1 / 3)),
        ([1, 0], [0, 0], (0.5, 0.0, 0.0)),
        ([0, 0], [0, 0], (1.0, 0.0, 0.0)),
    ],
)
def test_metrics(spark, labels, preds, want):
    df = spark.createDataFrame(list(zip(map(float, labels), preds)), "label double, prediction int")
    m = classification_metrics(df).first()
    assert (m.accuracy, m.precision, m.recall) == pytest.approx(want)


def test_split_laws(spark, tables):
    vs = encoding.validation_split(spark, tables)
    total = vs.count()
    share = vs.where("is_validation").count() / total
    assert abs(share - 0.2) <= 0.02
    sides = vs.groupBy("text").agg(F.countDistinct("is_validation").alias("s"))
    assert sides.where("s > 1").count() == 0
    again = encoding.validation_split(spark, tables).repartition(5)
    assert vs.exceptAll(again).count() == 0


def test_early_stopping_rule():
    losses = [0.6, 0.4, 0.4, 0.5, 0.45, 0.1]
    rounds, best, model = tr.early_stopping(lambda r: (f"m{r}", losses[r - 1]), 10, 3)
    assert [r.round for r in rounds] == [1, 2, 3, 4, 5]
    assert best == 2 and model == "m2"
    assert [r.best for r in rounds] == [False, True, False, False, False]
