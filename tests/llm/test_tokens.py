"""Token ids of many texts at once are those of the tokenizer for each text."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from postmood.llm import tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: letters, signs and white space that words may hold.
PARTS = ["a", "The", "é", "İ", "ẞ", "K", "ŉ", "ª", "漢", "́", "'s", "9", ".", "###", "&,", "<|endoftext|>", "\xa0", "\xad", " ", "  ", "\t", "\n", "\x0b", "\x85"]


def test_a_column_of_texts_gets_each_text_s_ids():
    with open(TOKENIZER, encoding="utf-8") as f:
        spec = f.read()
    dice = random.Random(5)
    texts = ["", " ", *("".join(dice.choices(PARTS, k=dice.randint(1, 12))) for _ in range(3000))]
    got = tokens.WordEncoder(spec).encode_all(pa.array([t.encode() for t in texts], pa.binary()), b"\2\0\0\0")
    whole = Tokenizer.from_str(spec)
    assert got.to_pylist() == [b"".join(i.to_bytes(4, "little") for i in [*whole.encode(t, add_special_tokens=False).ids, 2]) for t in texts]


def test_long_columns_are_encoded_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(tokens, "TEXT", 10)
    column = pa.array([b"12345", b"", b"12345", b"1", b"x" * 30, b"", b"1234567890", b"1"], pa.binary())
    parts = [p.to_pylist() for p in tokens._slices(column)]
    assert sum(parts, []) == column.to_pylist()
    assert all(len(p) == 1 or sum(map(len, p)) <= 10 for p in parts) and len(parts) < len(column)
    docs = spark.createDataFrame([(k, "some words " * k) for k in range(40)] + [(None, None)], "doc_id long, text string")
    assert {r["doc_id"]: len(r["ids"]) // 4 for r in tokens.token_ids(docs, TOKENIZER, 0).collect()} == {None: 1, **{k: 2 * k + 1 for k in range(40)}}
