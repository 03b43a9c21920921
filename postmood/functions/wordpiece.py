"""Subword encoding of post text with a fixed WordPiece vocabulary.

Encoding a text:

1. lower-case it, decompose it (NFD) and drop combining marks; drop control
   characters (tab, line feed and carriage return count as whitespace);
2. split on whitespace; every punctuation character (ASCII non-alphanumeric
   printable, or Unicode category P) and every CJK ideograph is its own word;
3. a word longer than 100 characters is ``[UNK]``; otherwise it is cut
   greedily from the left into the longest vocabulary pieces, pieces after the
   first carrying the ``##`` prefix; if some position has no piece, the whole
   word is ``[UNK]``;
4. ``[CLS]`` + the first ``max_tokens - 2`` piece ids + ``[SEP]``.

Steps 1-3 need Unicode normalisation and a greedy dictionary walk, which
Spark's built-in functions cannot express, so they run in an Arrow-batched
pandas UDF; the vocabulary is read from its table, size-checked, and shipped
to executors once as a broadcast variable.  Padding is done afterwards with
built-in array functions.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex as re
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAD, UNK, CLS, SEP = "[PAD]", "[UNK]", "[CLS]", "[SEP]"
MAX_TOKENS = 280
MAX_WORD_CHARS = 100
# The vocabulary is sent to every executor, so a larger table is refused.
MAX_VOCAB = 1_000_000

# Combining marks and control characters other than tab, LF and CR.
_DROP = re.compile(r"[\p{Mn}\p{Cc}\p{Cf}--[\t\n\r]]", re.V1)
# Unicode punctuation, the other printable ASCII signs, and ideographs with their
# compatibility forms (U+F900-FAFF, U+2F800-2FA1F).
_SINGLE = r"\p{P}!-/:-@\[-`{-~\p{Unified_Ideograph}\uf900-\ufaff\U0002f800-\U0002fa1f"
_WORD = re.compile(rf"[{_SINGLE}]|[^\s\p{{Z}}{_SINGLE}]+", re.V1)


def basic_words(text: str) -> list[str]:
    """Steps 1 and 2: normalised words, punctuation and ideographs split off."""
    return _WORD.findall(_DROP.sub("", unicodedata.normalize("NFD", text.lower())))


def word_pieces(word: str, vocab: dict[str, int], unk: int) -> list[int]:
    """Step 3: greedy longest-match-first pieces of one word."""
    if len(word) > MAX_WORD_CHARS:
        return [unk]
    ids: list[int] = []
    start = 0
    while start < len(word):
        end = len(word)
        found = None
        while end > start:
            piece = word[start:end] if start == 0 else "##" + word[start:end]
            if piece in vocab:
                found = vocab[piece]
                break
            end -= 1
        if found is None:
            return [unk]
        ids.append(found)
        start = end
    return ids


def encode(text: str | None, vocab: dict[str, int], max_tokens: int = MAX_TOKENS) -> list[int] | None:
    """All four steps for one text; NULL stays NULL."""
    if text is None:
        return None
    unk = vocab[UNK]
    ids: list[int] = []
    for w in basic_words(text):
        ids.extend(word_pieces(w, vocab, unk))
    return [vocab[CLS]] + ids[: max(max_tokens - 2, 0)] + [vocab[SEP]]


def load_vocab(vocab_df: DataFrame, max_vocab: int = MAX_VOCAB) -> dict[str, int]:
    """The vocabulary table as a dict; an error if it has over ``max_vocab`` pieces."""
    n = vocab_df.count()
    if n > max_vocab:
        raise ValueError(f"vocabulary has {n} pieces, more than {max_vocab}")
    vocab = {r.piece: int(r.token_id) for r in vocab_df.select("piece", "token_id").collect()}
    missing = [t for t in (PAD, UNK, CLS, SEP) if t not in vocab]
    if missing:
        raise ValueError(f"vocabulary lacks {missing}")
    return vocab


def encoder(spark: SparkSession, vocab_df: DataFrame, max_tokens: int = MAX_TOKENS,
            max_vocab: int = MAX_VOCAB):
    """A column function text -> ARRAY<INT> of piece ids.

    The encoding helpers are shipped by value with the UDF, so executors need
    only pandas, regex and PySpark, not this package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    bc = spark.sparkContext.broadcast(load_vocab(vocab_df, max_vocab))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = bc.value
        for texts in batches:
            yield texts.map(lambda t: encode(t, vocab, max_tokens))

    def apply(text: Column) -> Column:
        return encode_batch(text)

    return apply


def pad_and_mask(encoded: DataFrame, ids: str = "input_ids", length: Column | int | None = None,
                 pad_id: int = 0) -> DataFrame:
    """Pad ``ids`` on the right to ``length`` (default: the longest in the
    input, computed as a scalar subquery) and add ``attention_mask`` and
    ``token_type_ids``."""
    if length is None:
        length = encoded.select(F.max(F.size(ids))).scalar()
    elif isinstance(length, int):
        length = F.lit(length)
    n = F.size(ids)
    pad = F.greatest(length - n, F.lit(0))
    return (
        encoded.withColumn("attention_mask", F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), pad)))
        .withColumn("token_type_ids", F.array_repeat(F.lit(0), length))
        .withColumn(ids, F.concat(F.col(ids), F.array_repeat(F.lit(pad_id), pad)))
    )
