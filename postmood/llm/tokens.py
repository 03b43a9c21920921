"""Token ids of documents, from a tokenizer file that is read on the driver."""

from __future__ import annotations

import hashlib
import json
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import kept_in_worker, ship_package

#: Word pieces that a worker remembers the ids of before it starts anew, and
#: bytes of text that it encodes at a time (or a single text, if that is longer).
PIECES, TEXT = 150_000, 8 << 20

# Byte-level tokenizers write a byte that isn't a printable Latin-1 character
# (0-32, 127-160 and 173) as the next character from U+0100 on.
_SYMBOLS = {byte: 256 + k for k, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordEncoder:
    """Encodes texts word by word and remembers the pieces of words it has met.

    For tokenizers that drop white space (their ``Removed`` split pattern never
    matches any), a text's ids are the ids of its words in turn.  Encoding each
    word of many texts once instead of at each occurrence is many times faster
    than encoding whole texts, with the same ids."""

    def __init__(self, spec: str):
        import regex
        from tokenizers import Tokenizer

        parts = json.loads(spec)
        steps = [s["type"] for s in parts["normalizer"]["normalizers"]]
        split, last = parts["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or last["type"] != "ByteLevel":
            raise ValueError("not a lower-casing byte-level tokenizer that drops white space")
        self.tokenizer = Tokenizer.from_str(spec)
        # Below U+0250 lower-casing needs no context and nothing composes; words
        # with other characters or special tokens are encoded by all steps.
        added = [t["content"] for t in parts["added_tokens"]]
        special = "|".join(map(regex.escape, added))
        self.whole = regex.compile(f"[^\\x21-\\x7e\\xa1-\\xac\\xae-\\u024f]|{special}")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.signs = "".join(set(string.punctuation).difference(*added))
        self.known: dict[str, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """The ids of UTF-8 ``text`` as little-endian 32-bit integers."""
        return self.encode_all(pa.array([text], pa.binary()))[0].as_py()

    def encode_all(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """The ids of each of ``texts`` (UTF-8, not null), followed by ``end``."""
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        coded = words.values.view(pa.binary()).dictionary_encode()
        ids = pa.array([self._word(w) for w in coded.dictionary.to_pylist()], pa.binary())
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(coded.indices)), b"")
        return pc.binary_join_element_wise(joined, end, b"")

    def _word(self, w: bytes) -> bytes:
        known, add, word = self.known, self._piece, w.decode("utf-8", "replace")
        # Most words are letters, perhaps with signs at the end.
        lower = word.lower()
        if lower.isalpha() and (lower.isascii() or max(lower) < "\u0250"):
            return known[lower] if lower in known else add(lower)
        piece = lower.rstrip(self.signs)
        if piece.isalpha() and (piece.isascii() or max(piece) < "\u0250"):
            sign = lower[len(piece) :]
            return (known[piece] if piece in known else add(piece)) + (known[sign] if sign in known else add(sign))
        if self.whole.search(word):
            return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return b"".join([known[p] if p in known else add(p) for p in self.pieces.findall(lower)])

    def _piece(self, piece: str) -> bytes:
        if len(self.known) > PIECES:
            self.known.clear()
        symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_SYMBOLS)
        self.known[piece] = ids = _packed([t.id for t in self.tokenizer.model.tokenize(symbols)])
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of at most TEXT bytes, or of one text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + TEXT, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def encoder(name: str, spec) -> WordEncoder:
    """This worker's encoder for a tokenizer, kept from task to task."""
    return kept_in_worker(name, lambda: WordEncoder(spec.value))


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """doc_id and ``ids``, the document's token ids followed by ``end_id``, as
    little-endian 32-bit integers.  A null text counts as empty."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    name, shipped, end = hashlib.sha256(spec.encode()).hexdigest(), docs.sparkSession.sparkContext.broadcast(spec), _packed([end_id])

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(name, shipped).encode_all
        for batch in batches:
            for texts in _slices(batch):
                yield encode(texts, end)

    return docs.select("doc_id", ids(F.coalesce("text", F.lit("")).cast("binary")).alias("ids"))
