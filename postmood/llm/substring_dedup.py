"""Remove passages that repeat from an earlier document.

A run of 13 words is an edge of the corpus' de Bruijn graph: it leads from its
first 12 words to its last 12.  An edge that a document shares with an earlier
one is repeated, and the repeated edges that follow one another in a document
make up one path, a passage to remove."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import ship_package
from postmood.llm.words import run_hashes, word_hashes

WINDOW = 13
#: Edges that a task sorts at once.
CHUNK = 1 << 21

_SENT = "part int, base long, docs binary, edges binary, decided boolean"


def _narrow(docs: np.ndarray) -> tuple[int, bytes]:
    """Document ids as offsets of as few bytes as they need."""
    base = int(docs.min())
    offsets = docs - base
    return base, offsets.astype(np.min_scalar_type(int(offsets.max()))).tobytes()


def _widened(base: int, docs: bytes, n: int) -> np.ndarray:
    return np.frombuffer(docs, dtype=f"u{len(docs) // n}").astype(np.int64) + base


def _planes(edges: np.ndarray) -> bytes:
    """Sorted edges as differences, byte by byte, which compresses well."""
    return np.diff(edges, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).reshape(-1), dtype=np.uint64)


def _sent(edges: np.ndarray, docs: np.ndarray, parts: int) -> Iterator[tuple]:
    """What a task sends of the edges it has read, in rows of ``_SENT``.

    Of the documents here that share an edge only the first may be the first
    of all, so only it is compared with other tasks' documents.  For the
    others the answer is known and travels apart from the edge's own part,
    where a frequent edge would pile up."""
    order = np.lexsort((docs, edges))
    edges, docs = edges[order], docs[order]
    new = np.concatenate([[True], edges[1:] != edges[:-1]])
    again = ~new & np.concatenate([[False], docs[1:] != docs[:-1]])
    for k in range(0, int(again.sum()), 1 << 16):
        some, where = edges[again][k : k + (1 << 16)], docs[again][k : k + (1 << 16)]
        yield (int(some[0] ^ np.uint64(where[0])) % parts, *_narrow(where), _planes(some), True)
    edges, docs = edges[new], docs[new]
    part = (edges >> np.uint64(64 - parts.bit_length() + 1)).astype(np.int64)
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
    for a, b in zip(cuts, cuts[1:]):
        yield (int(part[a]), *_narrow(docs[a:b]), _planes(edges[a:b]), False)


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one part's edges, those that a document shares with an earlier one."""
    edges = [_from_planes(e) for e in rows["edges"]]
    docs = [_widened(b, d, len(e)) for b, d, e in zip(rows["base"], rows["docs"], edges)]
    known = rows["decided"].tolist()
    found = [(e, d) for e, d, k in zip(edges, docs, known) if k]
    if not all(known):
        e, d = (np.concatenate([x for x, k in zip(both, known) if not k]) for both in (edges, docs))
        order = np.argsort(e, kind="stable")
        e, d = e[order], d[order]
        new = np.concatenate([[True], e[1:] != e[:-1]])
        first = np.minimum.reduceat(d, np.flatnonzero(new))[np.cumsum(new) - 1]
        found.append((e[d > first], d[d > first]))
    return pd.DataFrame({"doc": np.concatenate([d for _, d in found]), "edge": np.concatenate([e for e, _ in found]).view(np.int64)})


def repeated_edges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc`` and ``edge``: the runs of ``window`` words in each document that
    also start in a document with a smaller doc_id, as 64-bit hashes.

    Tasks send sorted blocks of edges to parts by ranges of the hash; the
    number of parts follows the size of the corpus, so that a part stays at
    about two million edges."""
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << max(9, (size >> 24).bit_length())

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, ids, n = [], [], 0
        columns = [c.split()[0] for c in _SENT.split(", ")]

        def block() -> pd.DataFrame:
            where = np.repeat(np.array(ids, dtype=np.int64), [len(e) for e in held])
            return pd.DataFrame(_sent(np.concatenate(held), where, parts), columns=columns)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                edges = run_hashes(word_hashes(text), window)
                if len(edges):
                    held.append(edges)
                    ids.append(doc_id)
                    n += len(edges)
                if n >= CHUNK:
                    yield block()
                    held, ids, n = [], [], 0
        if held:
            yield block()

    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(send, _SENT).groupBy("part").applyInPandas(_repeats, "doc long, edge long")


def passages(text: bytes, edges: np.ndarray, window: int) -> np.ndarray:
    """True for each word of ``text`` on a path of the given repeated edges."""
    words = word_hashes(text)
    hit = np.isin(run_hashes(words, window), edges)
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(hit)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return np.cumsum(steps[:-1]) > 0


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) without the passages that an
    earlier document has: doc_id, n_words, n_removed, and ``kept``, the words
    left, joined by single spaces.

    Passages are judged on the whole input, so the order of removal doesn't
    matter.  The document with the smallest id keeps a passage.  A null text
    has no words; a document of fewer than ``window`` words stays whole; rows
    with the same doc_id count as one document; rows without one stay whole
    and take nothing from others."""

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, edges in batches:
            rows = []
            for text, some in zip(texts, edges):
                words = text.split()
                gone = 0
                if some is not None and len(some):
                    drop = passages(text, np.asarray(some, dtype=np.int64).view(np.uint64), window)
                    gone = int(drop.sum())
                    words = [w for w, d in zip(words, drop.tolist()) if not d]
                rows.append((len(words) + gone, gone, b" ".join(words).decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    found = repeated_edges(docs, window).groupBy("doc").agg(F.collect_list("edge").alias("edges"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return (
        texts.join(found, texts["doc_id"] == found["doc"], "left")
        .withColumn("clean", cleaned("text", "edges"))
        .select("doc_id", "clean.n_words", "clean.n_removed", "clean.kept")
    )
