"""Find passages of benchmark items in documents, also with a few words edited."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import ship_package
from postmood.llm.words import mixed, run_hashes, word_hashes

#: Words and steps of a random walk; items are searched by all of their pieces of this size.
PIECE = 12
#: Walks, and steps sampled from each.  Of items with up to 15% of their words
#: edited, 99% or more shared a key with their text in measurements.
WALKS, SAMPLED = 6, 7
LEAST_MOVES = 4
#: Items of fewer words have too few pieces to be found as surely after edits.
SHORT = 17
#: Words that may be edited, as a share of the item's.
EDITS = 0.15
#: Items that one function searches for; more are searched in turn.
ITEMS = 20_000
#: Words of text that are walked at once.
CHUNK = 1 << 16

LEAKS = "array<struct<item_id:long,start:long,n_words:long,edits:long>>"
_STEPS = [sorted(np.random.default_rng(7 + w).choice(PIECE, SAMPLED, replace=False).tolist()) for w in range(WALKS)]


def walk_keys(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each walk, a key of the piece that starts at each word, and how far
    the walk went.

    A walk stays on a word or goes on to the next by one random bit of the
    word for each step.  After an edit, two walks over otherwise equal texts
    soon meet again, so that edit distance becomes Hamming distance between
    the words seen at equal steps; a few of these words make up the key."""
    padded = np.concatenate([words, np.zeros(PIECE, dtype=np.uint64)])
    for walk, steps in enumerate(_STEPS):
        turn = walk % (64 // PIECE)
        if not turn:  # a word's bits are used up
            bits = mixed(padded + np.uint64(walk + 1))
        at = np.arange(len(words))
        key = np.full(len(words), walk, dtype=np.uint64)
        for step in range(steps[-1] + 1):
            seen = padded[at]
            if step in steps:
                key = (key ^ seen) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            at += (bits[at] >> np.uint64(turn * PIECE + step) & np.uint64(1)).astype(np.int64)
        yield key, at - np.arange(len(words))


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into a part of ``text``, and where
    that part starts and ends."""
    n = len(text)
    cost, start = np.zeros(n + 1, dtype=np.int64), np.arange(n + 1)
    ramp = np.arange(n + 1)
    for k, word in enumerate(item.tolist(), 1):
        replaced, left_out = cost[:-1] + (text != word), cost + 1
        best = left_out.copy()
        origin = start.copy()
        better = replaced <= best[1:]
        best[1:][better], origin[1:][better] = replaced[better], start[:-1][better]
        # Words added to the text: the least cost so far, plus one for each word since.
        since = np.maximum.accumulate(np.where(best - ramp == np.minimum.accumulate(best - ramp), ramp, 0))
        cost, start = best[since] + ramp - since, origin[since]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


class ItemIndex:
    """Keys of the pieces of benchmark items, to look up those of documents."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.words = [word_hashes(t.encode().lower()) for _, t in items]
        # A walk stays within its piece, so those of all pieces are made at once.
        starts = np.cumsum([0, *map(len, self.words)])
        long = [(k, o) for k, w in enumerate(self.words) if len(w) >= SHORT for o in range(len(w) - PIECE + 1)]
        self.item, self.offset = np.array(long, dtype=np.int64).reshape(-1, 2).T
        places = starts[self.item] + self.offset
        self.keys = []
        for key, moved in walk_keys(np.concatenate([np.empty(0, dtype=np.uint64), *self.words])):
            # A walk that hardly moves sees few words and would be met anywhere.
            far = np.flatnonzero(moved[places] >= LEAST_MOVES)
            keys = key[places[far]]
            order = np.argsort(keys)
            filled = np.zeros(1 << 20, dtype=bool)
            filled[(keys >> np.uint64(44)).astype(np.int64)] = True
            self.keys.append((keys[order], far[order], filled))
        # Short items are cut into one part more than they may have edits, so one part is intact.
        self.short = {}
        for k, w in enumerate(self.words):
            if 0 < len(w) < SHORT:
                cuts = np.linspace(0, len(w), int(EDITS * len(w)) + 2).astype(int).tolist()
                for a, b in zip(cuts, cuts[1:]):
                    self.short.setdefault(b - a, {}).setdefault(int(run_hashes(w[a:b], b - a)[0]), []).append((k, a))

    def near(self, words: np.ndarray) -> set[tuple[int, int]]:
        """Items and places in ``words`` where they may start."""
        found = set()
        for (key, _), (keys, order, filled) in zip(walk_keys(words), self.keys):
            places = np.flatnonzero(filled[(key >> np.uint64(44)).astype(np.int64)])
            first, end = np.searchsorted(keys, key[places], "left"), np.searchsorted(keys, key[places], "right")
            for k in np.flatnonzero(first < end).tolist():
                found.update((int(self.item[p]), int(places[k]) - int(self.offset[p])) for p in order[first[k] : end[k]])
        for n, known in self.short.items():
            runs = run_hashes(words, n)
            for at in np.flatnonzero(np.isin(runs, np.array(list(known), dtype=np.uint64))).tolist():
                found.update((k, at - a) for k, a in known[int(runs[at])])
        return found

    def leaks(self, texts: list[bytes]) -> list[list[tuple[int, int, int, int]]]:
        """Per text the items in it: item_id, first word, words, word edits."""
        split = [word_hashes(t.lower()) for t in texts]
        ends = np.cumsum([len(w) for w in split])
        best: list[dict[int, tuple]] = [{} for _ in texts]
        for k, at in sorted(self.near(np.concatenate(split))) if split else ():
            item = self.words[k]
            doc = int(np.searchsorted(ends, max(at, 0) + len(item) // 2, side="right"))
            if doc == len(texts):
                continue
            first, most = int(ends[doc]) - len(split[doc]), int(EDITS * len(item))
            low = max(0, at - first - most)
            part = split[doc][low : max(0, at - first) + len(item) + most]
            if np.isin(item, part).sum() < len(item) - most:
                continue
            edits, start, end = edit_distance(item, part)
            if edits <= most and edits < best[doc].get(k, (most + 1,))[0]:
                best[doc][k] = (edits, low + start, end - start)
        return [[(self.ids[k], start, n, edits) for k, (edits, start, n) in sorted(b.items())] for b in best]


def _search(items: list[tuple[int, str]], docs: DataFrame) -> Column:
    shipped = docs.sparkSession.sparkContext.broadcast(ItemIndex(items))

    @F.pandas_udf(LEAKS)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = shipped.value
        for texts in batches:
            found, held, size = [], [], 0
            for text in texts:
                held.append(text)
                size += len(text)
                if size >= 6 * CHUNK:
                    found += index.leaks(held)
                    held, size = [], 0
            found += index.leaks(held)
            yield pd.Series([[dict(zip(("item_id", "start", "n_words", "edits"), x)) for x in f] for f in found], dtype=object)

    return leaks(F.coalesce("text", F.lit("")).cast("binary"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``benchmark`` (item_id, text) in
    each document, where they start, and how many words were edited.

    An item is found where at most 15% of its words are added, left out or
    replaced; case and white space don't matter.  So items of fewer than 7 words
    must occur word for word; those without words are left out.  Items are
    searched in blocks of a fixed size, each against all documents, so neither
    table needs to fit in memory.  A null text has no leaks."""
    ship_package(docs.sparkSession)
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = -(-items.count() // ITEMS)
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "leaks"]
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        found.append(_search([(r["item_id"], r["text"]) for r in block], docs))
    return docs.select(*own, (F.concat(*found) if found else F.array().cast(LEAKS)).alias("leaks"))
