"""Tell the language of a text by character models of the words in it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import free_worker, ship_package
from postmood.llm.words import mixed

ORDER = 4
DISCOUNT = 0.75
#: About how many documents of each language a model learns from, whatever their number.
SAMPLE = 750
#: Words whose scores a task remembers.
REMEMBERED = 250_000
#: Digits of texts that are in no language: hexadecimal and base64, as lower-cased.
NOISE = ("0123456789abcdef", "abcdefghijklmnopqrstuvwxyz" * 2 + "0123456789+/")

_START, _END = 2, 3
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _grams(words: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """For each character of ``words`` and the end of each word: the word's
    number, and hashes of the last 1 to ORDER characters with and without it."""
    frame = chr(_START) * (ORDER - 1)
    codes = np.frombuffer("".join(f"{frame}{w}{chr(_END)}" for w in words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    at = np.flatnonzero(codes != _START)
    word = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
    grams, contexts = [], []
    for n in range(1, ORDER + 1):
        context = np.full(len(at), n, dtype=np.uint64)
        for back in range(n - 1, 0, -1):
            context = context * _BASE + codes[at - back]
        contexts.append(mixed(context))
        grams.append(mixed(context * _BASE + codes[at] + np.uint64(1)))
    return word, grams, contexts


def _row(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Rows of ``keys`` in the sorted ``table``; the last row + 1 if absent."""
    k = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[k] == keys, k, len(table))


class LanguageModel:
    """Interpolated Kneser-Ney models of several languages.

    Per order there is a sorted array of n-gram hashes with each language's
    discounted probability, and one of contexts with each language's weight
    for the next shorter order."""

    def __init__(self, counts: dict[str, Counter]):
        self.languages = sorted(counts)
        self.tables: list[tuple] = []
        learned = [self._learn(counts[language]) for language in self.languages]
        for n in range(ORDER if learned else 0):
            grams = np.unique(np.concatenate([m[n][0] for m in learned]))
            contexts = np.unique(np.concatenate([m[n][2] for m in learned]))
            shares = np.zeros((len(grams) + 1, len(learned)))
            weights = np.ones((len(contexts) + 1, len(learned)))
            for k, m in enumerate(learned):
                g, share, c, weight = m[n]
                shares[np.searchsorted(grams, g), k] = share
                weights[np.searchsorted(contexts, c), k] = weight
            self.tables.append((grams, shares, contexts, weights))
        self.limits = np.full(len(self.languages), np.inf)

    @staticmethod
    def _learn(words: Counter) -> list[tuple]:
        listed = list(words)
        word, grams, contexts = _grams(listed)
        times = np.array([words[w] for w in listed], dtype=np.float64)[word]
        out = []
        for n in range(ORDER):
            found, first, which = np.unique(grams[n], return_index=True, return_inverse=True)
            if n == ORDER - 1:
                count = np.bincount(which, weights=times)
            else:  # in how many ways the n-gram can be continued to the left
                _, longer = np.unique(grams[n + 1], return_index=True)
                count = np.bincount(which[longer], minlength=len(found)).astype(np.float64)
            before, of = np.unique(contexts[n][first], return_inverse=True)
            total, kinds = np.bincount(of, weights=count), np.bincount(of)
            out.append((found, np.maximum(count - DISCOUNT, 0) / total[of], before, DISCOUNT * kinds / total))
        return out

    def costs(self, words: list[str]) -> np.ndarray:
        """Per word: its cost in nats in each language, the number of
        characters charged, and whether it has a letter."""
        word, grams, contexts = _grams(words)
        p = np.full((len(word), len(self.languages)), 1e-4)
        for n, (table, shares, before, weights) in enumerate(self.tables):
            p = shares[_row(table, grams[n])] + weights[_row(before, contexts[n])] * p
        out = np.zeros((len(words), len(self.languages) + 2))
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        out[:, :-2] = np.add.reduceat(-np.log(p), starts, axis=0)
        out[:, -2] = [len(w) + 1 for w in words]
        out[:, -1] = [any(map(str.isalpha, w)) for w in words]
        return out


class _Reader:
    """Adds up the costs of texts and remembers those of their words."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.costs = np.zeros((0, len(model.languages) + 2))

    def read(self, texts: list[bytes]) -> np.ndarray:
        split = [t.lower().split() for t in texts]
        new = list({w for words in split for w in words}.difference(self.rows))
        if len(self.rows) + len(new) > REMEMBERED:
            self.rows, self.costs = {}, self.costs[:0]
            new = list({w for words in split for w in words})
        if new:
            costs = self.model.costs([w.decode("utf-8", "replace").lower().replace(chr(_START), " ") for w in new])
            known = len(self.rows)
            if known + len(new) > len(self.costs):
                self.costs = np.concatenate([self.costs[:known], np.zeros((max(len(new), known, 10_000), costs.shape[1]))])
            self.costs[known : known + len(new)] = costs
            self.rows.update(zip(new, range(known, known + len(new))))
        rows = self.rows
        return np.array([self.costs[[rows[w] for w in words]].sum(axis=0) if words else np.zeros(self.costs.shape[1]) for words in split])


def judged(model: LanguageModel, sums: np.ndarray) -> pd.DataFrame:
    """language, score and rejected for rows of summed costs."""
    if not model.languages:
        return pd.DataFrame({"language": ["und"] * len(sums), "score": 0.0, "rejected": True})
    per = sums[:, :-2] / np.maximum(sums[:, -2:-1], 1)
    best = per.argmin(axis=1)
    least = per[np.arange(len(per)), best]
    # How sure the choice is after 50 characters like these, or fewer if the text is shorter.
    score = 1 / np.exp(-(per - least[:, None]) * np.minimum(sums[:, -2:-1], 50)).sum(axis=1)
    none = sums[:, -1] == 0
    return pd.DataFrame({
        "language": np.where(none, "und", np.array(model.languages, dtype=object)[best]),
        "score": np.where(none, 0.0, score),
        "rejected": none | (least > model.limits[best]),
    })


def _noise() -> list[bytes]:
    """Dumps of random bytes, in short and in long words."""
    draw = np.random.default_rng(11)
    return [" ".join("".join(draw.choice(list(digits), size)) for _ in range(600 // size)).encode() for digits in NOISE for size in (2, 8, 60) for _ in range(10)]


def _limit(own: np.ndarray, foreign: np.ndarray, noise: np.ndarray) -> float:
    """The cost of a character from which a text isn't in a language: midway
    from the dearest hundredth of its own texts to the cheapest noise or the
    middle of other languages, whichever is nearer.  Related languages may cost
    little more than its own, so the limit never cuts into that hundredth."""
    strange = min(np.quantile(noise, 0.01), np.median(foreign) if len(foreign) else np.inf)
    if not len(own):
        return float(strange)
    usual = np.quantile(own, 0.99)
    return float(max(usual, (usual + strange) / 2))


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from the whole texts of about ``sample`` rows of each language in
    ``docs`` (doc_id, text, lang), or all if it has fewer, drawn by their ids.

    Two thirds of them teach the models; on the others it is measured what a
    character costs in their own language and in the others, which sets the
    limit for rejecting a text.  A table without labelled texts gives a model
    without languages, for which every text is ``und``."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) * F.col("rows").cast("double") < F.lit(float(sample << 40))
    taken = labelled.join(F.broadcast(sizes), "lang").where(drawn)
    texts: dict[str, list[bytes]] = {}
    for r in taken.select("lang", "text").collect():
        texts.setdefault(r["lang"], []).append(r["text"].encode())
    if not texts:
        return LanguageModel({})
    counts: dict[str, Counter] = {}
    for language, own in texts.items():
        words = counts[language] = Counter()
        for k, text in enumerate(own):
            if k % 3 != 2:
                words.update(w.decode("utf-8", "replace").lower() for w in text.lower().split())
    model = LanguageModel({language: words or Counter([" "]) for language, words in counts.items()})
    reader = _Reader(model)

    def costs_of(held: list[bytes]) -> np.ndarray:
        sums = np.array(reader.read(held)).reshape(-1, len(model.languages) + 2)
        sums = sums[sums[:, -1] > 0]
        return sums[:, :-2] / sums[:, -2:-1]

    costs = {language: costs_of(own[2::3]) for language, own in texts.items()}
    noise = costs_of(_noise())
    for k, language in enumerate(model.languages):
        foreign = np.concatenate([c[:, k] for x, c in costs.items() if x != language] or [np.zeros(0)])
        model.limits[k] = _limit(costs[language][:, k], foreign, noise[:, k])
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with columns language, score and rejected, which replace
    columns of these names.

    The language is the one in which a character of the whole text costs
    least; the score, from 0 to 1, says how clearly.  A text that is null or
    has no letter is ``und``, with score 0, and rejected; so is one that no
    model finds likely, whose best language is still given."""
    ship_package(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double, rejected boolean")
    def told(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = _Reader(shipped.value)  # freed with its task
        free_worker()
        for texts in batches:
            parts = [judged(reader.model, reader.read(texts[k : k + 200].tolist())) for k in range(0, len(texts), 200)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"language": [], "score": [], "rejected": []})

    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("language", "score", "rejected")]
    found = docs.select(*own, told(F.coalesce("text", F.lit("")).cast("binary")).alias("__told"))
    return found.select(*own, "__told.*")
