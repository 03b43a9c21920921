"""Find documents that are nearly the same by their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.components import components
from postmood.llm.staging import ship_package, staged
from postmood.llm.words import mixed, run_hashes, word_hashes

SHINGLE = 5
#: Documents are linked from this share of common shingles, in hundredths.
SIMILARITY = 75
#: Hash functions; each gives a minimum and a maximum.
HASHES = 150
#: Values in a band.  A pair at the threshold agrees in one of the 50 bands
#: with probability 1 - (1 - 0.75**6)**50 = 0.99994.  Documents that only share
#: a frequent passage (a third of their shingles, say) meet in a given band
#: with probability 0.001, so such passages don't fill the buckets.
BAND = 6
#: Times that hubs are drawn before the buckets left are compared in full.
HUB_ROUNDS = 2

#: Bits of the sketch that rules out pairs, and documents on each side of a tile.
BITS, TILE = 4096, 2048

_MULTIPLIERS = np.random.default_rng(20).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(21).integers(1, 1 << 63, 2 * HASHES, dtype=np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words, A-Z lower-cased;
    of the whole sequence if it is shorter; none without words."""
    words = word_hashes(text.lower())
    return np.unique(run_hashes(words, min(SHINGLE, max(1, len(words)))))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a shingle set; similar sets are likely to share one.

    Each hash function gives two values of the signature, its minimum and its
    maximum over the set, for one evaluation."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(HASHES, dtype=np.uint64)
    for k in range(0, len(shingles), 1024):
        values = shingles[k : k + 1024, None] * _MULTIPLIERS
        np.minimum(low, values.min(axis=0), out=low)
        np.maximum(high, values.max(axis=0), out=high)
    signature = mixed(np.concatenate([low, high]) + _PLACES)
    return np.bitwise_xor.reduce(signature.reshape(-1, BAND), axis=1)


def _signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            found = shingles(text)
            keys = band_keys(found).view(np.int64) if len(found) else None
            content = xxhash.xxh3_128_digest(b" ".join(text.lower().split())) if len(found) else None
            rows.append((content, len(found), keys))
        yield pd.DataFrame(rows, columns=["content", "n_shingles", "keys"])


def _shingled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([shingles(t).view(np.int64) for t in texts], dtype=object)


def _sketched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A bit for each place of a small table that a shingle of the set falls on."""
    for sets in batches:
        out = []
        for shingles in sets:
            places = np.zeros(BITS, dtype=bool)
            places[shingles.view(np.uint64) >> np.uint64(40) & np.uint64(BITS - 1)] = True
            out.append(np.packbits(places).tobytes())
        yield pd.Series(out, dtype=object)


def possible_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs (a, b) from both sides of a tile that may be similar enough.

    Two sets share at most as many shingles as their sketches share bits, plus
    those that fell on a bit already set, so no similar pair is left out."""
    a, b = rows[rows["side"] == 0], rows[rows["side"] == 1]
    bits = lambda side: np.frombuffer(b"".join(side["bits"]), dtype=np.uint64).reshape(len(side), -1)
    x, y = bits(a), bits(b)
    hidden = lambda side, sketch: side["n"].to_numpy() - np.bitwise_count(sketch).sum(axis=1, dtype=np.int64)
    more, n, part, most = hidden(b, y), b["n"].to_numpy(), b["part"].to_numpy(), b["common"].to_numpy()
    found = []
    for doc, sketch, also, size, own, common in zip(a["doc"], x, hidden(a, x), a["n"], a["part"], a["common"]):
        shared = np.bitwise_count(sketch & y).sum(axis=1, dtype=np.int64) + np.minimum(also, more)
        shared = np.minimum(shared, np.minimum(common, most))
        near = ((100 + SIMILARITY) * shared >= SIMILARITY * (size + n)) & (part != own)
        found += [(doc, other) for other in b["doc"].to_numpy()[near]]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _across(mixed: DataFrame) -> DataFrame:
    """Possible links of each document outside its bucket's ``main`` component
    to those of other components there.

    Both sides of a large bucket are dealt into parts, and each pair of parts is
    a group of its own."""
    outside = F.col("part") != F.col("main")
    parts = lambda n: F.ceil(n / TILE).cast("int")
    sizes = mixed.groupBy("key").agg(parts(F.count_if(outside)).alias("left"), parts(F.count("*")).alias("right"))
    dealt = mixed.join(sizes, "key")
    own = lambda n: F.pmod(F.xxhash64("doc"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["key", "doc", "part", "n", "common", "bits"]
    a = dealt.where(outside).select(*columns, F.lit(0).alias("side"), own("left").alias("i"), every("right").alias("j"))
    b = dealt.select(*columns, F.lit(1).alias("side"), every("left").alias("i"), own("right").alias("j"))
    return a.unionByName(b).groupBy("key", "i", "j").applyInPandas(possible_links, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * both >= SIMILARITY * (F.size("x") + F.size("y") - both))
        .select("a", "b")
    )


def _unordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _parts(members: DataFrame, found: DataFrame) -> DataFrame:
    """Bucket members with the component that each belongs to so far."""
    part = F.coalesce("component", "doc").alias("part")
    return staged(members.join(found, F.col("doc") == F.col("node"), "left").select("key", "doc", part), "parts")


def _open_buckets(parts: DataFrame, chosen: Column) -> DataFrame:
    """The members of buckets that hold several components, each with what is
    ``chosen`` from its bucket."""
    several = parts.groupBy("key").agg(chosen, F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    return parts.join(several.drop("low", "high"), "key")


def _common_shingles(sets: DataFrame, sketch) -> DataFrame:
    """Per document its number of shingles, ``n``, how many of them, at most,
    another of these documents can share: those that aren't its own, and the
    ``bits`` of its sketch."""
    own = sets.select("doc", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("doc").alias("owner"), F.count("*").alias("n")).where("n = 1")
    own = own.groupBy("owner").agg(F.count("*").alias("own"))
    return sets.join(own, F.col("doc") == F.col("owner"), "left").select("doc", F.size("shingles").alias("n"), (F.size("shingles") - F.coalesce("own", F.lit(0))).alias("common"), sketch("shingles").alias("bits"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that is reached
    over links, for every row of ``docs`` (doc_id, text).

    1. Documents with the same words form a class, of which only the first
       goes on.
    2. In each bucket of a band the first document is compared with the others,
       and then one drawn at random with those not yet linked to it.  A group
       of near copies shares many buckets and so many of these hubs, which
       joins it without comparing all of its pairs.  A hub has then met its
       whole bucket and leaves it, so a bucket of two is done.
    3. Buckets that still hold several components are compared again: each
       document outside the bucket's main component with every document of
       another component.  Sketches of a fixed size rule out nearly all of these
       pairs, and never one that is similar enough.  So no link between
       components is missed.

    Pairs are confirmed on their full shingle sets.  A document without words
    has no shingles and no links.  Rows with one doc_id count as one document;
    a row without doc_id has no component."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sign = F.pandas_udf(_signed, "content binary, n_shingles long, keys array<long>")
    shingle = F.pandas_udf(_shingled, "array<long>")
    signed = staged(texts.withColumn("s", sign("text")).select("doc_id", "s.*"), "signatures")
    named = signed.where("doc_id is not null and content is not null")
    classes = staged(named.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "classes")

    firsts = named.join(classes.where("copies > 1").select("content", "first"), "content", "left").where("first is null or first = doc_id")
    members = firsts.select(F.explode("keys").alias("key"), F.col("doc_id").alias("doc")).distinct()
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = staged(members.join(shared, "key"), "buckets")

    near = members.select("doc").distinct()
    sets = texts.join(near, F.col("doc_id") == F.col("doc"), "left_semi").select(F.col("doc_id").alias("doc"), shingle("text").alias("shingles"))
    sets = staged(sets.dropDuplicates(["doc"]), "shingles")

    links = spark.createDataFrame([], "a long, b long")
    parts = members.withColumn("part", F.col("doc"))
    for turn in range(HUB_ROUNDS):
        drawn = F.xxhash64("key", "doc") if turn else F.col("doc")
        met = _open_buckets(parts, F.min_by(F.struct("doc", "part"), drawn).alias("hub"))
        spokes = met.where("part != hub.part").select(F.col("doc").alias("a"), F.col("hub.doc").alias("b"))
        links = links.union(staged(_confirmed(_unordered(spokes), sets), "confirmed"))
        parts = _parts(met.where("doc != hub.doc"), components(links))

    mixed_buckets = _open_buckets(parts, F.mode("part").alias("main"))
    common = _common_shingles(sets.join(mixed_buckets.select("doc").distinct(), "doc", "left_semi"), F.pandas_udf(_sketched, "binary"))
    mixed_buckets = staged(mixed_buckets.join(common, "doc"), "mixed")
    rest = staged(_unordered(_across(mixed_buckets)), "possible")
    found = components(links.union(_confirmed(rest, sets)))

    copies = classes.where("copies > 1").select(F.col("content").alias("same"), "first")
    return (
        signed.join(copies, F.col("content") == F.col("same"), "left")
        .withColumn("first", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")))
        .join(found, F.col("first") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )
