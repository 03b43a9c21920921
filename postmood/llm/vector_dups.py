"""Link embeddings that point in nearly the same direction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.components import components
from postmood.llm.staging import ship_package, staged

SIMILARITY = 0.98
PROJECTIONS = 24
#: Unit vectors at the threshold are 0.2 apart, so their projections differ by
#: a normal deviate of that width.  The window is 2.5 deviations, in which 98.8%
#: of them collide; of 24 projections at least 20 then do but once in 50,000.
WINDOW, COLLISIONS = 0.5, 20
#: The first two projections also tell where a vector is compared: with those in
#: its cell and in the cells around it.  A cell is 4 deviations wide.
CELL = 0.8
#: Vectors on each side of one comparison.
TILE = 2048

#: Half of the cells around a cell, and itself; the others find it from there.
_AROUND = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]


@lru_cache(maxsize=4)
def directions(size: int) -> np.ndarray:
    """The projections' fixed random directions for vectors of ``size``, drawn
    once for many vectors."""
    drawn = np.random.default_rng(size).normal(size=(size, PROJECTIONS))
    drawn.flags.writeable = False
    return drawn


def collisions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many projections each row of ``right`` lies in the window around
    each row of ``left``.  A window is one run of the sorted projection, so a
    row lies in it if its place does."""
    counts = np.zeros((len(left), len(right)), dtype=np.int8)
    places = np.arange(len(right), dtype=np.min_scalar_type(len(right)))
    for p, q in zip(left.T, right.T):
        order = np.argsort(q)
        place = np.empty_like(places)
        place[order] = places
        start, end = (np.searchsorted(q[order], edge, side).astype(places.dtype)[:, None] for edge, side in ((p - WINDOW, "left"), (p + WINDOW, "right")))
        counts += ((start <= place) & (place < end)).view(np.int8)
    return counts


def _unit(vectors: Iterable[np.ndarray]) -> np.ndarray:
    rows = np.stack(list(vectors)).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """The links of one tile: per vector how many others it is linked to, and
    the smallest id that it reaches by links of this tile."""
    none = pd.DataFrame({"id": [], "links": [], "low": []}, dtype=np.int64)
    a, b = rows[rows["side"] == 0], rows[rows["side"] == 1]
    if not len(a) or not len(b):
        return none
    x, y = _unit(a["vector"]), _unit(b["vector"])
    i, j = np.nonzero(collisions(x @ directions(x.shape[1]), y @ directions(x.shape[1])) >= COLLISIONS)
    ids, others = a["id"].to_numpy(), b["id"].to_numpy()
    near = (np.einsum("ij,ij->i", x[i], y[j]) >= SIMILARITY) & (ids[i] != others[j])
    if rows["twice"].iloc[0]:  # both sides hold the same vectors
        near &= ids[i] < others[j]
    i, j = i[near], j[near]
    if not len(i):
        return none
    ends = np.concatenate([ids[i], others[j]])
    weights = np.concatenate([b["copies"].to_numpy()[j], a["copies"].to_numpy()[i]])
    found, which = np.unique(ends, return_inverse=True)
    low, before = found.copy(), None
    u, v = which[: len(i)], which[len(i) :]
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, u, before[v])
        np.minimum.at(low, v, before[u])
    return pd.DataFrame({"id": found, "links": np.bincount(which, weights=weights).astype(np.int64), "low": low})


def _tiles(vectors: DataFrame) -> DataFrame:
    """Each vector on either side of every tile that it belongs to.

    A cell with many vectors is dealt into parts of about TILE, and each pair
    of parts is a tile, so that no task holds a whole cell."""
    cell = ["label", "size", "c", "d"]
    parts = vectors.groupBy(*cell).agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    dealt = vectors.join(parts, cell).withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    sides = []
    for side in (0, 1):
        sign = 1 if side == 0 else -1
        around = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(sign * dc).alias("dc"), F.lit(sign * dd).alias("dd")) for k, (dc, dd) in enumerate(_AROUND)])
        moved = dealt.withColumn("to", F.explode(around))
        facing = parts.select(F.col("label").alias("l"), F.col("size").alias("s"), F.col("c").alias("oc"), F.col("d").alias("od"), "parts")
        met = moved.join(facing, (F.col("label") == F.col("l")) & (F.col("size") == F.col("s")) & (F.col("c") + F.col("to.dc") == F.col("oc")) & (F.col("d") + F.col("to.dd") == F.col("od")))
        met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        first = (F.col("c"), F.col("d"), F.col("own"), F.col("other")) if side == 0 else (F.col("oc"), F.col("od"), F.col("other"), F.col("own"))
        same = F.col("to.k") == 0
        met = met.select("label", "size", F.col("to.k").alias("k"), *[x.alias(n) for x, n in zip(first, ("tc", "td", "ta", "tb"))], F.lit(side).alias("side"), same.alias("same"), "id", "copies", "vector")
        sides.append(met.where("not same or ta <= tb").withColumn("twice", F.col("same") & (F.col("ta") == F.col("tb"))))
    return sides[0].unionByName(sides[1])


def link_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links and component_id of every row of ``vectors`` (vec_id,
    embedding, label).

    Two vectors are linked if they have one label and their cosine is 0.98 or
    more.  component_id is the smallest vec_id reached over links.  Equal
    vectors are compared once and counted as often as they occur.  A vector
    that is null, zero or not finite, or without a label or vec_id, has no
    links; vectors of different sizes aren't compared."""
    ship_package(vectors.sparkSession)

    @F.pandas_udf("c int, d int")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = [np.floor(_unit([v])[0] @ directions(len(v))[:, :2] / CELL) for v in batch]
            yield pd.DataFrame(np.array(places, dtype=np.int32).reshape(-1, 2), columns=["c", "d"])

    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    keys = [F.xxhash64("label", "embedding").alias("h"), F.xxhash64("embedding", "label").alias("g")]
    named = vectors.select("vec_id", "label", "embedding", F.coalesce(whole & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)).alias("whole"))
    valid = named.where("whole").select("vec_id", "label", "embedding", *keys)
    classes = valid.groupBy("h", "g").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("vector"))
    classes = staged(classes.withColumn("at", cells("vector")).select("*", F.size("vector").alias("size"), "at.c", "at.d").drop("at"), "vectors")

    tile = ["label", "size", "k", "tc", "td", "ta", "tb"]
    found = staged(_tiles(classes.drop("h", "g")).groupBy(*tile).applyInPandas(_compared, "id long, links long, low long"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    told = classes.select("h", "g", "id", "copies").join(links, "id", "left").join(joined, F.col("id") == F.col("node"), "left")
    told = told.select("h", "g", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    rows = named.select("vec_id", *[F.when(F.col("whole"), k).alias(n) for k, n in zip((F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label")), ("h", "g"))])
    return rows.join(told, ["h", "g"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
