"""Cut a corpus into shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import numbered, staged

#: Atomic groups: all texts whose hash falls into one of these many ranges.
GROUPS = 1 << 16


def _fits(state: Column, group: Column, capacity: Column) -> Column:
    return state["fill"] + group["bytes"] <= capacity


def _shards_used(groups: Column, capacity: Column) -> Column:
    """How many shards of ``capacity`` bytes a greedy walk over ``groups`` fills."""
    return F.aggregate(
        groups,
        F.struct(F.lit(1).alias("used"), F.lit(0).cast("long").alias("fill")),
        lambda s, g: F.when(_fits(s, g, capacity), F.struct(s["used"].alias("used"), (s["fill"] + g["bytes"]).alias("fill")))
        .otherwise(F.struct((s["used"] + 1).alias("used"), g["bytes"].alias("fill"))),
        lambda s: s["used"],
    )


def _smallest_capacity(groups: Column, shards: Column) -> Column:
    """Binary search for the least capacity with which ``shards`` shards suffice."""
    sizes = F.transform(groups, lambda g: g["bytes"])
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    largest = F.coalesce(F.array_max(sizes), F.lit(0))
    low = F.greatest(largest, F.ceil(total / shards))

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2)
        return F.when(span["low"] >= span["high"], span).otherwise(
            F.when(_shards_used(groups, middle) <= shards, F.struct(span["low"].alias("low"), middle.alias("high")))
            .otherwise(F.struct((middle + 1).alias("low"), span["high"].alias("high")))
        )

    # A greedy walk never needs more than the even share plus one group.
    return F.aggregate(F.sequence(F.lit(1), F.lit(62)), F.struct(low.alias("low"), (low + largest).alias("high")), halve, lambda s: s["high"])


def _cuts(groups: Column, capacity: Column) -> Column:
    """The first group of every shard but the first."""
    return F.aggregate(
        groups,
        F.struct(F.array().cast("array<struct<order:bigint,atom:int>>").alias("cuts"), F.lit(0).cast("long").alias("fill")),
        lambda s, g: F.when(_fits(s, g, capacity), F.struct(s["cuts"].alias("cuts"), (s["fill"] + g["bytes"]).alias("fill")))
        .otherwise(F.struct(F.array_append(s["cuts"], F.struct(g["order"].alias("order"), g["atom"].alias("atom"))).alias("cuts"), g["bytes"].alias("fill"))),
        lambda s: s["cuts"],
    )


def shard_documents(docs: DataFrame, shards: int = 8, groups: int = GROUPS) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ``shards`` shards of nearly equal bytes.

    A document's size is the UTF-8 length of its text plus one.  Equal texts
    always share a shard: texts are gathered into atomic groups by ranges of
    their hash, and the ordered groups are cut where the smallest feasible
    shard capacity, found by binary search, is reached.  A group that alone
    exceeds an even share (one text with very many copies) gets a shard of its
    own, so that it doesn't unbalance the others.

    The search works on one row with at most ``groups`` sizes, whatever the
    size of the corpus, and so does the broadcast of the groups' shards.  Returns doc_id, size, text_crc32, shard and slot, the
    gapless position in the shard.  A null text counts as empty; null and
    repeated ids are dealt like any other row; an empty table gives none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("atom"),
        ),
        "sizes",
    )
    # The largest groups come first, so that small ones fill what they leave.
    sizes = staged(sized.groupBy("atom").agg(F.sum("size").alias("bytes")).withColumn("order", -F.col("bytes")), "groups")
    whole = sizes.agg(F.array_sort(F.collect_list(F.struct("order", "atom", "bytes"))).alias("groups"), F.sum("bytes").alias("total"))
    large = lambda g: g["bytes"] * shards > F.col("total")
    split = staged(whole.select(F.filter("groups", large).alias("alone"), F.filter("groups", lambda g: ~large(g)).alias("rest")), "split")
    # An expression inside a lambda is computed for every element, so the
    # capacity is found first and then used as a constant.
    found = split.select(_smallest_capacity(F.col("rest"), F.lit(shards) - F.size("alone")).alias("capacity")).first()
    cuts = split.select(F.col("alone.atom").alias("alone"), _cuts(F.col("rest"), F.lit(found["capacity"])).alias("cuts")).first()
    reached = lambda cut: (F.col("order") > cut["order"]) | ((F.col("order") == cut["order"]) & (F.col("atom") >= cut["atom"]))
    shard = sum((reached(cut).cast("int") for cut in cuts["cuts"]), F.lit(0))
    for k, atom in enumerate(cuts["alone"]):
        shard = F.when(F.col("atom") == atom, shards - 1 - k).otherwise(shard)
    homes = sizes.select("atom", shard.alias("shard"))
    dealt = sized.join(F.broadcast(homes), "atom").select("doc_id", "size", "text_crc32", "shard")
    return numbered(dealt, "shard", "doc_id", "slot", units=1024)
