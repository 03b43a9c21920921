"""Compact files of token ids: a range asymmetric numeral system.

A folder in this format holds two Parquet tables.  ``symbols`` is the shared
frequency table: token id and frequency, summing to 2**20.  ``blocks`` has a
row for each run of whole documents, in document order, which can be decoded
on its own:

* ``row``: place of its first document in the order of the corpus; the upper
  bits tell the range of documents that one task wrote.
* ``doc_ids``, ``lengths``: its documents and their numbers of ids.
* ``words``: the code, little-endian 32-bit words.  Id i of the block belongs
  to lane i mod 1024; all lanes advance together and share the words.
* ``states``, ``places``: checkpoints, one every 256 steps: the lanes' 64-bit
  states and the next word.  A reader can start at any of them.
* ``checksums``: the crc32 of the ids between two checkpoints.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.llm.staging import free_worker, ship_package, staged
from postmood.llm.tokens import token_ids

LANES = 1024
#: Steps from one checkpoint to the next.
SECTION = 256
#: Ids after which a block is closed.
BLOCK = 1 << 19
SCALE = 20
_LOW, _WORD = np.uint64(1 << 31), np.uint64(32)

BLOCKS = (
    "row long, doc_ids array<long>, lengths array<long>, words binary, states binary, places array<long>, checksums array<long>"
)


@dataclass(frozen=True)
class Frequencies:
    """How much of the code space each token id has."""

    symbols: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, counts: dict[int, int]) -> Frequencies:
        """Shares in proportion to ``counts``, at least 1, that sum to 2**20."""
        symbols = np.array(sorted(counts), dtype=np.int64)
        n = np.array([counts[s] for s in symbols.tolist()], dtype=np.float64)
        shares = np.maximum(1, np.floor(n / n.sum() * ((1 << SCALE) - len(n)))).astype(np.int64)
        shares[np.argmax(shares)] += (1 << SCALE) - shares.sum()
        return cls(symbols, shares)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Share and start by token id, and token id by place in the space."""
        share = np.zeros(int(self.symbols.max()) + 1, dtype=np.uint64)
        start = np.zeros_like(share)
        share[self.symbols] = self.shares
        start[self.symbols] = np.cumsum(self.shares) - self.shares
        return share, start, np.repeat(self.symbols, self.shares).astype(np.uint32)


def encode_block(ids: np.ndarray, tables) -> tuple[bytes, bytes, list[int], list[int]]:
    """words, states, places and checksums of ``ids`` (see the module's text)."""
    share, start, at = tables
    steps = -(-len(ids) // LANES)
    grid = np.full(steps * LANES, ids[0] if len(ids) else 0, dtype=np.uint32)
    grid[: len(ids)] = ids
    grid = grid.reshape(steps, LANES)
    state = np.full(LANES, _LOW, dtype=np.uint64)
    words, states = [], []
    for step in range(steps - 1, -1, -1):
        f, c = share[grid[step]], start[grid[step]]
        full = state >= f << np.uint64(63 - SCALE)
        words.append(state[full].astype(np.uint32))
        state[full] >>= _WORD
        q = state // f
        state = (q << np.uint64(SCALE)) + (state - q * f) + c
        if step % SECTION == 0:
            states.append(state.tobytes())
    words.reverse()
    sizes = np.cumsum([0, *map(len, words)])
    span = SECTION * LANES
    checksums = [zlib.crc32(ids[k : k + span].astype("<u4").tobytes()) for k in range(0, len(ids), span)]
    return b"".join(w.tobytes() for w in words), b"".join(reversed(states)), sizes[:-1:SECTION].tolist(), checksums


def decode_section(k: int, n: int, words: np.ndarray, states: np.ndarray, places, checksums, tables) -> np.ndarray:
    """The ids between checkpoints ``k`` and ``k`` + 1 of a block of ``n`` ids."""
    share, start, at = tables
    n = min(SECTION * LANES, n - k * SECTION * LANES)
    state, word = states[k].copy(), places[k]
    out = np.empty((-(-n // LANES), LANES), dtype=np.uint32)
    for step in range(len(out)):
        slot = state & np.uint64((1 << SCALE) - 1)
        out[step] = ids = at[slot]
        state = share[ids] * (state >> np.uint64(SCALE)) + slot - start[ids]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _WORD) | words[word : word + len(low)]
        word += len(low)
    ids = out.reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksums[k]:
        raise ValueError(f"section {k} of a block is damaged")
    return ids


def decode_block(row, tables) -> np.ndarray:
    """All ids of a row of ``blocks``."""
    n = int(sum(row.lengths))
    words = np.frombuffer(row.words, dtype="<u4")
    states = np.frombuffer(row.states, dtype="<u8").reshape(-1, LANES)
    parts = [decode_section(k, n, words, states, row.places, row.checksums, tables) for k in range(len(states))]
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    free_worker()  # the tokenizer's words are no longer needed
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        n = np.bincount(np.frombuffer(b"".join(batch["ids"]), dtype="<u4"), minlength=len(total))
        n[: len(total)] += total
        total = n
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"symbol": seen, "n": total[seen]})


def write_coded(ids: DataFrame, folder: str) -> None:
    """Write ``ids`` (doc_id and little-endian 32-bit ``ids``) to ``folder`` in
    ascending order of doc_id.

    The documents are dealt to tasks by ranges of doc_id.  One pass counts all
    token ids; the counts, one for each entry of the vocabulary at most, are
    gathered on the driver and shipped to the tasks that encode."""
    spark = ids.sparkSession
    ship_package(spark)
    ordered = staged(ids.withColumn("row", F.monotonically_increasing_id()), "token-ids")
    counts = ordered.select("ids").mapInPandas(_counts, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))
    found = {r["symbol"]: r["n"] for r in counts.collect()}
    frequencies = Frequencies.of(found or {0: 1})
    spark.createDataFrame(
        pd.DataFrame({"symbol": frequencies.symbols, "share": frequencies.shares}), "symbol long, share long"
    ).coalesce(1).write.parquet(f"{folder}/symbols")
    shipped = spark.sparkContext.broadcast(frequencies)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        tables, held, n = shipped.value.tables(), [], 0

        def block() -> pd.DataFrame:
            words, states, places, checksums = encode_block(np.concatenate([x[2] for x in held]), tables)
            lengths = [len(x[2]) for x in held]
            return pd.DataFrame([[held[0][0], [x[1] for x in held], lengths, words, states, places, checksums]], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for row, doc_id, data in zip(batch["row"], batch["doc_id"].astype(object), batch["ids"]):
                if held and (n >= BLOCK or row != held[-1][0] + 1):
                    yield block()
                    held, n = [], 0
                held.append((row, None if pd.isna(doc_id) else int(doc_id), np.frombuffer(data, dtype="<u4")))
                n += len(held[-1][2])
        if held:
            yield block()

    ordered.select("row", "doc_id", "ids").mapInPandas(encode, BLOCKS).write.parquet(f"{folder}/blocks")


def read_coded(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ``ids``
    (little-endian 32-bit integers) of every document in ``folder``."""
    ship_package(spark)
    table = spark.read.parquet(f"{folder}/symbols").orderBy("symbol").toPandas()
    shipped = spark.sparkContext.broadcast(Frequencies(table["symbol"].to_numpy(), table["share"].to_numpy()))
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")

    # Where each block starts: first among those of its range, then by range.
    sizes = blocks.select("row", F.shiftright("row", 33).alias("range"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.groupBy("range").agg(F.sum("n").alias("n")).select("range", F.coalesce(F.sum("n").over(before(Window.orderBy("range"))), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("n").over(before(Window.partitionBy("range").orderBy("row"))), F.lit(0))
    starts = sizes.withColumn("within", within).join(ranges, "range").select("row", (F.col("base") + F.col("within")).alias("start"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        tables = shipped.value.tables()
        for batch in batches:
            for row in batch.itertuples():
                ids, lengths = decode_block(row, tables).astype("<u4"), np.asarray(row.lengths, dtype=np.int64)
                ends = np.cumsum(lengths)
                parts = [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)]
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, dtype="Int64"), "start": row.start + ends - lengths, "n_tokens": lengths, "ids": parts})

    return blocks.join(starts, "row").mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")


def write_documents(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> None:
    """Tokenise ``docs`` (doc_id, text), end each document with ``end_id`` and
    write the ids to ``folder`` in ascending order of doc_id.

    A null text counts as empty; null ids come first; rows with the same id
    stay apart, in any order; an empty table gives a folder without blocks."""
    write_coded(token_ids(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id"), tokenizer_file, end_id), folder)
