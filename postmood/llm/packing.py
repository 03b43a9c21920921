"""Pack documents into as few training sequences as possible."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import numbered, ship_package, staged
from postmood.llm.tokens import token_ids

#: Lengths tried for one sequence, and sequences tried after the first complete
#: plan, before the best one so far is taken.  They limit the search, never the rows packed.
FILLINGS, BRANCHES = 400, 3000

#: A filling: how many pieces of each length.
Filling = tuple[tuple[int, int], ...]


def _dominated(filling: Filling, waste: int, lengths: list[int], stock: dict[int, int]) -> bool:
    """Whether one or two of its pieces could give way to a longer piece in stock.

    What is left is then easier to pack, so such a filling needn't be tried."""
    used = dict(filling)

    def longer(length: int) -> bool:
        k = bisect_right(lengths, length + waste) - 1
        return k >= 0 and lengths[k] > length - (length not in used and length in stock) and stock[lengths[k]] > used.get(lengths[k], 0)

    pairs = {a + b for a, n in filling for b, _ in filling if a != b or n > 1}
    return any(longer(a) for a in used) or any(longer(p) for p in pairs)


def _fillings(room: int, lengths: list[int], stock: dict[int, int], first: bool = False) -> list[tuple[int, Filling]]:
    """Undominated ways to fill ``room`` with pieces in stock, least waste first.

    Depth-first from the longest piece that fits and as many of it as fit, so the
    best-fit way comes first and the effort depends on the different lengths, not
    on the number of pieces.  With ``first`` only the best way is returned, and
    a full sequence ends the search."""
    found: list[tuple[int, Filling]] = []
    least, steps = room + 1, 0

    def extend(room: int, k: int, taken: Filling) -> None:
        nonlocal least, steps
        whole = True
        k = min(k, bisect_right(lengths, room) - 1)
        while k >= 0 and steps < FILLINGS and not (first and least == 0):
            length = lengths[k]
            for n in range(min(stock[length], room // length), 0, -1):
                steps += 1
                whole = False
                extend(room - n * length, k - 1, (*taken, (length, n)))
                if steps >= FILLINGS or (first and least == 0):
                    break
            k -= 1
        if (whole or steps >= FILLINGS) and (not first or room < least):
            least = min(least, room)
            found.append((room, taken))

    extend(room, len(lengths) - 1, ())
    found.sort(key=lambda way: way[0])
    return found[:1] if first else [way for way in found if not _dominated(way[1], way[0], lengths, stock)] or found[:1]


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A lower bound: pieces over half the capacity can't share a sequence, and
    the others must fit beside them or fill more."""
    half = [0] * (capacity + 1)
    for length, n in counts.items():
        half[length] = n
    most = 0
    for small in range(capacity // 2 + 1):
        alone = sum(half[capacity - small + 1 :])
        big = [(length, half[length]) for length in range(capacity // 2 + 1, capacity - small + 1) if half[length]]
        room = sum((capacity - length) * n for length, n in big)
        rest = sum(length * half[length] for length in range(max(1, small), capacity // 2 + 1))
        most = max(most, alone + sum(n for _, n in big) + max(0, -((room - rest) // capacity)))
    return most


def _ways(capacity: int, stock: dict[int, int]) -> Iterator[tuple[int, Filling]]:
    """Fillings for the sequences that take the longest piece left, and how many
    sequences to fill so: as many as the stock allows, and then only one."""
    lengths = sorted(length for length, n in stock.items() if n)
    longest = lengths[-1]

    def whole(way: Filling) -> tuple[int, Filling]:
        pieces = Counter(dict(way))
        pieces[longest] += 1
        return min(stock[length] // n for length, n in pieces.items()), tuple(pieces.items())

    def beside(first: bool) -> list[tuple[int, Filling]]:
        stock[longest] -= 1
        ways = _fillings(capacity - longest, [x for x in lengths if stock[x]], stock, first)
        stock[longest] += 1
        return ways

    best = whole(beside(True)[0][1])
    yield best
    ways = [whole(way) for _, way in beside(False)]
    yield from (way for way in ways if way != best)
    yield from ((1, way) for times, way in [best, *ways] if times > 1)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Bin completion over piece lengths: (times, piece lengths) of sequences.

    Branch and bound: the sequence of the longest piece left is filled in every
    undominated way, the least wasteful first, and so on for the pieces left.  The
    first complete plan is the best-fit one.  A branch ends when the tokens left,
    or the pieces over half the capacity, need too many sequences to beat the best
    plan.  The search ends when that reaches the lower bound, or after BRANCHES
    further sequences."""
    if not counts:
        return []
    bound, stock = least_sequences(counts, capacity), dict(counts)
    left, big = sum(length * n for length, n in counts.items()), sum(n for length, n in counts.items() if 2 * length > capacity)
    path: list[tuple[int, Filling]] = []
    best, fewest, used, tried = None, 0, 0, 0
    open_ = [_ways(capacity, stock)]

    def take(way: tuple[int, Filling], sign: int) -> None:
        nonlocal left, big, used
        times, pieces = way
        used += sign * times
        for length, n in pieces:
            stock[length] -= sign * times * n
            left -= sign * times * n * length
            big -= sign * times * n * (2 * length > capacity)

    while open_:
        way = next(open_[-1], None) if best is None or tried < BRANCHES else None
        if way is None:
            open_.pop()
            if path:
                take(path.pop(), -1)
            continue
        tried += best is not None
        take(way, 1)
        if not left and (best is None or used < fewest):
            best, fewest = [*path, way], used
            if fewest <= bound:
                break
        if not left or (best is not None and used + max(-(-left // capacity), big) >= fewest):
            take(way, -1)
            continue
        path.append(way)
        open_.append(_ways(capacity, stock))
    return [(times, tuple(length for length, n in pieces for _ in range(n))) for times, pieces in best]


def split_documents(ids: DataFrame, capacity: int) -> DataFrame:
    """Cut each document's ``ids`` (see ``tokens.token_ids``) into pieces of at
    most ``capacity``: doc_id, piece, start, length and the piece's ids."""
    n = F.octet_length("ids") / 4
    part = lambda k: F.substring(F.col("ids"), k * (4 * capacity) + 1, F.lit(4 * capacity))
    return (
        ids.select("doc_id", F.posexplode(F.transform(F.sequence(F.lit(0), (F.ceil(n / capacity) - 1).cast("int")), part)).alias("piece", "ids"))
        .select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (doc_id, length and any other columns) with ``sequence_id``
    and ``offset``, so that every sequence holds at most ``capacity`` tokens
    without gaps.

    How often each length occurs, at most ``capacity`` numbers, is all that
    the plan needs; the driver makes it from these counts.  The pieces of one
    length are then numbered and take the plan's places for it in turn, so the
    rows never leave the executors and many equal lengths are spread out.
    ``pieces`` is read several times and should be a stored table.  Lengths
    must lie between 1 and ``capacity``."""
    ship_package(pieces.sparkSession)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    taken: Counter = Counter()
    first, rows = 0, []
    for times, lengths in plan_sequences(counts, capacity):
        offset = 0
        for length, n in Counter(lengths).items():
            rows.append((length, taken[length], n, first, offset))
            taken[length] += times * n
            offset += n * length
        first += times
    rows.sort()
    columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
    plan = pieces.sparkSession.sparkContext.broadcast(columns)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        lengths, starts, each, first, offset = plan.value
        wide = np.int64((1 << 62) // (capacity + 1))  # more than one length has pieces
        keys = lengths * wide + starts
        for length, place in batches:
            length, place = length.to_numpy(np.int64), place.to_numpy(np.int64)
            k = np.searchsorted(keys, length * wide + place, side="right") - 1
            turn = place - starts[k]
            yield pd.DataFrame({"sequence_id": first[k] + turn // each[k], "offset": offset[k] + turn % each[k] * length})

    ranked = numbered(pieces, "length", "doc_id", "__rank", units=64)
    return ranked.withColumn("__at", placed("length", "__rank")).select(
        *[f"`{c}`" for c in pieces.columns], "__at.sequence_id", "__at.offset"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where every document of ``docs`` (doc_id, text) goes: one row per piece
    with doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Only documents longer than ``capacity`` tokens are cut.  A null or empty
    text is one piece that holds just ``end_id``.  Rows with repeated or null
    ids are packed like any other; an empty table gives no row."""
    pieces = split_documents(token_ids(docs, tokenizer_file, end_id), capacity)
    return pack(staged(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"), capacity)
