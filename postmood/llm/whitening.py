"""Project vectors on their principal components, each with variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.grid import matrix, on_grid
from postmood.llm.staging import ship_package, staged

#: Added to every component; whole numbers keep their differences exact.
OFFSET = 1_000_000
#: Steps of the inner solver for one correction, and corrections at most.
INNER_STEPS, OUTER_STEPS = 4, 200
#: The search space is cut back when it has this many times the wanted vectors.
WIDEST = 6

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Minimal-residual solutions of symmetric systems, one for each column of
    ``right``, after ``steps`` steps.  ``apply`` multiplies all columns at once,
    each by the matrix of its own system."""
    size = np.linalg.norm(right, axis=0)
    over = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=np.broadcast_to(b > 1e-300, a.shape))
    v, old = over(right, size), np.zeros_like(right)
    x, w, w_old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    beta, rest = size, size.copy()
    c = c_old = np.ones_like(size)
    s = s_old = np.zeros_like(size)
    for _ in range(steps):
        new = apply(v)
        alpha = (v * new).sum(axis=0)
        new = new - alpha * v - beta * old
        size = np.linalg.norm(new, axis=0)
        diagonal = c * alpha - c_old * s * beta
        r = np.hypot(diagonal, size)
        w, w_old = over(v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w, r), w
        c, c_old, s, s_old = over(diagonal, r), c, over(size, r), s
        x = x + c * rest * w
        rest = -s * rest
        v, old, beta = over(new, size), v, size
    return x


def _outside(block: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to orthonormal ``bases``."""
    basis = np.hstack(bases)
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        left, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, sizes > 1e-10 * max(sizes.max(initial=0), 1e-300)]
    return block


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a
    symmetric matrix that is only known by its ``product`` with a block.

    Jacobi-Davidson, for all wanted pairs side by side.  A Rayleigh-Ritz step
    finds the best pairs in the search space.  Pairs whose residual is down to
    rounding are locked.  For the others a correction is sought at right
    angles to the pairs at hand, which then widens the search space."""
    space = np.linalg.qr(np.random.default_rng(12).normal(size=(size, wanted)))[0]
    image = product(space)
    values, locked = np.zeros(0), np.zeros((size, 0))
    for _ in range(OUTER_STEPS):
        ritz, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        left = wanted - len(values)
        residual = image[:, :left] - space[:, :left] * ritz[:left]
        largest = max(np.abs(ritz).max(), values.max(initial=0))
        open_ = np.linalg.norm(residual, axis=0) > 4 * size * np.finfo(float).eps * largest
        done = int(np.argmax(open_)) if open_.any() else left
        values, locked = np.append(values, ritz[:done]), np.hstack([locked, space[:, :done]])
        if done == left:
            return values, locked
        space, image, residual, ritz, left = space[:, done:], image[:, done:], residual[:, done:], ritz[done:], left - done
        if space.shape[1] > WIDEST * wanted:
            space, image = space[:, : 2 * wanted], image[:, : 2 * wanted]
        known = np.hstack([locked, space[:, :left]])
        beside = lambda block: block - known @ (known.T @ block)
        pending = open_[done:]
        shifts = ritz[:left][pending]
        step = lambda block: beside(product(beside(block)) - shifts * beside(block))
        wider = _outside(minres(step, -beside(residual[:, pending]), INNER_STEPS), locked, space)
        if not wider.shape[1]:  # nothing lies outside: measure the pairs at hand again
            image = product(space)
            continue
        space, image = np.hstack([space, wider]), np.hstack([image, product(wider)])
    raise ArithmeticError(f"{wanted - len(values)} components did not settle")


def _summed(parts: DataFrame, shape: tuple[int, ...], kind: type) -> np.ndarray:
    """Arrays of one shape, given by the tasks as (place, value), added up."""
    total = np.zeros(int(np.prod(shape)), dtype=kind)
    for r in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[r["place"]] = r["value"]
    return total.reshape(shape)


def _row_of(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})


def _deviations(away: np.ndarray) -> pa.Array:
    """Exact sums of squares of each row; null beyond 64 bits."""
    if float(np.abs(away).max(initial=0)) ** 2 * away.shape[1] < 2.0**62:
        return pa.array((away * away).sum(axis=1))
    return pa.array([v if v < 1 << 63 else None for v in (away.astype(object) ** 2).sum(axis=1)], pa.int64())


def whiten_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """For every vector of ``vectors`` (vec_id, embedding) its place along each
    of the leading ``components``, in units of their standard deviation.

    Components become whole numbers x = floor(64 * c) + 1,000,000 first.  Each
    different vector counts once in the fit, so copies don't pull a component
    to them.  ``n`` is the number of these, ``deviation`` the sum of squares of
    n * x - S, with S the sums over the fit (null beyond 64 bits), ``explained``
    the component's share of all variance, and ``identity_error`` how far the
    whitened covariance is from the identity at most.

    The covariance matrix is never built.  The solver asks for its products
    with a few vectors at a time; tasks multiply their own centred rows, and one
    number for each component of a product comes back.

    Left out are vectors that ``on_grid`` leaves out and those not of the most
    frequent size (the smaller one on ties), and components without variance,
    so one different vector or none gives no rows.  Rows with a repeated or null
    vec_id stay."""
    spark = vectors.sparkSession
    ship_package(spark)
    grid = staged(on_grid(vectors, offset=OFFSET), "grid")
    sizes = grid.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("rows")).where("size > 0")
    usual = sizes.orderBy(F.desc("rows"), "size").first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    size = usual["size"]
    grid = grid.where(F.size("x") == size)
    fit = staged(grid.select("x").distinct(), "fit")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            total += np.append(matrix(batch.column("x")).sum(axis=0), len(batch))
        yield _row_of(total)

    *sums, n = _summed(fit.mapInArrow(counted, "place long, value long"), (size + 1,), np.int64).tolist()
    sums = np.array(sums)

    def times(block: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                centred = (matrix(batch.column("x")) * n - sums) / n
                total += centred.T @ (centred @ block)
            yield _row_of(total)

        return _summed(fit.mapInArrow(part, "place long, value double"), block.shape, np.float64) / n

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for batch in batches:
            total += (((matrix(batch.column("x")) * n - sums) / n) ** 2).sum()
        yield _row_of(total)

    trace = _summed(fit.mapInArrow(spread, "place long, value double"), (1,), np.float64)[0] / n
    if trace == 0:
        return spark.createDataFrame([], RESULT)
    values, axes = leading_eigenpairs(times, size, min(components, size))
    varied = values > size * np.finfo(float).eps * values[0]
    values, axes = values[varied], axes[:, varied]
    axes = axes / np.sqrt(values)
    error = float(np.abs(axes.T @ times(axes) - np.eye(len(values))).max())
    explained = values / trace

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            away = matrix(batch.column("x")) * n - sums
            row = pa.array(np.repeat(np.arange(len(batch)), k))
            columns = [
                batch.column("vec_id").take(row),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(row), n)),
                _deviations(away).take(row),
                pa.array((away / n @ axes).ravel()),
                pa.array(np.tile(explained, len(batch))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RESULT.split(", ")])

    return grid.mapInArrow(projected, RESULT)
