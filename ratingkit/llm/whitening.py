"""Whitening of vectors along their main components, by Jacobi-Davidson.

The covariance matrix is never formed. A product with it is a pass over the
vectors in which every task centres its own and sums up what they add. The
main components grow out of a small subspace: each round solves for the best
eigenvectors in it (Rayleigh-Ritz), locks those whose residual is down to
double precision, and widens the subspace by corrections for the others. A
correction solves the projected equation roughly, with a few steps of MINRES.
All open components take each step together, so a step costs one pass.

Only vectors as long as one row reach the driver, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.frames import staged

#: Added to every component, so that all are positive.
OFFSET = 1_000_000

#: Vectors that are packed together for the passes.
PACK_ROWS = 4_096

#: Largest residual of a component, as a share of the largest eigenvalue.
TOLERANCE = 1e-13

#: MINRES steps for each correction.
INNER_STEPS = 5

#: Rounds after which the search gives up.
MAX_ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def integer_vector(vector: Column, scale: int = 64, offset: int = OFFSET) -> Column:
    """Each component as floor(scale * x) + offset; null if the vector or a component is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset))


class Centre:
    """The mean of integer vectors, kept exact: ``sums / n``."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Integer vectors less the mean, in double precision."""
        return (x - self.whole) - self.rest / self.n

    def squared(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of (n * x - sums) ** 2 for each vector; None beyond a BIGINT."""
        far = x - self.whole
        if self.n * (float(np.abs(far).max(initial=0)) + 1) < 2**31 / max(1, x.shape[1]) ** 0.5:
            return ((self.n * far - self.rest) ** 2).sum(axis=1).tolist()
        exact = ((self.n * far.astype(object) - self.rest.astype(object)) ** 2).sum(axis=1)
        return [int(v) if v < 2**63 else None for v in exact]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(vectors: DataFrame) -> DataFrame:
    """The vectors as few large binary values, which the passes read fast."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PACK_ROWS):
                part = _matrix(batch.column(0).slice(start, PACK_ROWS)).astype(np.int64)
                yield pa.record_batch({"pack": pa.array([part.tobytes()], pa.binary())})

    return staged(vectors.select("vector").mapInArrow(pack, "pack binary"), "packed-vectors")


def _summed(packs: DataFrame, width: int, add: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all packs of the array that ``add`` makes of each; its size must not depend on the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = lost = 0
        for batch in batches:
            for pack in batch.column(0):
                part = add(np.frombuffer(pack.as_py(), np.int64).reshape(-1, width))
                # What rounding takes from the running total is kept apart.
                both = total + part
                lost = lost + np.where(np.abs(total) >= np.abs(part), (total - both) + part, (part - both) + total)
                total = both
        if not np.isscalar(total):
            yield pa.record_batch({"part": pa.array([(total + lost).ravel().tolist()])})

    parts = packs.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part"))
    return np.array([r[1] for r in sorted(parts.groupBy("pos").agg(F.sum("col")).collect())])


def minres(product: Product, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = rhs`` for a symmetric operator, one for each column."""

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b != 0)

    x, beta = np.zeros_like(rhs), np.linalg.norm(rhs, axis=0)
    v, v_old, w, w_old = over(rhs, beta), np.zeros_like(rhs), np.zeros_like(rhs), np.zeros_like(rhs)
    eta, c, c_old = beta, np.ones_like(beta), np.ones_like(beta)
    s, s_old, link = np.zeros_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        p = product(v) - link * v_old
        alpha = (v * p).sum(axis=0)
        p -= alpha * v
        following = np.linalg.norm(p, axis=0)
        delta = c * alpha - c_old * s * link
        r1, r2, r3 = np.hypot(delta, following), s * alpha + c_old * c * link, s_old * link
        c_old, s_old, c, s = c, s, over(delta, r1), over(following, r1)
        w, w_old = over(v - r3 * w_old - r2 * w, r1), w
        x += c * eta * w
        eta = -s * eta
        v, v_old, link = over(p, following), v, following
    return x


def _independent(new: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``known``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(3):
        new = new - known @ (known.T @ new)
        u, size, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, size > 1e-8 * max(1.0, size.max(initial=0))]
    return new


def leading_eigenpairs(
    product: Product, width: int, count: int, tolerance: float = TOLERANCE, inner_steps: int = INNER_STEPS, seed: int = 12
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors (columns).

    ``product`` multiplies a symmetric positive semidefinite matrix of
    ``width`` rows with a block of columns. Each returned pair has a residual
    of at most ``tolerance`` times the largest eigenvalue. Each vector's
    largest entry is positive.
    """
    count = min(count, width)
    most = min(width, 5 * count + 10)  # columns of the subspace before it is cut back
    locked, values = np.zeros((width, 0)), np.zeros(0)
    basis = _independent(np.random.default_rng(seed).standard_normal((width, min(width, count + 4))), locked)
    image = product(basis)
    for _ in range(MAX_ROUNDS):
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        top = max(theta.max(initial=0), values.max(initial=0))
        rest = image - basis * theta
        rest -= locked @ (locked.T @ rest)
        size = np.linalg.norm(rest, axis=0)
        # Pairs are locked from the largest on, so that none is passed over.
        done = int(np.argmax(np.append(size > tolerance * top, True)))
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, theta[:done])
        basis, image, theta, rest = basis[:, done:], image[:, done:], theta[done:], rest[:, done:]
        if len(values) >= count and not (theta[:1] > np.sort(values)[-count]).any() or locked.shape[1] == width:
            order = np.argsort(-values, kind="stable")[:count]
            chosen = locked[:, order]
            return values[order], chosen * np.sign(chosen[np.abs(chosen).argmax(axis=0), range(chosen.shape[1])])
        open_ = min(max(1, count - len(values)) + 2, len(theta))
        ritz, shift = basis[:, :open_], theta[:open_]
        fixed = np.hstack([locked, ritz])

        def projected(block: np.ndarray, fixed=fixed, shift=shift) -> np.ndarray:
            block = block - fixed @ (fixed.T @ block)
            block = product(block) - block * shift
            return block - fixed @ (fixed.T @ block)

        known = np.hstack([locked, basis])
        if known.shape[1] + open_ > most + locked.shape[1]:
            basis, image = basis[:, : count + 4], image[:, : count + 4]
            known = np.hstack([locked, basis])
        target = -rest[:, :open_]
        more = _independent(minres(projected, target - fixed @ (fixed.T @ target), inner_steps), known)
        if not more.shape[1] and known.shape[1] < width:
            more = _independent(np.random.default_rng(seed + len(values)).standard_normal((width, open_)), known)
        if more.shape[1]:
            basis, image = np.hstack([basis, more]), np.hstack([image, product(more)])
    raise ArithmeticError(f"{count - len(values)} of {count} components did not reach a residual of {tolerance}")


def whitened(
    vectors: DataFrame, components: int = 16, vec_id: str = "vec_id", vector: str = "vector", tolerance: float = TOLERANCE
) -> DataFrame:
    """Each vector along the main components of all, scaled to unit variance.

    ``vector`` holds integers (see ``integer_vector``); the components are fitted
    to the different vectors, each counted once. One row per vector and component:

    - vec_id; component (INT, from 1, by falling variance);
    - n, the number of different vectors; deviation, n ** 2 times the vector's
      squared distance from the mean (exact; null beyond a BIGINT);
    - whitened (DOUBLE); explained, the component's share of the variance;
    - identity_error: how far the covariance of the whitened vectors is from
      the identity, at its worst entry.

    Rows with a null vector take no part, nor do those of another length than
    the commonest (ties: the longest). Directions without variance have no
    component, so equal vectors, or a single one, give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<bigint>").alias("vector")).where("vector IS NOT NULL")
    id_type = rows.schema["vec_id"].dataType.simpleString()
    ddl = (f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not lengths or not lengths.width:
        return spark.createDataFrame([], ddl)
    width = lengths.width
    rows = rows.where(F.size("vector") == width)
    packs = _packed(rows.select("vector").distinct())

    total = _summed(packs, width, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    centre = Centre(int(total[-1]), [int(s) for s in total[:-1]])

    def product(block: np.ndarray) -> np.ndarray:
        def add(x: np.ndarray) -> np.ndarray:
            far = centre.deviations(x)
            return far.T @ (far @ block)

        return _summed(packs, width, add).reshape(block.shape) / centre.n

    variance = float(_summed(packs, width, lambda x: np.array([(centre.deviations(x) ** 2).sum()]))[0]) / centre.n
    if not variance:
        return spark.createDataFrame([], ddl)
    values, axes = leading_eigenpairs(product, width, components, tolerance)
    present = values > values[0] * width * np.finfo(float).eps * 8
    values, axes = values[present], axes[:, present]
    scaled, count = axes / np.sqrt(values), len(values)

    def spread(x: np.ndarray) -> np.ndarray:
        white = centre.deviations(x) @ scaled
        return white.T @ white

    error = float(np.abs(_summed(packs, width, spread).reshape(count, count) / centre.n - np.eye(count)).max())

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                each = np.repeat(np.arange(len(x)), count)
                yield pa.record_batch({
                    "vec_id": batch.column(0).take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(each), centre.n)),
                    "deviation": pa.array(centre.squared(x), pa.int64()).take(pa.array(each)),
                    "whitened": pa.array((centre.deviations(x) @ scaled).ravel()),
                    "explained": pa.array(np.tile(values / variance, len(x))),
                    "identity_error": pa.array(np.full(len(each), error)),
                })

    return rows.mapInArrow(turn, ddl)
