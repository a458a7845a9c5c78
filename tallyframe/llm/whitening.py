"""Whitening vectors by the leading eigenvectors of their covariance, which is never built.

The covariance matrix only appears in products with a few vectors at a time. Each product is one pass
over the table: tasks centre their vectors, multiply twice, and add up their parts. Jacobi-Davidson
iteration finds the eigenvectors from such products. It takes the best approximations within a growing
subspace (Rayleigh-Ritz), solves a projected equation for what is missing from each of them (by some
steps of MINRES, all at once), and adds the solutions to the subspace. Approximations whose residual
has come down to rounding are locked: they stay in the subspace and get no more corrections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.staging import written

# Entries become whole steps of this size, so that equal vectors and sums are exact.
STEPS = 256
# Vectors kept beside the wanted ones, the steps of MINRES for each correction, and the largest subspace.
GUARDS, INNER_STEPS, SUBSPACE = 12, 4, 96
# Residuals of this size, relative to the largest eigenvalue, are rounding.
ROUNDING = 8 * np.finfo(float).eps
# Sums over many rows round more. Below this, rounds that no longer help end the iteration.
SETTLED, PATIENCE = 1e-11, 4


def lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(0))


def minres(apply: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of apply(x) = wanted, for symmetric operators, one for each column."""
    found = np.zeros_like(wanted)
    before = way_before = way = found
    size = lengths(wanted)
    left, now = size, wanted / np.where(size > 0, size, 1)
    cos_before = cos = np.ones(wanted.shape[1])
    sin_before = sin = np.zeros(wanted.shape[1])
    for _ in range(steps):
        image = apply(now)
        own = (now * image).sum(0)
        image = image - own * now - size * before
        next_size = lengths(image)
        # Rotations keep the small tridiagonal system triangular.
        rest = cos * own - cos_before * sin * size
        diagonal = np.hypot(rest, next_size)
        diagonal = np.where(diagonal > 0, diagonal, 1)
        above, above_that = sin * own + cos_before * cos * size, sin_before * size
        cos_before, sin_before, cos, sin = cos, sin, rest / diagonal, next_size / diagonal
        way_before, way = way, (now - above_that * way_before - above * way) / diagonal
        found = found + cos * left * way
        left = -sin * left
        before, now, size = now, image / np.where(next_size > 0, next_size, 1), next_size
    return found


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what `new` adds to `basis`."""
    for _ in range(2):
        new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
    return new


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], width: int, k: int, subspace: int = SUBSPACE) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix and their unit vectors, as columns.

    `product` multiplies the matrix by the columns given to it.
    """
    k = min(k, width)
    start = min(width, k + GUARDS)
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(width, start)))[0]
    image, residuals = product(basis), []
    while True:
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, wanted = basis @ turn[:, :k], values[:k]
        missing = image @ turn[:, :k] - vectors * wanted
        size = lengths(missing) / max(abs(values[0]), np.finfo(float).tiny)
        unlocked = size > ROUNDING
        residuals.append(size.max())
        stuck = len(residuals) > PATIENCE and min(residuals[-PATIENCE:]) > min(residuals[:-PATIENCE]) / 2
        if not unlocked.any() or (stuck and min(residuals) < SETTLED):
            return wanted, vectors
        if basis.shape[1] + unlocked.sum() > min(subspace, width):
            # Start again from the best approximations, with fresh products.
            basis = np.linalg.qr(basis @ turn[:, :start])[0]
            image = product(basis)
            if start == width:
                continue

        def outside(x: np.ndarray, found: np.ndarray = vectors) -> np.ndarray:
            return x - found @ (found.T @ x)

        def shifted(x: np.ndarray, by: np.ndarray = wanted[unlocked]) -> np.ndarray:
            x = outside(x)
            return outside(product(x) - x * by)

        more = orthonormal(minres(shifted, -outside(missing[:, unlocked]), INNER_STEPS), basis)[:, : width - basis.shape[1]]
        basis, image = np.column_stack([basis, more]), np.column_stack([image, product(more)])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def block_sums(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of `part(block)`, a flat array of fixed size, over all blocks of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch["block"]:
                found = part(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["cell", "value"])

    cells = blocks.mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toArrow().sort_by("cell")["value"].to_numpy()


def complete(vector: str) -> Column:
    """Not null, and without null or non-finite entries."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each row the exact sum of (n * x - sums) ** 2; None where it is too large for 64 bits."""
    most = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums.tolist()))
    if most * most * x.shape[1] < 2**63:
        return np.square(n * x - sums).sum(1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return [total if total < 2**63 else None for total in exact]


def whitened_components(vectors: DataFrame, k: int = 4) -> DataFrame:
    """The first k whitened components of every vector: vec_id, component (from 1), n, deviation,
    whitened, explained and identity_error.

    Entries become x = floor(256 * entry). Means and covariance are those of the n distinct vectors.
    deviation is the sum over dimensions of (n * x - sum of x) ** 2, null where it exceeds 64 bits;
    explained is the component's share of all variance; identity_error is the largest entry by which
    the covariance of the whitened vectors differs from the identity.

    `vectors` has vec_id and embedding; other columns are ignored. Null vectors and those with null or
    non-finite entries are left out, as are those of another length than most. Repeated rows and null
    vec_ids are kept. Directions without variance have no component, so equal vectors, and an empty
    table, give no rows.
    """
    steps = F.transform("embedding", lambda entry: F.floor(entry.cast("double") * STEPS))
    rows = vectors.where(complete("embedding")).select(F.col("vec_id").cast("long"), steps.alias("x"))
    common = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 1
    rows = rows.where(F.size("x") == width)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch["x"], width).astype("<i8").tobytes()], pa.binary())], ["block"])

    blocks = written(rows.select("x").distinct().mapInArrow(pack, "block binary"), "distinct-vectors")
    counted = block_sums(blocks, width, lambda x: np.append(x.sum(0), len(x)), "long")
    n, sums = (int(counted[-1]), counted[:-1]) if len(counted) else (0, np.zeros(width, int))
    mean = sums / max(n, 1)

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ columns)).ravel()

        return block_sums(blocks, width, part).reshape(columns.shape) / n

    variance = block_sums(blocks, width, lambda x: np.square(x - mean).sum(keepdims=True).ravel()) / max(n, 1)
    values, found = leading_eigenvectors(product, width, k) if variance.any() else (np.zeros(0), np.zeros((width, 0)))
    real = values > width * np.finfo(float).eps * values.max(initial=0)
    scaled, explained = found[:, real] / np.sqrt(values[real]), values[real] / variance.sum()
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(explained))).max()) if real.any() else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], width)
            columns = [
                batch["vec_id"],
                pa.array(squared_deviations(x, n, sums), pa.int64()),
                pa.array(list((x - mean) @ scaled), pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "parts"])

    projected = rows.mapInArrow(project, "vec_id long, deviation long, parts array<double>")
    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("parts").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
