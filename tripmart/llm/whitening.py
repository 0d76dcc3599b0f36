"""Whitening of embeddings: projections on the main components, scaled to variance one.

Entries are turned into whole numbers, so sums over all vectors are exact whatever the order in which tasks
add them up. The covariance is a small matrix. Its eigenvectors are first found in single precision, which
is quick, and then corrected by matrix products in extended precision: every round of Ogita and Aishima's
iteration doubles the number of right digits. Eigenvalues too close together for single precision to tell
their vectors apart get a small problem of their own between rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import saved

#: Tasks that add up products of vectors, at most; each hands on one small matrix.
SUMMING_TASKS = 512
EXTENDED = np.longdouble
OUTPUT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(better vectors, their eigenvalues, pairs of eigenvalues too close to tell their vectors apart)."""
    loss = np.eye(len(matrix), dtype=EXTENDED) - vectors.T @ vectors
    turned = vectors.T @ matrix @ vectors
    turned = (turned + turned.T) / 2
    values = np.diag(turned) / (1 - np.diag(loss))
    norm = lambda x: np.sqrt((x * x).sum())
    blur = 2 * (norm(turned - np.diag(values)) + norm(matrix) * norm(loss))
    gaps = values[None, :] - values[:, None]
    close = np.abs(gaps) <= blur
    change = np.where(close, loss / 2, (turned + values * loss) / np.where(close, 1, gaps))
    return vectors + vectors @ change, values, close & ~np.eye(len(matrix), dtype=bool)


def _separated(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, close: np.ndarray) -> np.ndarray:
    """``vectors`` turned within each cluster of close eigenvalues to the eigenvectors of that part alone."""
    order = np.argsort(values)
    joined = close[order[1:], order[:-1]]
    for cluster in np.split(order, np.flatnonzero(~joined) + 1):
        if len(cluster) > 1:
            part = vectors[:, cluster]
            inner = part.T @ (matrix @ part - values[cluster].mean() * part)
            size = np.abs(inner).max()
            if size > 0:
                vectors[:, cluster] = part @ np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(float))[1]
    return vectors


def eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, falling; unit eigenvectors as columns) of a symmetric matrix, to double precision.

    The largest entry of each vector is positive. Vectors of equal eigenvalues are any orthogonal ones.
    """
    scale = np.abs(matrix).max(initial=0) or 1
    matrix = matrix.astype(EXTENDED) / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(EXTENDED)
    for _ in range(rounds):
        before = vectors
        vectors, values, close = _refined(matrix, vectors)
        if close.any():
            vectors = _separated(matrix, vectors, values, close)
        elif np.abs(vectors - before).max(initial=0) < 1e-17:
            break
    order = np.argsort(-values)
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))]) if len(order) else 1
    return (values[order] * scale).astype(float), (vectors * signs).astype(float)


def _table(batch: pa.RecordBatch, column: int = 0) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _products(frame: DataFrame, size: int, prepared: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of y y', with y the row's vector as ``prepared`` changes it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for low in range(0, batch.num_rows, 4096):
                y = prepared(_table(batch.slice(low, 4096)))
                total += y.T @ y
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], names=["i", "j", "total"])

    sums = frame.coalesce(SUMMING_TASKS).mapInArrow(run, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total"))
    matrix = np.zeros((size, size))
    for i, j, total in sums.collect():
        matrix[i, j] = total
    return matrix


def _whitened(n: int, sums: list[int], vectors: np.ndarray, values: np.ndarray, explained: np.ndarray, error: float):
    """Per row, one row for each component."""
    low, high = min(sums), max(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 4096):
                part = batch.slice(begin, 4096)
                x = _table(part, 1)
                farthest = max(n * int(x.max()) - low, high - n * int(x.min()))
                whole = farthest**2 * x.shape[1] < 1 << 63
                away = n * x - np.array(sums) if whole else n * x.astype(object) - np.array(sums, object)
                squares = [int(s) for s in (away**2).sum(axis=1)]
                projected = (away / n).astype(float) @ vectors
                with np.errstate(divide="ignore", invalid="ignore"):
                    scaled = projected / np.sqrt(values)
                rows, k = scaled.shape
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.repeat(np.arange(rows), k))),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                        pa.array(np.full(rows * k, n)),
                        pa.array([s if s < 1 << 63 else None for s in squares for _ in range(k)], pa.int64()),
                        pa.array(scaled.ravel(), mask=np.tile(values <= 0, rows)),
                        pa.array(np.tile(explained, rows)),
                        pa.array(np.full(rows * k, error)),
                    ],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return run


def whitened_vectors(spark: SparkSession, vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row for each vector and main component, numbered from 1 by falling variance.

    ``vectors`` has vec_id and embedding. Each entry c counts as x = floor(256 * c). Mean and covariance
    are those of the distinct x vectors, n of them: repeated vectors do not weigh more, but are whitened
    like all others. ``deviation`` is the squared distance of n * x from the sum of those vectors, NULL
    where that exceeds a long; ``explained`` is the component's share of the variance; ``identity_error`` is how far the
    whitened vectors' covariance is from the identity at most.

    Rows whose vector is null, empty, holds null or non-finite entries or ones beyond a long, or has another
    length than most, are left out. A component without variance has no whitened value.
    """
    given = F.col("embedding").cast("array<double>")
    fine = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**54)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), given.alias("c")).where(F.forall("c", fine) & (F.size("c") > 0))
    length = rows.groupBy(F.size("c").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return spark.createDataFrame([], OUTPUT)
    size = length["size"]
    rows = rows.where(F.size("c") == size).select("vec_id", F.transform("c", lambda c: F.floor(c * 256)).alias("x"))
    distinct = saved(spark, rows.select("x").distinct(), "distinct-vectors")

    entry = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i")
    found = {i: (n, int(total)) for i, n, total in entry.agg(F.count("x"), F.sum(F.col("x").cast("decimal(38,0)"))).collect()}
    n, sums = found[0][0], [found[i][1] for i in range(size)]
    # Centred on the whole numbers next to the means, products add up without rounding; what the centre is off by comes out after.
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = np.array([s - n * c for s, c in zip(sums, centre, strict=True)], EXTENDED) / n
    covariance = _products(distinct, size, lambda x: (x - np.array(centre)).astype(float)).astype(EXTENDED) / n - np.outer(rest, rest)
    values, axes = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    values = np.where(values > trace * size * np.finfo(float).eps, values, 0)[:components]
    axes, means, full = axes[:, : len(values)], rest.astype(float), values > 0
    scaled = axes[:, full] / np.sqrt(values[full])
    spread = _products(distinct, int(full.sum()), lambda x: ((x - np.array(centre)) - means) @ scaled) / n
    error = float(np.abs(spread - np.eye(len(spread))).max(initial=0))
    explained = values / trace if trace > 0 else np.zeros(len(values))
    return rows.select("vec_id", "x").mapInArrow(_whitened(n, sums, axes, values, explained, error), OUTPUT)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings along their four main components."""
    return whitened_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))
