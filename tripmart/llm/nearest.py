"""Nearest neighbours of vectors, exactly: every query is measured against every vector.

Vectors whose directions are close to random have no order or grouping that would lead a search
to their neighbours, so nothing is left out. Vectors and queries are dealt into blocks of bounded
size, and each pair of blocks is one matrix product. Its distances, with a bound on their rounding
errors, leave a few vectors for each query, which are then measured directly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import saved

#: Numbers that a block of vectors or queries, or the distances at hand, hold at most, or about so.
BLOCK_NUMBERS = 1 << 23
#: Vectors are dealt into at least as many blocks, so that small tables are shared out too.
LEAST_BLOCKS = 32


def usable_vectors(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """(vec_id, embedding) of rows with an id and a finite vector, not zero, of ``size`` or the most common length."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    if size is None:
        length = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
        size = length["n"] if length else 0
    return vectors.where(F.size("embedding") == size)


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = rows["vec_id"].to_numpy()
    return ids, rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)


def _nearest(k: int):
    """The ``k`` nearest ids of one block of vectors for each query of one block of queries."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if vectors.num_rows and queries.num_rows:
            (ids, x), (asked, y) = _matrix(vectors), _matrix(queries)
            # So many rows hold k ids besides the query's own, even if some ids have several vectors.
            enough = min(len(ids), k + 1 + len(ids) - len(np.unique(ids)))
            scale = max(np.abs(x).max(), np.abs(y).max())
            scaled = x / scale
            squares, error = (scaled**2).sum(axis=1), 4 * (x.shape[1] + 4) * np.finfo(float).eps
            step = max(1, BLOCK_NUMBERS // len(ids))
            for low in range(0, len(asked), step):
                part = y[low : low + step] / scale
                norms = (part**2).sum(axis=1)[:, None] + squares
                away = norms - 2 * part @ scaled.T
                most = np.partition(away + error * norms, enough - 1, axis=1)[:, enough - 1]
                for n, close in enumerate(away - error * norms <= most[:, None], low):
                    at = np.flatnonzero(close & (ids != asked[n]))
                    score = np.sqrt(((x[at] - y[n]) ** 2).sum(axis=1))
                    order = np.lexsort((ids[at], score))
                    first = np.sort(np.unique(ids[at][order], return_index=True)[1])[:k]
                    best = order[first]
                    found.append((np.full(len(best), asked[n]), ids[at][best], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return run


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors of each query, itself left out.

    Both tables have vec_id and embedding; score is the Euclidean distance, ties go to the
    smaller vec_id. Rows without an id or with a null, zero or non-finite vector take no part,
    nor do vectors and queries of another length than most vectors. An id with several vectors counts by the nearest.
    """
    vectors = saved(spark, usable_vectors(vectors).distinct(), "distinct-vectors")
    first = vectors.first()
    if first is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = len(first["embedding"])
    queries = saved(spark, usable_vectors(queries, size).distinct(), "distinct-queries")
    blocks, query_blocks = (math.ceil(rows.count() * size / BLOCK_NUMBERS) for rows in (vectors, queries))
    blocks, query_blocks = max(LEAST_BLOCKS, blocks), max(1, query_blocks)

    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    x = vectors.withColumn("block", dealt(blocks)).withColumn("query_block", every(query_blocks))
    y = queries.withColumn("query_block", dealt(query_blocks)).withColumn("block", every(blocks))
    found = x.groupBy("block", "query_block").cogroup(y.groupBy("block", "query_block")).applyInArrow(_nearest(k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(spark, vectors, vectors.where(F.col("vec_id") % 100 == 0))
