"""Exact top-k search by inner product over a vector-approximation file.

Vectors are coded as floor(SCALE * x) and each code is also stored as the cell it falls in.
A scan of the cells bounds every score from both sides; exact codes are then read from the
best bound down until no unread vector can reach the k-th result.

Queries and vectors are cut into blocks and every pair of blocks is searched by itself, so
a task holds one block of each; the best k of all blocks are then ranked. The number of
blocks follows the number of rows.

Vectors that are null or hold null or non-finite components take no part. Vectors of
different lengths are never compared. Rows that share a vec_id count as the query's own.
Repeated rows count once; different vectors under one vec_id are queries of their own.
Scores are exact below 2**53. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effortlens.llm.words import read, stored

SCALE = 64
#: Codes per cell.
CELL = 4
BLOCK_QUERIES = 4096
BLOCK_VECTORS = 16_384
#: Queries searched at a time within a block.
TILE = 256


def codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, dims, code): the codes of every usable vector as packed doubles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                if vector.is_valid and not vector.values.null_count:
                    x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                    if np.isfinite(x).all():
                        kept.append((vec_id, len(x), np.floor(SCALE * x).tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(("vec_id", "dims", "code"), row)) for row in kept],
                                             pa.schema({"vec_id": pa.int64(), "dims": pa.int32(), "code": pa.binary()}))

    return vectors.select("vec_id", "embedding").mapInArrow(pack, "vec_id long, dims int, code binary")


def _search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(position of the query, vec_id, score) of the k best vectors for every query."""
    corner = np.floor(vectors / CELL) * CELL
    low = corner @ queries.T + (CELL - 1) * np.minimum(queries, 0).sum(1)
    width = (CELL - 1) * np.abs(queries).sum(1)
    low = low.T
    # The query's own rows come last, so they are among the first k only if there are too few others.
    own = query_ids[:, None] == ids
    low[own] = -np.inf
    n = min(k, len(ids))
    first = np.argpartition(-low, n - 1, axis=1)[:, :n]
    certain = np.einsum("qnd,qd->qn", vectors[first], queries)
    certain = np.where(np.take_along_axis(own, first, 1), -np.inf, certain).min(1)
    q, v = np.nonzero((low + width[:, None] >= certain[:, None]) & ~own)
    score = np.concatenate([np.einsum("nd,nd->n", queries[q[i:i + 65536]], vectors[v[i:i + 65536]]) for i in range(0, max(1, len(q)), 65536)])
    keep = score >= certain[q]
    q, v, score = q[keep], v[keep], score[keep]
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], ids[v][rank < k], score[rank < k].astype(np.int64)


def top_k(vectors: DataFrame, is_query: F.Column | None = None, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors for every distinct vector that
    fulfils `is_query` (a condition on vec_id), ties to the smaller vec_id."""
    coded = stored(codes(vectors).distinct(), "vector-codes")
    queries = coded.filter(F.lit(True) if is_query is None else is_query)
    n_queries = 1 + queries.count() // BLOCK_QUERIES
    n_vectors = 1 + coded.count() // BLOCK_VECTORS
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.select("dims", block(n_queries).alias("query_block"), each(n_vectors).alias("block"), "vec_id", F.xxhash64("code").alias("query_hash"), "code")
    right = coded.select("dims", each(n_queries).alias("query_block"), block(n_vectors).alias("block"), "vec_id", "code")

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "query_hash": [], "vec_id": [], "score": []}, dtype="int64")
        matrix = lambda rows: np.frombuffer(b"".join(rows["code"]), np.float64).reshape(len(rows), -1)
        q, v = matrix(asked), matrix(there)
        found = [_search(asked["vec_id"].to_numpy()[i:i + TILE], q[i:i + TILE], there["vec_id"].to_numpy(), v, k) for i in range(0, len(q), TILE)]
        at = np.concatenate([TILE * i + tile[0] for i, tile in enumerate(found)])
        return pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[at], "query_hash": asked["query_hash"].to_numpy()[at],
                             "vec_id": np.concatenate([tile[1] for tile in found]), "score": np.concatenate([tile[2] for tile in found])})

    keys = ("dims", "query_block", "block")
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, query_hash long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector."""
    return top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
