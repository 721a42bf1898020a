"""Exact nearest neighbours by inner product, as a block matrix join.

Queries and candidates are dealt into blocks.  Each tile of one query block and
one candidate block multiplies vectors rounded to 8-bit integers and bounds the
error of every product; only pairs that may still reach the k best are computed
again in double precision.  The best of each tile are merged with a heap.

Defined results for unusual input: vectors that are null, empty, zero or hold
null or non-finite components take no part; a repeated id counts once, with its
smallest vector; vectors are compared only with vectors of their own length;
equal scores are ordered by id; fewer candidates than k are all returned.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_ROWS = 4096
CANDIDATE_ROWS = 8192
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row (vec_id, vector, length) per id whose vector can be compared."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(finite & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"))
            .withColumn("length", F.size("vector")))


def rounded(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integer rows, their scales, and the length of each row's rounding error."""
    scale = np.abs(matrix).max(axis=1) / 127
    # Vectors of subnormal numbers have no usable scale; they round to zero and keep their whole length as error.
    scale[scale < 1e-300] = np.inf
    whole = np.rint(matrix / scale[:, None])
    scale[np.isinf(scale)] = 0
    # Float products of integers this small are exact, and fast.
    kind = np.float32 if matrix.shape[1] * 127 * 127 < 1 << 24 else np.float64
    return whole.astype(kind), scale, np.linalg.norm(matrix - whole * scale[:, None], axis=1)


def few_copies(ids: np.ndarray, matrix: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` smallest ids of each distinct vector: no other copy can be among the best."""
    _, group = np.unique(matrix.view(np.dtype((np.void, matrix.dtype.itemsize * matrix.shape[1]))).ravel(),
                         return_inverse=True)
    order = np.lexsort((ids, group))
    starts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return np.sort(order[place < most])


def best_of_tile(query_ids, queries, ids, candidates, k: int, rows: int = 256):
    """The k best candidates of each query within one tile: query ids, ids and scores."""
    keep = few_copies(ids, candidates, k + 1)
    ids, candidates = ids[keep], candidates[keep]
    whole, scale, error = rounded(candidates)
    norm = np.linalg.norm(candidates, axis=1)
    found = []
    for at in range(0, len(queries), rows):
        own_ids, own = query_ids[at:at + rows], queries[at:at + rows]
        own_whole, own_scale, own_error = rounded(own)
        near = (own_whole @ whole.T).astype(np.float64) * own_scale[:, None] * scale
        # |xy - x'y'| <= |x - x'||y| + |x'||y - y'|, with a little room for the rounding of these sums.
        own_norm = np.linalg.norm(own, axis=1)
        slack = own_error[:, None] * norm + (own_norm + own_error)[:, None] * error
        slack += 1e-9 * own_norm[:, None] * norm
        low = np.where(own_ids[:, None] == ids, -np.inf, near - slack)
        reach = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
        q, c = np.nonzero((near + slack >= reach[:, None]) & (own_ids[:, None] != ids))
        score = np.empty(len(q))
        for part in range(0, len(q), 1 << 16):
            of = slice(part, part + (1 << 16))
            score[of] = (own[q[of]] * candidates[c[of]]).sum(axis=1)
        order = np.lexsort((ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        starts = np.searchsorted(q, q)
        top = np.arange(len(q)) - starts < k
        found.append((own_ids[q[top]], ids[c[top]], score[top]))
    return [np.concatenate(x) for x in zip(*found)]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["values"].combine_chunks()
    return table["id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(table), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest of ``vectors`` for each of ``queries``, both as from ``usable_vectors``.

    Returns query_id, rank (from 1), vec_id, score.  A query's own id is no candidate.
    """
    counts = [df.count() for df in (queries, vectors)]
    query_blocks, blocks = counts[0] // QUERY_ROWS + 1, counts[1] // CANDIDATE_ROWS + 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int):
        # New names on both sides: the queries may come from the same table as the candidates.
        return (df.select(F.col("length").alias("size"), F.col("vec_id").alias("id"), F.col("vector").alias("values"),
                          F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
                          F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))
                .groupBy("size", "query_block", "block"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best_of_tile(*_matrix(left), *_matrix(right), k))))

    def merged(found: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, zip(-found["score"], found["vec_id"]))
        return pd.DataFrame({"query_id": found["query_id"].iloc[0], "rank": range(1, len(best) + 1),
                             "vec_id": [i for _, i in best], "score": [-s for s, _ in best]})

    left = dealt(queries, "query_block", query_blocks, "block", blocks)
    right = dealt(vectors, "block", blocks, "query_block", query_blocks)
    return (left.cogroup(right).applyInArrow(tile, FOUND)
            .groupBy("query_id").applyInPandas(merged, "query_id long, rank int, vec_id long, score double"))
