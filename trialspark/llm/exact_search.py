"""Exact top-k inner products with block-at-a-time pruning.

Vectors are weights of terms, one term per component.  The candidates of a
shard are ordered so that similar ones stand together, and cut into blocks that
keep the highest and lowest weight of each term.  From these follows, for every
query, a bound on the scores in each block.  A query visits blocks from the
highest bound down, scores their vectors from the block's forward index, and
stops where no bound reaches its k-th best score so far (Mallia et al., "Faster
Learned Sparse Retrieval with Block-Max Pruning", 2024).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.vector_shards import QUERIES_PER_COPY, Search, in_parts, matrix, same_width, search_all, usable_vectors

BLOCK = 64
PIVOTS = 64
QUERIES_AT_ONCE = 256


def _blocks(weights: np.ndarray) -> np.ndarray:
    """Row numbers of the candidates in blocks, similar rows together; -1 fills the last block."""
    pivots = weights[np.linspace(0, len(weights) - 1, PIVOTS).astype(int)]
    order = np.argsort((weights @ pivots.T - (pivots**2).sum(axis=1) / 2).argmax(axis=1), kind="stable")
    return np.concatenate((order, np.full(-len(order) % BLOCK, -1))).reshape(-1, BLOCK)


def best_products(candidates: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of each query's ``k`` best candidates but itself; row -1 where there are fewer."""
    largest = np.abs(candidates).max(initial=0) * np.abs(queries).max(initial=0) * candidates.shape[1]
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.longdouble
    candidates, queries = candidates.astype(kind), queries.astype(kind)
    blocks = _blocks(candidates)
    held = candidates[blocks]
    highest, lowest = held.max(axis=1), held.min(axis=1)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    turn = np.argsort(-bounds, axis=1)
    rows, scores = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf, kind)
    active = np.arange(len(queries))
    for step in range(len(blocks)):
        block = turn[active, step]
        going = bounds[active, block] >= scores[active, -1]
        active, block = active[going], block[going]
        if not len(active):
            break
        row = np.concatenate((rows[active], blocks[block]), axis=1)
        fresh = np.matmul(held[block], queries[active][:, :, None])[:, :, 0]
        fresh[(blocks[block] < 0) | (ids[blocks[block]] == query_ids[active][:, None])] = -np.inf
        score = np.concatenate((scores[active], fresh), axis=1)
        best = np.lexsort((ids[row], -score), axis=1)[:, :k]
        rows[active], scores[active] = np.take_along_axis(row, best, 1), np.take_along_axis(score, best, 1)
    return np.where(np.isfinite(scores), rows, -1), scores


def top_inner_products(
    table: DataFrame,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: int = 64,
    k: int = 20,
    candidates_per_shard: int = 8192,
    queries_per_copy: int = QUERIES_PER_COPY,
) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest integer inner product for each row of ``queries``.

    Components ``x`` become ``floor(scale * x)``.  A query's own row, known by
    its key, is no candidate.  Returns ``(query_id, rank, vec_id, score)``, all
    candidates where there are fewer than ``k``, ties by the smaller key.  Rows
    whose key or vector is null, or whose vector holds a null or non-finite
    number, take no part.  Missing last components count as zero.
    """

    def weights(rows: DataFrame) -> DataFrame:
        scaled = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
        return usable_vectors(rows, key, vector).withColumn("vector", scaled)

    def index(shard: pd.DataFrame) -> Search:
        held, ids = matrix(shard["vector"]), shard["id"].to_numpy()

        def search(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            (candidates, asked), names = same_width(held, matrix(block["vector"])), block["id"].to_numpy()
            found = []
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                part = slice(at, at + QUERIES_AT_ONCE)
                rows, scores = best_products(candidates, ids, asked[part], names[part], k)
                there = rows >= 0
                found.append((np.repeat(names[part], there.sum(axis=1)), ids[rows[there]], scores[there].astype(np.int64)))
            return tuple(map(np.concatenate, zip(*found, strict=True)))

        return search

    shards, count = in_parts(weights(table), candidates_per_shard, "shard")
    return search_all(shards, count, weights(queries), index, k, "long", queries_per_copy)
