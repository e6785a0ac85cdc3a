"""Approximate nearest neighbours with a robust-pruned directed graph per shard.

Each vector of a shard points to a few others.  A new vector finds its
neighbours by a greedy search of the graph built so far; pruning then drops any
candidate that is clearly nearer to a neighbour already kept than to the vector
itself, so that the edges left lead in different directions (Subramanya et al.,
"DiskANN", 2019).  Queries search every shard with a beam.  All searches and
prunings run for many vectors at once in numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.vector_shards import QUERIES_PER_COPY, Search, in_parts, matrix, same_width, search_all, usable_vectors
from trialspark.session import ensure_checkpoint_dir

DEGREE = 32
BEAM = 64
QUERY_BEAM = 128
STEP = 4
RELAX = 1.2
AT_ONCE = 256
#: Largest squared distance of two unit vectors.
FARTHEST = 4.01


def _units(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def beam_search(graph: np.ndarray, units: np.ndarray, entry: int, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Row numbers of the ``beam`` nearest vectors met on the way from ``entry``, nearest first; -1 is none."""
    n = len(queries)
    each = np.arange(n)[:, None]
    seen = np.zeros((n, len(units) + 1), bool)
    seen[:, [entry, -1]] = True
    rows = np.full((n, beam), -1)
    near = np.full((n, beam), -np.inf, np.float32)
    rows[:, 0], near[:, 0] = entry, queries @ units[entry]
    done = rows < 0
    while not done.all():
        turn = np.argsort(done, axis=1, kind="stable")[:, :STEP]
        following = np.where(np.take_along_axis(done, turn, 1)[:, :, None], -1, graph[np.take_along_axis(rows, turn, 1)])
        np.put_along_axis(done, turn, True, 1)
        following = np.sort(following.reshape(n, -1), axis=1)
        following[:, 1:][following[:, 1:] == following[:, :-1]] = -1
        following[seen[each, following]] = -1
        seen[each, following] = True
        score = np.matmul(units[following], queries[:, :, None])[:, :, 0]
        score[following < 0] = -np.inf
        rows, near = np.concatenate((rows, following), axis=1), np.concatenate((near, score), axis=1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        done = np.take_along_axis(np.concatenate((done, following < 0), axis=1), best, 1)
        rows, near = np.take_along_axis(rows, best, 1), np.take_along_axis(near, best, 1)
    return rows


def robust_prune(units: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """``DEGREE`` neighbours for each point out of its row of candidates; -1 is none.

    Diverse ones come first.  Places still free go to the nearest of the others,
    which keeps crowds of almost equal vectors connected.
    """
    n = len(points)
    candidates = np.sort(np.where(candidates == points[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    held = units[candidates]
    away = 2 - 2 * np.matmul(held, units[points][:, :, None])[:, :, 0]
    away[candidates < 0] = np.inf
    between = 2 - 2 * np.matmul(held, held.transpose(0, 2, 1))
    left, kept = away.copy(), np.full((n, DEGREE), -1)
    for place in range(DEGREE):
        nearest = left.argmin(axis=1)
        there = np.isfinite(left[np.arange(n), nearest])
        if not there.any():
            break
        kept[there, place] = candidates[there, nearest[there]]
        covered = RELAX**2 * between[np.arange(n), nearest] <= away
        left[covered & (left <= FARTHEST)] += 2 * FARTHEST
        left[np.arange(n), nearest] = np.inf
    return kept


def build_graph(units: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Neighbours of every row, and the row to start from."""
    n = len(units)
    graph = np.full((n, DEGREE), -1)
    entry = int((units @ units.mean(axis=0)).argmax())
    order = np.random.default_rng(seed).permutation(n)
    order = np.concatenate(([entry], order[order != entry]))
    first, size = 1, 1
    while first < n:
        points = order[first : first + size]
        graph[points] = robust_prune(units, points, beam_search(graph, units, entry, units[points]))
        source, target = np.repeat(points, DEGREE), graph[points].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        changed, start, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(changed), count.max()), -1)
        back[np.repeat(np.arange(len(changed)), count), np.arange(len(target)) - np.repeat(start, count)] = source
        for part in range(0, len(changed), AT_ONCE):
            some = slice(part, part + AT_ONCE)
            graph[changed[some]] = robust_prune(units, changed[some], np.concatenate((graph[changed[some]], back[some, : count[some].max()]), axis=1))
        first, size = first + size, min(AT_ONCE, first + size)
    return graph, entry


def nearest_neighbours(
    table: DataFrame,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    candidates_per_shard: int = 4096,
    queries_per_copy: int = QUERIES_PER_COPY,
) -> DataFrame:
    """About the ``k`` rows of ``table`` with the largest cosine for each row of ``queries``.

    Every row is indexed.  A query's own row, known by its key, is no candidate.
    Returns ``(query_id, rank, vec_id, score)`` with cosines of the original
    vectors in double precision, ties by the smaller key.  Rows whose key or
    vector is null, all zero, or holds a null or non-finite number take no
    part.  Missing last components count as zero.
    """
    ensure_checkpoint_dir(table.sparkSession)
    usable = [usable_vectors(rows, key, vector).where(F.exists("vector", lambda x: x != 0)) for rows in (table, queries)]

    def with_graph(shard: pd.DataFrame) -> pd.DataFrame:
        graph, entry = build_graph(_units(matrix(shard["vector"])).astype(np.float32))
        return shard.assign(place=np.arange(len(shard)), entry=entry, near=list(graph))

    schema = "id long, vector array<double>, shard long, place int, entry int, near array<int>"
    dealt, count = in_parts(usable[0], candidates_per_shard, "shard")
    shards = dealt.groupBy("shard").applyInPandas(with_graph, schema).checkpoint()

    def index(shard: pd.DataFrame) -> Search:
        shard = shard.sort_values("place")
        held, ids = _units(matrix(shard["vector"])), shard["id"].to_numpy()
        graph, entry = np.stack(shard["near"].to_numpy()), int(shard["entry"].iloc[0])

        def search(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            (units, asked), names = same_width(held, _units(matrix(block["vector"]))), block["id"].to_numpy()
            short, found = units.astype(np.float32), []
            for at in range(0, len(asked), AT_ONCE):
                part = slice(at, at + AT_ONCE)
                rows = beam_search(graph, short, entry, asked[part].astype(np.float32), QUERY_BEAM)
                score = np.matmul(units[rows], asked[part][:, :, None])[:, :, 0]
                score[(rows < 0) | (ids[rows] == names[part][:, None])] = -np.inf
                best = np.lexsort((ids[rows], -score), axis=1)[:, :k]
                rows, score = np.take_along_axis(rows, best, 1), np.take_along_axis(score, best, 1)
                there = np.isfinite(score)
                found.append((np.repeat(names[part], there.sum(axis=1)), ids[rows[there]], score[there]))
            return tuple(map(np.concatenate, zip(*found, strict=True)))

        return search

    return search_all(shards, count, usable[1], index, k, "double", queries_per_copy)
