"""Searches of many query vectors against a large table, shard by shard.

Candidates are dealt into shards of bounded size.  A task holds one shard,
indexes it once and lets the queries stream past it; each query gets the best
few candidates of the shard, and Spark then ranks these over all shards.  A
shard is copied only for every quarter of a million queries, to share their work
between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Finds the query ids, candidate ids and scores for some queries.
Search = Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray, np.ndarray]]
QUERIES_PER_COPY = 1 << 18


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, vector)`` as long and doubles, without null vectors and those holding null or non-finite numbers."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return table.select(F.col(key).cast("long").alias("id"), values.alias("vector")).where(values.isNotNull() & finite & F.col(key).isNotNull())


def matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Rows as one matrix of at least ``width`` columns; what shorter vectors lack counts as zero."""
    sizes = {len(v) for v in vectors}
    wide = max(sizes | {width})
    if sizes == {wide}:
        return np.stack(vectors.to_numpy()).astype(np.float64)
    out = np.zeros((len(vectors), wide))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices, the narrower one with zeros added on the right."""
    width = max(a.shape[1], b.shape[1])
    return tuple(m if m.shape[1] == width else np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def in_parts(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` with a column ``name`` that deals them evenly into parts of about ``size``, and how many parts."""
    parts = rows.count() // size + 1
    return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(parts).cast("long"))), parts


def search_all(
    shards: DataFrame,
    shard_count: int,
    queries: DataFrame,
    index: Callable[[pd.DataFrame], Search],
    k: int,
    score: str,
    queries_per_copy: int = QUERIES_PER_COPY,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the ``k`` best candidates of each query.

    ``shards`` has ``id``, ``vector`` and ``shard``, and may have more columns
    for ``index``, which takes one shard and returns the function that searches
    it.  ``score`` is the type of a score.  Equal scores rank by the smaller
    candidate id.
    """

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    dealt, copies = in_parts(queries, queries_per_copy, "copy")
    asked = dealt.withColumn("shard", each(shard_count)).withColumn("asked", F.lit(True))
    held = shards.withColumn("copy", each(copies)).withColumn("asked", F.lit(False))
    place = ["shard", "copy"]
    rows = held.unionByName(asked, allowMissingColumns=True).repartition(*place).sortWithinPartitions(*place, "asked")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, search = None, [], None
        for batch in batches:
            for name, part in batch.groupby(place):
                if name != current:
                    current, parts, search = name, [], None
                candidates, block = part[~part["asked"]], part[part["asked"]]
                if len(candidates):
                    parts.append(candidates)
                if len(block) and parts:
                    search = search or index(pd.concat(parts))
                    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), search(block), strict=True)))

    near = rows.mapInPandas(run, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
