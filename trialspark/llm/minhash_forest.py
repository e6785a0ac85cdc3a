"""Near-duplicate documents by MinHash signatures in the sorted orders of an LSH forest.

A text's set of word shingles gets a signature of 128 MinHash values, one byte
each.  Every tree of the forest sorts the signatures, each from another value
on, so neighbours in a tree share the longest prefixes: few values where texts
are sparse, many where they are crowded (Bawa et al., "LSH Forest", 2005).
Neighbours whose signatures mostly agree join a cluster.  Within a cluster the
full sets decide which texts are linked.

Texts with equal sets are one member, so copies cost nothing beyond their own
row.  A cluster of at most ``REGION`` members is compared as a whole.  A larger
one is cut into runs of that size in each tree's order, where similar members
stand together; two of its members miss each other only if every tree parts them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.functions.joins import join_hot_keys
from trialspark.llm.ordering import numbered
from trialspark.llm.text_features import text_batches
from trialspark.operators.components import linked_components
from trialspark.session import ensure_checkpoint_dir

VALUES = 128
TREES = 16
NEIGHBOURS = 16
REGION = 4096
#: Values that must agree before two neighbours share a cluster; at a similarity of 0.85, 109 do on average.
AGREEING = 90
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, shingle: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; with fewer words, of all its words as one.

    Words are what stands between ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(words))
    if not size:
        return hashes
    joined = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        joined = (joined ^ joined >> np.uint64(29)) * _MIX + hashes[i : i + len(joined)]
    joined = (joined ^ joined >> np.uint64(32)) * _MIX
    return np.unique(joined ^ joined >> np.uint64(29))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash bytes for each non-empty set."""
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1])).astype(np.int64)
    hashes = np.concatenate(sets)
    least = np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in _FACTORS], axis=1)
    return (least * _MIX >> np.uint64(56)).astype(np.uint8)


def _described(text: Column, shingle: int) -> Column:
    """Struct of ``size``, ``member`` (a digest of the set) and ``signature``; the last two are null for an empty set."""

    def run(texts: pd.Series) -> pd.DataFrame:
        rows: list[tuple] = []
        for part in text_batches(texts.tolist()):
            sets = [shingle_set(t, shingle) for t in part]
            full = [s for s in sets if len(s)]
            found = iter(signatures(full) if full else ())
            rows += [(len(s), xxhash.xxh3_128_digest(s.tobytes()), next(found).tobytes()) if len(s) else (0, None, None) for s in sets]
        return pd.DataFrame(rows, columns=["size", "member", "signature"])

    return F.pandas_udf(run, "size long, member binary, signature binary")(text)


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_batches(batch["text"].to_pylist()):
                hashes = [s.tobytes() for s in (shingle_set(t, shingle) for t in part) if len(s)]
                names = [xxhash.xxh3_128_digest(h) for h in hashes]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(hashes, pa.binary())], ["member", "hashes"])

    return run


def _in_tree(signature: Column, tree: Column) -> Column:
    """The signature as ``tree`` sorts it: from another value on, and around."""
    start = tree * (VALUES // TREES)
    return F.concat(F.substring(signature, start + 1, F.lit(VALUES)), F.substring(signature, F.lit(1), start))


def _over_trees(members: DataFrame) -> DataFrame:
    trees = members.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
    return trees.withColumn("sorted", _in_tree(F.col("signature"), F.col("tree"))).drop("signature")


def _neighbour_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows at most ``NEIGHBOURS`` places apart whose signatures mostly agree, without those that others imply."""
    before, names = np.zeros((0, VALUES), np.uint8), []
    for batch in batches:
        names = names[-NEIGHBOURS:] + batch["member"].to_pylist()
        rows = np.frombuffer(b"".join(batch["sorted"].to_pylist()), np.uint8).reshape(-1, VALUES)
        rows = np.concatenate((before[-NEIGHBOURS:], rows))
        reach = min(NEIGHBOURS, len(rows) - 1)
        near = np.zeros((reach + 1, len(rows)), bool)
        for gap in range(1, reach + 1):
            near[gap, gap:] = np.count_nonzero(rows[gap:] == rows[:-gap], axis=1) >= AGREEING
        links = near.copy()
        for gap in range(2, reach + 1):
            for middle in range(1, gap):
                links[gap, middle:] &= ~(near[middle, middle:] & near[gap - middle, :-middle])
        links[:, : len(rows) - batch.num_rows] = False
        gaps, places = np.nonzero(links)
        ends = ([names[i] for i in side.tolist()] for side in (places, places - gaps))
        yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in ends], ["a", "b"])
        before = rows


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets with ``100 * intersection >= percent * union``, at most one for each set."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    values = np.unique(np.concatenate(sets), return_inverse=True)[1]
    inside, group, links = np.zeros(len(values), bool), np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        own = values[starts[i] : starts[i + 1]]
        inside[own] = True
        common = np.add.reduceat(inside[values[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1], dtype=np.int64)
        inside[own] = False
        near = 100 * common >= percent * (sizes[i] + sizes[i + 1 :] - common)
        for j in i + 1 + np.flatnonzero(near & (group[i + 1 :] != group[i])):
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("region", "member", "hashes")), strict=True))
        for _, found in groupby(rows, key=lambda row: row[0]):
            names, hashes = zip(*((name, np.frombuffer(h, np.uint64)) for _, name, h in found), strict=True)
            links = similar_links(list(hashes), percent)
            if links:
                ends = [pa.array([names[i] for i in side], pa.binary()) for side in zip(*links, strict=True)]
                yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return run


def _regions(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """``(region, member)``: the members to compare with each other, by cluster or, in large ones, by runs of each tree."""
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    sized = join_hot_keys(clusters, sizes, "cluster").checkpoint()
    whole = sized.where(F.col("members") <= REGION).select(F.struct("cluster", F.lit(0).alias("tree"), F.lit(0).cast("long").alias("run")).alias("region"), "member")
    large = sized.where(F.col("members") > REGION)
    if large.isEmpty():
        return whole
    trees = _over_trees(large.join(members.select("member", "signature"), "member"))
    placed = numbered(trees.select(F.struct("cluster", "tree").alias("order"), "sorted", "member"), "order", "sorted")
    shifted = F.col("place") + F.col("order.tree") * (REGION // TREES)
    run = F.floor(shifted / F.lit(REGION))
    return whole.unionByName(placed.select(F.struct("order.cluster", "order.tree", run.alias("run")).alias("region"), "member"))


def near_duplicate_sets(
    documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """``(key, size, component)`` of every row: its number of distinct shingles, and the smallest key linked to it.

    Rows are linked where ``percent`` or more of the shingles that either text
    has are in both, and links chain.  A row without words is linked with
    nothing and has its own key as component.  Repeated rows stay repeated; a
    null key is no component unless a group has no other.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), _described(F.col(text), shingle).alias("found")).select("key", "found.*").checkpoint()
    members = rows.where("member IS NOT NULL").groupBy("member").agg(F.first("signature").alias("signature"), F.min("key").alias("first"))
    members = members.checkpoint()

    trees = _over_trees(members.drop("first"))
    ordered = trees.repartitionByRange("tree", "sorted", "member").sortWithinPartitions("tree", "sorted", "member")
    near = linked_components(ordered.select("sorted", "member").mapInArrow(_neighbour_links, "a binary, b binary"))
    near = near.select(F.col("id").alias("member"), F.col("component").alias("cluster"))
    clusters = near.unionByName(near.select(F.col("cluster").alias("member"), "cluster").distinct()).checkpoint()

    # Only texts of clustered members are read again, by key; their digest tells which of equal keys was meant.
    wanted = members.join(clusters, "member", "left_semi").select(F.struct("first").alias("key")).distinct()
    texts = join_hot_keys(documents.select(F.struct(F.col(key).alias("first")).alias("key"), F.col(text).alias("text")), wanted, "key", "left_semi")
    sets = texts.select("text").mapInArrow(_sets(shingle), "member binary, hashes binary").dropDuplicates(["member"])
    compared = sets.join(_regions(members, clusters), "member").repartition("region").sortWithinPartitions("region")
    links = linked_components(compared.mapInArrow(_confirmed(percent), "a binary, b binary"))

    grouped = members.select("member", "first").join(links.withColumnRenamed("id", "member"), "member", "left")
    grouped = grouped.withColumn("root", F.coalesce("component", "member"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    labels = join_hot_keys(grouped.select("member", "root"), smallest, "root").select("member", "component")
    labelled = join_hot_keys(rows.drop("signature"), labels, "member", "left")
    own = F.when(F.col("member").isNull(), F.col("key")).otherwise(F.col("component"))
    return labelled.select(F.col("key").alias(key), "size", own.alias("component"))
