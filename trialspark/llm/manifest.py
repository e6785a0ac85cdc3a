"""Merkle manifest of a dataset: a digest per row, one root over all, and a witness that proves each row.

Rows are leaves of one tree per source, in key order, and the roots of these
trees are the leaves of a last tree.  Every three consecutive nodes become one
by hashing their digests; a level's last run may be shorter.

Leaves are appended one after the other.  A subtree that still waits for its
siblings keeps what is known of its leaves' witnesses, and every run that
completes extends them by the siblings.  Blocks of 3^8 leaves are aligned with
the tree, so Spark builds them independently; the roots of the blocks are then
appended in the same way, block by block, until each tree has one root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.llm.ordering import numbered

FANOUT = 3
BLOCK_LEVELS = 8
_STEPS = "array<struct<left:string,right:string>>"


def row_digest(columns: Sequence[Column | str]) -> Column:
    """Lowercase hex SHA-256 of a row: each value as its byte count, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf's digest leads to, with the siblings of its witness."""
    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def witness_digest(witness: Column | str) -> Column:
    """SHA-256 of a witness's sibling digests, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step.left, step.right)), ""), 256)


def _append_all(leaves: list[str], levels: int) -> list[list[tuple[str, str]]]:
    """Witness of every leaf up to the block's root, as ``(left, right)`` sibling digests per level."""
    witnesses: list[list[tuple[str, str]]] = [[] for _ in leaves]
    waiting: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]

    def complete(level: int) -> None:
        run, waiting[level] = waiting[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            siblings = "".join(digests[:i]), "".join(digests[i + 1 :])
            for witness in witnesses[first:end]:
                witness.append(siblings)
        append(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2])

    def append(level: int, digest: str, first: int, end: int) -> None:
        waiting[level].append((digest, first, end))
        if level < levels and len(waiting[level]) == FANOUT:
            complete(level)

    for i, leaf in enumerate(leaves):
        append(0, leaf, i, i + 1)
    for level in range(levels):
        if waiting[level]:
            complete(level)
    return witnesses


def _witness_block(rows: pa.Table) -> pa.RecordBatch:
    """Complete witnesses of one block, whose first row holds the witness of the block's own root."""
    above, tops = rows["witness"][0].as_py(), rows["tops"][0].as_py()
    nodes = rows.slice(1).combine_chunks()
    own = _append_all(nodes["digest"].to_pylist(), nodes["levels"][0].as_py())
    upper = [(step["left"], step["right"]) for step in above]
    flat = [step for witness in own for step in (*witness, *upper)]
    size = len(own[0]) + len(upper)
    steps = pa.StructArray.from_arrays([pa.array([s[i] for s in flat], pa.string()) for i in (0, 1)], ["left", "right"])

    def lists(values: pa.Array, length: int) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([i * length for i in range(len(own) + 1)], pa.int32()), values)

    columns = [nodes["row"].chunk(0), lists(steps, size), lists(pa.array(tops * len(own), pa.string()), len(tops))]
    return pa.RecordBatch.from_arrays(columns, ["row", "witness", "tops"])


def _witness_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted rows at the blocks' first rows, which have no digest, and hold one block at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        start = 0
        for edge in [i for i, first in enumerate(batch["digest"].is_null().to_pylist()) if first] + [batch.num_rows]:
            if edge > start:
                held.append(batch.slice(start, edge - start))
            if edge < batch.num_rows and held:
                yield _witness_block(pa.Table.from_batches(held))
                held = []
            start = edge
    if held:
        yield _witness_block(pa.Table.from_batches(held))


def _block_roots(nodes: DataFrame) -> DataFrame:
    """Root of every block of ``nodes``, as the next nodes to append."""

    def next_level(digests: Column, _: Column) -> Column:
        runs = F.sequence(F.lit(1), F.size(digests), F.lit(FANOUT))
        return F.transform(runs, lambda first: F.sha2(F.array_join(F.slice(digests, first, FANOUT), ""), 256))

    blocks = nodes.groupBy("tree", "block").agg(
        F.sort_array(F.collect_list(F.struct("place", "digest"))).digest.alias("digests"),
        F.first("levels").alias("levels"),
        F.ceil(F.first("total") / F.lit(FANOUT**BLOCK_LEVELS)).alias("total"),
    )
    root = F.aggregate(F.array_repeat(F.lit(0), F.col("levels")), F.col("digests"), next_level)[0]
    return blocks.select("tree", F.col("block").alias("place"), "total", root.alias("digest"))


def _witnessed(nodes: DataFrame, largest: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``row``, ``witness`` and ``tops`` of every node; ``largest`` is the size of the largest tree.

    ``nodes`` has ``tree``, ``place``, ``total``, ``digest`` and ``row``.  Once
    every tree has one root, ``crown`` gives these roots what lies above them.
    """
    block, levels = FANOUT**BLOCK_LEVELS, sum((F.col("total") > FANOUT**n).cast("int") for n in range(BLOCK_LEVELS))
    nodes = nodes.withColumns({"block": F.floor(F.col("place") / F.lit(block)), "levels": levels})
    roots = _block_roots(nodes).checkpoint()
    if largest > block:
        own = roots.withColumn("row", F.struct("tree", "place"))
        above = _witnessed(own, -(-largest // block), crown).select("row.*", "witness", "tops")
    else:
        above = crown(roots).select("tree", "place", "witness", "tops")
    first = above.withColumnRenamed("place", "block").withColumn("place", F.lit(-1).cast("long"))
    both = nodes.unionByName(first, allowMissingColumns=True).repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    row = nodes.schema["row"].dataType.simpleString()
    return both.select("digest", "levels", "row", "witness", "tops").mapInArrow(
        _witness_blocks, f"row {row}, witness {_STEPS}, tops array<string>"
    )


def with_witnesses(leaves: DataFrame, source: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (of its source), ``root`` (of all) and ``witness``, which proves the row.

    ``leaf`` holds each row's digest.  Every row is a leaf, rows with a null or
    repeated key and exact copies included: null keys come first, and equal keys
    follow each other by digest.  A null source is a source, and comes first.
    Columns that already have one of the three new names are replaced.  An empty
    table gives an empty result.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    nodes = leaves.select(
        F.struct(F.col(source)).alias("tree"), F.struct(key, leaf).alias("key"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row")
    )
    placed = numbered(nodes, "tree", "key").drop("key")
    largest = placed.agg(F.max("total")).first()[0] or 0

    def apex(roots: DataFrame) -> DataFrame:
        return roots.withColumns({"witness": F.array().cast(_STEPS), "tops": F.array("digest")})

    def join_sources(roots: DataFrame) -> DataFrame:
        every = roots.select(F.struct(F.lit("all")).alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", "place", "digest").alias("row"))
        sources = numbered(every, "tree", "key").drop("key")
        above = _witnessed(sources, roots.count(), apex)
        return above.select("row.tree", "row.place", "witness", F.concat(F.array("row.digest"), "tops").alias("tops"))

    found = _witnessed(placed, largest, join_sources)
    return found.select("row.*", F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"), "witness")
