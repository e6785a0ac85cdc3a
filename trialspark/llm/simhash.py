"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; a bit is 1 where over half of a text's word shingles
have it set in their hash.  Texts whose fingerprints differ in at most
``distance`` bits are linked, and links chain into components.

Every bit position gets one of the non-zero vectors of ``distance + 1`` bits,
and every such vector also names a mask: the positions whose own vector has an
odd product with it.  Whatever ``distance`` positions differ, some mask holds
none of them, so each linked pair agrees under at least one of the
``2 ** (distance + 1) - 1`` masks (Pagh, "CoveringLSH", 2018).

Fingerprints that agree with another under a mask are then linked without
comparing pairs: each names the values half the distance away in the positions
outside that mask, and two fingerprints name a common value exactly if they lie
within the distance.  Such a group has at most as many members as there are
values that near, whatever the number of copies.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.functions.joins import join_hot_keys
from trialspark.llm.columns import free_names
from trialspark.llm.text_features import text_batches
from trialspark.operators.components import linked_components
from trialspark.session import ensure_checkpoint_dir

BITS = 64
SEED = 42


def _fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    hashes, sizes = [], []
    for text in texts:
        words = text.encode().lower().split()
        runs = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
        found = list(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)))
        hashes += found or [0]
        sizes.append(len(found) or 1)
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS)
    ones = np.add.reduceat(bits, np.concatenate(([0], np.cumsum(sizes)[:-1])), axis=0, dtype=np.int32)
    return np.packbits(2 * ones > np.array(sizes)[:, None], axis=1).view(">i8").ravel().astype(np.int64)


def simhash(text: Column, shingle: int = 3) -> Column:
    """64-bit fingerprint of the whole text's word shingles, repeats included, as a long.

    Words are what stands between ASCII white space, with A-Z lower-cased.  A
    text with fewer words than ``shingle`` is one shingle; a null text, or one
    without words, has fingerprint 0.
    """

    def fingerprint(texts: pd.Series) -> pd.Series:
        runs = [_fingerprints(run, shingle) for run in text_batches(texts.tolist())]
        return pd.Series(np.concatenate([np.zeros(0, np.int64), *runs]))

    return F.pandas_udf(fingerprint, "long")(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(distance: int) -> list[int]:
    """Bit masks of which at least one holds none of any ``distance`` positions."""
    vectors = (1 << (distance + 1)) - 1
    return [
        sum(1 << bit for bit in range(BITS) if (v & (1 + bit % vectors)).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(_signed(v)).cast("long") for v in values])


def _steps(masks: list[int], distance: int) -> tuple[Column, Column]:
    """For each mask, what to clear and what to flip to get from a fingerprint to its meeting points."""
    free = [[1 << bit for bit in range(BITS) if not mask >> bit & 1] for mask in masks]
    flips = [[sum(bits) for n in range(distance // 2 + 1) for bits in combinations(f, n)] for f in free]
    return F.array(*[_longs(f if distance % 2 else [0]) for f in free]), F.array(*map(_longs, flips))


def fingerprint_links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all distinct values of ``fingerprint`` within ``distance`` bits of each other.

    Not every such pair is listed; those left out are joined by way of a third
    fingerprint that lies within the distance of both.
    """
    masks = covering_masks(distance)
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("kept")) for i, m in enumerate(masks)])
    hashed = fingerprints.select("fingerprint", F.inline(tables))
    met = hashed.groupBy("mask", "kept").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = met.select(F.struct("mask", "kept").alias("bucket"))
    near = join_hot_keys(hashed.select("fingerprint", F.struct("mask", "kept").alias("bucket")), met, "bucket", "left_semi")
    clears, flips = _steps(masks, distance)
    cleared = near.select("fingerprint", "bucket", F.explode(clears[F.col("bucket.mask")]).alias("clear"))
    points = cleared.select("*", F.explode(flips[F.col("bucket.mask")]).alias("flip")).select(
        "fingerprint", "clear", F.col("fingerprint").bitwiseAND(F.bitwise_not("clear")).bitwiseXOR(F.col("flip")).alias("point")
    )
    groups = points.groupBy("clear", "point").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1)
    return groups.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a != b").distinct()


def near_duplicates(
    documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """``(key, fingerprint, component)`` of every row of ``documents``.

    ``component`` is the smallest key reachable over links, the row's own
    included.  Repeated rows stay repeated.  Rows with a null key take part,
    but a null is no component unless a group has no other key.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), simhash(F.col(text), shingle).alias("fingerprint")).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    linked = linked_components(fingerprint_links(distinct, distance)).withColumnRenamed("id", "fingerprint")
    grouped = distinct.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    labels = join_hot_keys(grouped.select("fingerprint", "root"), smallest, "root").select("fingerprint", "component")
    return join_hot_keys(rows, labels, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")


def drop_near_duplicates(
    documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest key; nulls come last.

    Rows are told apart by key and text, so unrelated texts all stay, whatever
    keys they share or lack; rows that repeat both are copies of one.
    """
    (row,) = free_names(documents, "row")
    told = documents.withColumn(row, F.struct(F.col(key).isNull(), F.col(key), F.xxhash64(F.coalesce(text, F.lit("")))))
    found = near_duplicates(told, text, row, shingle, distance)
    kept = found.where(F.col(row) == F.col("component")).select(row).distinct()
    return told.join(kept, row, "left_semi").dropDuplicates([row]).select(documents.columns)
