"""Whitening of embeddings: principal components with unit variance, from exact integer cross-products.

Vector entries become integers.  The covariance needs the sum of products of
every two dimensions over all rows.  Each dimension, shifted to start at zero,
is cut into bit planes, and each plane packs one bit of 64 rows into a word.
Two planes' common ones, counted with AND and popcount and weighted by their
place values, give the products' sum without any rounding.  Sums are centred as
integers too; only the small covariance matrix becomes doubles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.llm.vector_shards import matrix, usable_vectors

ROWS = 4096
LARGEST = 2.0**40


def as_integers(vectors: pd.Series, scale: int, offset: int, width: int = 0) -> np.ndarray:
    """``floor(scale * x) + offset`` of every entry; entries beyond 2^40 count as that bound."""
    return np.clip(np.floor(scale * matrix(vectors, width)), -LARGEST, LARGEST).astype(np.int64) + offset


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Words of 64 rows each, by dimension and bit, of non-negative ``values`` (rows by dimensions)."""
    ones = (values.T[:, None, :] >> np.arange(bits)[:, None] & 1).astype(np.uint8)
    packed = np.packbits(ones, axis=2)
    return np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)


def add_products(products: np.ndarray, planes: np.ndarray) -> None:
    """Add to ``products[bit, i, j]`` what the given bit of dimension i contributes to the products with dimension j."""
    weights = 1 << np.arange(planes.shape[1])
    for i, bits in enumerate(planes):
        for bit, plane in enumerate(bits):
            products[bit, i] += np.bitwise_count(planes & plane).sum(axis=2, dtype=np.int64) @ weights


@dataclass(frozen=True)
class Whitening:
    """What one fit found: how many rows, their sums per dimension, and the components by falling variance."""

    scale: int
    offset: int
    rows: int
    sums: tuple[int, ...]
    directions: np.ndarray  # a column per component, divided by its standard deviation
    explained: tuple[float, ...]  # share of the whole variance

    def deviations(self, vectors: pd.Series) -> np.ndarray:
        """``rows * x - sums`` per entry, exact; in Python's integers where 64 bits might not hold a row's sum of squares."""
        x = as_integers(vectors, self.scale, self.offset, len(self.sums))
        middle = np.array([s // self.rows for s in self.sums])
        reach = self.rows * (float(np.abs(x - middle).max(initial=0)) + 1)
        exact = np.int64 if reach * reach * len(self.sums) < 2.0**62 else object
        return self.rows * (x - middle).astype(exact) - np.array([s % self.rows for s in self.sums], exact)

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        """Centred entries projected on every component, scaled to unit variance over the fitted rows."""
        return (deviations / self.rows).astype(float) @ self.directions


def _summed(parts: DataFrame) -> np.ndarray:
    """Matrix of the parts' sums, symmetric but for its last column, which belongs to single dimensions."""
    found = parts.groupBy("i", "j").agg(F.sum("value")).collect()  # a row per pair of dimensions, whatever the table's size
    size = max(i for i, _, _ in found) + 1
    out = np.zeros((size, size + 1), object)
    for i, j, value in found:
        number = int(value) if isinstance(value, Decimal) else value
        out[i, j] = number
        if j < size:
            out[j, i] = number
    return out


def _pairs(square: np.ndarray, single: np.ndarray) -> pd.DataFrame:
    """Upper half of ``square`` and, as column number ``len(single)``, the numbers of single dimensions."""
    i, j = np.triu_indices(len(single))
    rows = np.concatenate((i, np.arange(len(single))))
    columns = np.concatenate((j, np.full(len(single), len(single))))
    return pd.DataFrame({"i": rows, "j": columns, "value": np.concatenate((square[i, j], single))})


def cross_products(vectors: DataFrame, scale: int, low: int, bits: int, width: int) -> np.ndarray:
    """Exact sums over all rows of ``x[i] * x[j]``, and of ``x[i]`` in the last column; ``x`` starts at zero for ``low``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products, sums, seen = np.zeros((bits, width, width), np.int64), np.zeros(width, np.int64), 0

        def total() -> pd.DataFrame:
            square = sum(part.astype(object) << bit for bit, part in enumerate(products))
            found = _pairs(square, sums.astype(object))
            return found.assign(value=found["value"].map(Decimal))

        for frame in frames:
            for start in range(0, len(frame), ROWS):
                x = as_integers(frame["vector"].iloc[start : start + ROWS], scale, -low, width)
                if (seen + len(x)) << bits >= 1 << 62:
                    yield total()
                    products[:], sums[:], seen = 0, 0, 0
                add_products(products, bit_planes(x, bits))
                sums += x.sum(axis=0)
                seen += len(x)
        if seen:
            yield total()

    return _summed(vectors.select("vector").mapInPandas(run, "i int, j int, value decimal(38,0)"))


def fit_whitening(table: DataFrame, vector: str = "embedding", components: int = 32, scale: int = 64, offset: int = 0) -> Whitening | None:
    """Whitening learned from all usable vectors of ``table``; None if there are none.

    Null vectors and those with null or non-finite entries take no part; what
    shorter vectors lack counts as zero.  Directions with less than 1e-10 of the
    variance have none to scale by and are no components.
    """
    vectors = usable_vectors(table.select(F.lit(0).alias("id"), vector), "id", vector)
    spans = vectors.agg(F.count("*"), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector")))
    rows, width, least, most = spans.first()
    if not rows or not width:
        return None
    low, high = (int(as_integers(pd.Series([[v]]), scale, 0)[0, 0]) for v in (min(least, 0.0), max(most, 0.0)))
    found = cross_products(vectors, scale, low, max(1, (high - low).bit_length()), width)
    sums = found[:, -1]
    covariance = ((rows * found[:, :-1] - np.outer(sums, sums)) / (rows * rows)).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    whole = covariance.trace()
    chosen = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > 1e-10 * whole]
    return Whitening(
        scale,
        offset,
        rows,
        tuple(int(s) + rows * (low + offset) for s in sums),
        directions[:, chosen] / np.sqrt(variances[chosen]),
        tuple(float(v / whole) for v in variances[chosen]),
    )


def whitened(vector: Column, model: Whitening) -> Column:
    """Struct of ``deviation``, a row's exact squared distance from the mean times the squared number of fitted rows
    (null beyond 64 bits), and ``components``, its whitened coordinates."""

    def run(vectors: pd.Series) -> pd.DataFrame:
        deviations = model.deviations(vectors) if len(vectors) else np.zeros((0, len(model.sums)), np.int64)
        squares = [int(s) if s < 1 << 63 else None for s in (deviations * deviations).sum(axis=1)]
        return pd.DataFrame({"deviation": pd.Series(squares, dtype="Int64"), "components": list(model.whiten(deviations))})

    return F.pandas_udf(run, "deviation long, components array<double>")(vector)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened ``vector`` column's covariance minus the identity."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                w = model.whiten(model.deviations(frame["vector"]))
                yield _pairs(w.T @ w, w.sum(axis=0))

    if not model.explained:
        return 0.0
    found = _summed(vectors.select("vector").mapInPandas(run, "i int, j int, value double")).astype(float) / model.rows
    means = found[:, -1]
    return float(np.abs(found[:, :-1] - np.outer(means, means) - np.eye(len(means))).max())
