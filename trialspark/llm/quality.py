"""Document quality by supervised subword embeddings.

Every word, pair of neighbouring words and character 3-gram of a text is
hashed to a row of learned vectors.  The mean of a text's vectors feeds a
softmax over the two classes.  A pair is hashed by what sets its words apart,
so every word that stands twice in a row falls into one bucket, and degenerate
repetition is learned from few examples.

Stochastic gradient descent with per-row step sizes runs in numpy over a
bounded sample.  Since the mean and the class weights are linear, the trained
vectors fold into one number per bucket, which is all that scoring needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.llm.text_features import code_points, ngram_hashes, text_batches, word_hashes

BATCH = 32


def _features(texts: list[str], buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and text numbers of all words, word pairs and character 3-grams."""
    points, bounds = code_points(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    starts, words = word_hashes(points, points <= 32)
    of_word = owner[starts]
    joined = of_word[1:] == of_word[:-1]
    pairs = (words[1:] ^ words[:-1])[joined] * np.uint32(0x9E3779B1)
    grams = ngram_hashes(points, bounds[:-1], 3)
    size = np.uint32(buckets)
    return [(words % size, of_word), ((pairs >> np.uint32(7)) % size, of_word[1:][joined]), (grams % size, owner)]


@dataclass(frozen=True)
class QualityModel:
    """What each hashed feature adds to the log-odds of good quality, before the mean, and their bias."""

    weight: np.ndarray
    bias: float = 0.0

    def score(self, texts: pd.Series) -> pd.Series:
        """Probability that each text is of good quality."""
        out = [np.zeros(0)]
        for run in text_batches(texts.tolist()):
            total, n = np.zeros(len(run)), np.zeros(len(run))
            for bucket, owner in _features(run, len(self.weight)):
                total += np.bincount(owner, self.weight[bucket], len(run))
                n += np.bincount(owner, minlength=len(run))
            out.append(1 / (1 + np.exp(-np.clip(total / n + self.bias, -500, 500))))
        return pd.Series(np.concatenate(out))


def _train(rows: pd.DataFrame, buckets: int, dimensions: int, epochs: int, rate: float, seed: int) -> QualityModel:
    """Gradient descent over texts given as lists of buckets with their shares."""
    rng = np.random.default_rng(seed)
    label = rows["label"].to_numpy(np.int64)
    size = rows["bucket"].map(len).to_numpy()
    first = np.concatenate(([0], np.cumsum(size)))
    bucket, share = np.concatenate(rows["bucket"].tolist()), np.concatenate(rows["share"].tolist())
    vectors = ((rng.random((buckets, dimensions)) - 0.5) / dimensions).astype(np.float32)
    classes = (rng.random((dimensions, 2)) - 0.5).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen = [np.full(x, 1e-8, np.float32) for x in (buckets, classes.shape, 2)]
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            at = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            start = np.concatenate(([0], np.cumsum(size[batch])[:-1]))
            row, part = bucket[at], share[at, None]
            mean = np.add.reduceat(vectors[row] * part, start)
            logit = mean @ classes + bias
            slope = np.exp(logit - logit.max(axis=1, keepdims=True))
            slope /= slope.sum(axis=1, keepdims=True)
            slope[np.arange(len(batch)), label[batch]] -= 1
            back = np.repeat(slope @ classes.T, size[batch], axis=0) * part
            for value, grad, past in ((classes, mean.T @ slope / len(batch), seen[1]), (bias, slope.mean(axis=0), seen[2])):
                past += grad**2
                value -= rate * grad / np.sqrt(past)
            seen[0] += np.bincount(row, (back**2).mean(axis=1), buckets).astype(np.float32)
            at = row[:, None] * dimensions + np.arange(dimensions)
            slopes = np.bincount(at.ravel(), back.ravel(), vectors.size).reshape(vectors.shape)
            vectors -= (rate * slopes / np.sqrt(seen[0])[:, None]).astype(np.float32)
    return QualityModel(vectors @ (classes[:, 1] - classes[:, 0]), float(bias[1] - bias[0]))


def fit_quality_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "quality",
    key: str = "doc_id",
    buckets: int = 1 << 17,
    dimensions: int = 8,
    epochs: int = 2,
    rate: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Learn from rows whose ``label`` is 1 (good) or 0; other rows teach nothing.

    All of ``labelled`` is used and one task learns from its features, so pass a
    bounded sample (see :func:`bounded_sample`).  Without any row the model
    scores every text 0.5.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = 0
            for run in text_batches(frame["text"].tolist()):
                found = _features(run, buckets)
                code = np.concatenate([o * buckets + b for b, o in found])
                code, n = np.unique(code, return_counts=True)
                cuts = np.searchsorted(code, np.arange(1, len(run)) * buckets)
                part = frame.iloc[done : done + len(run)]
                done += len(run)
                yield pd.DataFrame({
                    "key": part["key"].to_numpy(), "label": part["label"].to_numpy(),
                    "bucket": np.split((code % buckets).astype(np.int32), cuts),
                    "share": [(x / x.sum()).astype(np.float32) for x in np.split(n, cuts)],
                })

    named = known.select(F.xxhash64(key).alias("key"), F.col(label).cast("int").alias("label"), F.col(text).alias("text"))
    rows = named.mapInPandas(describe, "key long, label int, bucket array<int>, share array<float>")

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if held := list(frames):
            ordered = pd.concat(held).sort_values(["key", "label"], kind="stable")
            model = _train(ordered, buckets, dimensions, epochs, rate, seed)
            yield pd.DataFrame({"weight": [model.weight], "bias": [model.bias]})

    learned = rows.repartition(1).mapInPandas(learn, "weight array<float>, bias double").collect()
    if not learned:
        return QualityModel(np.zeros(buckets, np.float32))
    return QualityModel(np.array(learned[0]["weight"], np.float32), learned[0]["bias"])


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of ``rows``, chosen by a hash of ``key``; all of them where there are fewer."""
    total = rows.count()
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < size / max(total, 1) * (1 << 20))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that the whole text is of good quality; null counts as empty."""
    return F.pandas_udf(model.score, "double")(text)
