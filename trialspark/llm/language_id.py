"""Language identification by multinomial naive Bayes over hashed character n-grams.

A text is reduced to its letters, lower-cased, with one space for whatever
stands between them, and described by the 1- to 3-grams of that, hashed into a
fixed number of buckets.  Spark counts the n-grams of a bounded sample per
language; the resulting matrix of log-probabilities travels to every task,
which adds up the rows of all n-grams of each whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.llm.text_features import code_points, letters, ngram_hashes, text_batches

UNDETERMINED = "und"
SIZES = (1, 2, 3)


def _gram_buckets(texts: list[str], buckets: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each size, where each text starts among them, and its number of letters."""
    points, bounds = code_points([t.lower() for t in texts])
    letter = letters()[points]
    keep = letter | np.roll(letter, 1)
    keep[bounds[:-1]] = True
    starts = np.concatenate(([0], np.cumsum(keep)))[bounds[:-1]]
    plain = np.where(letter, points, np.uint32(32))[keep]
    found = np.add.reduceat(letter, bounds[:-1], dtype=np.int64)
    return [ngram_hashes(plain, starts, n) % np.uint32(buckets) for n in SIZES], starts, found


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, their log-priors, and log-probabilities by bucket and language."""

    languages: list[str]
    prior: np.ndarray
    log_prob: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Most probable language and its posterior probability for each text."""
        names, scores = [], []
        for run in text_batches(texts.tolist()):
            grams, starts, found = _gram_buckets(run, len(self.log_prob))
            total = self.prior + sum(np.add.reduceat(self.log_prob[g], starts, axis=0, dtype=np.float64) for g in grams)
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            best = odds.argmax(axis=1)
            names += [self.languages[i] if n else UNDETERMINED for i, n in zip(best, found, strict=True)]
            scores += np.where(found > 0, odds.max(axis=1) / odds.sum(axis=1), 0.0).tolist()
        return pd.DataFrame({"language": pd.Series(names, dtype=object), "score": pd.Series(scores, dtype=float)})

    def familiar(self, texts: pd.Series) -> pd.Series:
        """Share of each text's 3-grams that the learning texts of its best known language had; 0 without letters."""
        known = self.log_prob > self.log_prob.min(axis=0)
        shares = [np.zeros(0)]
        for run in text_batches(texts.tolist()):
            grams, starts, found = _gram_buckets(run, len(self.log_prob))
            longest = known[grams[-1]]
            sizes = np.diff(np.append(starts, len(longest)))
            shares.append(np.where(found > 0, np.add.reduceat(longest, starts, axis=0, dtype=np.int64).max(axis=1) / sizes, 0.0))
        return pd.Series(np.concatenate(shares))


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    documents_per_language: int = 2000,
    buckets: int = 1 << 17,
) -> LanguageModel:
    """Learn from labelled texts; rows without text or language teach nothing.

    About ``documents_per_language`` rows of each language are used, chosen by
    a hash of ``key``, all of them where there are fewer.  Languages that tie
    are told apart in alphabetical order.  Without any labelled row the model
    knows no language and calls every text undetermined.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    known = known.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    sizes = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel([UNDETERMINED], np.zeros(1), np.zeros((buckets, 1), np.float32))
    names = sorted(sizes)
    share = F.create_map(*[F.lit(x) for name in names for x in (name, documents_per_language / sizes[name])])
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share[F.col("language")] * (1 << 20))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, rows in frame.groupby("language"):
                for run in text_batches(rows["text"].tolist()):
                    bucket, n = np.unique(np.concatenate(_gram_buckets(run, buckets)[0]), return_counts=True)
                    yield pd.DataFrame({"language": name, "bucket": bucket.astype(np.int32), "n": n})

    counted = chosen.select("language", "text").mapInPandas(count, "language string, bucket int, n long")
    counts = np.ones((buckets, len(names)))
    table = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[table["bucket"], table["language"].map(names.index)] += table["n"]
    totals = np.array([sizes[name] for name in names], float)
    return LanguageModel(names, np.log(totals / totals.sum()), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language`` and ``score`` (0 to 1) of a text column.

    The whole text counts.  A null text, or one without a letter, is ``und``
    with score 0.
    """
    return F.pandas_udf(model.predict, "language string, score double")(text)


def language_familiarity(text: Column, model: LanguageModel) -> Column:
    """How much of a text looks like some learned language, from 0 to 1.

    The score of :func:`identify_language` only weighs the learned languages
    against each other; this tells texts in other languages apart.
    """
    return F.pandas_udf(model.familiar, "double")(text)
