"""Hashed text features computed for many texts at once with numpy.

Texts of a batch are laid end to end as one array of code points, so hashing
their character n-grams and words takes a few array operations instead of a
Python loop over characters.  Batches are bounded by their number of
characters, so memory follows the longest text, never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BATCH_CHARS = 1 << 19
_MIX = np.uint32(0x9E3779B1)
_STEP = np.uint32(0x85EBCA77)
_letters: list[np.ndarray] = []


def text_batches(texts: Sequence[str | None], limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of ``texts`` holding about ``limit`` characters each; null counts as empty."""
    run: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield run


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each text led by one space, and where each text starts."""
    points = np.frombuffer("".join([f" {t}" for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return points, np.concatenate(([0], np.cumsum(sizes)))


def letters() -> np.ndarray:
    """Whether each Unicode code point is a letter; made once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def ngram_hashes(points: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """A 32-bit hash of the n-gram that ends at each position; 0 where it would reach into the text before."""
    out = points * _MIX
    for back in range(1, n):
        out = (np.roll(points, back) + out) * _MIX
        out ^= out >> np.uint32(15)
    for back in range(n - 1):
        out[np.minimum(starts + back, len(out) - 1)] = 0
    return out


def word_hashes(points: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and 32-bit hash of every run of positions that are not ``blank``."""
    edge = np.flatnonzero(np.diff(np.concatenate(([True], blank, [True])).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint32)
    inside = ~blank
    place = np.arange(len(points), dtype=np.uint32)[inside] - np.repeat(starts, ends - starts).astype(np.uint32)
    mixed = (points[inside] + place * _STEP) * _MIX
    mixed ^= mixed >> np.uint32(15)
    mixed *= _STEP
    first = np.concatenate(([0], np.cumsum(ends - starts)[:-1]))
    return starts, np.add.reduceat(mixed, first, dtype=np.uint32)
