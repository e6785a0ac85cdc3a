"""SentencePiece encoding with distinct sampled segmentations, and decoding.

All ways to cut a text into pieces form a lattice, and piece scores give each
way a probability.  Adding Gumbel noise to the log-probabilities of all ways and
taking the largest k draws k of them without replacement.  The lattice is
searched best first for these: the maximum of a set of ways has a Gumbel
distribution around the log of their total probability, so a whole set competes
with one number.  The winner is followed down to a single way, and at each piece
on it the ways that turn off there become sets of their own, with maxima drawn
below the winner's (Kool et al., "Stochastic Beams and Where to Find Them",
2019; Maddison et al., "A* Sampling", 2014).

Words are solved once per batch, for all positions at a time.  Every random
number is a hash of the row's key and of where it is used, so a row gets the same
segmentations wherever and however often it is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.llm.text_features import code_points, text_batches

SPACE = 0x2581
_LITERAL = np.uint32(0x110000)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
#: Logarithm of the least exponential number that ``_uniform`` leads to, rounded down.
_LEAST = -37.0


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


class Pieces:
    """A trie of the model's pieces with their ids and log-probabilities.

    Unigram models store log-probabilities.  BPE models store the order of
    their merges, which is close to the order of frequency, so a piece gets
    the share that Zipf's law gives its rank.
    """

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(processor.vocab_size()) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
        scores = np.array([processor.get_score(i) for i in ids])
        if (scores == np.round(scores)).all():
            scores = -np.log(1.0 + np.argsort(np.argsort(-scores, kind="stable")))
        self.byte = processor.piece_to_id("<0x00>")
        self.unseen = float(scores.min() - 2)
        states: dict[tuple[int, int], int] = {}
        ends: dict[int, tuple[int, float]] = {}
        for i, score in zip(ids, scores, strict=True):
            state = 0
            for char in processor.id_to_piece(i):
                state = states.setdefault((state, ord(char)), len(states) + 1)
            ends[state] = (i, score)
        self.longest = max(len(processor.id_to_piece(i)) for i in ids)
        self.piece, self.score = np.full(len(states) + 1, -1), np.full(len(states) + 1, -np.inf, np.float32)
        self.piece[list(ends)], self.score[list(ends)] = zip(*ends.values(), strict=True)
        keys = np.array([s << 21 | c for s, c in states], np.uint64)
        self.bits = int(len(keys) * 3).bit_length()
        self.keys, self.next = np.full(1 << self.bits, ~np.uint64(0)), np.zeros(1 << self.bits, np.int32)
        for key, slot, state in zip(keys.tolist(), self._slot(keys).tolist(), states.values(), strict=True):
            while self.next[slot]:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.next[slot] = key, state

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _ODD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Where the trie leads from each state by each character; 0 is nowhere."""
        keys = states.astype(np.uint64) << np.uint64(21) | chars.astype(np.uint64)
        slots = self._slot(keys)
        out = self.next.take(slots)
        # Free slots lead to 0; slots of other keys send the search to the next one.
        open_ = np.flatnonzero((self.keys.take(slots) != keys) & (out > 0))
        while len(open_):
            slots[open_] = at = (slots[open_] + 1) % len(self.keys)
            out[open_] = self.next[at]
            open_ = open_[(self.keys[at] != keys[open_]) & (out[open_] > 0)]
        return out


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> Pieces:
    """Trie of a SentencePiece model, made once per process."""
    return Pieces(model)


def _sum(rows: np.ndarray, many: int) -> np.ndarray:
    """Sum of ``rows``, rounded as numpy rounds the sum of ``many`` values in a row, whatever the longest piece of a batch."""
    if many < 8:
        return np.cumsum(rows, axis=0)[-1]
    eight, more = list(rows[:8]), rows[8:]
    if many >= 16:
        eight[: len(more)] = [a + b for a, b in zip(eight, more, strict=False)]
        more = more[8:]
    while len(eight) > 1:
        eight = [sum(eight[i + 1 : i + 2], eight[i]) for i in range(0, len(eight), 2)]
    return sum(more, eight[0])


class Lattice(NamedTuple):
    """Pieces that can start at each character of some words: a column per character, a row per length.

    ``state`` is a piece's state in the trie and ``chance`` its probability.
    ``most`` is the chance of a piece of at most each length, infinite from the
    longest possible one on; its last row is the total of all.
    """

    state: np.ndarray
    chance: np.ndarray
    most: np.ndarray


def _lattice(pieces: Pieces, chars: np.ndarray, count: np.ndarray) -> Lattice:
    """Lattice of some words, all solved together from their ends.

    Characters come by how many are left to the end of their word, and then by
    word, longest words first, so the same place of all words is a slice.
    ``count`` says how many words have a character with 1, 2, ... left.
    """
    n, longest = len(chars), 1
    states = np.zeros((pieces.longest, n), np.int32)
    at = here = np.arange(n)
    after, state = np.repeat(np.arange(len(count)), count), np.zeros(n, np.int32)
    for size in range(pieces.longest):
        state = pieces.step(state, chars[here])
        on = np.flatnonzero(state)
        if not len(on):
            break
        longest = size + 1
        states[size, at[on]] = state[on]
        on = on[after[on] > 0]
        at, state, after = at[on], state[on], after[on] - 1
        here = here[on] - count[after]

    chance = np.zeros((pieces.longest, n), np.float32)
    # The end of a word is reached for sure, so the totals begin with a zero for each word.
    first = np.concatenate(([0], np.cumsum(np.concatenate((count[:1], count)))))
    total, words = np.zeros(first[-1], np.float32), np.arange(count[0])
    for left, many in enumerate(count.tolist(), 1):
        reach, group = min(left, longest), slice(first[left] - count[0], first[left + 1] - count[0])
        ways = pieces.score.take(states[:reach, group])
        np.maximum(ways[0], pieces.unseen, out=ways[0])
        ways += total.take(first[left - reach : left][::-1, None] + words[:many])
        best = ways.max(axis=0)
        ways = np.exp(ways - best)
        sums = _sum(ways, left)
        total[first[left] : first[left + 1]] = best + np.log(sums)
        np.divide(ways, sums, out=chance[:reach, group])

    most = np.empty((longest + 1, n), np.float32)
    most[0] = chance[0]
    for size in range(1, longest):
        np.add(most[size - 1], chance[size], out=most[size])
    most[-1] = most[-2]
    np.copyto(most[:-1], np.inf, where=most[:-1] >= most[-1])
    return Lattice(states, chance, most)


def _uniform(seed: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the row's seed and the hash of a place in its text alone."""
    return ((_mix(seed + place) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def _places(longest: int, use: int) -> np.ndarray:
    """A hash of each place in a text, another for each use."""
    return _mix(np.arange(longest, dtype=np.uint64) * _ODD + np.uint64(use))


def _ranges(begin: np.ndarray, many: np.ndarray) -> np.ndarray:
    """``many`` numbers from each of ``begin`` on."""
    return np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())


def sample_segmentations(pieces: Pieces, texts: list[str], seeds: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each of up to ``k`` draws: text numbers, log-probabilities, ids of all texts, and how many each has.

    Draws come in the order of their noisy log-probabilities.  After them comes
    the noisy log-probability of the best way left for each text.
    """
    points, bounds = code_points(texts)
    docs, first, lengths = np.arange(len(texts)), bounds[:-1], np.diff(bounds)
    chars = np.where(points == SPACE, _LITERAL, np.where(points == 32, np.uint32(SPACE), points))
    chars[first] = SPACE
    n = len(chars)
    new = np.append(chars == SPACE, True)
    new[1:-1] &= ~new[:-2]
    new[first] = True
    start = np.flatnonzero(new[:-1])
    size = np.diff(start, append=n)
    inside = np.arange(n) - np.repeat(start, size)
    factors = _mix(np.arange(1, size.max() + 1, dtype=np.uint64) * _ODD)
    word, names = pd.factorize(np.add.reduceat(chars * factors.take(inside), start))
    sample = np.empty(len(names), np.int64)
    sample[word] = np.arange(len(word))
    order = np.argsort(-size[sample], kind="stable")
    sample, rank = sample[order], np.argsort(order)
    count = np.cumsum(np.bincount(size[sample])[:0:-1])[::-1]
    group = np.cumsum(count) - count
    known = _ranges(np.zeros_like(count), count)
    state, chance, most = _lattice(pieces, chars[(start + size)[sample].take(known) - np.repeat(np.arange(1, len(count) + 1), count)], count)
    row = np.repeat(rank[word], size) + group.take(np.repeat(size - 1, size) - inside)
    place, seed = np.arange(n) - np.repeat(first, lengths), np.repeat(seeds, lengths)
    owner = np.repeat(docs, np.add.reduceat(new[:-1], first, dtype=np.int64))

    drawn, sizes = np.zeros((0, n), np.uint8), np.arange(pieces.longest)[:, None]
    waiting = {"noisy": -np.log(-np.log(_uniform(seeds, _places(1, 0))))[:, None], "at": first[:, None], "without": np.zeros((len(texts), 1), np.int64), "of": np.full((len(texts), 1), -1)}
    for turn in range(k):
        top = {name: values[:, 0] for name, values in waiting.items()}
        on = np.isfinite(top["noisy"])
        if not on.any():
            break
        turned = np.where(on, top["at"], bounds[1:])
        length = np.zeros(n, np.uint8)
        if turn:
            many = (turned - first) * on
            same = _ranges(first, many)
            length[same] = drawn[np.repeat(top["of"], many), same]
        # The piece where a draw turns off avoids the lengths taken there before; all later ones are free.
        places = _places(lengths.max(), 2 * turn + 1)
        gone = (top["without"][on][:, None] >> np.arange(pieces.longest)) & 1 == 1
        left = np.where(gone, 0, np.ascontiguousarray(chance[:, row[turned[on]]].T))
        wanted = _uniform(seed[turned[on]], places[place[turned[on]]]) * left.sum(axis=1)
        chosen = np.minimum((np.cumsum(left, axis=1) <= wanted[:, None]).sum(axis=1), pieces.longest - 1 - (left[:, ::-1] > 0).argmax(axis=1))
        length[turned[on]] = chosen + 1
        at = turned[on] + chosen + 1
        at = np.concatenate((at[~new[at]], start[on[owner] & (start > turned[owner])]))
        while len(at):
            cell, longer = row[at], at
            wanted = (_uniform(seed[at], places.take(place[at])) * most[-1].take(cell)).astype(np.float32)
            length[at] = 1
            for taken, shorter in enumerate(most, 2):
                more = np.flatnonzero(shorter.take(cell) <= wanted)
                if not len(more):
                    break
                cell, wanted, longer = cell[more], wanted[more], longer[more]
                length[longer] = taken
            at = at + length[at]
            at = at[~new[at]]
        drawn = np.concatenate((drawn, length[None]))

        cut = np.flatnonzero(length)
        taken = length[cut].astype(np.int64) - 1
        ends = np.searchsorted(cut, bounds)
        count, begin, last = np.diff(ends), ends[:-1], ends[1:]
        cell = taken * chance.shape[1] + row[cut]
        ahead = np.concatenate(([0.0], np.cumsum(np.log(chance.take(cell), dtype=np.float64))))
        log_prob = ahead[last] - ahead[begin]
        found, each = _with_bytes(pieces, chars[cut], pieces.piece.take(state.take(cell)))
        spelled = np.concatenate(([0], np.cumsum(each))) if len(found) > len(cut) else np.arange(len(cut) + 1)
        yield docs[on], log_prob[on], found, (spelled[last] - spelled[begin])[on]

        # Ways that share more pieces with this draw are less likely: the first few set a limit that ends the search.
        waiting = {name: values[:, 1:] for name, values in waiting.items()}
        places = _places(lengths.max(), 2 * turn + 2)
        seen = np.searchsorted(cut, turned)
        limit = np.full(len(texts), np.inf)
        for until in np.minimum(seen + 16, last), None:
            if until is None:
                until = np.clip(np.searchsorted(-ahead, limit - _LEAST - ahead[begin], "right"), seen, last)
            some, by = _ranges(seen, until - seen), np.repeat(docs, until - seen)
            seen = until
            late = np.log(-np.log(_uniform(seed[cut[some]], places[place[cut[some]]]))) - ahead[some] + ahead[begin][by]
            able = np.flatnonzero(late <= limit[by])
            some, by, late = some[able], by[able], late[able]
            here = cut[some]
            without = (1 << taken[some]) | np.where(here == turned[by], top["without"][by], 0)
            # Chance of all lengths not taken, added up from both sides: a small rest is as exact as a large one.
            ways = np.where((without >> sizes) & 1 == 1, 0, chance[:, row[here]])
            longer, shorter = np.where(sizes > taken[some], ways, 0), np.where(sizes < taken[some], ways, 0)
            other = (np.cumsum(longer[::-1], axis=0)[-1] + np.cumsum(shorter, axis=0)[-1]).astype(np.float64)
            again = np.flatnonzero(here == turned[by])
            other[again] = (longer + shorter)[:, again].sum(axis=0, dtype=np.float64)
            with np.errstate(divide="ignore", invalid="ignore"):
                noisy = np.where(other > 0, -np.logaddexp(-top["noisy"][by], late - np.log(other)), -np.inf)
                waiting = _with_best(waiting, {"noisy": noisy, "at": here, "without": without, "of": np.full(len(here), turn)}, by, len(texts), k - turn)
                worst = waiting["noisy"][:, -1]
                limit = np.log1p(-np.exp(worst - top["noisy"])) - worst + 1e-6
    yield (waiting["noisy"][:, 0],)


def _with_bytes(pieces: Pieces, chars: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with characters that are no piece (-1) spelled in bytes, and how many ids each piece has become."""
    each = np.ones(len(ids), np.int64)
    missing = np.flatnonzero(ids < 0)
    ids[missing] = np.where(chars[missing] < 128, pieces.byte + chars[missing].astype(np.int64), -1)
    missing = missing[ids[missing] < 0]
    if not len(missing):
        return ids, each
    spelled = [chr(SPACE if c == _LITERAL else c).encode() for c in chars[missing]]
    each[missing] = [len(b) for b in spelled]
    out = np.repeat(ids, each)
    out[out < 0] = pieces.byte + np.frombuffer(b"".join(spelled), np.uint8).astype(np.int32)
    return out, each


def _with_best(waiting: dict, found: dict, by: np.ndarray, texts: int, keep: int) -> dict:
    """The ``keep`` sets of each text that come first, of those waiting and those found."""
    noisy = found["noisy"].copy()
    begin = np.searchsorted(by, np.arange(texts))
    has = np.flatnonzero(np.bincount(by, minlength=texts))
    columns = []
    for _ in range(keep):
        best = np.zeros(texts, np.int64)
        value = np.full(texts, -np.inf)
        if len(has):
            value[has] = np.maximum.reduceat(noisy, begin[has])
            hits = np.flatnonzero(noisy == value[by])[::-1]
            best[by[hits]] = hits
            noisy[best[has]] = -np.inf
        columns.append({name: values[best] if len(values) else np.zeros(texts, np.int64) for name, values in found.items()} | {"noisy": value})
    merged = {name: np.column_stack([values, *[c[name] for c in columns]]) for name, values in waiting.items()}
    order = np.argsort(-merged["noisy"], axis=1, kind="stable")[:, :keep]
    return {name: np.take_along_axis(values, order, 1) for name, values in merged.items()}


def sampled_encodings(documents: DataFrame, model: str, text: str = "text", key: str = "doc_id", k: int = 2) -> DataFrame:
    """``k`` distinct segmentations of every whole text, drawn without replacement.

    Returns ``(key, draw, log_prob, log_inclusion, ids)``.  The last score is the
    logarithm of the probability that a segmentation of this log-probability is
    among those drawn, given the noise of the best one left out; weighting each
    draw by its share over this probability makes estimates unbiased.  Texts
    with fewer than ``k`` segmentations give all they have, with a score of 0; a
    null or empty text has one.  ``model`` is a
    SentencePiece file without further normalization, read on the driver.  Rows
    that share a key and a text get the same draws.
    """
    with open(model, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(shared.value)
        for batch in batches:
            keys, seeds, done = batch.column("key"), batch.column("seed").to_numpy().view(np.uint64), 0
            for run in text_batches(batch.column("text").to_pylist(), 1 << 20):
                *draws, (best_left,) = sample_segmentations(pieces, run, seeds[done : done + len(run)], k)
                for number, (rows, log_prob, ids, count) in enumerate(draws):
                    above = np.clip(log_prob - best_left[rows], None, 700)
                    inclusion = np.where(above < -30, above, np.log(-np.expm1(-np.exp(np.maximum(above, -30)))))
                    lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(count))).astype(np.int32), pa.array(ids, pa.int32()))
                    columns = [keys.take(pa.array(rows + done)), pa.array(np.full(len(rows), number, np.int32)), pa.array(log_prob), pa.array(inclusion), lists]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "draw", "log_prob", "log_inclusion", "ids"])
                done += len(run)

    named = documents.select(F.col(key).alias("key"), F.xxhash64(key).alias("seed"), F.col(text).alias("text"))
    kind = named.schema["key"].dataType.simpleString()
    drawn = named.mapInArrow(draw, f"key {kind}, draw int, log_prob double, log_inclusion double, ids array<int>")
    return drawn.withColumnRenamed("key", key)


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def decode_pieces(ids: Column, model: str) -> Column:
    """Text of an array of piece ids; null stays null."""
    with open(model, "rb") as file:
        content = file.read()

    def decode(rows: pd.Series) -> pd.Series:
        processor = _processor(content)
        return pd.Series([None if r is None else processor.decode(r.tolist()) for r in rows], dtype=object)

    return F.pandas_udf(decode, "string")(ids)
