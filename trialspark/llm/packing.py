"""Token sequences packed from whole documents by the sum-of-squares rule.

Documents become token ids, longer ones are cut into full sequences plus a
shorter first piece, and pieces are packed so that few tokens of room are left.
Only counts of open sequences per remaining gap are kept while packing, and a
piece goes where the sum of the squares of these counts becomes smallest
(Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006): gaps
of all sizes stay on offer, so that later pieces find one that fits.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from trialspark.llm.columns import free_names

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 250_000
# Runs of white space (as Unicode defines it) that are too long for the pattern, which looks ahead from each character.
LONG_BLANK = 50_000
BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANK)


def vocabulary(tokenizer: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and special tokens, with their ids, of a byte-level BPE tokenizer given as JSON.

    Such files write each byte as one printable character: bytes that print
    stand for themselves, the others follow from code point 256 on.
    """
    spec = json.loads(tokenizer)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(map(byte_of.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}, special


class WordTokens(dict):
    """Token ids of texts, as little-endian 32-bit numbers.

    A space between two other characters always starts a new token, so texts
    are split there and the ids of each word are looked up once they are known.
    The store of known words is emptied when it reaches its bound.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]) -> None:
        super().__init__()
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        found, done = array("I"), 0
        for blank in BLANK.finditer(text) if len(text) > LONG_BLANK else ():
            # Such a run is one token's text, but for its last character where a word follows.
            end = blank.end() - (blank.end() < len(text))
            found.extend(self.encoding.encode(text[done : blank.start()], allowed_special="all"))
            found.extend(self.whole.encode_ordinary(text[blank.start() : end]))
            done = end
        found.extend(self.encoding.encode(text[done:], allowed_special="all"))
        return found.tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self.encode(f" {word}")
        return found

    def ids(self, text: str) -> bytes:
        """Ids of the whole text."""
        if "  " in text or text.endswith(" "):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def word_tokens(tokenizer: str) -> WordTokens:
    """Encoder for a tokenizer given as JSON, made once per process."""
    return WordTokens(*vocabulary(tokenizer))


def token_pieces(
    documents: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Each row's whole text as token ids and a final ``end_id``, in pieces of at most ``capacity``.

    Returns ``(key, piece, start, length, ids)``; ``ids`` holds little-endian
    32-bit numbers.  Only the first piece of a longer document may be shorter.
    A null text is empty, so its only token is ``end_id``.  ``tokenizer`` is a
    byte-level BPE file, read on the driver.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    width = 4 * capacity

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(shared.value)
        end = array("I", [end_id]).tobytes()
        for frame in frames:
            rows = []
            for name, value in zip(frame["key"], frame["text"], strict=True):
                ids = tokens.ids(value or "") + end
                stops = range((len(ids) - 1) % width + 1, len(ids) + 1, width)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - width) if piece else 0
                    rows.append((name, piece, start // 4, (stop - start) // 4, ids[start:stop]))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids"])

    named = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = named.schema["key"].dataType.simpleString()
    pieces = named.mapInPandas(cut, f"key {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("key", key)


def sum_of_squares_places(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, placed from longest to shortest."""
    counts = np.zeros(capacity + 1, np.int64)
    opened: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fits = np.flatnonzero(counts[size:capacity])
        if len(fits):
            rise = np.where(fits > 0, 2 * counts[fits] + 2, 1) - 2 * counts[fits + size]
            gap = size + int(fits[rise.argmin()])
            number = opened[gap].pop()
            counts[gap] -= 1
        else:
            gap, number = capacity, made
            made += 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            opened[gap - size].append(number)
            counts[gap - size] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each is packed into and its ``offset`` there.

    Every row needs a ``length`` from 1 to ``capacity``; its other columns pass
    through.  Rows are dealt by a hash into ``groups``, each packed by one task
    at the cost of about one partly filled sequence, so choose their number for
    groups of some thousand rows.  Sequences have no gaps before their end.
    """

    (group,) = free_names(pieces, "group")

    def place(name: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = sum_of_squares_places(frame["length"].to_numpy(), capacity)
        frame = frame.drop(columns=group)
        return frame.assign(sequence_id=(int(name[0]) << 40) + sequence, offset=offset)

    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())
    plain = [c for c, kind in pieces.dtypes if kind != "binary"]
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(*plain), F.lit(max(1, groups)).cast("long")))
    return dealt.groupBy(group).applyInPandas(place, schema)


def packing_groups(documents: DataFrame, text: str = "text", capacity: int = 1024, pieces: int = 4000) -> int:
    """How many groups hold about ``pieces`` each, at the four bytes that a token of prose has; at most four times as many."""
    expected = F.sum(F.floor(F.coalesce(F.octet_length(text), F.lit(0)) / F.lit(4 * capacity)) + 1)
    return (documents.agg(expected).first()[0] or 0) // pieces + 1
