"""Passages that repeat across a corpus, found with a sparse suffix array.

The word 8-gram with the smallest hash in a run of ``least`` words is the run's
anchor, so equal runs have equal anchors, and neighbouring runs mostly share
theirs.  Only the suffixes that start at an anchor are kept, about one for every
twenty words.  Spark sorts them over the whole cluster, which brings copies next
to each other.  Comparing neighbours tells how many words each suffix shares
with the others; the words before the anchors, sorted in the same way, tell how
far a match goes on to the left.

Suffixes at the edge of a batch may go on in the next one, however common they
are.  Of their runs, the first of each kind in every batch are compared once
more over all batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.llm.columns import free_names
from trialspark.llm.text_features import code_points, text_batches, word_hashes
from trialspark.session import ensure_checkpoint_dir

GRAM = 8
#: Bytes of a word's hash.  Two different words count as equal once in 16 million times.
WORD_BYTES = 3
SUFFIXES_AT_ONCE = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def _run_hashes(words: np.ndarray, least: int) -> np.ndarray:
    """A 64-bit hash of each run of ``least`` words, from sums of the words times powers of a fixed number."""
    powers = np.cumprod(np.full(len(words), _MULTIPLIER))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed(words * _ODD) * powers)))
    back = np.cumprod(np.full(len(words) - least + 1, _INVERSE))
    return _mixed((sums[least:] - sums[:-least]) * back)


def _strings(words: np.ndarray, first: np.ndarray, sizes: np.ndarray, step: int) -> pa.Array:
    """For each row the ``sizes`` words from ``first`` on, forwards or backwards, as one byte string."""
    ends = np.cumsum(sizes)
    place = np.repeat(first, sizes) + step * (np.arange(ends[-1]) - np.repeat(ends - sizes, sizes))
    offsets = np.append(0, WORD_BYTES * ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(words[place])])


def _anchored_suffixes(texts: list[str], least: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]]:
    """Text number and word position of each anchor, the words from it on, and those before it, last one first.

    Both reach as far as the runs of ``least`` words that have this anchor.
    """
    points, bounds = code_points(texts)
    starts, hashes = word_hashes(points, points <= 32)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[starts]
    if len(hashes) < least:
        return
    words = hashes.astype(np.uint64)
    n = len(words) - GRAM + 1
    grams = np.zeros(n, np.uint64)
    for i in range(GRAM):
        grams = (grams ^ (words[i : i + n] * _ODD)) * _MULTIPLIER
        grams ^= grams >> np.uint64(31)
    at = np.flatnonzero(owner[: len(words) - least + 1] == owner[least - 1 :])
    anchor = at + sliding_window_view(grams, least - GRAM + 1).argmin(axis=1)[at]
    runs = np.flatnonzero(np.diff(anchor, prepend=-1))
    begin, end, anchor = at[runs], at[np.append(runs[1:], len(at)) - 1] + least, anchor[runs]
    first = np.searchsorted(owner, np.arange(len(texts)))
    short = hashes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :WORD_BYTES]
    for part in range(0, len(runs), SUFFIXES_AT_ONCE):
        b, e, a = (x[part : part + SUFFIXES_AT_ONCE] for x in (begin, end, anchor))
        yield owner[a], a - first[owner[a]], _strings(short, a, e - a, 1), _strings(short, a - 1, a - b, -1)


def _numbers(keys: pa.Array) -> np.ndarray:
    """A number for each key, the same for equal ones; a key may be a struct."""
    if pa.types.is_struct(keys.type):
        return np.unique(np.stack([_numbers(part) for part in keys.flatten()]), axis=1, return_inverse=True)[1].ravel()
    return keys.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _in_order(keys: pa.Array, place: np.ndarray) -> np.ndarray:
    """Row numbers by key, nulls first, then by ``place``."""
    parts = [keys]
    while any(pa.types.is_struct(part.type) for part in parts):
        parts = [field for part in parts for field in (part.flatten() if pa.types.is_struct(part.type) else [part])]
    names = [str(i) for i in range(len(parts) + 1)]
    table = pa.table([*parts, pa.array(place)], names)
    return pc.sort_indices(table, sort_keys=[(name, "ascending") for name in names], null_placement="at_start").to_numpy()


def _padded(strings: pa.Array, words: int) -> np.ndarray:
    """Byte strings as rows of a matrix, with zeros up to the given number of words."""
    out = np.zeros((len(strings), words * WORD_BYTES), np.uint8)
    out[np.arange(out.shape[1]) < pc.binary_length(strings).to_numpy()[:, None]] = np.frombuffer(b"".join(strings.to_pylist()), np.uint8)
    return out


def _prefix_groups(strings: np.ndarray, words: int) -> np.ndarray:
    """For each length up to ``words`` a number for the first words of each of the sorted strings, the same for equal ones."""
    differs = strings[1:] != strings[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), strings.shape[1]) // WORD_BYTES
    return np.cumsum(np.append(0, shared) < np.arange(words + 1)[:, None], axis=1)


def _compared(batch: pa.RecordBatch, least: int) -> Iterator[pa.RecordBatch]:
    """Spans of runs that repeat in a batch of sorted suffixes, and runs that have to be compared with other batches."""
    keys, place = batch.column("key"), batch.column("place").to_numpy()
    suffix, before = (_padded(batch.column(name), least) for name in ("suffix", "before"))
    onward = _prefix_groups(suffix, least)
    by_before = np.argsort(before.view(f"S{before.shape[1]}").ravel(), kind="stable")
    backward = np.empty_like(onward)
    backward[:, by_before] = _prefix_groups(before[by_before], least)

    reach = pc.binary_length(batch.column("before")).to_numpy() // WORD_BYTES
    runs = reach + pc.binary_length(batch.column("suffix")).to_numpy() // WORD_BYTES - least + 1
    order = _in_order(keys, place)
    row, ends = np.repeat(order, runs[order]), np.cumsum(runs[order])
    back = reach[row] - np.arange(len(row)) + np.repeat(ends - runs[order], runs[order])
    start = place[row] - back
    same = (backward[back, row] * (len(batch) + 1) + onward[least - back, row]) * least + back
    _, origin, kind, count = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
    origin, repeated = origin[kind], count[kind] > 1
    names = _numbers(keys)[row]
    first = (names == names[origin]) & (start < start[origin] + least)
    gram = onward[GRAM]
    at_edge = ((gram == gram[0]) | (gram == gram[-1]))[row] & first

    state = np.where(repeated & ~at_edge, 1 + first, 0)
    edges = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(state, prepend=-1) != 0))
    last = np.append(edges[1:], len(row)) - 1
    found = state[edges] > 0
    edges, last = edges[found], last[found]
    yield _spans(keys, row[edges], start[edges], start[last] + least, state[edges] == 2, None)
    at = np.flatnonzero(at_edge)
    held, line = np.unique(row[at], return_inverse=True)
    around = np.concatenate([x[held].reshape(len(held), least, WORD_BYTES)[:, ::step] for x, step in ((before, -1), (suffix, 1))], axis=1)
    words = (around.astype(np.uint64) << np.arange(0, 8 * WORD_BYTES, 8, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
    hashes = _run_hashes(words.ravel(), least)[line * 2 * least + least - back[at]].view(np.int64)
    yield _spans(keys, row[at], start[at], start[at] + least, repeated[at], hashes)


def _spans(keys: pa.Array, row: np.ndarray, start: np.ndarray, end: np.ndarray, flag: np.ndarray, run: np.ndarray | None) -> pa.RecordBatch:
    runs = pa.nulls(len(row), pa.int64()) if run is None else pa.array(run)
    columns = [keys.take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(flag), runs]
    return pa.RecordBatch.from_arrays(columns, ["key", "start", "end", "first", "run"])


def repeated_spans(documents: DataFrame, text: str = "text", key: str = "doc_id", least: int = 50) -> DataFrame:
    """Spans of ``least`` or more words that occur elsewhere too, longest possible, in word positions.

    Returns ``(key, start, end, first)``: the span holds words ``start`` to
    ``end - 1`` of the row's text, words being what stands between white space
    and control characters.  Each run of ``least`` words occurs first where key
    and position are smallest.  Spans with ``first`` join the runs that occur
    first there, the others those that occur earlier too; the two can overlap,
    where a known passage goes on with words that are new.  A text that repeats
    itself counts, and what overlaps the first occurrence belongs to it.  Null,
    empty and shorter texts have no spans.  Keys should be unique and not null;
    rows that share a key are reported together.  ``least`` is 8 or more.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done = batch.column("key"), 0
            for run in text_batches(batch.column("text").to_pylist()):
                for owner, place, suffix, before in _anchored_suffixes(run, least):
                    columns = [keys.take(pa.array(owner + done)), pa.array(place.astype(np.int32)), suffix, before]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "place", "suffix", "before"])
                done += len(run)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield from _compared(batch, least)

    named = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = named.schema["key"].dataType.simpleString()
    suffixes = named.mapInArrow(describe, f"key {kind}, place int, suffix binary, before binary")
    order = ["suffix", "key", "place"]
    compared = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    compared = compared.mapInArrow(compare, f"key {kind}, start int, end int, first boolean, run long").checkpoint()
    unsettled = compared.where("run is not null")
    origins = unsettled.groupBy("run").agg(
        F.min(F.struct("key", "start")).alias("origin"), (F.max("first") | (F.count(F.lit(1)) > 1)).alias("repeated")
    )
    settled = unsettled.join(origins.where("repeated"), "run").withColumn(
        "first", F.col("key").eqNullSafe(F.col("origin.key")) & (F.col("start") < F.col("origin.start") + least)
    )
    columns = ["key", "start", "end", "first"]
    marked = compared.where("run is null").select(columns).unionByName(settled.select(columns))
    before = Window.partitionBy("key", "first").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    islands = marked.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int"))
    islands = islands.withColumn("island", F.sum("new").over(before))
    spans = islands.groupBy("key", "first", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.select(F.col("key").alias(key), "start", "end", "first")


def _without(text: str, spans: list) -> str:
    """``text`` without the words of the given ``(start, end)`` spans."""
    at = [m.start() for m in re.finditer(r"[^\x00-\x20]+", text)] + [len(text)]
    kept, done = [], 0
    for start, end in sorted(spans):
        kept.append(text[done : max(done, at[start])])
        done = max(done, at[end])
    return "".join(kept) + text[done:]


def drop_repeated_passages(documents: DataFrame, text: str = "text", key: str = "doc_id", least: int = 50) -> DataFrame:
    """``documents`` with every repeated passage left only where it occurs first.

    Rows whose words all repeat elsewhere go; all other rows and columns stay.
    Rows are told apart by key and text, so keys may repeat or be null; copies
    of both are one row here, and stay or go together.
    """
    row, cuts, left = free_names(documents, "row", "cuts", "left")
    told = documents.withColumn(row, F.struct(F.col(key), F.xxhash64(F.coalesce(text, F.lit("")))))
    spans = repeated_spans(told, text, row, least).where(~F.col("first"))
    found = spans.groupBy(row).agg(F.collect_set(F.struct("start", "end")).alias(cuts))

    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        pairs = ([(s["start"], s["end"]) for s in found] for found in spans)
        return pd.Series([_without(t, found) for t, found in zip(texts, pairs, strict=True)], dtype=object)

    joined = told.join(found, row, "left")
    # Spark would cut every text twice, for the filter and for the result, in two Python workers; it never repeats a nondeterministic function.
    cut_once = F.pandas_udf(cut, "string").asNondeterministic()
    shorter = F.when(F.col(cuts).isNotNull(), cut_once(F.coalesce(text, F.lit("")), F.coalesce(cuts, F.array())))
    kept = joined.withColumn(left, F.coalesce(shorter, text)).where(F.col(cuts).isNull() | F.col(left).rlike("[^\\x00-\\x20]"))
    return kept.withColumn(text, F.col(left)).select(documents.columns)
