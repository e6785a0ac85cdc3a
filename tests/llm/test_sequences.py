"""Tokens, packing and sampled segmentations: exact round trips and known distributions."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trialspark.llm import segmentation
from trialspark.llm.packing import pack_pieces, packing_groups, sum_of_squares_places, token_pieces, word_tokens
from trialspark.llm.segmentation import decode_pieces, pieces_of, sample_segmentations, sampled_encodings

TEXTS = [None, "", " ", "a", "  two  spaces ", "line\n\n next\t<|endoftext|> é漢字 😀 ▁ 12's", "word " * 3000, "it's " + "x" * 5000]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_hold_exactly_the_tokenizers_ids_and_fill_sequences(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 5)], "doc_id long, text string, ids string")
    packed = pack_pieces(token_pieces(rows, _file("byte_bpe_50k.json")), groups=3).collect()
    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: r["piece"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 1024 and r["start"] == len(pieces[r["doc_id"]])
        assert r["piece"] == 0 or r["length"] == 1024
        pieces[r["doc_id"]] += ids
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS * 5):
        assert pieces[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_packing_leaves_little_room():
    lengths = np.random.default_rng(1).integers(1, 1025, 5000)
    sequence, _ = sum_of_squares_places(lengths, 1024)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 1024 + 1


def test_empty_tables_pack_to_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(token_pieces(empty, _file("byte_bpe_50k.json")), groups=1).count() == 0
    assert sampled_encodings(empty, _file("piece_bpe_32k.model")).count() == 0


def test_sampled_segmentations_are_distinct_decode_to_the_text_and_repeat(spark):
    model = _file("piece_bpe_32k.model")
    rows = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(TEXTS)], "doc_id long, text string, draw double")
    drawn = sampled_encodings(rows, model, k=3)
    found = drawn.withColumn("back", decode_pieces(F.col("ids"), model)).collect()
    ways = defaultdict(set)
    for r in found:
        assert r["back"] == (TEXTS[r["doc_id"]] or "") and r["log_prob"] - 40 < r["log_inclusion"] <= 0
        ways[r["doc_id"]].add(tuple(r["ids"]))
    assert sum(map(len, ways.values())) == len(found) and set(ways) == set(range(len(TEXTS)))
    assert len(ways[6]) == 3 and len(ways[1]) == 1
    again = sampled_encodings(rows.repartition(3), model, k=3).collect()
    assert {(r["doc_id"], r["draw"], tuple(r["ids"])) for r in again} == {(r["doc_id"], r["draw"], tuple(r["ids"])) for r in found}


def test_draws_follow_the_probabilities_without_replacement():
    with open(_file("piece_bpe_32k.model"), "rb") as file:
        pieces = pieces_of(file.read())
    n = 20_000
    seeds = np.arange(n, dtype=np.uint64) * np.uint64(0x12345671)
    *draws, (left,) = sample_segmentations(pieces, ["the hat"] * n, seeds, 2)
    chance, order, weight = {}, [], defaultdict(float)
    for rows, log_prob, ids, count in draws:
        ways = [tuple(w.tolist()) for w in np.split(ids, np.cumsum(count)[:-1])]
        chance |= dict(zip(ways, np.exp(log_prob), strict=True))
        order.append(ways)
        for way, p, q in zip(ways, np.exp(log_prob), -np.expm1(-np.exp(log_prob - left[rows])), strict=True):
            weight[way] += p / q / n
    likely = sorted(chance, key=chance.get)[-3:]
    assert sum(chance.values()) == pytest.approx(1, abs=0.01)
    for way in likely:
        second = sum(p * chance[way] / (1 - p) for other, p in chance.items() if other != way)
        assert order[0].count(way) / n == pytest.approx(chance[way], abs=0.015)
        assert order[1].count(way) / n == pytest.approx(second, abs=0.015)
        assert weight[way] == pytest.approx(chance[way], abs=0.03)


def test_draws_have_the_share_of_their_scores_among_all_ways():
    with open(_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    pieces, processor = pieces_of(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    score = dict(zip(pieces.piece.tolist(), pieces.score.tolist(), strict=True))
    names = {processor.id_to_piece(i): math.exp(score[i]) for i in score if i >= 0}

    def total(word: str) -> float:
        return sum(names.get(word[:i], 0) * total(word[i:]) for i in range(1, len(word) + 1)) if word else 1.0

    texts = ["the hat", "a", "international hat", "unbelievable things", "hat the hat"]
    *draws, _ = sample_segmentations(pieces, texts, np.arange(5, dtype=np.uint64), 2)
    for rows, log_prob, ids, count in draws:
        for row, found, way in zip(rows, log_prob, np.split(ids, np.cumsum(count)[:-1]), strict=True):
            everything = sum(math.log(total("\u2581" + word)) for word in texts[row].split())
            assert found == pytest.approx(sum(score[i] for i in way.tolist()) - everything, abs=1e-4)


def test_the_next_draw_is_sought_only_where_it_can_turn_off(monkeypatch):
    with open(_file("piece_bpe_32k.model"), "rb") as file:
        pieces = pieces_of(file.read())
    compared, merge = [], segmentation._with_best

    def counted(waiting, found, *rest):
        compared.append(len(found["at"]))
        return merge(waiting, found, *rest)

    monkeypatch.setattr(segmentation, "_with_best", counted)
    *draws, _ = sample_segmentations(pieces, ["international hats and other things " * 300] * 3, np.arange(3, dtype=np.uint64), 2)
    assert len(draws) == 2 and sum(compared) < 0.1 * sum(len(ids) for _, _, ids, _ in draws)


def test_long_blanks_have_the_tokenizers_ids():
    path = _file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokens = word_tokens(file.read())
    texts = ["\n" * 1_300_000 + "end", "a" + " " * 60_000 + "b  c", "x" + "\r\n" * 30_000, "\u3000" * 50_001 + "1" + "\t" * 50_001 + " !"]
    for text, wanted in zip(texts, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(tokens.ids(text), np.uint32).tolist() == wanted.ids


def test_groups_follow_the_pieces_of_long_documents(spark):
    rows = spark.createDataFrame([("word " * 80_000,)] * 20 + [(None,), ("",)], "text string")
    assert packing_groups(rows, pieces=100) == (20 * (400_000 // 4096 + 1) + 2) // 100 + 1
    assert packing_groups(rows.limit(0)) == 1
