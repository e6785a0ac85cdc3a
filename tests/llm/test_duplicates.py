"""Near-duplicates and repeated passages against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from trialspark.llm.repeated_passages import drop_repeated_passages, repeated_spans
from trialspark.llm.simhash import covering_masks, drop_near_duplicates, fingerprint_links, near_duplicates
from trialspark.operators.components import linked_components

VOCABULARY = [f"w{i}" for i in range(2000)]


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values: dict[int, int], distance: int) -> dict[int, int]:
    label = {i: i for i in values}
    near = [(a, b) for a, b in combinations(values, 2) if (values[a] ^ values[b]).bit_count() <= distance]
    while True:
        before = dict(label)
        for a, b in near:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_some_mask_holds_none_of_any_differing_bits(distance):
    masks = covering_masks(distance)
    rng = random.Random(distance)
    for _ in range(500):
        bits = sum(1 << b for b in rng.sample(range(64), distance))
        assert any(not mask & bits for mask in masks)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_join_exactly_the_fingerprints_within_the_distance(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(20)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for v in values * 4]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
    found = dict(linked_components(links).collect())
    expected = _components({v: v & (1 << 64) - 1 for v in signed}, distance)
    assert {v: found.get(v, v) for v in signed} == expected


def test_near_duplicates_match_brute_force_with_copies_and_odd_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(VOCABULARY, k=rng.randint(1, 400))) for _ in range(60)]
    texts += [t.replace(" ", "  ", 1).upper() for t in texts[:20]] + [t + " end" for t in texts[20:40]] + [texts[0]] * 50
    texts += [None, "", " \t", "one", "one two", "Ünï Çode É"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    found = {r["doc_id"]: r for r in near_duplicates(rows).collect()}
    values = {i: _fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] & (1 << 64) - 1 for i, r in found.items()} == values
    assert {i: r["component"] for i, r in found.items()} == _components(values, 2)
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(_components(values, 2).values()))


def test_near_duplicates_of_an_empty_table_and_repeated_or_null_keys(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "x y z")], "doc_id long, text string")
    assert near_duplicates(rows).count() == 4
    assert Counter(map(tuple, drop_near_duplicates(rows).collect())) == Counter([(1, "a b c d"), (None, "x y z")])


def test_unrelated_texts_stay_whatever_their_keys(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(VOCABULARY, k=120)) for _ in range(4)]
    rows = [(None, texts[0], 1), (None, texts[1], 2), (7, texts[2], 3), (7, texts[3], 4), (9, texts[3] + " end", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row int")
    assert {r["text"] for r in drop_near_duplicates(table).collect()} == set(texts)
    assert Counter(map(tuple, drop_repeated_passages(table.where("row < 5")).collect())) == Counter(rows[:4])


def test_passages_of_rows_that_share_a_key_are_cut_from_their_own_text(spark):
    rng = random.Random(5)
    passage = " ".join(rng.choices(VOCABULARY, k=60))
    own = [" ".join(rng.choices(VOCABULARY, k=n)) for n in (30, 400, 5)]
    rows = [(1, f"{own[0]} {passage}", 0), (2, f"{own[1]} {passage}", 0), (2, own[2], 0), (None, f"{own[2]} {passage}", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, cuts int").withColumns({"left": F.lit(1), "row": F.lit(2)})
    left = drop_repeated_passages(table)
    assert left.columns == table.columns
    kept = [(r["doc_id"], r["text"].split()) for r in left.collect()]
    words = [(i, own_words.split()) for i, own_words in ((1, own[0]), (2, own[1]), (2, own[2]), (None, own[2]))]
    assert sum(len(t) for _, t in kept) == sum(len(t) for _, t in words) + 60
    assert sorted(kept, key=str)[0][0] in (1, None) and len(kept) == 4


def _passages(seed: int) -> list[str]:
    rng = random.Random(seed)
    shared = [rng.choices(VOCABULARY, k=n) for n in (50, 61, 90, 49, 30)]
    texts = []
    for i in range(80):
        words = rng.choices(VOCABULARY, k=rng.randint(1, 200))
        if i % 2:
            at = rng.randint(0, len(words))
            words[at:at] = shared[i // 2 % len(shared)]
        texts.append(" ".join(words))
    return texts


def test_repeated_spans_match_a_count_of_all_windows(spark):
    texts = [*_passages(5), "", None, "short"]
    split = [(t or "").split() for t in texts]
    windows = Counter(tuple(w[i : i + 50]) for w in split for i in range(len(w) - 49))
    expected = {(d, j) for d, w in enumerate(split) for i in range(len(w) - 49) if windows[tuple(w[i : i + 50])] > 1 for j in range(i, i + 50)}
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(5)
    spans = repeated_spans(rows).collect()
    assert {(s["doc_id"], j) for s in spans for j in range(s["start"], s["end"])} == expected
    firsts = {s["doc_id"] for s in spans if s["first"]}
    assert firsts == {1, 3, 5}


def test_passages_stay_only_where_they_occur_first(spark):
    texts = [*_passages(6), None]
    rows = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    copy = spark.createDataFrame([(500, " ".join(texts[1].split()), "k")], rows.schema)
    left = drop_repeated_passages(rows.union(copy))
    found = {r["doc_id"]: r["text"] for r in left.collect()}
    assert left.columns == rows.columns and 500 not in found and len(found) == len(texts)
    assert repeated_spans(left).count() == 0
    assert all(found[i] == texts[i] for i in range(0, 80, 2)) and found[1] == texts[1] and found[80] is None


def test_a_text_of_one_repeated_word_and_an_empty_table_are_fine(spark):
    rows = spark.createDataFrame([(1, "na " * 5000), (2, "na " * 300)], "doc_id long, text string")
    spans = repeated_spans(rows).agg(F.countDistinct("doc_id")).collect()[0][0]
    assert spans == 2
    assert repeated_spans(rows.limit(0)).count() == 0


def test_new_words_after_a_known_passage_stay_once(spark):
    rng = random.Random(8)
    passage, more = rng.choices(VOCABULARY, k=60), rng.choices(VOCABULARY, k=60)
    own = [rng.choices(VOCABULARY, k=20) for _ in range(3)]
    texts = [own[0] + passage, own[1] + passage + more, own[2] + passage + more]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    left = {r["doc_id"]: r["text"].split() for r in drop_repeated_passages(rows).collect()}
    assert left == {0: texts[0], 1: own[1] + more, 2: own[2]}


def test_passages_are_found_though_they_end_in_a_line_of_many_texts(spark):
    rng = random.Random(9)
    line = rng.choices(VOCABULARY, k=40)
    texts = [rng.choices(VOCABULARY, k=30) + line + rng.choices(VOCABULARY, k=20) for _ in range(400)]
    for i in range(0, 80, 2):
        texts[i + 1][10:30] = texts[i][10:30]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = {(r["doc_id"], r["start"], r["end"], r["first"]) for r in repeated_spans(rows).collect()}
    assert spans == {(i, 10, 70, i % 2 == 0) for i in range(80)}


@pytest.mark.parametrize(("least", "batch"), [(8, 50), (12, 9), (12, 10000)])
def test_spans_of_texts_from_few_words_match_a_comparison_of_all_runs(spark, least, batch):
    rng = random.Random(least + batch)
    lines = [rng.choices("abc", k=rng.randint(3, 15)) for _ in range(12)]
    texts = [[w for line in rng.choices(lines, k=rng.randint(0, 9)) for w in line] for _ in range(60)]
    origin, count = {}, Counter()
    for d, words in enumerate(texts):
        for i in range(len(words) - least + 1):
            origin.setdefault(tuple(words[i : i + least]), (d, i))
            count[tuple(words[i : i + least])] += 1
    expected = set()
    for d, words in enumerate(texts):
        for i in range(len(words) - least + 1):
            run = tuple(words[i : i + least])
            first = origin[run][0] == d and i < origin[run][1] + least
            expected |= {(d, first, j) for j in range(i, i + least) if count[run] > 1}
    rows = spark.createDataFrame([(d, " ".join(words)) for d, words in enumerate(texts)], "doc_id long, text string").repartition(4)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(batch))
    try:
        spans = repeated_spans(rows, least=least).collect()
    finally:
        spark.conf.set(setting, before)
    assert {(s["doc_id"], s["first"], j) for s in spans for j in range(s["start"], s["end"])} == expected


@pytest.mark.parametrize("batch", [7, 10000])
def test_a_passage_of_many_texts_stays_in_one(spark, batch):
    rng = random.Random(10)
    passage = rng.choices(VOCABULARY, k=55)
    texts = [rng.choices(VOCABULARY[:3], k=20) + passage for _ in range(600)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(batch))
    try:
        left = [r["text"] for r in drop_repeated_passages(rows).collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(" ".join(passage) in t for t in left) == 1


def test_a_text_that_repeats_itself_keeps_its_first_passage(spark):
    rows = spark.createDataFrame([(1, "na " * 5000), (2, "na " * 300 + "end")], "doc_id long, text string")
    left = {r["doc_id"]: r["text"].split() for r in drop_repeated_passages(rows).collect()}
    assert left == {1: ["na"] * 50, 2: ["end"]}


def test_repeated_passages_are_cut_once_for_the_filter_and_the_result(spark, capsys):
    rows = spark.createDataFrame([(1, "a b"), (2, "a b")], "doc_id int, text string")
    drop_repeated_passages(rows, least=8).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
