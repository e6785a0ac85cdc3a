"""Near-duplicates by word shingles against a comparison of every pair, on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from trialspark.llm import jobs, minhash_forest

WORDS = [f"w{i}" for i in range(400)]


def _near_copies(seed: int, groups: int, copies: int) -> list[str]:
    """Texts of 90 words in groups whose members differ in up to six places."""
    dice, texts = random.Random(seed), []
    for _ in range(groups):
        base = dice.choices(WORDS, k=90)
        for _ in range(copies):
            text = list(base)
            for place in dice.sample(range(90), dice.randrange(7)):
                text[place] = dice.choice(WORDS)
            texts.append(" ".join(text))
    return texts


def _set(text: str | None, n: int) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _components(texts: list[str | None], n: int, percent: int) -> list[int]:
    sets, roots = [_set(t, n) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and roots[i] != roots[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if r == high else r for r in roots]
    return roots


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_groups_equal_those_of_all_pairs(spark):
    texts = _near_copies(1, 12, 12) + _near_copies(2, 60, 1) + [None, "", " \n", "a", "A", "a b", "a b c", "a\tB  c", "a b c"]
    want = _components(texts, 3, 85)
    assert len(set(want)) > 80
    found = minhash_forest.near_duplicate_sets(_table(spark, texts), shingle=3, percent=85).collect()
    assert {r.doc_id: (r.size, r.component) for r in found} == {i: (len(_set(t, 3)), want[i]) for i, t in enumerate(texts)}


def test_a_cluster_larger_than_a_region_keeps_nearly_all_links(spark, monkeypatch):
    monkeypatch.setattr(minhash_forest, "REGION", 32)
    texts = _near_copies(3, 1, 150)
    found = minhash_forest.near_duplicate_sets(_table(spark, texts), shingle=3, percent=85).collect()
    want = _components(texts, 3, 85)
    assert sum(r.component == want[r.doc_id] for r in found) >= 147


def test_odd_rows_have_a_component(spark):
    long = " ".join(WORDS * 100)
    rows = [(None, "x y z u"), (None, "p q r"), (5, "x y z u"), (5, "q q q q"), (5, "q q q q"), (9, long), (8, long + " end"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit(1), "member": F.lit(2), "component": F.lit(3)})
    found = sorted(map(tuple, minhash_forest.near_duplicate_sets(table, shingle=3).collect()), key=str)
    size = len(_set(long, 3))
    assert found == sorted([(None, 2, 5), (None, 1, None), (5, 2, 5), (5, 1, 5), (5, 1, 5), (9, size, 8), (8, size + 1, 8), (None, 0, None)], key=str)
    assert minhash_forest.near_duplicate_sets(table.limit(0)).count() == 0


def test_one_document_of_each_group_is_kept(spark, scratch_dir):
    texts = _near_copies(4, 3, 1) * 3
    _table(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    found = jobs.link_similar_documents(spark, scratch_dir)
    assert sorted(found.where("kept").select("doc_id", "component_id").collect()) == [(0, 0), (1, 1), (2, 2)]
    assert found.count() == 9
