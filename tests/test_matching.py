"""Similar names against a comparison of every pair."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations

import pytest

from trialspark.operators.matching import similar_names


def _every_pair(names: list[str | None], least: float) -> dict[tuple[str, str], float]:
    plain = {re.sub(" +", " ", n.lower().replace(",", "").replace(".", "").strip(" ")) for n in names if n is not None}
    parts = {n: {n[i : i + 3] for i in range(len(n) - 2)} for n in plain if len(n) >= 3}
    holders: dict[str, int] = {}
    for p in parts.values():
        for part in p:
            holders[part] = holders.get(part, 0) + 1

    def weight(found: set[str]) -> float:
        return sum(math.log(len(parts) / holders[p]) for p in found)

    out = {}
    for a, b in combinations(sorted(parts), 2):
        whole = weight(parts[a] | parts[b])
        if whole and weight(parts[a] & parts[b]) / whole >= least:
            out[a, b] = weight(parts[a] & parts[b]) / whole
    return out


@pytest.mark.parametrize("least", [0.4, 0.7])
def test_pairs_equal_those_of_all_names(spark, least):
    dice = random.Random(5)
    heads, tails = ["Altona", "Berg", "Corvin", "Delmare", "Estuary"], ["Pharma", "Pharma Inc.", "Pharmaceuticals", "University Hospital", "Univ. Hospital"]
    names = [f"{h} {t}" for h in heads for t in tails]
    for name in list(names):
        at = dice.randrange(len(name))
        names.append(name[:at] + dice.choice("aeiou ") + name[at + 1 :])
    names += [None, "", "ab", "A.B", "  berg,  PHARMA ", "Ünal Klinik", "Ünal Kliník"]
    found = similar_names(spark.createDataFrame([(n,) for n in names], "name string"), least)
    got = {(r.name_a, r.name_b): r.similarity for r in found.collect()}
    want = _every_pair(names, least)
    assert len(want) > 5
    assert got == pytest.approx(want)


def test_few_or_no_names_have_no_pairs(spark):
    assert similar_names(spark.createDataFrame([], "name string")).count() == 0
    assert similar_names(spark.createDataFrame([("one name",), ("One  Name",)], "name string")).count() == 0
