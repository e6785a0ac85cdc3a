"""URL rules, licences and vector searches against plain versions on made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialspark.llm.exact_search import top_inner_products
from trialspark.llm.graph_search import nearest_neighbours
from trialspark.llm.jobs import SITE_RULES
from trialspark.llm.licenses import full_texts, scan_licenses
from trialspark.llm.url_filter import BLOCK, TRACKING_RULES, UrlRule, judge_urls


def test_longest_site_rule_decides_then_patterns(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://m.example.com/de/x#y": ("m.example.com", "/de/x", "example.com/de/", "block"),
        "ftp://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://ads.x.org/en/": ("ads.x.org", "/en/", None, "block"),
        "http://x.org/banner/9/click": ("x.org", "/banner/9/click", None, "block"),
        "no scheme/net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "x") for u in [*cases, None, None]], "url string, rule string")
    found = judge_urls(rows, SITE_RULES + TRACKING_RULES).select("url", "host", "path", "rule", "verdict").collect()
    assert len(found) == len(cases) + 2
    for r in found:
        assert tuple(r)[1:] == cases.get(r["url"], ("", "", None, "allow")), r


def test_rules_match_a_scan_of_all_rules(spark):
    rules = [UrlRule(f"h{i % 7}.org/{'p' * (i % 4)}", BLOCK) for i in range(40)] + [UrlRule("q*", BLOCK, site=False)]
    urls = [f"http://s.h{i % 9}.org/{'p' * (i % 5)}/{'q' if i % 3 else 'z'}{i}" for i in range(200)]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    for r in judge_urls(rows, rules).collect():
        fits = [x for x in rules if x.regex().match(r["host"] + r["path"])]
        best = max((x.text for x in fits if x.site), key=len, default=None)
        assert r["rule"] == best and r["verdict"] == (BLOCK if fits else "allow")
    assert judge_urls(rows.limit(0), rules).count() == 0


def test_licences_come_from_the_text_or_the_nearest_folder_above(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = {
        "LICENSE": mit, "a/b/COPYING": f"Terms\n{gpl}\n", "a/x.py": "plain words", "a/b/c/y.py": "more words\nand lines",
        "a/b/c/own.py": f"code code\n{mit}\nrest", "z.txt": "", "a/b/none.py": None, "ab/deep/er/q": "License of nothing at all in the text",
    }
    rows = [(p, t, "old") for p, t in files.items()] + [(None, mit, "old"), ("z.txt", "", "old")]
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string, license string")).collect()
    assert len(found) == len(rows)
    named = {r["path"]: (r["license"], r["license_path"]) for r in found}
    assert named["a/x.py"] == named["z.txt"] == named["ab/deep/er/q"] == ("MIT", "LICENSE")
    assert named["a/b/c/y.py"] == named["a/b/none.py"] == ("GPL-3.0", "a/b/COPYING")
    assert named["a/b/c/own.py"] == ("MIT", "a/b/c/own.py") and named[None] == (None, None)
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_ordinary_words_around_a_statement_weigh_little(spark):
    said = {
        "a": ("It was released under the MIT License.", "MIT"),
        "b": ("It is licensed under the Apache License, Version 2.0, as it was and by that", "Apache-2.0"),
    }
    plain = [(f"p{i}", f"it was as it is and by that under the {i}", None) for i in range(2000)]
    rows = spark.createDataFrame([(p, t, name) for p, (t, name) in said.items()] + plain, "path string, text string, expected string")
    found = scan_licenses(rows)
    assert found.where("not license <=> expected").count() == 0
    assert found.where("similarity > 0.9").count() == 2


def test_full_texts_and_versions_of_licences(spark):
    texts = full_texts()
    files = {f"{name}/LICENSE": (f"Copyright 2020 Some One\n\n{text}", name) for name, text in texts.items()}
    files |= {f"{name}/src/a.py": ("plain words", name) for name in texts}
    body = texts["BSD-3-Clause"]
    files["body/COPYING"] = (body[body.index("Redistribution") :], "BSD-3-Clause")
    files["two.txt"] = ("GNU General Public License, version 2", "GPL-2.0")
    files["three.txt"] = ("GNU General Public License, version 3", "GPL-3.0")
    files["other/LICENSE"] = ("You may read this text and copy the parts of it that you like, for the use of all.", None)
    plain = [(f"p{i}", f"it was as it is and by that of the {i}", None) for i in range(500)]
    rows = spark.createDataFrame([(p, t, name) for p, (t, name) in files.items()] + plain, "path string, text string, expected string")
    assert [tuple(r) for r in scan_licenses(rows).where("not license <=> expected").select("path", "license").collect()] == []


def _vectors(spark, values: list):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(values)], "vec_id long, embedding array<float>, score int")


def _odd_vectors(n: int) -> list:
    rng = np.random.default_rng(2)
    crowd = rng.normal(size=16)
    values = [(crowd + 0.01 * rng.normal(size=16) if i % 3 else rng.normal(size=16)).astype(np.float32).tolist() for i in range(n)]
    values[30:36] = [values[29]] * 6
    values[7], values[8], values[9], values[10] = None, [math.nan] * 16, [None] * 16, [math.inf] + [0.0] * 15
    return values


def _usable(values: list) -> dict[int, np.ndarray]:
    return {i: np.array(v, float) for i, v in enumerate(values) if v and None not in v and np.isfinite(v).all()}


def test_inner_products_equal_brute_force_with_ties(spark):
    values = _odd_vectors(700)
    table = _vectors(spark, values)
    found = top_inner_products(table, table.where("vec_id % 20 = 0"), k=20, candidates_per_shard=150, queries_per_copy=9)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    whole = {i: np.floor(64 * v).astype(int) for i, v in _usable(values).items()}
    expected = {}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == expected


def test_neighbours_reach_the_promised_recall_with_exact_scores(spark):
    values = _odd_vectors(1500)
    values[40] = [0.0] * 16
    table = _vectors(spark, values)
    found = nearest_neighbours(table, table.where("vec_id % 10 = 0"), candidates_per_shard=600).collect()
    units = {i: v / np.linalg.norm(v) for i, v in _usable(values).items() if v.any()}
    hits = total = 0
    for q in (i for i in units if i % 10 == 0):
        exact = {i: float(units[q] @ v) for i, v in units.items() if i != q}
        fifth = sorted(exact.values())[-5]
        mine = [r for r in found if r["query_id"] == q]
        assert len(mine) == 5 and all(r["score"] == pytest.approx(exact[r["vec_id"]], abs=1e-12) for r in mine)
        hits += sum(r["score"] >= fifth - 1e-12 for r in mine)
        total += 5
    assert hits / total >= 0.9


def test_searches_of_few_or_no_vectors(spark):
    few = _vectors(spark, [[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]])
    for search in (top_inner_products, nearest_neighbours):
        assert [r["vec_id"] for r in search(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [1, 2]
        assert search(few.limit(0), few).count() == search(few, few.where(F.lit(False))).count() == 0


def test_searches_are_the_same_in_small_batches_and_with_vectors_of_other_lengths(spark):
    rng = np.random.default_rng(5)
    table = _vectors(spark, [rng.integers(-9, 9, 3 + i % 2).astype(float).tolist() for i in range(200)])
    asked = table.where("vec_id % 20 = 0")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    for search in (top_inner_products, nearest_neighbours):
        found = []
        for batch in ("7", "10000"):
            spark.conf.set(setting, batch)
            try:
                found.append(sorted((r["query_id"], r["rank"], r["score"]) for r in search(table, asked, k=5, candidates_per_shard=90).collect()))
            finally:
                spark.conf.set(setting, before)
        assert len(found[0]) == 50
        assert np.allclose(found[0], found[1], atol=1e-12)
