"""Columns of the caller survive, whatever names operators need for themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from trialspark.llm.columns import free_names
from trialspark.llm.licenses import scan_licenses
from trialspark.llm.packing import pack_pieces
from trialspark.llm.url_filter import BLOCK, UrlRule, judge_urls


def _with(table, *names):
    return table.withColumns({name: F.lit(name) for name in names})


def test_free_names_differ_from_all_columns_in_any_case(spark):
    table = spark.createDataFrame([(1, 2)], "Row int, row_ int")
    assert free_names(table, "row", "other") == ["row__", "other"]


def test_clashing_columns_come_back(spark):
    texts = [("a/x.txt", "Released under the MIT License."), ("a/y.txt", "plain words"), ("b/z.txt", None)]
    files = _with(spark.createDataFrame(texts, "path string, text string"), "place", "folder", "own", "grant")
    found = scan_licenses(files, templates={"MIT": ["released under the mit license"]}, texts={})
    assert found.columns == [*files.columns, "license", "similarity", "license_path"]
    assert {(r["path"], r["folder"], r["license"]) for r in found.collect()} == {("a/x.txt", "folder", "MIT"), ("a/y.txt", "folder", None), ("b/z.txt", "folder", None)}

    pages = _with(spark.createDataFrame([("http://a.net/x",)], "url string"), "place", "judged")
    row = judge_urls(pages, [UrlRule("net/", BLOCK)]).first()
    assert (row["place"], row["judged"], row["verdict"]) == ("place", "judged", BLOCK)

    pieces = _with(spark.createDataFrame([(5,), (7,)], "length int"), "group")
    assert [r["group"] for r in pack_pieces(pieces, groups=1).collect()] == ["group", "group"]
