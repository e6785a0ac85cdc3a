"""Merkle manifests against trees built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trialspark.llm import jobs, manifest

ROW = "doc_id long, source string, lang string, n_chars long, text string"


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and per node the siblings on its left and right on each level."""
    places, steps = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for leaf, place in enumerate(places):
            run, at = runs[place // 3], place % 3
            steps[leaf].append(("".join(run[:at]), "".join(run[at + 1 :])))
            places[leaf] = place // 3
        nodes = [_digest(*run) for run in runs]
    return nodes[0], steps


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_witnesses_equal_those_of_whole_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "a": 31, "b": 3, "z": 10, "é": 4}
    rows = [(i, source) for source, size in sizes.items() for i in range(size)]
    leaves = spark.createDataFrame(rows[::-1], "doc_id long, source string").withColumn("leaf", manifest.row_digest(["doc_id", "source"]))
    got = {(r.doc_id, r.source): r for r in manifest.with_witnesses(leaves).collect()}

    def leaf(i: int, source: str | None) -> str:
        return _digest(f"{len(str(i))}:{i}", "-" if source is None else f"{len(source.encode())}:{source}")

    trees = {source: _tree([leaf(i, source) for i in range(size)]) for source, size in sizes.items()}
    root, top = _tree([subroot for subroot, _ in trees.values()])
    assert len(got) == len(rows)
    for (source, (subroot, steps)), above in zip(trees.items(), top, strict=True):
        for i, below in enumerate(steps):
            row = got[i, source]
            assert (row.subroot, row.root) == (subroot, root)
            assert [tuple(s) for s in row.witness] == below + above


def test_a_changed_row_leads_to_another_root(spark):
    leaves = spark.createDataFrame([(i, "s", i % 4) for i in range(20)], "doc_id long, source string, n int")
    leaves = leaves.withColumn("leaf", manifest.row_digest(["doc_id", "n"])).withColumn("other", manifest.row_digest(["doc_id", F.col("n") + 1]))
    found = manifest.with_witnesses(leaves)
    assert found.where(manifest.folded_root("leaf", "witness") != F.col("root")).isEmpty()
    assert found.where(manifest.folded_root("other", "witness") == F.col("root")).isEmpty()


def test_odd_rows_are_leaves_too(spark):
    rows = [(None, None, 1), (None, None, 1), (7, None, 2), (7, None, 3), (7, "s", 3)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, root int")
    leaves = leaves.withColumn("leaf", manifest.row_digest(["doc_id", "root"])).withColumns({"tree": F.lit("t"), "tie": F.lit(1), "place": F.lit(2)})
    found = manifest.with_witnesses(leaves)
    assert found.columns == ["doc_id", "source", "leaf", "tree", "tie", "place", "subroot", "root", "witness"]
    assert found.count() == 5
    assert found.where(manifest.folded_root("leaf", "witness") != F.col("root")).isEmpty()
    assert manifest.with_witnesses(leaves.limit(0)).count() == 0


def test_documents_without_line_breaks_stay_verified(spark, scratch_dir):
    # Texts made up for the test; line breaks go where the key's checksum is even.
    texts = ["one\ntwo", None, "", "plain", "x" * 300_000 + "\n"] * 4
    rows = [(i, None if i % 3 else "web", None, len(t or ""), t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, ROW).write.parquet(f"{scratch_dir}/documents.parquet")
    got = jobs.verify_manifest(spark, scratch_dir).withColumn("even", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.verified == (not row.even or "\n" not in (texts[row.doc_id] or ""))
        assert row.verified == (row.folded_root == row.root)
