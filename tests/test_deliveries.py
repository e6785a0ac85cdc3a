"""New deliveries, counts that follow them, quarantined rows and frozen releases, on small made-up tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from trialspark.operators.curation import curate_table
from trialspark.operators.live_counts import LiveCounts
from trialspark.operators.merge import MergedTable
from trialspark.plans import quarantine
from trialspark.plans.deliveries import apply_delivery
from trialspark.plans.refresh import freeze_release
from trialspark.sources.catalog import Warehouse
from trialspark.tables import MODELED, STAGED_TABLES, modeled_schema, staged_schema

PARTNERS = "collaborators"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _partners(spark, rows):
    """``(nct_number, agency, class, serialid)`` as staged rows."""
    return spark.createDataFrame([(k, a, c, s, s) for k, a, c, s in rows], staged_schema(PARTNERS))


def _warehouse(spark, folder, run):
    return Warehouse(spark, root=os.path.join(folder, "wh"), layers={layer: f"{layer}_{run}" for layer in ("curated", "reporting", "checked", "quarantine")})


def test_a_delivery_lists_what_it_changed(spark, scratch_dir):
    warehouse = _warehouse(spark, scratch_dir, "delivery")
    old = _partners(spark, [("N1", "A", "Other", 1), ("N2", "B", "Other", 2), ("N3", "C", None, 3), ("N4", "D", None, 4), (None, "E", None, 5)])
    new = _partners(spark, [("N1", "A", "Other", 1), ("N1", "Z", "Other", 9), ("N2", "B", None, 2), ("N4", "D", None, 4), (None, "F", None, 5), ("N5", "G", None, 6)])
    assert _rows(apply_delivery(warehouse, {PARTNERS: old}).select("nct_number", "change")) == Counter([(k, "added") for k in ("N1", "N2", "N3", "N4", None)])
    changed = {(PARTNERS, "N2", "changed"), (PARTNERS, "N3", "removed"), (PARTNERS, None, "changed"), (PARTNERS, "N5", "added")}
    assert _rows(apply_delivery(warehouse, {PARTNERS: new})) == Counter(changed)
    assert _rows(warehouse.table("curated", PARTNERS)) == _rows(curate_table(new.select(*MODELED[PARTNERS].output_columns), PARTNERS))
    assert apply_delivery(warehouse, {PARTNERS: new}).count() == 0


def test_a_delivery_compares_with_merged_batches_too(spark, scratch_dir):
    warehouse = _warehouse(spark, scratch_dir, "delivery_merged")
    first, both = [("N1", "A", None, 1)], [("N1", "A", None, 1), ("N2", "B", None, 2)]
    apply_delivery(warehouse, {PARTNERS: _partners(spark, first)})
    MergedTable(warehouse, PARTNERS).merge(_partners(spark, both))
    assert apply_delivery(warehouse, {PARTNERS: _partners(spark, both)}).count() == 0
    assert apply_delivery(warehouse, {PARTNERS: _partners(spark, first)}).collect()[0].change == "removed"
    assert MergedTable(warehouse, PARTNERS).read().count() == 1


def test_counts_follow_replaced_rows(spark, scratch_dir):
    table = MergedTable(_warehouse(spark, scratch_dir, "counts"), PARTNERS)
    counts = LiveCounts(table, ["collaborator_agency_class"])
    batches = [
        [("N1", "A", "Other", 5), ("N2", "B", "Other", 6), (None, "C", None, 7)],
        [("N1", "A", "NIH", 4), ("N3", "D", "NIH", 8), ("N2", "B", "NIH", 9)],
        [],
        [("N2", "B", "NIH", 1)],
    ]
    for number, batch in enumerate(batches):
        for _ in range(2):
            counts.deliver(_partners(spark, batch), number)
    assert _rows(counts.after_each_delivery()) == Counter(
        [(0, "Other", 2), (0, None, 1), *[(n, c, k) for n in (1, 2) for c, k in (("Other", 1), ("NIH", 2), (None, 1))], (3, "NIH", 3), (3, None, 1)]
    )
    assert table.read().count() == 4


def test_a_delivery_repeated_after_its_changes_were_stored_counts_once(spark, scratch_dir, monkeypatch):
    table = MergedTable(_warehouse(spark, scratch_dir, "counts_failed"), PARTNERS)
    counts = LiveCounts(table, ["collaborator_agency_class"])
    batch = _partners(spark, [("N1", "A", "Other", 5)])

    def fail(rows):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(table, "merge", fail)
        with pytest.raises(OSError):
            counts.deliver(batch, 0)
    counts.deliver(batch, 0)
    assert _rows(counts.after_each_delivery()) == Counter([(0, "Other", 1)])


def test_checked_and_quarantined_rows_together_are_the_staged_rows(spark, scratch_dir):
    warehouse = _warehouse(spark, scratch_dir, "quarantine")
    studies = spark.createDataFrame([("N1",), ("N1",)], "nct_number string")
    partners = _partners(spark, [("N1", "A", None, 1), ("N1", "A", None, 1), ("n1", "B", None, 2), ("N9", "C", None, 3), ("N9", "C", None, 3), (None, "D", None, 4)])
    for _ in range(2):
        found = quarantine.quarantine_orphans(warehouse, studies, {PARTNERS: partners, "contacts": partners.limit(0)})
        assert _rows(found) == Counter(
            [(PARTNERS, 2, "n1", "unknown study", 1), (PARTNERS, 3, "N9", "unknown study", 2), (PARTNERS, 4, None, "no number", 1)]
        )
    kept, aside = (warehouse.table(layer, PARTNERS) for layer in ("checked", "quarantine"))
    assert _rows(kept.unionByName(aside.drop("reason"))) == _rows(partners)
    assert kept.columns == partners.columns and kept.count() == 2


def test_the_registered_numbers_are_not_broadcast_for_every_table(spark, scratch_dir, monkeypatch):
    plans = []
    replace = Warehouse.replace

    def record(self, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return replace(self, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "replace", record)
    studies = spark.createDataFrame([("N1",)], "nct_number string")
    partners = _partners(spark, [("N1", "A", None, 1), ("N9", "B", None, 2)])
    quarantine.quarantine_orphans(_warehouse(spark, scratch_dir, "sorted"), studies, {PARTNERS: partners})
    assert len(plans) == 2 and all("SortMergeJoin" in plan and "Broadcast" not in plan for plan in plans)


def test_a_release_is_never_overwritten(spark, scratch_dir):
    warehouse = _warehouse(spark, scratch_dir, "release")
    extracts = {t: spark.createDataFrame([], staged_schema(t)) for t in STAGED_TABLES}
    extracts[PARTNERS] = _partners(spark, [("N1", "A", None, 1)])
    counts = {r.table_name: r.row_count for r in freeze_release(warehouse, "test_2020", extracts).collect()}
    assert len(counts) == 14 and counts[PARTNERS] == 1
    with pytest.raises(ValueError, match="already exists"):
        freeze_release(warehouse, "test_2020", {**extracts, PARTNERS: _partners(spark, [])})
    assert warehouse.table("release_test_2020", PARTNERS).schema == modeled_schema(PARTNERS)
    assert warehouse.table("release_test_2020", PARTNERS).count() == 1
