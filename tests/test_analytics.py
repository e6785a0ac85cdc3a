"""Analytics without exact SQL: sketches within their error bounds, components
against a brute-force union-find, and the termination model's held-out quality."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import duckdb_over
from trialspark.jobs import analytics as jobs
from trialspark.operators.components import collaborator_components, connected_components
from trialspark.operators.termination import area_under_roc


def test_distinct_facilities_within_five_percent(spark, sf001):
    got = {r["facility_country"]: r for r in jobs.approx_distinct_facilities_by_country(spark, sf001).collect()}
    con = duckdb_over(sf001)
    exact = con.execute(
        "SELECT facility_country, count(DISTINCT facility_name), count(*) FROM locations GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for country, distinct, rows in exact:
        row = got[country]
        assert row["rows_exact"] == rows
        assert abs(row["facilities_estimate"] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_enrollment_quantiles_within_rank_bound(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {r["overall_status"]: r for r in jobs.approx_enrollment_quantiles(spark, folder).collect()}
    con = duckdb_over(folder)
    groups = con.execute(
        """
        SELECT overall_status, list(enrollment ORDER BY enrollment) FROM (
            SELECT * FROM clinical_studies_main
            QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1)
        WHERE enrollment IS NOT NULL GROUP BY 1
        """
    ).fetchall()
    assert len(got) == len(groups)
    for status, values in groups:
        row = got[status]
        n = len(values)
        assert row["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert row[name] in allowed, (status, name, row[name])


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_collaborator_components_match_union_find(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    con = duckdb_over(folder)
    sponsors = con.execute(
        """SELECT nct_number, lead_sponsor_agency FROM clinical_studies_main
           QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1"""
    ).fetchall()
    partners = con.execute("SELECT nct_number, collaborator_agency FROM collaborators").fetchall()
    nodes = {o for _, o in sponsors + partners if o is not None}
    by_study = {}
    for key, org in sponsors + partners:
        if key is not None and org is not None:
            by_study.setdefault(key, set()).add(org)
    links = [(a, b) for orgs in by_study.values() for a in orgs for b in orgs if a < b]
    expected = _union_find(nodes, links)
    got = {r["organization"]: (r["component"], r["component_size"]) for r in jobs.collaborator_components(spark, folder).collect()}
    assert got == expected


def test_components_on_a_chain_and_isolated_vertex(spark):
    # A long chain needs several rounds; the isolated vertex keeps its own label.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    vertices = spark.createDataFrame([(f"n{i:03d}",) for i in range(41)] + [("zz",)], "id string")
    edges = spark.createDataFrame(chain, "a string, b string")
    got = dict(connected_components(vertices, edges).collect())
    assert got["zz"] == "zz"
    assert {v for k, v in got.items() if k != "zz"} == {"n000"}


def test_components_link_collaborators_of_missing_studies(spark):
    # Made-up organizations: two partners of a study absent from the study table still link.
    studies = spark.createDataFrame(
        [("NCT1", "Org B"), ("NCT2", "Org D"), ("NCT3", None)],
        "nct_number string, lead_sponsor_agency string",
    )
    collaborators = spark.createDataFrame(
        [("NCT1", "Org C"), ("NCT9", "Org E"), ("NCT9", "Org F"), (None, "Org G"), (None, "Org H"), ("NCT3", None)],
        "nct_number string, collaborator_agency string",
    )
    got = {r[0]: (r[1], r[2]) for r in collaborator_components(studies, collaborators).collect()}
    assert got == {
        "Org B": ("Org B", 2),
        "Org C": ("Org B", 2),
        "Org D": ("Org D", 1),
        "Org E": ("Org E", 2),
        "Org F": ("Org E", 2),
        "Org G": ("Org G", 1),
        "Org H": ("Org H", 1),
    }


def test_termination_model_beats_chance_on_held_out_studies(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = jobs.predict_termination(spark, folder)
    rows = scored.collect()
    assert len(rows) >= 200
    assert all(r["nct_number"][-1] in "01" for r in rows)
    assert all(0.0 <= r["terminated_probability"] <= 1.0 for r in rows)
    assert scored.select("nct_number").distinct().count() == len(rows)
    assert area_under_roc(scored) >= 0.60


def test_duplicate_records_by_table_matches_each_table(spark, sf001):
    import json

    from trialspark.jobs import audits as audit_jobs
    from trialspark.jobs.common import modeled
    from trialspark.operators.audits import audit_duplicate_records
    from trialspark.tables import KEY, MODELED

    combined = audit_jobs.audit_duplicate_records_by_table(spark, sf001).collect()
    tables = {r.table_name for r in combined}
    assert "locations" in tables and "cohort_trials" not in tables
    for name in tables:
        columns = (KEY,) + MODELED[name].natural_key
        expected = [(tuple(r[c] for c in columns), r.occurrences) for r in audit_duplicate_records(modeled(spark, sf001, name), columns).collect()]
        got = [(tuple(json.loads(r.natural_key)[c] for c in columns), r.occurrences) for r in combined if r.table_name == name]
        normal = lambda pairs: sorted((tuple(str(v) for v in key), n) for key, n in pairs)
        assert normal(got) == normal(expected), name
