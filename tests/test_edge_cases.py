"""Edge cases of reports and comparisons on small invented tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trialspark.functions.predicates import not_in
from trialspark.operators.audits import audit_duplicate_keys, audit_duplicate_records, audit_orphans, audit_referential_integrity
from trialspark.plans import cross_dataset, reports

STUDY = "nct_number string, overall_status string, enrollment bigint, condition string, phase string, lead_sponsor_agency string, lead_sponsor_agency_class string, serialid bigint"
COHORT = "nct_number string, sponsor string, condition string"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_not_in_follows_sql_null_semantics(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    with_null = spark.createDataFrame([("a",), (None,)], "v string")
    without_null = spark.createDataFrame([("a",)], "v string")
    empty = spark.createDataFrame([], "v string")
    assert not_in(df, "x", with_null).count() == 0
    assert _rows(not_in(df, "x", without_null)) == Counter([("b",)])
    assert _rows(not_in(df, "x", empty)) == Counter([("a",), ("b",), (None,)])


def test_enrollment_outlier_drops_sponsor_in_registry_only(spark):
    studies = spark.createDataFrame(
        [
            ("NCT1", "Completed", 10, None, None, "Big Co", "Industry", 1),
            ("NCT2", "Completed", 75001, None, None, "Big Co", "Industry", 2),
            ("NCT3", "Completed", 40, None, None, "Small Co", "Other", 3),
            ("NCT4", "Completed", 60, None, None, "Cohort Co", "Industry", 4),
            ("NCT5", "Completed", 80000, None, None, "Cohort Co", "Industry", 5),
        ],
        STUDY,
    )
    cohort = spark.createDataFrame([("NCT4", "Cohort Co", None)], COHORT)
    got = {r["dataset"]: tuple(r)[1:] for r in cross_dataset.compare_enrollment(studies, cohort).collect()}
    assert got["clinical studies main"] == (40, 40, 40.0)
    assert got["cohort"] == (60, 60, 60.0)


def test_null_cohort_sponsor_empties_registry_branch(spark):
    studies = spark.createDataFrame([("NCT1", "Completed", 10, None, None, "A", "Other", 1)], STUDY)
    cohort = spark.createDataFrame([("NCT9", None, None)], COHORT)
    rows = cross_dataset.compare_enrollment(studies, cohort).collect()
    assert len(rows) == 2
    registry = [r for r in rows if r["dataset"] == "clinical studies main"][0]
    assert registry["min_enrollment"] is None and registry["avg_enrollment"] is None


def test_empty_tables_give_two_null_rows_and_no_groups(spark):
    studies = spark.createDataFrame([], STUDY)
    cohort = spark.createDataFrame([], COHORT)
    rows = cross_dataset.compare_enrollment(studies, cohort).collect()
    assert len(rows) == 2 and all(r["min_enrollment"] is None for r in rows)
    assert cross_dataset.compare_status_share(studies, cohort).count() == 0
    assert cross_dataset.compare_top_conditions(studies, cohort).count() == 0


def test_status_at_exactly_threshold_is_excluded(spark):
    rows = [(f"NCT{i}", "Suspended" if i == 0 else "Completed", 1, None, None, "A", "Other", i) for i in range(50)]
    studies = spark.createDataFrame(rows, STUDY)
    cohort = spark.createDataFrame([("NCT0", "A", None), ("NCT1", "A", None)], COHORT)
    got = {(r["dataset"], r["overall_status"]) for r in cross_dataset.compare_status_share(studies, cohort).collect()}
    assert got == {("clinical studies main", "Completed"), ("cohort", "Completed")}


def test_top_conditions_tie_goes_to_smaller_name_and_null_never_matches(spark):
    cohort_rows = [(f"C{i}", "S", f"Cond {i:02d}") for i in range(11)] + [("N1", "S", None), ("N2", "S", None)]
    cohort = spark.createDataFrame(cohort_rows, COHORT)
    studies = spark.createDataFrame(
        [("NCT1", "Completed", 1, "Cond 09", None, "S", "Other", 1), ("NCT2", "Completed", 1, None, None, "S", "Other", 2)],
        STUDY,
    )
    out = cross_dataset.compare_top_conditions(studies, cohort).collect()
    cohort_conditions = [r["condition"] for r in out if r["dataset"] == "cohort"]
    assert len(cohort_conditions) == 10 and None in cohort_conditions
    assert "Cond 09" not in cohort_conditions and "Cond 08" in cohort_conditions
    assert [r for r in out if r["dataset"] == "clinical studies main"] == []


def test_crosstab_has_zero_cells_and_no_fifth_class(spark):
    studies = spark.createDataFrame(
        [("NCT1", None, None, None, None, None, "NIH", 1), ("NCT2", None, None, None, None, None, "Individual", 2)], STUDY
    )
    eligibility = spark.createDataFrame([("NCT1", "Female"), ("NCT2", "Male")], "nct_number string, eligibility_gender string")
    assert [tuple(r) for r in reports.gender_by_sponsor_class(studies, eligibility).collect()] == [("NIH", 0, 1, 0)]


def test_null_safety_flags_are_in_neither_report(spark):
    results = spark.createDataFrame([("NCT1", "Primary", None), ("NCT2", "Primary", True)], "nct_number string, type string, safety_issue boolean")
    assert [tuple(r) for r in reports.safety_issues_by_type(results).collect()] == [("Primary", 1)]
    assert reports.non_safety_issues_by_type(results).count() == 0


def test_drug_filter_applies_after_curation(spark):
    studies = spark.createDataFrame([("NCT1", "Completed", 1, None, None, "A", "Other", 1)], STUDY)
    from trialspark.operators.curation import curate_table

    interventions = spark.createDataFrame(
        [("NCT1", "Device", "x", None, 1), ("NCT1", "Drug", "y", None, 2)],
        "nct_number string, intervention_type string, intervention_name string, arm_group_label string, serialid bigint",
    )
    assert reports.drug_studies(studies, curate_table(interventions, "interventions")).count() == 0


def test_safety_in_both_needs_the_secondary_table(spark):
    studies = spark.createDataFrame([("NCT1", "Completed", 1, None, None, "A", "Other", 1)], STUDY)
    outcome = "nct_number string, safety_issue boolean"
    primary = spark.createDataFrame([("NCT1", True)], outcome)
    secondary = spark.createDataFrame([("NCT1", False)], outcome)
    assert reports.safety_in_both_outcomes(studies, primary, secondary).count() == 0


def test_null_keys_in_audits(spark):
    children = spark.createDataFrame([(None, 1), (None, 2), ("NCT1", 3)], "nct_number string, serialid bigint")
    parent = spark.createDataFrame([("NCT1",)], "nct_number string")
    dupes = audit_duplicate_keys([("kids", "nct_number", children, "nct_number")]).collect()
    assert [(r["key_value"], r["occurrences"]) for r in dupes] == [(None, 2)]
    records = audit_duplicate_records(children.select("nct_number"), ["nct_number"]).collect()
    assert records == []
    orphans = audit_orphans(parent, {"kids": children}).collect()
    assert [tuple(r) for r in orphans] == [("kids", 2)]


def test_clean_and_empty_children_keep_zero_rows(spark):
    parent = spark.createDataFrame([("NCT1",)], "nct_number string")
    clean = spark.createDataFrame([("NCT1",)], "nct_number string")
    empty = spark.createDataFrame([], "nct_number string")
    got = {r["table_name"]: (r["child_rows"], r["orphan_rows"]) for r in audit_referential_integrity(
        spark, parent, {"clean": (clean, "nct_number"), "empty": (empty, "nct_number")}
    ).collect()}
    assert got == {"clean": (1, 0), "empty": (0, 0)}


def test_listing_cut_keeps_ties_and_matches_the_full_join(spark):
    from trialspark.plans.previews import leading_rows, list_drug_collaborators

    rows = spark.createDataFrame([(None,), (1,), (2,), (2,), (3,)], "s bigint")
    assert sorted((r.s is None, r.s) for r in leading_rows(rows, "s", 3).collect()) == [
        (False, 1), (False, 2), (False, 2), (True, None)
    ]
    interventions = spark.createDataFrame(
        [(f"NCT{i % 3}", "Drug", f"Agent {i}", None, i) for i in range(20)] + [("NCT9", "Device", "x", None, 0)],
        "nct_number string, intervention_type string, intervention_name string, arm_group_label string, serialid bigint",
    )
    collaborators = spark.createDataFrame(
        [("NCT0", f"Org {j}", "Other", j) for j in range(5)] + [("NCT1", "Org X", None, 9)],
        "nct_number string, collaborator_agency string, collaborator_agency_class string, serialid bigint",
    )
    got = [tuple(r) for r in list_drug_collaborators(interventions, collaborators).collect()]
    pairs = []
    for key, kind, name, _, serial in interventions.collect():
        if kind != "Drug":
            continue
        partners = [c for c in collaborators.collect() if c[0] == key] or [(key, None, None, None)]
        for c in partners:
            pairs.append(((serial, key, kind, name, c[1] or "", c[2] or ""), (key, kind, name, c[1], c[2])))
    expected = [row for _, row in sorted(pairs, key=lambda p: (p[0][0], p[0][1], p[0][2], p[0][3], p[1][3] is not None, p[0][4], p[1][4] is not None, p[0][5]))[:12]]
    assert got == expected


_values = st.lists(st.sampled_from(["a", "b", "c", None]), max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=_values, right=_values)
def test_not_in_matches_sql_on_random_inputs(spark, left, right):
    import duckdb

    con = duckdb.connect()
    con.execute("CREATE TABLE l (x VARCHAR)")
    con.execute("CREATE TABLE r (v VARCHAR)")
    if left:
        con.executemany("INSERT INTO l VALUES (?)", [(x,) for x in left])
    if right:
        con.executemany("INSERT INTO r VALUES (?)", [(v,) for v in right])
    expected = Counter(row[0] for row in con.execute("SELECT x FROM l WHERE x NOT IN (SELECT v FROM r)").fetchall())
    df = spark.createDataFrame([(x,) for x in left], "x string")
    values = spark.createDataFrame([(v,) for v in right], "v string")
    got = Counter(r.x for r in not_in(df, "x", values).collect())
    assert got == expected
