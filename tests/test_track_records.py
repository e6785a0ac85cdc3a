"""Drugs, organizations, places, publications and revisions, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trialspark.operators.audits import audit_curated_unique
from trialspark.plans import overviews, track_records

STUDIES = "nct_number string, overall_status string, phase string, start_date date, completion_date date, lead_sponsor_agency string, lead_sponsor_agency_class string"
CITATIONS = "nct_number string, citation string, pmid bigint"


def _studies(spark):
    day = dt.date
    return spark.createDataFrame(
        [
            ("N1", "Completed", "Phase 1", day(2001, 1, 1), day(2003, 5, 5), "Big Co", "Industry"),
            ("N2", "Terminated", None, day(2002, 1, 1), day(2003, 6, 6), "big  co ", "Industry"),
            ("N3", "Completed", None, None, day(2003, 7, 7), None, None),
        ],
        STUDIES,
    )


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_a_drug_is_new_once_whatever_its_spelling(spark):
    drugs = spark.createDataFrame(
        [("N1", "Drug", "Abc"), ("N1", "Drug", " PLACEBO"), ("N2", "drug", " abc "), ("N2", "Drug", "X  Y"), ("N2", "Device", "Z"), ("N3", "Drug", "Q"), ("N1", "Drug", " ")],
        "nct_number string, intervention_type string, intervention_name string",
    )
    cohort = spark.createDataFrame([("Big Co",), (None,)], "sponsor string")
    assert _rows(track_records.drug_innovation_trend(_studies(spark), drugs, cohort)) == {(2001, 1, 1, 1), (2002, 2, 1, 0)}


def test_an_organization_that_leads_and_supports_a_study_counts_it_once(spark):
    partners = spark.createDataFrame([("N1", "BIG CO"), ("N1", "BIG CO"), ("N3", "Aid"), ("N9", "Aid x"), ("N2", " ")], "nct_number string, collaborator_agency string")
    got = _rows(track_records.organization_track_record(_studies(spark), partners))
    assert got == {("big co", 3, 2, 1, 1, 1, 0.5), ("aid", 1, 0, 1, 1, 0, 1.0)}


def test_a_study_counts_once_in_a_city(spark):
    sites = spark.createDataFrame([("N1", "F", "Lyon"), ("N1", "F", "Lyon"), ("N2", "F", "Lyon"), ("N3", None, None), ("N9", "F", "Nice")], "nct_number string, facility_country string, facility_city string")
    assert _rows(track_records.location_success(_studies(spark), sites)) == {("F", "Lyon", 2, 1, 1, 0.5), (None, None, 1, 1, 0, 1.0)}


def test_an_empty_citation_publishes_nothing(spark):
    results = spark.createDataFrame([("N1",), ("N1",)], "nct_number string")
    publications = spark.createDataFrame([("N1", "A", None), ("N3", None, None)], CITATIONS)
    got = _rows(track_records.unreported_results(_studies(spark), results, publications))
    assert got == {(2003, "Industry", 1, 1, 1, 0, 0.0), (2003, None, 1, 0, 0, 1, 1.0)}


def test_missing_pubmed_ids_come_from_equal_citations(spark):
    stock = "This study has not been published in the scientific literature."
    references = spark.createDataFrame([("N1", "A  b", None), ("N2", "a B", 7), ("N2", "A b", 5), ("N3", "C", None), ("N3", stock, 9), (None, "C", None), ("N1", " ", None)], CITATIONS)
    results = spark.createDataFrame([("N1", "c ", None), ("N4", None, 7)], CITATIONS)
    assert _rows(overviews.publication_catalogue(references, results)) == {(5, "A  b", 2, 0), (7, "a B", 1, 1), (None, "C", 1, 1)}


def test_revisions_follow_serial_ids_over_blocks(spark):
    listings = spark.createDataFrame(
        [("N1", 1, 1, 1, "Open", 5), ("N1", 2, 12, 2, "Closed", 5), ("N1", 2, 12, 2, "Closed", 5), ("N1", 3, 35, 3, "Open", None), ("N1", 4, 36, 4, "Open", None), ("N2", 5, 9, 5, "Open", 1)],
        "nct_number string, rank bigint, serialid bigint, source_serialid bigint, overall_status string, enrollment bigint",
    )
    assert _rows(overviews.study_revisions(listings)) == {
        ("N1", 12, "overall_status", "Open", "Closed"),
        ("N1", 35, "overall_status", "Closed", "Open"),
        ("N1", 35, "enrollment", "5", None),
    }
    assert _rows(overviews.successive_listings(listings, block=10)) == {(12, 1), (35, 12), (36, 35)}


def test_an_overview_counts_copies_once(spark):
    empty = "nct_number string, serialid bigint, safety_issue boolean, facility_country string"
    children = {table: spark.createDataFrame([], empty) for table in overviews.COUNTED_AS}
    children["locations"] = spark.createDataFrame([("N1", 1, None, "Peru"), ("N1", 1, None, "Peru"), ("N1", 2, None, "Chile"), ("N2", 3, None, None), (None, 4, None, "Peru")], empty)
    children["primary_outcomes"] = spark.createDataFrame([("N1", 1, True, None), ("N1", 1, True, None)], empty)
    children["other_outcomes"] = spark.createDataFrame([("N1", 1, None, None)], empty)
    got = {r["nct_number"]: tuple(r)[4:] for r in overviews.summarize_studies(_studies(spark), children).collect()}
    assert got == {"N1": (0, 0, 0, 2, "Chile, Peru", 2, 1, 0), "N2": (0, 0, 0, 1, None, 0, 0, 0), "N3": (0, 0, 0, 0, None, 0, 0, 0)}


def test_a_repeated_key_fails_the_uniqueness_audit(spark):
    clean, repeated = spark.range(2).select(F.col("id").cast("string").alias("nct_number")), spark.createDataFrame([("N1",), ("N1",)], "nct_number string")
    got = {r["table_name"]: r["passed"] for r in audit_curated_unique({"clean": clean, "repeated": repeated}).collect()}
    assert got == {"clean": True, "repeated": False}
