"""Studies over time, dropped countries and research gaps, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from trialspark.plans import previews, timelines, track_records

LISTING = "phase string, overall_status string, start_date date, completion_date date, verification_date date"
RUN = "lead_sponsor_agency string, condition string, start_date date, completion_date date"


def _day(n: int) -> dt.date:
    return dt.date(2001, 1, 1) + dt.timedelta(days=n)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_running_studies_are_at_risk_until_last_verified(spark):
    lengths = [("Terminated", 5), ("Completed", 5), ("Terminated", 9), ("Recruiting", 7), (None, 20), ("Withdrawn", 30), ("Completed", -1), ("Terminated", None)]
    rows = []
    for status, n in lengths:
        last = None if n is None else _day(n)
        ended = status in ("Completed", "Terminated")
        rows.append(("Phase 1", status, _day(0), last if ended else None, _day(50) if ended else last))
    rows += [(None, "Terminated", _day(0), _day(0), None), ("Phase 2", "Completed", _day(0), _day(3), None)]
    got = sorted(timelines.time_to_termination(spark.createDataFrame(rows, LISTING)).collect(), key=lambda r: (r.phase or "", r.days))
    assert [tuple(r)[:4] for r in got] == [(None, 0, 1, 1), ("Phase 1", 5, 5, 1), ("Phase 1", 9, 2, 1)]
    assert [r.surviving_share for r in got] == pytest.approx([0.0, 0.8, 0.4])


def test_a_study_overlaps_with_one_that_starts_on_its_last_day(spark):
    studies = [("A", "x", 0, 10), ("A", "x", 10, 12), ("A", "x", 11, 11), ("A", "x", 20, 30), ("A", "x", 25, 26), ("A", None, 5, 5), (None, None, 1, 2), ("A", "x", 9, 3), ("A", "y", 1, None)]
    rows = [(a, c, _day(first), None if last is None else _day(last)) for a, c, first, last in studies]
    assert _rows(timelines.trials_running_at_once(spark.createDataFrame(rows, RUN))) == {
        ("A", "x", 5, 2, _day(10)), ("A", None, 1, 1, _day(5)), (None, None, 1, 1, _day(1))
    }


def test_a_comma_within_a_country_name_parts_nothing(spark):
    lists = [("N1", "Korea, Republic of, France"), ("N1", "france"), ("N2", " FRANCE,  Moldova, Republic of"), (None, "France"), ("N3", ""), ("N4", None)]
    sites = [("N1", "France"), ("N3", "france "), ("N3", "France"), (None, "Chad"), ("N3", None), ("N5", "Korea, Republic of")]
    got = track_records.country_withdrawals(
        spark.createDataFrame(lists, "nct_number string, country string"), spark.createDataFrame(sites, "nct_number string, facility_country string")
    )
    assert _rows(got) == {("france", 2, 2, 2 / 3), ("korea, republic of", 1, 1, 0.5), ("moldova, republic of", 1, 0, 1.0)}


def test_gaps_count_companies_once_per_condition(spark):
    studies = [("N1", "Gout", "Big", "Completed", 1), ("N2", " gout", "Big", "Completed", 5), ("N3", "GOUT", "Small", "Terminated", None), ("N4", " ", "Big", "Completed", 1), ("N5", "Rare", None, None, None)]
    rows = [(k, c, a, s, None if d is None else _day(d)) for k, c, a, s, d in studies]
    studies = spark.createDataFrame(rows, "nct_number string, condition string, lead_sponsor_agency string, overall_status string, start_date date")
    drugs = spark.createDataFrame([("N1", "Drug"), ("N1", "Drug"), ("N2", "Device"), ("N3", "Drug")], "nct_number string, intervention_type string")
    cohort = spark.createDataFrame([("Big",), ("Big",), (None,)], "sponsor string")
    assert _rows(track_records.research_gaps(studies, drugs, cohort)) == {("gout", 3, 2, 1, 1, _day(5)), ("rare", 1, 0, 0, 0, None)}


def test_a_removed_country_must_stand_alone_in_its_list(spark):
    rows = [("N2", "United Kingdom", 2), ("N1", "France, United Kingdom", 1), (None, "United Kingdom", 4), ("N3", "united kingdom", 3)]
    removed = spark.createDataFrame(rows, "nct_number string, country string, serialid bigint")
    assert [r.serialid for r in previews.preview_removed_country(removed).collect()] == [4, 2]


def test_a_study_counts_once_in_each_subtotal(spark):
    sites = [("N1", "US", "Ohio", "Troy"), ("N1", "US", "Ohio", "Troy"), ("N1", "US", "Iowa", "Troy"), ("N2", "US", None, None), (None, "US", "Ohio", "Troy")]
    got = track_records.site_subtotals(spark.createDataFrame(sites, "nct_number string, facility_country string, facility_state string, facility_city string"))
    assert _rows(got) == {
        ("all", None, None, None, 2, 5), ("country", "US", None, None, 2, 5),
        ("state", "US", "Ohio", None, 1, 3), ("state", "US", "Iowa", None, 1, 1), ("state", "US", None, None, 1, 1),
        ("city", "US", "Ohio", "Troy", 1, 3), ("city", "US", "Iowa", "Troy", 1, 1), ("city", "US", None, None, 1, 1),
    }


def test_a_sponsors_record_holds_only_what_ended_before(spark):
    runs = [("N1", "A", "Completed", 0, 10), ("N2", "A", "Terminated", 10, 20), ("N3", "A", "Recruiting", 11, 12), ("N4", "A", "Completed", 50, 40), ("N5", "A", None, 50, None), ("N6", None, "Completed", 5, 6), ("N7", "B", "Completed", None, 1), ("N8", "B", None, 2, None)]
    rows = [(k, a, s, *[None if d is None else _day(d) for d in days]) for k, a, s, *days in runs]
    studies = spark.createDataFrame(rows, "nct_number string, lead_sponsor_agency string, overall_status string, start_date date, completion_date date")
    got = {r.nct_number: (r.completed, r.terminated, r.completed_share) for r in track_records.sponsor_record_at_start(studies).collect()}
    assert got == {"N1": (0, 0, None), "N2": (0, 0, None), "N3": (1, 0, 1.0), "N4": (2, 1, 2 / 3), "N5": (2, 1, 2 / 3), "N8": (1, 0, 1.0)}
