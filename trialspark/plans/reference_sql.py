"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is a DuckDB query over the staged extracts,
registered as views named after their tables.  Tests run it next to the Spark
job and compare the two results as multisets.
"""

from __future__ import annotations

from importlib import resources

# Each stored view returns exactly the rows of one report.
VIEW_REPORTS = {
    "v_completed_cases": "completed_by_collaborator_class",
    "v_terminated_cases": "terminated_by_collaborator_class",
    "v_eligibility_gender_count": "gender_by_sponsor_class",
    "v_avg_enrollment": "compare_enrollment",
    "v_status": "compare_status_share",
    "v_conditions": "compare_top_conditions",
}


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every bundled ``.sql`` file."""
    folder = resources.files("trialspark.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    for view, report in VIEW_REPORTS.items():
        out[view] = out[report]
    return out
