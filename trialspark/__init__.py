"""Spark-native batch analytics for clinical-trial registry extracts.

The package loads registry extracts into typed staging tables, models and
deduplicates them, audits their keys and references, and builds reports and
views on study status, enrollment, safety, eligibility and sponsors, including
comparisons between the whole registry and a cohort of large-company trials.

Layout:

* ``tables``     -- declared schemas and per-table specs (columns, renames, keys).
* ``sources``    -- staging readers, CSV extracts and the catalog (table writes, views).
* ``functions``  -- column-level helpers shared by reports (NOT IN, shares, crosstabs).
* ``operators``  -- modeling, deduplication, curation, audits, merge, graph and model jobs.
* ``plans``      -- previews, listings, reports, cross-dataset comparisons, views, refresh.
* ``streaming``  -- Structured Streaming ingestion and curation.
* ``jobs``       -- ready-to-run jobs that take ``(spark, folder)`` for a folder of extracts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
