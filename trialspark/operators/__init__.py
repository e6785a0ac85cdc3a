"""Table-level operators: modeling, deduplication, curation, audits and jobs built on them."""
