"""Ready-to-run jobs: each takes ``(spark, folder)``, where ``folder`` holds the
staged extracts as ``<table>.parquet``, and returns its result DataFrame."""
