"""Sources and sinks: staged Parquet extracts, CSV extracts and the table catalog."""
