-- What changed between successive listings of a study, one row per changed column.
WITH texts AS (
    SELECT DISTINCT nct_number, serialid,
           CAST(COLUMNS(* EXCLUDE (nct_number, rank, serialid, source_serialid)) AS VARCHAR)
    FROM clinical_studies_main
),
cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (nct_number, serialid))))
),
steps AS (
    SELECT *, lag(value) OVER studies AS old_value, lag(serialid) OVER studies AS previous FROM cells
    WINDOW studies AS (PARTITION BY nct_number, column_name ORDER BY serialid)
)
SELECT nct_number, serialid, column_name, old_value, value AS new_value
FROM steps WHERE previous IS NOT NULL AND old_value IS DISTINCT FROM value
