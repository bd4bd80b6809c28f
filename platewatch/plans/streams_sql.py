"""DuckDB statements that compute each streaming job's expected output once all input is processed."""

from platewatch.plans import feed_sql, ingest_sql, loads_sql, reports_sql, risk_sql
from platewatch.plans.sql_fragments import FAILURE_PERCENTAGE, FAILURE_COUNT, ratio

STREAM_STAR_LOAD = loads_sql.build_post_load_sql(
    loads_sql.build_flat_star_sql("f.batch_no"), onto_stored=False, by_download=True
)

STREAM_PAGE_INGEST = ingest_sql.records(ingest_sql.VALID_RESPONSES, "page_id, run_id")

STREAM_MONTHLY_FAILURES = f"""
SELECT year(inspection_date)::INT AS year, month(inspection_date)::INT AS month, count(*) AS total_inspections,
    {FAILURE_COUNT} AS failed_inspections, {FAILURE_PERCENTAGE} AS monthly_fail_rate
FROM ({feed_sql.CLEAN_INSPECTIONS}) GROUP BY 1, 2
"""

STREAM_ESTABLISHMENT_RISK = f"""
SELECT establishment_key, inspection_visit_number AS total_inspections,
    cumulative_prior_failures + (is_failure = 1)::INT AS total_failures,
    inspection_date AS most_recent_inspection_date, results AS most_recent_result,
    {ratio(f"{FAILURE_COUNT} OVER recent", "count(*) OVER recent")} AS recent_failure_rate, is_chronic_offender
FROM ({risk_sql.RISK_MART_REFRESH})
WINDOW recent AS (PARTITION BY establishment_key ORDER BY inspection_visit_number ROWS 2 PRECEDING)
QUALIFY inspection_visit_number = count(*) OVER (PARTITION BY establishment_key)
"""

# The failure that triggers an alert depends on arrival order, so that column is excluded.
ALERTED_ESTABLISHMENTS = f"""
SELECT establishment_key, license_number, dba_name, risk_level FROM ({risk_sql.INSPECTION_HISTORY})
GROUP BY establishment_key, license_number, dba_name, risk_level HAVING {FAILURE_COUNT} >= 2
"""

STREAM_ZIP_HOTSPOTS = f"""
SELECT * EXCLUDE (total_active_establishments, centroid_latitude, centroid_longitude)
FROM ({reports_sql.HOTSPOT_SCORES})
"""
