"""DuckDB statements that cross-check the staging queries."""

from platewatch.plans.feed_sql import (
    CITY_COORDINATES,
    INSPECTION_TYPE,
    NAME_COLUMNS,
    RISK_LEVEL,
)
from platewatch.plans.sql_fragments import ranked_top_n, strip, title_case

CONFORM_STAGED_INSPECTIONS = f"""
SELECT inspection_id, inspection_date, license_number, dba_name, aka_name, risk_level, facility_name, street_address,
    zip_code, latitude, longitude, inspection_type, results, (results = 'Fail')::INT AS is_failure
FROM (
    SELECT inspection_id, {NAME_COLUMNS}, {CITY_COORDINATES},
        coalesce(inspection_date, DATE '2000-01-01') AS inspection_date,
        coalesce(license_number, 0) AS license_number,
        {RISK_LEVEL} AS risk_level,
        nullif(left(zip_code, 5), '') AS zip_code,
        {INSPECTION_TYPE} AS inspection_type,
        if(results IS NULL, 'Unknown', {title_case(strip("results"))}) AS results
    FROM (SELECT *, risk_level AS risk, latitude AS north, longitude AS east FROM raw_inspections))
"""

CONFORM_STAGED_VIOLATIONS = """
SELECT violation_id, inspection_id, coalesce(violation_code, 0) AS violation_code,
    left(coalesce(violation_description, ''), 255) AS violation_description,
    coalesce(severity_tier, 'Core (Minor)') AS severity_tier,
    CASE WHEN severity_tier LIKE '%Critical%' THEN 3 WHEN severity_tier LIKE '%Serious%' THEN 2 ELSE 1 END
        AS severity_weight,
    coalesce(inspector_comment, '') AS inspector_comment
FROM raw_violations SEMI JOIN raw_inspections USING (inspection_id)
"""

STAGED_TIER_COUNTS = """
SELECT inspection_id, heavy::INT AS priority_violations_count, medium::INT AS serious_violations_count,
    (cited - heavy - medium)::INT AS core_violations_count, cited::INT AS total_violations_count
FROM (
    SELECT inspection_id, count(violation_id) AS cited,
        count(*) FILTER (severity_tier LIKE '%Priority (Critical)%') AS heavy,
        count(*) FILTER (severity_tier LIKE '%Priority Foundation%'
                         AND severity_tier NOT LIKE '%Priority (Critical)%') AS medium
    FROM raw_inspections LEFT JOIN raw_violations USING (inspection_id) GROUP BY ALL)
"""

MOST_CITED_FACILITIES = ranked_top_n(
    """SELECT dba_name, facility_type, count(*) AS total_violations_cited
    FROM raw_inspections JOIN raw_violations USING (inspection_id) GROUP BY ALL""",
    "total_violations_cited DESC, dba_name NULLS FIRST, facility_type NULLS FIRST",
    10,
)

LATEST_STAGED_INSPECTIONS = ranked_top_n(
    "SELECT inspection_id, dba_name, facility_type, risk_level, address, inspection_date, results FROM raw_inspections",
    "inspection_date DESC NULLS LAST, inspection_id",
    10,
)

STAGED_VIOLATION_PREVIEW = "SELECT * FROM raw_violations ORDER BY violation_id LIMIT 10"
