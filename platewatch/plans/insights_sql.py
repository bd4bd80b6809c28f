"""Brute-force DuckDB reference SQL for cross-checking the insight queries that have exact results."""

from platewatch.plans.risk_sql import RISK_MART_REFRESH
from platewatch.plans.sql_fragments import FAILURE_PERCENTAGE, FAILURE_COUNT

VIOLATION_FAILURE_LIFT = f"""
SELECT violation_code, count(*) AS inspections_cited, {FAILURE_COUNT} AS failed_inspections,
    {FAILURE_PERCENTAGE} AS failure_rate_pct,
    {FAILURE_COUNT} / count(*) / (SELECT nullif({FAILURE_COUNT}, 0) / count(*) FROM fact_inspections) AS lift
FROM (SELECT DISTINCT inspection_id, violation_code FROM fact_violations) JOIN fact_inspections USING (inspection_id)
GROUP BY violation_code
"""

RECURRENT_VIOLATIONS = f"""
SELECT establishment_key, violation_code, sum(visits)::BIGINT AS visits_cited, min(since) AS first_cited,
    max(until) AS last_cited, max(visits) AS longest_run
FROM (
    SELECT establishment_key, violation_code, run, count(*) AS visits,
        min(inspection_date) AS since, max(inspection_date) AS until
    FROM (
        SELECT *, inspection_visit_number - row_number() OVER (
            PARTITION BY establishment_key, violation_code ORDER BY inspection_visit_number) AS run
        FROM ({RISK_MART_REFRESH})
        JOIN (SELECT DISTINCT inspection_id, violation_code FROM fact_violations) USING (inspection_id)
        WHERE violation_code BETWEEN 1 AND 14)
    GROUP BY ALL)
GROUP BY ALL HAVING visits_cited >= 2
"""

FREQUENT_VIOLATION_SETS = """
WITH RECURSIVE failures AS (
    SELECT inspection_id FROM fact_inspections WHERE is_failure = 1
), cited AS (
    SELECT DISTINCT inspection_id, violation_code FROM fact_violations JOIN failures USING (inspection_id)
    WHERE violation_code <> 0
), grown AS (
    SELECT inspection_id, []::INT[] AS members FROM failures
    UNION ALL
    SELECT inspection_id, list_append(members, violation_code) FROM grown JOIN cited USING (inspection_id)
    WHERE len(members) = 0 OR violation_code > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, violation_code) * 100 >= greatest(500, (SELECT count(*) FROM failures))
)
SELECT array_to_string(members, ',') AS codes, len(members)::INT AS set_size, count(*) AS inspections,
    count(*) * 100 / (SELECT count(*) FROM failures) AS support_pct
FROM grown WHERE len(members) > 0 GROUP BY members
"""

BUSINESS_LINEAGE = f"""
WITH RECURSIVE premises AS (
    SELECT DISTINCT establishment_key, dba_name, geography_key
    FROM dim_establishment JOIN fact_inspections USING (establishment_key) WHERE dba_name <> 'UNKNOWN'
), links AS MATERIALIZED (
    SELECT a.establishment_key AS here, b.establishment_key AS there
    FROM dim_establishment a JOIN dim_establishment b USING (license_number) WHERE license_number <> 0
    UNION
    SELECT a.establishment_key, b.establishment_key FROM premises a JOIN premises b USING (dba_name, geography_key)
), reachable AS (
    SELECT establishment_key, establishment_key AS here FROM dim_establishment
    UNION SELECT establishment_key, there FROM reachable JOIN links USING (here)
), members AS (
    SELECT establishment_key, min(here) AS lineage_key, count(*) AS lineage_size FROM reachable GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT lineage_key, count(inspection_id) AS lineage_inspections, {FAILURE_COUNT} AS lineage_failures
    FROM members LEFT JOIN fact_inspections USING (establishment_key) GROUP BY ALL) USING (lineage_key)
"""

HOTSPOT_AREAS = f"""
WITH RECURSIVE hot AS MATERIALIZED (
    SELECT floor(latitude * 200)::INT AS cell_y, floor(longitude * 200)::INT AS cell_x,
        count(*) AS cell_inspections, {FAILURE_COUNT} AS cell_failures
    FROM fact_inspections JOIN dim_geography USING (geography_key)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY cell_y, cell_x
    QUALIFY cell_inspections >= 10
        AND cell_failures * sum(cell_inspections) OVER () > cell_inspections * sum(cell_failures) OVER ()
), reachable AS (
    SELECT cell_y, cell_x, hot AS other FROM hot
    UNION
    SELECT r.cell_y, r.cell_x, hot FROM reachable r
    JOIN hot ON abs(hot.cell_y - r.other.cell_y) <= 1 AND abs(hot.cell_x - r.other.cell_x) <= 1
)
SELECT * FROM hot JOIN (
    SELECT cell_y, cell_x, min(other).cell_y AS area_y, min(other).cell_x AS area_x, count(*) AS area_cells,
        sum(other.cell_inspections)::BIGINT AS area_inspections, sum(other.cell_failures)::BIGINT AS area_failures
    FROM reachable GROUP BY cell_y, cell_x) USING (cell_y, cell_x)
"""
