"""DuckDB reference queries that cross-check the output of the load and maintenance jobs."""

from platewatch.plans import feed_sql, ingest_sql, reports_sql, risk_sql, staging_sql
from platewatch.plans.sql_fragments import VIOLATION_COUNT_COLUMNS, TIEBREAK_KEYS, total
from platewatch.schemas import COUNT_COLUMNS

_FLAT_COLUMNS = f"""
    inspection_id, full_date, license_number, dba_name, aka_name, risk_level, first_inspection_date,
    last_inspection_date, street_address, zip_code, latitude, longitude, raw_name, standardized_category,
    inspection_type, results, is_failure, {VIOLATION_COUNT_COLUMNS},
    coalesce(cited, 0) AS stored_violations, coalesce(points, 0) AS severity_points"""

_CITATION_TOTALS = (
    f"inspection_id, count(*) AS cited, {total('severity_weight')} AS points"
)


def build_post_load_sql(
    query: str, onto_stored: bool, by_download: bool = False
) -> str:
    """Build SQL that runs ``query`` against the star schema as it would be after loading the feed.

    Each table gets a ``batch_no`` column that is null for existing rows. New surrogate keys are negative to avoid
    collisions with existing keys.
    """
    dedup_keys, batch_no_expr = (
        ("batch_no, inspection_id", "batch_no")
        if by_download
        else ("inspection_id", "0")
    )
    order_by = "ORDER BY inspection_date, inspection_id"
    return f"""
WITH batch AS MATERIALIZED (
    SELECT * REPLACE ({batch_no_expr} AS batch_no) FROM ({feed_sql.cleaned(dedup_keys)})
), dates AS MATERIALIZED (
    FROM (SELECT date_key, full_date, year, NULL::INT AS batch_no FROM dim_date WHERE {onto_stored}
          UNION ALL SELECT date_key, inspection_date, year(inspection_date), batch_no FROM batch)
    QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY batch_no NULLS FIRST) = 1
), facilities AS MATERIALIZED (
    FROM (SELECT *, NULL::INT AS batch_no FROM dim_facility_type WHERE {onto_stored}
          UNION ALL SELECT -row_number() OVER (), facility_name, {feed_sql.FACILITY_CATEGORY}, batch_no FROM batch)
    QUALIFY batch_no IS NULL OR row_number() OVER (PARTITION BY raw_name ORDER BY batch_no NULLS FIRST) = 1
), places AS MATERIALIZED (
    FROM (SELECT * EXCLUDE (city, state), NULL::INT AS batch_no FROM dim_geography WHERE {onto_stored}
          UNION ALL
          SELECT -row_number() OVER (), street_address, zip_code, last(latitude {order_by}), last(longitude {order_by}),
              batch_no
          FROM batch GROUP BY street_address, zip_code, batch_no)
    QUALIFY rank() OVER (PARTITION BY street_address, zip_code ORDER BY batch_no NULLS FIRST) = 1
), businesses AS MATERIALIZED (
    FROM (SELECT *, NULL::INT AS batch_no FROM dim_establishment WHERE {onto_stored}
          UNION ALL
          SELECT -row_number() OVER (), license_number, dba_name, last(aka_name {order_by}), last(risk_level {order_by}),
              min(inspection_date), max(inspection_date), batch_no
          FROM batch GROUP BY license_number, dba_name, batch_no)
    QUALIFY rank() OVER (PARTITION BY license_number, dba_name ORDER BY batch_no NULLS FIRST) = 1
), facts AS MATERIALIZED (
    FROM (SELECT * EXCLUDE (days_since_last_inspection, prior_failures_cumulative), NULL::INT AS batch_no
          FROM fact_inspections WHERE {onto_stored}
          UNION ALL
          SELECT inspection_id, date_key, establishment_key, geography_key, facility_type_key, inspection_type,
              results, is_failure, {VIOLATION_COUNT_COLUMNS}, b.batch_no
          FROM batch b JOIN businesses USING (license_number, dba_name) JOIN facilities ON raw_name = facility_name
          JOIN places p ON p.street_address = b.street_address AND p.zip_code IS NOT DISTINCT FROM b.zip_code)
    QUALIFY row_number() OVER (PARTITION BY inspection_id ORDER BY batch_no NULLS FIRST, {TIEBREAK_KEYS}) = 1
), citations AS (
    FROM (SELECT inspection_id, severity_weight, NULL::INT AS batch_no FROM fact_violations WHERE {onto_stored}
          UNION ALL
          SELECT inspection_id, severity_weight, batch_no
          FROM batch JOIN ({feed_sql.PARSE_VIOLATIONS_DIRECT}) USING (record_no))
    QUALIFY rank() OVER (PARTITION BY inspection_id ORDER BY batch_no NULLS FIRST) = 1
)
FROM (
    WITH dim_date AS (FROM dates), dim_facility_type AS (FROM facilities), dim_geography AS (FROM places),
        dim_establishment AS (FROM businesses), fact_inspections AS (FROM facts), fact_violations AS (FROM citations)
    FROM ({query}))
"""


def build_flat_star_sql(extra_columns: str = "") -> str:
    """Build SQL that denormalizes the star schema to one row per inspection fact."""
    return f"""
SELECT {_FLAT_COLUMNS}, {extra_columns}
FROM fact_inspections f LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_establishment USING (establishment_key)
LEFT JOIN dim_geography USING (geography_key) LEFT JOIN dim_facility_type USING (facility_type_key)
LEFT JOIN (SELECT {_CITATION_TOTALS} FROM fact_violations GROUP BY inspection_id) USING (inspection_id)
"""


DIRECT_STAR_BUILD = build_post_load_sql(build_flat_star_sql(), onto_stored=False)

INCREMENTAL_STAR_LOAD = build_post_load_sql(
    build_flat_star_sql("(f.batch_no IS NOT NULL)::INT AS is_new"), onto_stored=True
)

_STAR_TABLES = (
    "dim_date",
    "dim_facility_type",
    "dim_geography",
    "dim_establishment",
    "fact_inspections",
    "fact_violations",
)
_ROW_COUNTS_BY_BATCH = "\nUNION ALL\n".join(
    f"""SELECT batch_no, '{table}' AS table_name,
    (SELECT count(*) FROM {table} t WHERE t.batch_no = d.batch_no) AS rows_added,
    (SELECT count(*) FROM {table} t WHERE t.batch_no IS NULL OR t.batch_no <= d.batch_no) AS rows_after
FROM (SELECT DISTINCT batch_no FROM inspection_feed) d""" for table in _STAR_TABLES
)
STAR_LOAD_RESUME = build_post_load_sql(
    _ROW_COUNTS_BY_BATCH, onto_stored=True, by_download=True
)

_RUN_TOTALS = f"""
FROM (
    SELECT count(*) AS extracted_records, count(*) FILTER (verdict LIKE 'bad%') AS rejected_records,
        count(*) FILTER (verdict = 'superseded') AS superseded_records
    FROM ({feed_sql.SCREEN_FEED_RECORDS}))
POSITIONAL JOIN ({reports_sql.OVERALL_SUMMARY}) POSITIONAL JOIN ({risk_sql.RISK_MART_SUMMARY})
"""
DIRECT_ROUTE_END_TO_END = f"""
WITH inspection_feed AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY run_id, row_offset, item_no) AS record_no, 0 AS batch_no, *
    FROM ({ingest_sql.FEED_PAGE_EXTRACT})
)
FROM ({build_post_load_sql(_RUN_TOTALS, onto_stored=False)})
"""

_HISTORY_COLUMNS = """prev_inspection_date, prev_was_failure, prev_result, days_since_prior_inspection, is_consecutive_failure,
    cumulative_prior_failures, rolling_3_prior_failure_rate, inspection_visit_number, is_chronic_offender"""
LOAD_THEN_REFRESH_MART = f"""
SELECT inspection_id, license_number, dba_name, inspection_date, is_failure, {_HISTORY_COLUMNS},
    CASE WHEN was IS NULL THEN 'new' WHEN was = json_array({_HISTORY_COLUMNS}) THEN 'same' ELSE 'changed' END AS change_kind
FROM ({build_post_load_sql(risk_sql.RISK_MART_REFRESH, onto_stored=True)})
LEFT JOIN (
    SELECT inspection_id, json_array({_HISTORY_COLUMNS}) AS was FROM ({risk_sql.RISK_MART_REFRESH})) USING (inspection_id)
"""

_STAGED_VIOLATIONS = f"""
SELECT row_number() OVER () AS violation_id, inspection_id, violation_code, violation_description, severity_tier,
    inspector_comment
FROM ({feed_sql.accepted()}) JOIN ({feed_sql.PARSE_VIOLATIONS_STAGED}) USING (record_no)
"""

STAGING_LOAD = f"""
SELECT i.*, count(v.inspection_id) AS staged_violations
FROM (
    SELECT *, 0 AS is_new FROM raw_inspections
    UNION ALL SELECT *, 1 FROM ({feed_sql.STAGE_INSPECTIONS}) ANTI JOIN raw_inspections USING (inspection_id)) i
LEFT JOIN (
    SELECT inspection_id FROM raw_violations
    UNION ALL SELECT inspection_id FROM ({_STAGED_VIOLATIONS}) ANTI JOIN raw_inspections USING (inspection_id)) v
    ON v.inspection_id = i.inspection_id
GROUP BY ALL
"""

STAGED_STAR_BUILD = f"""
SELECT {_FLAT_COLUMNS}
FROM (
    SELECT * REPLACE (
            first_value(aka_name) OVER business AS aka_name, first_value(risk_level) OVER business AS risk_level,
            first_value(latitude) OVER place AS latitude, first_value(longitude) OVER place AS longitude),
        inspection_date AS full_date, facility_name AS raw_name, {feed_sql.FACILITY_CATEGORY} AS standardized_category,
        first_value(inspection_date) OVER business AS first_inspection_date,
        first_value(inspection_date) OVER business AS last_inspection_date
    FROM ({staging_sql.CONFORM_STAGED_INSPECTIONS})
    WINDOW business AS (PARTITION BY license_number, dba_name ORDER BY inspection_id),
        place AS (PARTITION BY street_address, zip_code ORDER BY inspection_id))
JOIN ({staging_sql.STAGED_TIER_COUNTS}) USING (inspection_id)
LEFT JOIN (
    SELECT {_CITATION_TOTALS} FROM ({staging_sql.CONFORM_STAGED_VIOLATIONS}) GROUP BY inspection_id
) USING (inspection_id)
"""

PENDING_CITATIONS = """
FROM raw_violations ANTI JOIN raw_inspections USING (inspection_id) ANTI JOIN fact_inspections USING (inspection_id)
WHERE inspection_id IS NOT NULL
"""

STAGED_ROUTE_END_TO_END = f"""
WITH raw_inspections AS MATERIALIZED ({feed_sql.STAGE_INSPECTIONS}), raw_violations AS MATERIALIZED ({_STAGED_VIOLATIONS})
FROM ({STAGED_STAR_BUILD})
"""

CASCADE_DELETE = """
WITH deleted AS (SELECT inspection_id FROM fact_inspections SEMI JOIN voided_inspections USING (inspection_id))
SELECT 'fact_inspections' AS table_name, inspection_id AS row_id, inspection_id
FROM fact_inspections ANTI JOIN deleted USING (inspection_id)
UNION ALL
SELECT 'fact_violations', violation_id, inspection_id FROM fact_violations ANTI JOIN deleted USING (inspection_id)
"""

BACKFILL_FACT_HISTORY = f"""
SELECT f.* REPLACE (
    coalesce(m.days_since_prior_inspection, f.days_since_last_inspection) AS days_since_last_inspection,
    coalesce(m.cumulative_prior_failures, f.prior_failures_cumulative)::INT AS prior_failures_cumulative)
FROM fact_inspections f LEFT JOIN ({risk_sql.RISK_MART_REFRESH}) m ON m.inspection_id = f.inspection_id
"""

# The next three queries omit newly generated surrogate keys because their values are arbitrary.
APPENDED_DIMENSIONS_WITHOUT_KEYS = f"""
WITH facilities AS (FROM dim_facility_type UNION ALL BY NAME ({feed_sql.FACILITY_TYPES_WITHOUT_KEYS})),
    places AS (FROM dim_geography UNION ALL BY NAME ({feed_sql.GEOGRAPHIES_WITHOUT_KEYS})),
    businesses AS (FROM dim_establishment UNION ALL BY NAME ({feed_sql.ESTABLISHMENTS_WITHOUT_KEYS}))
FROM (
    SELECT 'dim_facility_type' AS table_name, raw_name AS name, NULL::VARCHAR AS qualifier,
        facility_type_key AS stored_key FROM facilities
    UNION ALL SELECT 'dim_geography', street_address, zip_code, geography_key FROM places
    UNION ALL SELECT 'dim_establishment', dba_name, license_number::VARCHAR, establishment_key FROM businesses)
QUALIFY stored_key IS NOT NULL OR count(*) OVER (PARTITION BY table_name, name, qualifier) = 1
"""

APPENDED_VIOLATIONS_WITHOUT_KEYS = f"""
SELECT inspection_id, p.* EXCLUDE (record_no)
FROM ({feed_sql.accepted()}) JOIN ({feed_sql.PARSE_VIOLATIONS_DIRECT}) p USING (record_no)
SEMI JOIN fact_inspections USING (inspection_id) ANTI JOIN fact_violations USING (inspection_id)
"""

UPSERTED_ESTABLISHMENTS_WITHOUT_KEYS = f"""
SELECT * EXCLUDE (was),
    CASE WHEN was IS NULL THEN 'inserted'
         WHEN was = json_array(aka_name, risk_level, first_inspection_date, last_inspection_date) THEN 'unchanged'
         ELSE 'updated' END AS action
FROM (
    SELECT license_number, dba_name,
        if(s.last_inspection_date > f.last_inspection_date, s.aka_name, coalesce(f.aka_name, s.aka_name)) AS aka_name,
        if(s.last_inspection_date > f.last_inspection_date, s.risk_level, coalesce(f.risk_level, s.risk_level))
            AS risk_level,
        least(s.first_inspection_date, f.first_inspection_date) AS first_inspection_date,
        greatest(s.last_inspection_date, f.last_inspection_date) AS last_inspection_date,
        if(establishment_key IS NULL, NULL,
           json_array(s.aka_name, s.risk_level, s.first_inspection_date, s.last_inspection_date)) AS was
    FROM dim_establishment s FULL JOIN ({feed_sql.ESTABLISHMENTS_WITHOUT_KEYS}) f USING (license_number, dba_name))
"""

RELATIONAL_MART_REFRESH = f"""
WITH fact_inspections AS (FROM main.fact_inspections ANTI JOIN voided_inspections USING (inspection_id))
FROM ({risk_sql.RISK_MART_REFRESH})
"""

_CORRECTED_COLUMNS = ", ".join(
    f"if(c.inspection_id IS NULL, f.{column}, c.{column}) AS {column}"
    for column in (
        "date_key",
        "inspection_type",
        "results",
        "is_failure",
        *COUNT_COLUMNS,
    )
)
_COMPARISON_TEMPLATE = """({0}.date_key, {0}.inspection_type, lower({0}.results), {0}.is_failure, {0}.priority_violations_count,
    {0}.total_violations_count)"""
APPLY_FEED_CORRECTIONS = f"""
WITH corrected AS (
    SELECT c.* FROM ({feed_sql.cleaned("inspection_id")}) c JOIN fact_inspections f USING (inspection_id)
    WHERE {_COMPARISON_TEMPLATE.format("c")} IS DISTINCT FROM {_COMPARISON_TEMPLATE.format("f")}
), facts AS (
    SELECT f.* REPLACE ({_CORRECTED_COLUMNS}), (c.inspection_id IS NOT NULL)::INT AS is_corrected
    FROM fact_inspections f LEFT JOIN corrected c ON c.inspection_id = f.inspection_id
), days AS (
    SELECT date_key, full_date FROM dim_date UNION SELECT date_key, inspection_date FROM corrected
), citations AS (
    SELECT inspection_id, severity_weight FROM fact_violations ANTI JOIN corrected USING (inspection_id)
    UNION ALL
    SELECT c.inspection_id, severity_weight FROM ({feed_sql.PARSE_VIOLATIONS_DIRECT}) JOIN corrected c USING (record_no)
)
SELECT facts.* EXCLUDE (is_corrected), full_date, is_corrected,
    coalesce(cited, 0) AS stored_violations, coalesce(points, 0) AS severity_points
FROM facts LEFT JOIN days USING (date_key)
    LEFT JOIN (SELECT {_CITATION_TOTALS} FROM citations GROUP BY ALL) USING (inspection_id)
"""
