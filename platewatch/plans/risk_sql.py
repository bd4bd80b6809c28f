"""DuckDB reference queries that cross-check the inspection history queries."""

from platewatch.plans.reports_sql import HOTSPOT_SCORES
from platewatch.plans.sql_fragments import (
    VIOLATION_COUNT_COLUMNS,
    FAILURE_COUNT,
    percentage,
    ranked_top_n,
    ratio,
    total,
)

INSPECTION_HISTORY = f"""
SELECT inspection_id, establishment_key, license_number, dba_name, aka_name, risk_level,
    standardized_category AS facility_category, zip_code, street_address, latitude, longitude,
    full_date AS inspection_date, year AS inspection_year, inspection_type, results, is_failure, {VIOLATION_COUNT_COLUMNS}
FROM fact_inspections JOIN dim_establishment USING (establishment_key) JOIN dim_date USING (date_key)
LEFT JOIN dim_facility_type USING (facility_type_key) LEFT JOIN dim_geography USING (geography_key)
"""


def _with_history_columns(inspections_sql: str) -> str:
    return f"""
SELECT *, lag(inspection_date) OVER history AS prev_inspection_date,
    lag(is_failure) OVER history AS prev_was_failure, lag(results) OVER history AS prev_result,
    coalesce(inspection_date - prev_inspection_date, 0)::INT AS days_since_prior_inspection,
    coalesce(is_failure = 1 AND prev_was_failure = 1, false)::INT AS is_consecutive_failure,
    {FAILURE_COUNT} OVER earlier AS cumulative_prior_failures,
    {ratio(f"{FAILURE_COUNT} OVER recent", "count(*) OVER recent")} AS rolling_3_prior_failure_rate,
    row_number() OVER history AS inspection_visit_number,
    (is_consecutive_failure = 1 OR cumulative_prior_failures >= 2)::INT AS is_chronic_offender
FROM ({inspections_sql})
WINDOW history AS (PARTITION BY establishment_key ORDER BY inspection_date, inspection_id),
    earlier AS (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    recent AS (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""


RISK_MART_REFRESH = _with_history_columns(INSPECTION_HISTORY)

_FACTS_WITH_DATE = "SELECT *, full_date AS inspection_date FROM fact_inspections JOIN dim_date USING (date_key)"
RISK_MART_COMPACT = f"""
SELECT inspection_id, establishment_key, inspection_date, is_failure, days_since_prior_inspection,
    is_consecutive_failure, cumulative_prior_failures, rolling_3_prior_failure_rate
FROM ({_with_history_columns(_FACTS_WITH_DATE)})
"""

RISK_MART_SUMMARY = f"""
SELECT count(*) AS mart_rows, {total("is_chronic_offender")} AS chronic_rows FROM ({RISK_MART_REFRESH})
"""

TOP_CHRONIC_INCIDENTS = ranked_top_n(
    f"""SELECT inspection_id, license_number, dba_name, risk_level, cumulative_prior_failures,
        rolling_3_prior_failure_rate
    FROM ({RISK_MART_REFRESH}) WHERE is_chronic_offender = 1""",
    "cumulative_prior_failures DESC, rolling_3_prior_failure_rate DESC, inspection_id",
    5,
)

FAILURE_FOLLOW_UP = f"""
SELECT inspection_year, facility_category, count(*) AS failures, count(wait) AS followed_up,
    count(*) FILTER (next_failure = 1) AS failed_again,
    {percentage("failed_again", "followed_up")} AS repeat_failure_pct,
    {ratio("sum(wait)", "followed_up")} AS avg_days_to_follow_up
FROM (
    SELECT *, lead(inspection_date) OVER history - inspection_date AS wait,
        lead(is_failure) OVER history AS next_failure
    FROM ({INSPECTION_HISTORY})
    WINDOW history AS (PARTITION BY establishment_key ORDER BY inspection_date, inspection_id))
WHERE is_failure = 1 GROUP BY inspection_year, facility_category
"""

LATEST_VISIT = f"""
SELECT establishment_key, license_number, dba_name, aka_name, risk_level, max(street_address) AS street_address,
    max(zip_code) AS zip_code, max(latitude) AS latitude, max(longitude) AS longitude,
    max(inspection_date) AS most_recent_inspection_date,
    last(results ORDER BY inspection_date, inspection_id) AS most_recent_result
FROM ({INSPECTION_HISTORY}) GROUP BY ALL
"""


def overdue_status_sql(as_of: str) -> str:
    """Build SQL for each open establishment's days since last inspection and overdue status on the ``as_of`` date."""
    return f"""
SELECT *, (DATE '{as_of}' - most_recent_inspection_date)::INT AS days_since_last_inspection,
    CASE lower(risk_level) WHEN 'medium' THEN 730 WHEN 'low' THEN 1095 ELSE 365 END AS inspection_mandate_days,
    CASE WHEN days_since_last_inspection <= inspection_mandate_days THEN 'Up to Date'
         WHEN lower(risk_level) = 'high' THEN 'CRITICAL OVERDUE'
         WHEN lower(risk_level) = 'medium' THEN 'MODERATE OVERDUE'
         WHEN lower(risk_level) = 'low' THEN 'LOW OVERDUE'
         ELSE 'Up to Date' END AS overdue_status
FROM ({LATEST_VISIT}) WHERE lower(most_recent_result) NOT IN ('out of business', 'business not located')
"""


_OVERDUE = overdue_status_sql("2023-01-01")

OVERDUE_INSPECTIONS = f"SELECT * EXCLUDE (establishment_key) FROM ({_OVERDUE})"

OVERDUE_BREAKDOWN = f"SELECT overdue_status, count(*) AS total_establishments FROM ({_OVERDUE}) GROUP BY ALL"

LONGEST_UNINSPECTED = ranked_top_n(
    f"""SELECT license_number, dba_name, risk_level, days_since_last_inspection, inspection_mandate_days, overdue_status
    FROM ({_OVERDUE})""",
    "days_since_last_inspection DESC, license_number, dba_name",
    10,
)

INSPECTION_WORKLIST = f"""
SELECT license_number, dba_name, zip_code, overdue_status,
    days_since_last_inspection - inspection_mandate_days AS days_overdue, is_chronic_offender, composite_hotspot_score,
    row_number() OVER (PARTITION BY zip_code ORDER BY
        inspection_mandate_days, is_chronic_offender DESC, days_overdue DESC, license_number, dba_name) AS rank_in_zip
FROM ({_OVERDUE})
JOIN (
    SELECT establishment_key, arg_max(is_chronic_offender, inspection_visit_number) AS is_chronic_offender
    FROM ({RISK_MART_REFRESH}) GROUP BY ALL) USING (establishment_key)
LEFT JOIN ({HOTSPOT_SCORES}) USING (zip_code)
WHERE overdue_status <> 'Up to Date'
"""
