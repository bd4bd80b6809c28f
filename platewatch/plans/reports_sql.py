"""DuckDB reference queries that cross-check the business reports."""

from platewatch.plans.sql_fragments import (
    FAILURE_PERCENTAGE,
    FAILURE_COUNT,
    PRIORITY_TOTAL,
    ratio_in_hundredths,
    percentage,
    ranked_top_n,
    ratio,
    total,
)


def _result_percentage(result: str) -> str:
    return percentage(f"count(*) FILTER (lower(results) = '{result}')", "count(*)")


def _centroid(column: str) -> str:
    scaled_sum = f"sum({column} * 1000000::HUGEINT)::HUGEINT"
    rounded_mean = f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + count({column})) // (2 * nullif(count({column}), 0)))"
    return f"(({rounded_mean})::BIGINT * 0.000001)::DECIMAL(9, 6)"


OVERALL_SUMMARY = f"""
SELECT count(*) AS total_inspections, count(DISTINCT establishment_key) AS unique_establishments,
    {_result_percentage("pass")} AS overall_pass_rate_pct, {FAILURE_PERCENTAGE} AS overall_fail_rate_pct,
    {PRIORITY_TOTAL} AS total_priority_violations, {total("total_violations_count")} AS total_violations_cited
FROM fact_inspections
"""

_FACTS_WITH_ZIP = """
fact_inspections JOIN dim_geography USING (geography_key) JOIN dim_establishment USING (establishment_key)
WHERE zip_code <> '00000'
"""

_ZIP_METRICS = f"""
SELECT zip_code, count(DISTINCT license_number) AS active_establishments, count(*) AS total_inspections,
    {FAILURE_COUNT} AS total_failed_inspections, {FAILURE_PERCENTAGE} AS failure_rate_pct,
    {PRIORITY_TOTAL} AS total_priority_violations,
    {ratio(PRIORITY_TOTAL, "count(*)")} AS priority_violations_per_inspection
FROM {_FACTS_WITH_ZIP} GROUP BY zip_code
"""

ZIP_RISK_SUMMARY = f"SELECT * EXCLUDE (total_failed_inspections) FROM ({_ZIP_METRICS})"

ZIP_RESOURCE_ALLOCATION = ranked_top_n(
    f"{_ZIP_METRICS} HAVING count(*) >= 20",
    "failure_rate_pct DESC, total_priority_violations DESC, zip_code",
    15,
)

RISKIEST_ZIPS = ranked_top_n(
    f"""SELECT zip_code, count(*) AS total_inspections, {FAILURE_COUNT} AS failed_inspections,
        {FAILURE_PERCENTAGE} AS failure_rate_pct, {PRIORITY_TOTAL} AS priority_violations
    FROM fact_inspections JOIN dim_geography USING (geography_key)
    WHERE zip_code <> '00000' GROUP BY zip_code HAVING count(*) >= 10""",
    "failure_rate_pct DESC, priority_violations DESC, zip_code",
    10,
)

# failure_points and priority_points are fixed-point integers scaled by 1000.
HOTSPOT_SCORES = f"""
SELECT zip_code, active_establishments AS total_active_establishments, total_inspections, total_failed_inspections,
    failure_rate_pct, total_priority_violations, priority_violations_per_inspection,
    centroid_latitude, centroid_longitude,
    ((least(100000, failure_points + least(priority_points, 40000)) + 50) // 100 / 10)::DOUBLE
        AS composite_hotspot_score,
    CASE WHEN failure_points + priority_points >= 40000 THEN 'HIGH HOTSPOT'
         WHEN failure_points + priority_points >= 25000 THEN 'MODERATE HOTSPOT'
         ELSE 'LOW HOTSPOT' END AS hotspot_tier
FROM ({_ZIP_METRICS}) JOIN (
    SELECT zip_code, {_centroid("latitude")} AS centroid_latitude, {_centroid("longitude")} AS centroid_longitude,
        6 * {ratio_in_hundredths(f"100 * {FAILURE_COUNT}", "count(*)")} AS failure_points,
        150 * {ratio_in_hundredths(PRIORITY_TOTAL, "count(*)")} AS priority_points
    FROM {_FACTS_WITH_ZIP} GROUP BY zip_code) USING (zip_code)
WHERE length(rtrim(zip_code, ' ')) = 5 AND total_inspections >= 10
"""

TOP_HOTSPOTS = ranked_top_n(
    f"""SELECT zip_code, total_active_establishments, failure_rate_pct, priority_violations_per_inspection,
        composite_hotspot_score, hotspot_tier FROM ({HOTSPOT_SCORES})""",
    "composite_hotspot_score DESC, zip_code",
    5,
)

ZIP_VIOLATION_LEADERS = f"""
SELECT zip_code, row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, violation_code)::INT AS rank_no,
    violation_code, count(*) AS citations, count(DISTINCT establishment_key) AS establishments,
    {percentage("count(*)", "sum(count(*)) OVER (PARTITION BY zip_code)")} AS share_pct
FROM fact_violations JOIN fact_inspections USING (inspection_id) JOIN dim_geography USING (geography_key)
WHERE violation_code BETWEEN 1 AND 14 AND zip_code <> '00000'
GROUP BY zip_code, violation_code QUALIFY rank_no <= 3
"""

CHRONIC_OFFENDERS = ranked_top_n(
    f"""SELECT license_number, dba_name, risk_level, count(*) AS total_inspections, {FAILURE_COUNT} AS total_failures,
        {FAILURE_PERCENTAGE} AS failure_probability_pct, {PRIORITY_TOTAL} AS total_priority_violations,
        max(full_date) AS most_recent_inspection_date,
        (DATE '2023-01-01' - max(full_date))::INT AS days_since_last_inspection
    FROM fact_inspections JOIN dim_establishment USING (establishment_key) JOIN dim_date USING (date_key)
    GROUP BY establishment_key, license_number, dba_name, risk_level HAVING total_failures >= 2""",
    "total_failures DESC, failure_probability_pct DESC, license_number, dba_name",
    25,
)

REPEAT_OFFENDERS = ranked_top_n(
    f"""SELECT license_number, dba_name, risk_level, count(*) AS inspections_count, {FAILURE_COUNT} AS failures_count,
        {FAILURE_PERCENTAGE} AS failure_rate_pct, {PRIORITY_TOTAL} AS priority_violations
    FROM fact_inspections JOIN dim_establishment USING (establishment_key)
    GROUP BY establishment_key, license_number, dba_name, risk_level HAVING failures_count >= 2""",
    "failures_count DESC, failure_rate_pct DESC, license_number, dba_name",
    10,
)

MONTH_OF_YEAR_SEASONALITY = f"""
SELECT month, month_name, count(*) AS total_inspections, {FAILURE_COUNT} AS failed_inspections,
    {FAILURE_PERCENTAGE} AS failure_rate_pct, {PRIORITY_TOTAL} AS total_priority_violations
FROM fact_inspections JOIN dim_date USING (date_key) GROUP BY month, month_name
"""

MONTHLY_TREND = f"""
SELECT * EXCLUDE (rate), (rate / 100)::DOUBLE AS monthly_fail_rate,
    {ratio("sum(rate) OVER recent", "100 * count(*) OVER recent")} AS moving_avg_fail_rate_3mo
FROM (
    SELECT year, month, month_name, count(*) AS total_inspections, {FAILURE_COUNT} AS failed_inspections,
        {ratio_in_hundredths(f"100 * {FAILURE_COUNT}", "count(*)")} AS rate
    FROM fact_inspections JOIN dim_date USING (date_key) GROUP BY year, month, month_name)
WINDOW recent AS (ORDER BY year, month, month_name ROWS 2 PRECEDING)
"""

RECENT_MONTHS = ranked_top_n(
    MONTHLY_TREND, "year DESC, month DESC, month_name DESC", 12
)

FACILITY_BASELINE = f"""
SELECT standardized_category, count(*) AS total_inspections, {_result_percentage("pass")} AS pct_pass,
    {_result_percentage("pass w/ conditions")} AS pct_conditional, {_result_percentage("fail")} AS pct_fail,
    {ratio("sum(total_violations_count)", "count(total_violations_count)")} AS avg_violations_per_inspection
FROM fact_inspections JOIN dim_facility_type USING (facility_type_key) GROUP BY standardized_category
"""

INSPECTION_TYPE_COMPARISON = f"""
SELECT inspection_type, count(*) AS total_inspections, {FAILURE_COUNT} AS total_failures,
    {FAILURE_PERCENTAGE} AS failure_rate_pct,
    {ratio("sum(priority_violations_count)", "count(priority_violations_count)")} AS avg_priority_violations
FROM fact_inspections GROUP BY inspection_type
"""

VIOLATION_PARETO = f"""
SELECT violation_code, violation_description, severity_tier, count(*) AS citation_frequency,
    {percentage("count(*)", "sum(count(*)) OVER ()")} AS pct_of_all_citations,
    {percentage("sum(count(*)) OVER (ORDER BY count(*) DESC)", "sum(count(*)) OVER ()")} AS cumulative_share_pct
FROM fact_violations GROUP BY violation_code, violation_description, severity_tier
"""

TOP_VIOLATIONS = ranked_top_n(
    VIOLATION_PARETO,
    "citation_frequency DESC, violation_code, violation_description, severity_tier",
    15,
)

DASHBOARD_CUBE = f"""
SELECT grouping(year, zip_code, standardized_category)::INT AS total_level, year AS inspection_year, zip_code,
    standardized_category AS facility_category, count(*) AS total_inspections,
    count(DISTINCT establishment_key) AS establishments, {FAILURE_COUNT} AS failed_inspections,
    {FAILURE_PERCENTAGE} AS failure_rate_pct, {PRIORITY_TOTAL} AS total_priority_violations
FROM fact_inspections JOIN dim_establishment USING (establishment_key) JOIN dim_date USING (date_key)
LEFT JOIN dim_facility_type USING (facility_type_key) LEFT JOIN dim_geography USING (geography_key)
GROUP BY CUBE (year, zip_code, standardized_category) HAVING count(*) > 0
"""

KPI_REPORT = f"""
SELECT 'summary' AS section, 1 AS rank_no, 'all' AS label, total_inspections AS total, NULL::BIGINT AS failures,
    overall_fail_rate_pct AS rate_pct, total_priority_violations AS priority_violations, NULL::DOUBLE AS running_pct
FROM ({OVERALL_SUMMARY})
UNION ALL
SELECT 'zips', rank_no, zip_code, total_inspections, failed_inspections, failure_rate_pct, priority_violations, NULL
FROM ({RISKIEST_ZIPS})
UNION ALL
SELECT 'offenders', rank_no, license_number || ' ' || dba_name, inspections_count, failures_count, failure_rate_pct,
    priority_violations, NULL
FROM ({REPEAT_OFFENDERS})
UNION ALL
SELECT 'violations', rank_no, left(violation_description, 45), citation_frequency, NULL, pct_of_all_citations, NULL,
    cumulative_share_pct
FROM ({TOP_VIOLATIONS}) WHERE rank_no <= 10
UNION ALL
SELECT 'months', rank_no, printf('%04d-%02d', year, month), total_inspections, failed_inspections, monthly_fail_rate,
    NULL, moving_avg_fail_rate_3mo
FROM ({RECENT_MONTHS})
"""

_FACTS_WITH_ESTABLISHMENT_AND_DATE = "fact_inspections JOIN dim_establishment USING (establishment_key) JOIN dim_date USING (date_key)"
PUBLISH_REPORT_VIEWS = f"""
SELECT 'vw_establishment_risk_mart' AS view_name, count(*) AS row_count, 29 AS column_count FROM {_FACTS_WITH_ESTABLISHMENT_AND_DATE}
UNION ALL SELECT 'vw_zip_code_risk_summary', count(*), 6 FROM ({ZIP_RISK_SUMMARY})
UNION ALL SELECT 'vw_top_violations_pareto', count(*), 6 FROM ({VIOLATION_PARETO})
UNION ALL SELECT 'vw_monthly_seasonality', count(*), 7 FROM ({MONTHLY_TREND})
UNION ALL SELECT 'vw_inspection_type_comparison', count(*), 5 FROM ({INSPECTION_TYPE_COMPARISON})
UNION ALL SELECT 'vw_geospatial_hotspot_scores', count(*), 11 FROM ({HOTSPOT_SCORES})
UNION ALL SELECT 'vw_overdue_inspections', count(*), 13 FROM (
    SELECT establishment_key FROM {_FACTS_WITH_ESTABLISHMENT_AND_DATE} GROUP BY establishment_key
    HAVING lower(last(results ORDER BY full_date, inspection_id)) NOT IN ('out of business', 'business not located'))
"""
