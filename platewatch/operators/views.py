"""The seven reporting views, defined in Spark SQL because a catalog can only store views as SQL.

Each view returns the same rows as the report of the same name in ``management.build_report_views``. Views cannot
detect hot keys in advance, so to limit skew, facts are pre-aggregated before joins and history windows are
partitioned by day.
"""

from collections.abc import Mapping
from datetime import date

from platewatch.functions.text import quote_sql_string
from platewatch.operators.history import (
    CHRONIC_FAILURES,
    HISTORY_COLUMNS,
    ROLLING_VISITS,
    VISIT_COLUMNS,
)
from platewatch.operators.zips import HOTSPOT_MIN_INSPECTIONS
from platewatch.rules import (
    CLOSED_RESULTS,
    DEFAULT_RULES,
    PLACEHOLDER_ZIP,
    UP_TO_DATE,
    Rules,
)

_MEASURES_SQL = """count(*) AS inspections, count_if(is_failure = 1) AS failures,
    coalesce(sum(priority_violations_count), 0) AS priority_violations"""


def build_view_statements(
    tables: Mapping[str, str], as_of: date | None = None, rules: Rules = DEFAULT_RULES
) -> dict[str, str]:
    """Return each view's SQL query by view name. ``tables`` maps star schema table names to their SQL references.

    If ``as_of`` is omitted, days since the last inspection are computed from the current date at query time.
    """
    return {
        "vw_establishment_risk_mart": _risk_mart_sql(tables),
        "vw_zip_code_risk_summary": _zip_summary_sql(tables),
        "vw_top_violations_pareto": _pareto_sql(tables),
        "vw_monthly_seasonality": _monthly_trend_sql(tables),
        "vw_inspection_type_comparison": _type_comparison_sql(tables),
        "vw_overdue_inspections": _overdue_sql(tables, as_of, rules),
        "vw_geospatial_hotspot_scores": _hotspots_sql(tables, rules),
    }


def _ratio_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """Build the SQL equivalent of ``functions.ratios.exact_ratio``."""
    scaled_numerator = f"({numerator}) * {2 * 10**places} + IF(({numerator}) < 0, -({denominator}), {denominator})"
    return f"(({scaled_numerator}) DIV nullif(2 * ({denominator}), 0) * {10**-places:.{places}f})"


def _risk_mart_sql(tables: Mapping[str, str]) -> str:
    intraday_window = "PARTITION BY establishment_key, full_date ORDER BY inspection_id"
    cross_day_window = (
        "PARTITION BY establishment_key ORDER BY inspection_date ROWS BETWEEN"
    )
    failure_rate = _ratio_sql(
        "size(filter(prior, visit -> visit.is_failure = 1))", "size(prior)"
    )
    return f"""
WITH visits AS (
    SELECT facts.*, full_date AS inspection_date, year AS inspection_year,
        row_number() OVER ({intraday_window}) AS place,
        lead(inspection_id) OVER ({intraday_window}) IS NULL AS ends_day,
        count_if(is_failure = 1) OVER ({intraday_window} ROWS UNBOUNDED PRECEDING) AS failed_today,
        collect_list(struct(full_date, inspection_id, is_failure, results))
            OVER ({intraday_window} ROWS {ROLLING_VISITS} PRECEDING) AS recent
    FROM {tables["fact_inspections"]} facts JOIN {tables["dim_date"]} USING (date_key)
    WHERE establishment_key IS NOT NULL
), days AS (
    SELECT establishment_key, inspection_date,
        coalesce(sum(place) OVER ({cross_day_window} UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS visits_before,
        coalesce(sum(failed_today) OVER ({cross_day_window} UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failed_before,
        flatten(collect_list(recent) OVER ({cross_day_window} {ROLLING_VISITS} PRECEDING AND 1 PRECEDING)) AS carried
    FROM visits WHERE ends_day
), placed AS (
    SELECT *, slice(sort_array(concat(carried, recent), false), 2, {ROLLING_VISITS}) AS prior,
        failed_before + failed_today - int(is_failure = 1) AS cumulative_prior_failures,
        visits_before + place AS inspection_visit_number
    FROM days JOIN {tables["dim_establishment"]} USING (establishment_key)
        JOIN visits USING (establishment_key, inspection_date)
), histories AS (
    SELECT *, get(prior, 0).full_date AS prev_inspection_date, get(prior, 0).is_failure AS prev_was_failure,
        get(prior, 0).results AS prev_result, double({failure_rate}) AS rolling_3_prior_failure_rate,
        int(is_failure = 1 AND get(prior, 0).is_failure <=> 1) AS is_consecutive_failure
    FROM placed
), described AS (
    SELECT *, standardized_category AS facility_category,
        coalesce(datediff(inspection_date, prev_inspection_date), 0) AS days_since_prior_inspection,
        int(is_consecutive_failure = 1 OR cumulative_prior_failures >= {CHRONIC_FAILURES}) AS is_chronic_offender
    FROM histories LEFT JOIN {tables["dim_facility_type"]} USING (facility_type_key)
        LEFT JOIN {tables["dim_geography"]} USING (geography_key)
)
SELECT {", ".join([*VISIT_COLUMNS, *HISTORY_COLUMNS])} FROM described"""


def _zip_totals_sql(tables: Mapping[str, str]) -> str:
    def centroid_sql(column: str) -> str:
        weighted_mean = _ratio_sql(
            f"sum({column} * inspections)",
            f"sum(IF({column} IS NULL, NULL, inspections))",
            places=6,
        )
        return f"CAST({weighted_mean} AS decimal(9,6)) AS centroid_{column}"

    return f"""(
    SELECT zip_code, count(DISTINCT license_number) AS licenses, sum(inspections) AS total_inspections,
        sum(failures) AS total_failed_inspections, sum(priority_violations) AS total_priority_violations,
        {_ratio_sql("sum(failures) * 100", "sum(inspections)")} AS failure_rate,
        {_ratio_sql("sum(priority_violations)", "sum(inspections)")} AS priority_rate,
        {centroid_sql("latitude")}, {centroid_sql("longitude")}
    FROM (SELECT geography_key, establishment_key, {_MEASURES_SQL} FROM {tables["fact_inspections"]} GROUP BY ALL)
        JOIN {tables["dim_establishment"]} USING (establishment_key)
        JOIN {tables["dim_geography"]} USING (geography_key)
    WHERE zip_code != {quote_sql_string(PLACEHOLDER_ZIP)} GROUP BY zip_code)"""


def _zip_summary_sql(tables: Mapping[str, str]) -> str:
    return f"""
SELECT zip_code, licenses AS active_establishments, total_inspections, double(failure_rate) AS failure_rate_pct,
    total_priority_violations, double(priority_rate) AS priority_violations_per_inspection
FROM {_zip_totals_sql(tables)}"""


def _hotspots_sql(tables: Mapping[str, str], rules: Rules) -> str:
    scoring = rules.hotspots
    failure_score = f"failure_rate * {scoring.failure_weight}"
    priority_score = f"priority_rate * {scoring.priority_weight}"
    return f"""
SELECT zip_code, licenses AS total_active_establishments, total_inspections, total_failed_inspections,
    double(failure_rate) AS failure_rate_pct, total_priority_violations,
    double(priority_rate) AS priority_violations_per_inspection, centroid_latitude, centroid_longitude,
    double(round(least({failure_score} + least({priority_score}, {scoring.priority_cap}), 100), 1)) AS composite_hotspot_score,
    CASE WHEN {failure_score} + {priority_score} >= {scoring.high_from} THEN 'HIGH HOTSPOT'
        WHEN {failure_score} + {priority_score} >= {scoring.moderate_from} THEN 'MODERATE HOTSPOT'
        ELSE 'LOW HOTSPOT' END AS hotspot_tier
FROM {_zip_totals_sql(tables)} WHERE length(rtrim(zip_code)) = 5 AND total_inspections >= {HOTSPOT_MIN_INSPECTIONS}"""


def _pareto_sql(tables: Mapping[str, str]) -> str:
    return f"""
WITH wordings AS (
    SELECT violation_code, violation_description, severity_tier, count(*) AS citation_frequency
    FROM {tables["fact_violations"]} GROUP BY ALL
), levels AS (
    SELECT citation_frequency, sum(sum(citation_frequency)) OVER (ORDER BY citation_frequency DESC) AS down_to_here,
        sum(sum(citation_frequency)) OVER () AS all_citations
    FROM wordings GROUP BY citation_frequency
)
SELECT violation_code, violation_description, severity_tier, citation_frequency,
    double({_ratio_sql("citation_frequency * 100", "all_citations")}) AS pct_of_all_citations,
    double({_ratio_sql("down_to_here * 100", "all_citations")}) AS cumulative_share_pct
FROM wordings JOIN levels USING (citation_frequency)"""


def _monthly_trend_sql(tables: Mapping[str, str]) -> str:
    return f"""
WITH months AS (
    SELECT year, month, month_name, sum(inspections) AS total_inspections, sum(failures) AS failed_inspections,
        {_ratio_sql("sum(failures) * 100", "sum(inspections)")} AS rate
    FROM (SELECT date_key, {_MEASURES_SQL} FROM {tables["fact_inspections"]} GROUP BY ALL)
        JOIN {tables["dim_date"]} USING (date_key)
    GROUP BY ALL
)
SELECT year, month, month_name, total_inspections, failed_inspections, double(rate) AS monthly_fail_rate,
    double({_ratio_sql("sum(rate) OVER last_three", "count(*) OVER last_three")}) AS moving_avg_fail_rate_3mo
FROM months WINDOW last_three AS (ORDER BY year, month, month_name ROWS 2 PRECEDING)"""


def _type_comparison_sql(tables: Mapping[str, str]) -> str:
    return f"""
SELECT inspection_type, count(*) AS total_inspections, count_if(is_failure = 1) AS total_failures,
    double({_ratio_sql("count_if(is_failure = 1) * 100", "count(*)")}) AS failure_rate_pct,
    double({_ratio_sql("sum(priority_violations_count)", "count(priority_violations_count)")}) AS avg_priority_violations
FROM {tables["fact_inspections"]} GROUP BY inspection_type"""


def _overdue_sql(tables: Mapping[str, str], as_of: date | None, rules: Rules) -> str:
    as_of_sql = f"DATE '{as_of.isoformat()}'" if as_of else "current_date()"
    mandate_days = str(rules.default_mandate_days)
    status = quote_sql_string(UP_TO_DATE)
    for mandate in reversed(rules.mandates):
        matches_risk_level = (
            f"lower(risk_level) = {quote_sql_string(mandate.risk_level.lower())}"
        )
        mandate_days = f"IF({matches_risk_level}, {mandate.days}, {mandate_days})"
        status = f"IF({matches_risk_level} AND waited > {mandate.days}, {quote_sql_string(mandate.overdue_status)}, {status})"
    return f"""
WITH sites AS (
    SELECT establishment_key, geography_key, max(struct(full_date, inspection_id, results)) AS visit
    FROM {tables["fact_inspections"]} JOIN {tables["dim_date"]} USING (date_key) GROUP BY ALL
), latest AS (
    SELECT establishment_key, max(visit) AS visit, datediff({as_of_sql}, max(visit).full_date) AS waited,
        max(street_address) AS street_address, max(zip_code) AS zip_code,
        max(latitude) AS latitude, max(longitude) AS longitude
    FROM sites LEFT JOIN {tables["dim_geography"]} USING (geography_key) GROUP BY establishment_key
)
SELECT license_number, dba_name, aka_name, risk_level, street_address, zip_code, latitude, longitude,
    visit.full_date AS most_recent_inspection_date, visit.results AS most_recent_result,
    waited AS days_since_last_inspection, {mandate_days} AS inspection_mandate_days, {status} AS overdue_status
FROM latest JOIN {tables["dim_establishment"]} USING (establishment_key)
WHERE lower(visit.results) NOT IN ({", ".join(quote_sql_string(result.lower()) for result in CLOSED_RESULTS)})"""
