"""DuckDB statements that cross-check what SQL clients read from a published warehouse."""

from platewatch.plans import loads_sql, reports_sql, risk_sql
from platewatch.plans.sql_fragments import total


def _control_totals_sql(name: str, control_column: str, source: str = "") -> str:
    measures = f"count(*) AS row_count, {total(control_column)} AS control_total"
    return f"SELECT '{name}' AS object_name, {measures} FROM {source or name}"


def _after_voiding(statement: str) -> str:
    return f"""
WITH deleted AS MATERIALIZED (FROM fact_inspections SEMI JOIN voided_inspections USING (inspection_id)),
    facts_left AS MATERIALIZED (FROM fact_inspections ANTI JOIN deleted USING (inspection_id)),
    citations_left AS MATERIALIZED (FROM fact_violations ANTI JOIN deleted USING (inspection_id))
FROM (WITH fact_inspections AS (FROM facts_left), fact_violations AS (FROM citations_left) FROM ({statement}))
"""


_MART_TOTALS = _control_totals_sql(
    "analytics_establishment_risk_mart",
    "cumulative_prior_failures",
    f"({risk_sql.RISK_MART_REFRESH})",
)
_LIVE_TOTALS = " UNION ALL ".join(
    [
        *(
            _control_totals_sql(name, "0")
            for name in (
                "dim_date",
                "dim_facility_type",
                "dim_geography",
                "dim_establishment",
            )
        ),
        _control_totals_sql("fact_inspections", "is_failure"),
        _control_totals_sql("fact_violations", "severity_weight"),
        _control_totals_sql(
            "vw_overdue_inspections",
            "days_since_last_inspection",
            f"({risk_sql.overdue_status_sql('2026-01-01')})",
        ),
        _control_totals_sql(
            "vw_geospatial_hotspot_scores",
            "total_inspections",
            f"({reports_sql.HOTSPOT_SCORES})",
        ),
    ]
)
_TOTALS_BY_STAGE = {
    ("start",): _LIVE_TOTALS,
    ("start", "loaded", "voided"): _MART_TOTALS,
    ("loaded",): loads_sql.build_post_load_sql(_LIVE_TOTALS, onto_stored=True),
    ("voided", "rebuilt"): loads_sql.build_post_load_sql(
        _after_voiding(_LIVE_TOTALS), onto_stored=True
    ),
    ("rebuilt",): loads_sql.build_post_load_sql(
        _after_voiding(_MART_TOTALS), onto_stored=True
    ),
}
SERVE_CONNECTED_CLIENT = "\nUNION ALL\n".join(
    f"SELECT unnest({list(stages)}) AS moment, * FROM ({totals_sql})"
    for stages, totals_sql in _TOTALS_BY_STAGE.items()
)
