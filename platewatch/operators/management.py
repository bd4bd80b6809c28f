"""The five-section management report and the seven reporting views for analysts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, substring

from platewatch.operators import history, overdue, reports, zips
from platewatch.operators.relational import union_all
from platewatch.operators.star import Star
from platewatch.rules import DEFAULT_RULES, Rules

LABEL_WIDTH = 45
_LINE_COLUMNS = (
    "section",
    "rank_no",
    "label",
    "total",
    "failures",
    "rate_pct",
    "priority_violations",
    "running_pct",
)


def build_management_report(star: Star) -> dict[str, DataFrame]:
    """Build the report sections: summary, riskiest zip codes, repeat offenders, top violations and recent months."""
    return {
        "summary": reports.overall_summary(star),
        "zips": zips.riskiest_zips(star),
        "offenders": reports.repeat_offenders(star),
        "violations": reports.top_violations(star, count=10),
        "months": reports.recent_months(star),
    }


def flatten_report(report: dict[str, DataFrame]) -> DataFrame:
    """Union the sections of a management report into one DataFrame of labeled rows."""

    def project_section(
        section: str, label: Column, **source_columns: str
    ) -> DataFrame:
        metrics = (col(source).alias(name) for name, source in source_columns.items())
        rank = col("rank_no") if "rank_no" in report[section].columns else lit(1)
        return report[section].select(
            lit(section).alias("section"),
            rank.alias("rank_no"),
            label.alias("label"),
            *metrics
        )

    sections = [
        project_section(
            "summary",
            lit("all"),
            total="total_inspections",
            rate_pct="overall_fail_rate_pct",
            priority_violations="total_priority_violations",
        ),
        project_section(
            "zips",
            col("zip_code"),
            total="total_inspections",
            failures="failed_inspections",
            rate_pct="failure_rate_pct",
            priority_violations="priority_violations",
        ),
        project_section(
            "offenders",
            format_string("%d %s", "license_number", "dba_name"),
            total="inspections_count",
            failures="failures_count",
            rate_pct="failure_rate_pct",
            priority_violations="priority_violations",
        ),
        project_section(
            "violations",
            substring("violation_description", 1, LABEL_WIDTH),
            total="citation_frequency",
            rate_pct="pct_of_all_citations",
            running_pct="cumulative_share_pct",
        ),
        project_section(
            "months",
            format_string("%04d-%02d", "year", "month"),
            total="total_inspections",
            failures="failed_inspections",
            rate_pct="monthly_fail_rate",
            running_pct="moving_avg_fail_rate_3mo",
        ),
    ]
    return union_all(sections).select(*_LINE_COLUMNS)


def build_report_views(
    star: Star,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
    mart: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the seven reporting views, keyed by name. Pass ``mart`` to reuse an existing risk mart DataFrame."""
    return {
        "vw_establishment_risk_mart": (
            history.build_risk_mart(star) if mart is None else mart
        ),
        "vw_zip_code_risk_summary": zips.zip_risk_summary(star),
        "vw_top_violations_pareto": reports.violation_pareto(star),
        "vw_monthly_seasonality": reports.monthly_trend(star),
        "vw_inspection_type_comparison": reports.inspection_type_comparison(star),
        "vw_overdue_inspections": overdue.overdue_inspections(star, as_of, rules),
        "vw_geospatial_hotspot_scores": zips.hotspot_scores(star, rules),
    }
