"""Summary, ranking and trend reports on the star schema. Rates include all inspections, regardless of result."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    getbit,
    lit,
    sequence,
    when,
)

from platewatch.functions.labels import is_one_of
from platewatch.functions.parsing import days_since
from platewatch.functions.ratios import exact_ratio, percentage, ratio, total
from platewatch.operators.history import failed, filter_known_establishments, get_visits
from platewatch.operators.measures import roll_up_measures, aggregate_measures
from platewatch.operators.relational import top_n
from platewatch.operators.star import Star
from platewatch.rules import CONDITIONAL_PASS, FAIL, PASS
from platewatch.schemas import DIM_FACILITY_TYPE, DIM_GEOGRAPHY

_VIOLATION_COLUMNS = ("violation_code", "violation_description", "severity_tier")
_OFFENDER_COLUMNS = ("license_number", "dba_name", "risk_level")


def overall_summary(star: Star) -> DataFrame:
    """Return a single row of overall metrics. Conditional passes are not counted as passes."""
    totals = star.facts.agg(
        F.count("*").alias("total_inspections"),
        count_distinct("establishment_key").alias("unique_establishments"),
        count_if(is_one_of("results", PASS)).alias("passes"),
        count_if(failed()).alias("failures"),
        total("priority_violations_count").alias("total_priority_violations"),
        total("total_violations_count").alias("total_violations_cited"),
    )
    return totals.select(
        "total_inspections",
        "unique_establishments",
        percentage("passes", "total_inspections").alias("overall_pass_rate_pct"),
        percentage("failures", "total_inspections").alias("overall_fail_rate_pct"),
        "total_priority_violations",
        "total_violations_cited",
    )


def chronic_offenders(
    star: Star, as_of: date | None = None, min_failures: int = 2, count: int = 25
) -> DataFrame:
    """Rank establishments by total failures, consecutive or not, and include the days since their last inspection."""
    latest_date = F.max("inspection_date").alias("most_recent_inspection_date")
    measures = aggregate_measures(
        get_visits(star), "establishment_key", extras=[latest_date]
    ).where(col("failures") >= min_failures)
    offenders = measures.join(star.establishments, "establishment_key").select(
        *_OFFENDER_COLUMNS,
        col("inspections").alias("total_inspections"),
        col("failures").alias("total_failures"),
        percentage("failures", "inspections").alias("failure_probability_pct"),
        col("priority_violations").alias("total_priority_violations"),
        "most_recent_inspection_date",
        days_since(as_of, "most_recent_inspection_date").alias(
            "days_since_last_inspection"
        ),
    )
    sort_order = [
        desc("total_failures"),
        desc("failure_probability_pct"),
        "license_number",
        "dba_name",
    ]
    return top_n(offenders, sort_order, count)


def repeat_offenders(star: Star, min_failures: int = 2, count: int = 10) -> DataFrame:
    """Rank establishments by failures for the management report, including fact rows with an unknown date."""
    measures = aggregate_measures(star.facts, "establishment_key").where(
        col("failures") >= min_failures
    )
    offenders = measures.join(star.establishments, "establishment_key").select(
        *_OFFENDER_COLUMNS,
        col("inspections").alias("inspections_count"),
        col("failures").alias("failures_count"),
        percentage("failures", "inspections").alias("failure_rate_pct"),
        "priority_violations",
    )
    return top_n(
        offenders,
        [
            desc("failures_count"),
            desc("failure_rate_pct"),
            "license_number",
            "dba_name",
        ],
        count,
    )


def month_of_year_seasonality(star: Star) -> DataFrame:
    """Aggregate failures and priority violations by calendar month across all years."""
    return _aggregate_by_period(star, "month", "month_name").select(
        "month",
        "month_name",
        col("inspections").alias("total_inspections"),
        col("failures").alias("failed_inspections"),
        percentage("failures", "inspections").alias("failure_rate_pct"),
        col("priority_violations").alias("total_priority_violations"),
    )


def monthly_trend(star: Star) -> DataFrame:
    """Compute rounded monthly failure rates and their unweighted moving average over the last three months with data."""
    period_cols = ("year", "month", "month_name")
    monthly_rates = _aggregate_by_period(star, *period_cols).withColumn(
        "rate", exact_ratio(col("failures") * 100, col("inspections"))
    )
    # An unpartitioned window is safe here: there is one row per month, regardless of data volume.
    window = Window.orderBy(*period_cols).rowsBetween(-2, Window.currentRow)
    rolling_totals = monthly_rates.withColumns(
        {"rates": F.sum("rate").over(window), "spanned": F.count("*").over(window)}
    )
    return rolling_totals.select(
        *period_cols,
        col("inspections").alias("total_inspections"),
        col("failures").alias("failed_inspections"),
        col("rate").cast("double").alias("monthly_fail_rate"),
        ratio("rates", "spanned").alias("moving_avg_fail_rate_3mo"),
    )


def recent_months(star: Star, count: int = 12) -> DataFrame:
    """Return the latest ``count`` rows of the monthly trend, newest first."""
    return top_n(
        monthly_trend(star), [desc("year"), desc("month"), desc("month_name")], count
    )


def facility_baseline(star: Star) -> DataFrame:
    """Compute result percentages and average violations by facility category. Other results make up the remainder."""
    outcomes = {"pct_pass": PASS, "pct_conditional": CONDITIONAL_PASS, "pct_fail": FAIL}
    agg_exprs = {
        "total_inspections": F.count("*"),
        "violations": F.sum("total_violations_count"),
        "counted": F.count("total_violations_count"),
        **{
            name: count_if(is_one_of("results", result))
            for name, result in outcomes.items()
        },
    }
    per_type = star.facts.groupBy("facility_type_key").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    per_category = (
        per_type.join(star.facility_types, "facility_type_key")
        .groupBy("standardized_category")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )
    return per_category.select(
        "standardized_category",
        "total_inspections",
        *(percentage(name, "total_inspections").alias(name) for name in outcomes),
        ratio("violations", "counted").alias("avg_violations_per_inspection"),
    )


def inspection_type_comparison(star: Star) -> DataFrame:
    """Compute the failure rate and average number of priority violations by inspection type."""
    non_null_count = F.count("priority_violations_count").alias("counted")
    return aggregate_measures(
        star.facts, "inspection_type", extras=[non_null_count]
    ).select(
        "inspection_type",
        col("inspections").alias("total_inspections"),
        col("failures").alias("total_failures"),
        percentage("failures", "inspections").alias("failure_rate_pct"),
        ratio("priority_violations", "counted").alias("avg_priority_violations"),
    )


def violation_pareto(star: Star) -> DataFrame:
    """Compute each violation's share of citations and the cumulative share by descending frequency, including ties."""
    frequency = col("citation_frequency")
    violation_counts = star.violations.groupBy(*_VIOLATION_COLUMNS).agg(
        F.count("*").alias("citation_frequency")
    )
    # Distinct descriptions grow with the data, but n citations have fewer than sqrt(2n) distinct frequencies
    # (1.4 million for a trillion citations), so the unpartitioned window runs over the frequencies only.
    per_frequency = violation_counts.groupBy(frequency).agg(
        F.sum(frequency).alias("citations")
    )
    running_totals = per_frequency.select(
        frequency,
        F.sum("citations").over(Window.orderBy(frequency.desc())).alias("down_to_here"),
        F.sum("citations").over(Window.partitionBy()).alias("all_citations"),
    )
    return violation_counts.join(running_totals, "citation_frequency").select(
        *_VIOLATION_COLUMNS,
        frequency,
        percentage("citation_frequency", "all_citations").alias("pct_of_all_citations"),
        percentage("down_to_here", "all_citations").alias("cumulative_share_pct"),
    )


def top_violations(star: Star, count: int = 15) -> DataFrame:
    """Return the most cited violations across all severity tiers, with their Pareto shares."""
    return top_n(
        violation_pareto(star), [desc("citation_frequency"), *_VIOLATION_COLUMNS], count
    )


def dashboard_cube(star: Star) -> DataFrame:
    """Build a cube of metrics by year, ZIP code and facility category, including all subtotals.

    ``total_level`` is a grouping ID that distinguishes subtotals from real nulls. It is a bitmask of the rolled-up
    dimensions: 4 for year, 2 for ZIP code and 1 for category.
    """
    cube_cols = ("inspection_year", "zip_code", "facility_category")
    enriched_visits = star.describe(
        get_visits(star), DIM_FACILITY_TYPE, DIM_GEOGRAPHY, how="left"
    )
    base_measures = aggregate_measures(
        enriched_visits.withColumnRenamed("standardized_category", "facility_category"),
        "establishment_key",
        *cube_cols,
    )

    # A distinct count in a standard cube would shuffle every row eight times. Partitioning by establishment lets
    # each partition deduplicate establishments locally, so only the subtotals are shuffled afterwards.
    base_measures = filter_known_establishments(
        base_measures.repartition("establishment_key"), star
    )
    expanded = base_measures.withColumn(
        "total_level", explode(sequence(lit(0), lit(2 ** len(cube_cols) - 1)))
    )
    grouping_exprs = {
        name: when(getbit("total_level", lit(bit)) == 0, col(name))
        for bit, name in enumerate(cube_cols[::-1])
    }
    per_establishment = roll_up_measures(
        expanded.withColumns(grouping_exprs),
        ["establishment_key", "total_level", *cube_cols],
    )
    return roll_up_measures(
        per_establishment,
        ["total_level", *cube_cols],
        F.count("*").alias("establishments"),
    ).select(
        "total_level",
        *cube_cols,
        col("inspections").alias("total_inspections"),
        "establishments",
        col("failures").alias("failed_inspections"),
        percentage("failures", "inspections").alias("failure_rate_pct"),
        col("priority_violations").alias("total_priority_violations"),
    )


def _aggregate_by_period(star: Star, *period_cols: str) -> DataFrame:
    return roll_up_measures(
        aggregate_measures(star.facts, "date_key").join(star.dates, "date_key"),
        period_cols,
    )
