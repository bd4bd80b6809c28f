"""Analytical queries: citation patterns, business and area clusters, approximate aggregates and ML models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import clusters, estimates, history, models, patterns
from platewatch.plans.inputs import read_star, read_texts
from platewatch.schemas import RAW_VIOLATIONS

TRAINING_CUT_OFF = date(2021, 1, 1)


def violation_failure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each violation code's lift: the failure rate of inspections citing it divided by the overall rate."""
    return patterns.violation_failure_lift(read_star(spark, data_dir))


def recurrent_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return establishments cited for the same priority violation on multiple visits, with their longest streak."""
    return patterns.recurrent_violations(read_star(spark, data_dir))


def frequent_violation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of violation codes cited in failed inspections."""
    return patterns.frequent_violation_sets(read_star(spark, data_dir))


def business_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link establishments across name and license changes, so that a repeat offender's failures are aggregated."""
    return clusters.business_lineage(read_star(spark, data_dir))


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous areas with above-average failure rates, regardless of zip code boundaries."""
    return clusters.hotspot_areas(read_star(spark, data_dir))


def approx_active_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of inspected licenses per zip and year, and per zip across all years."""
    return estimates.active_establishments(read_star(spark, data_dir))


def approx_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the gap between inspections, for comparison with the mandated intervals."""
    return estimates.gap_percentiles(read_star(spark, data_dir))


def failure_risk_model(
    spark: SparkSession, data_dir: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Train on inspections before ``cut_off`` and predict the failure probability of those on or after it."""
    return models.score_failure_risk(
        history.build_risk_mart(read_star(spark, data_dir)), cut_off
    )


def comment_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the severity tier from inspector comments, for staged citations without a code and a holdout set."""
    return models.suggest_severity(read_texts(spark, data_dir, RAW_VIOLATIONS))
