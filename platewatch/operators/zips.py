"""Risk metrics by zip code, used to allocate inspectors.

Facts are pre-aggregated per site (one establishment at one address) before any dimension is joined. This limits
join skew: a site with a very large share of the inspections enters the joins as a single row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    least,
    length,
    lit,
    row_number,
    rtrim,
    when,
)

from platewatch.functions.ratios import exact_ratio, percentage, ratio
from platewatch.operators.measures import roll_up_measures, aggregate_measures
from platewatch.operators.relational import top_n
from platewatch.operators.salting import salted_join
from platewatch.operators.star import Star
from platewatch.rules import DEFAULT_RULES, PLACEHOLDER_ZIP, Rules

HOTSPOT_MIN_INSPECTIONS = 10


def get_valid_zip_geographies(star: Star) -> DataFrame:
    """Return the geography rows whose zip code is neither null nor the placeholder."""
    return star.geographies.where(col("zip_code") != PLACEHOLDER_ZIP)


def join_valid_zips(site_totals: DataFrame, facts: DataFrame, star: Star) -> DataFrame:
    """Join per-site aggregates of ``facts`` to the geography dimension, dropping sites without a valid zip code."""
    return salted_join(
        site_totals,
        get_valid_zip_geographies(star),
        ["geography_key"],
        "inner",
        "establishment_key",
        like=facts,
    )


def join_licenses(site_totals: DataFrame, facts: DataFrame, star: Star) -> DataFrame:
    """Add the license number to per-site aggregates of ``facts``, dropping sites with no matching establishment."""
    licenses = star.establishments.select("establishment_key", "license_number")
    return salted_join(
        site_totals,
        licenses,
        ["establishment_key"],
        "inner",
        "geography_key",
        like=facts,
    )


def zip_totals(facts: DataFrame, star: Star, *extra_aggs: Column) -> DataFrame:
    """Aggregate the measures and any ``extra_aggs`` by zip code, for ``facts`` with a matching establishment."""
    site_totals = aggregate_measures(facts, "geography_key", "establishment_key")
    return roll_up_measures(
        join_valid_zips(join_licenses(site_totals, facts, star), facts, star),
        ["zip_code"],
        *extra_aggs,
    )


def zip_risk_summary(star: Star) -> DataFrame:
    """Return license count, failure rate and priority violations per zip. All unlicensed businesses count as one."""
    return _aggregate_by_zip(star).drop("total_failed_inspections")


def zip_resource_allocation(
    star: Star, min_inspections: int = 20, limit: int = 15
) -> DataFrame:
    """Return the zip codes with the highest failure rate, among those with at least ``min_inspections``."""
    eligible_zips = _aggregate_by_zip(star).where(
        col("total_inspections") >= min_inspections
    )
    return top_n(
        eligible_zips,
        [desc("failure_rate_pct"), desc("total_priority_violations"), "zip_code"],
        limit,
    )


def riskiest_zips(star: Star, min_inspections: int = 10, limit: int = 10) -> DataFrame:
    """Rank zip codes by failure rate for the management report, including facts with no matching establishment."""
    totals = roll_up_measures(
        aggregate_measures(star.facts, "geography_key").join(
            get_valid_zip_geographies(star), "geography_key"
        ),
        ["zip_code"],
    )
    metrics = totals.where(col("inspections") >= min_inspections).select(
        "zip_code",
        col("inspections").alias("total_inspections"),
        col("failures").alias("failed_inspections"),
        percentage("failures", "inspections").alias("failure_rate_pct"),
        "priority_violations",
    )
    return top_n(
        metrics,
        [desc("failure_rate_pct"), desc("priority_violations"), "zip_code"],
        limit,
    )


def score_hotspots(
    totals: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_inspections: int = HOTSPOT_MIN_INSPECTIONS,
) -> DataFrame:
    """Score the five-character zip codes in ``totals`` that have at least ``min_inspections``.

    Both score and tier are computed from the rounded rates. Priority points are capped for the score only.
    """
    hotspot_rules = rules.hotspots
    inspections = col("inspections")
    failure_points = (
        exact_ratio(col("failures") * 100, inspections) * hotspot_rules.failure_weight
    )
    priority_points = (
        exact_ratio(col("priority_violations"), inspections)
        * hotspot_rules.priority_weight
    )
    score = least(
        failure_points + least(priority_points, lit(hotspot_rules.priority_cap)),
        lit(100),
    )
    uncapped_score = failure_points + priority_points
    tier = when(uncapped_score >= hotspot_rules.high_from, "HIGH HOTSPOT").when(
        uncapped_score >= hotspot_rules.moderate_from, "MODERATE HOTSPOT"
    )
    return totals.where(
        (length(rtrim("zip_code")) == 5) & (inspections >= min_inspections)
    ).withColumns(
        {
            **_output_measures(),
            "composite_hotspot_score": F.round(score, 1).cast("double"),
            "hotspot_tier": tier.otherwise("LOW HOTSPOT"),
        }
    )


def hotspot_scores(
    star: Star,
    rules: Rules = DEFAULT_RULES,
    min_inspections: int = HOTSPOT_MIN_INSPECTIONS,
) -> DataFrame:
    """Return each zip code's hotspot score (0 to 100), with its inspection-weighted centroid for mapping."""
    license_count = count_distinct("license_number").alias(
        "total_active_establishments"
    )
    totals = zip_totals(
        star.facts, star, license_count, _centroid("latitude"), _centroid("longitude")
    )
    return score_hotspots(totals, rules, min_inspections).select(
        "zip_code",
        "total_active_establishments",
        *_output_measures(),
        "centroid_latitude",
        "centroid_longitude",
        "composite_hotspot_score",
        "hotspot_tier",
    )


def top_hotspots(scores: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` zip codes with the highest hotspot scores."""
    metrics = scores.select(
        "zip_code",
        "total_active_establishments",
        "failure_rate_pct",
        "priority_violations_per_inspection",
        "composite_hotspot_score",
        "hotspot_tier",
    )
    return top_n(metrics, [desc("composite_hotspot_score"), "zip_code"], limit)


def top_violations_by_zip(
    star: Star, rules: Rules = DEFAULT_RULES, limit: int = 3
) -> DataFrame:
    """Return the most cited priority codes per zip code, with their share of that zip's priority citations."""
    priority_violations = star.violations.where(
        col("violation_code").between(*rules.priority_codes)
    )
    inspection_sites = star.facts.select(
        "inspection_id", "geography_key", "establishment_key"
    )
    site_counts = (
        salted_join(
            priority_violations,
            inspection_sites,
            ["inspection_id"],
            "inner",
            "violation_id",
        )
        .groupBy("geography_key", "establishment_key", "violation_code")
        .agg(count("*").alias("citations"))
    )
    code_counts = (
        join_valid_zips(site_counts, star.facts, star)
        .groupBy("zip_code", "violation_code")
        .agg(
            F.sum("citations").alias("citations"),
            count_distinct("establishment_key").alias("establishments"),
        )
    )
    # Window partitions stay small: each zip code has at most one row per priority code.
    zip_window = Window.partitionBy("zip_code")
    ranked = code_counts.withColumns(
        {
            "rank_no": row_number().over(
                zip_window.orderBy(desc("citations"), "violation_code")
            ),
            "zip_citations": F.sum("citations").over(zip_window),
        }
    )
    share_pct = percentage("citations", "zip_citations").alias("share_pct")
    top_codes = ranked.where(col("rank_no") <= limit)
    return top_codes.select(
        "zip_code",
        "rank_no",
        "violation_code",
        "citations",
        "establishments",
        share_pct,
    )


def _output_measures() -> dict[str, Column]:
    return {
        "total_inspections": col("inspections"),
        "total_failed_inspections": col("failures"),
        "failure_rate_pct": percentage("failures", "inspections"),
        "total_priority_violations": col("priority_violations"),
        "priority_violations_per_inspection": ratio(
            "priority_violations", "inspections"
        ),
    }


def _aggregate_by_zip(star: Star) -> DataFrame:
    totals = zip_totals(
        star.facts,
        star,
        count_distinct("license_number").alias("active_establishments"),
    )
    measures = _output_measures()
    return totals.withColumns(measures).select(
        "zip_code", "active_establishments", *measures
    )


def _centroid(coordinate: str) -> Column:
    weight = when(col(coordinate).isNotNull(), col("inspections"))
    weighted_mean = exact_ratio(
        F.sum(col(coordinate) * weight), F.sum(weight), places=6
    )
    return weighted_mean.cast("decimal(9,6)").alias(f"centroid_{coordinate}")
