"""Approximate aggregates from mergeable sketches, whose size does not grow with the group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from platewatch.operators.history import build_establishment_histories, get_visits
from platewatch.operators.star import Star
from platewatch.operators.zips import join_valid_zips, join_licenses

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
GAP_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def active_establishments(star: Star) -> DataFrame:
    """Estimate distinct licenses per zip code and year. Rows with a null year roll up all years for the zip code."""
    visit_counts = (
        get_visits(star)
        .groupBy("geography_key", "establishment_key", "inspection_year")
        .count()
    )
    yearly_sketches = (
        join_valid_zips(join_licenses(visit_counts, star.facts, star), star.facts, star)
        .groupBy("zip_code", "inspection_year")
        .agg(
            F.sum("count").alias("inspections"),
            hll_sketch_agg("license_number", SKETCH_BITS).alias("licenses"),
        )
    )
    return (
        yearly_sketches.withColumn("year", explode(array("inspection_year", lit(None))))
        .groupBy("zip_code", "year")
        .agg(
            F.sum("inspections").alias("total_inspections"),
            hll_sketch_estimate(hll_union_agg("licenses")).alias(
                "approx_establishments"
            ),
        )
    )


def gap_percentiles(star: Star) -> DataFrame:
    """Estimate percentiles of the days between visits, by risk level and the later visit's inspection type."""
    revisits = build_establishment_histories(star).where(
        col("prev_inspection_date").isNotNull()
    )
    quantiles = percentile_approx(
        "days_since_prior_inspection", list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    gap_stats = revisits.groupBy("risk_level", "inspection_type").agg(
        count("*").alias("gaps"), quantiles.alias("days")
    )
    return gap_stats.withColumns(
        {name: col("days")[index] for index, name in enumerate(GAP_QUANTILES)}
    ).drop("days")
