"""Clustering by connected components: business lineage across name changes, and areas of adjacent hotspot cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, min_by

from platewatch.files import Scratch
from platewatch.functions.ratios import total
from platewatch.operators.components import with_component_aggregates
from platewatch.operators.measures import roll_up_measures, aggregate_measures
from platewatch.operators.relational import lookup, union_all
from platewatch.operators.salting import salted_join
from platewatch.operators.star import Star
from platewatch.rules import MISSING_LICENSE, UNKNOWN_NAME

# (north, east) offsets for four of a cell's eight neighbors. Edges are undirected, so symmetry covers the rest.
_FORWARD_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def business_lineage(star: Star) -> DataFrame:
    """Cluster establishments that share a license, or a name and address, and aggregate each lineage's measures.

    Each establishment links only to the lowest establishment key per match key, so the edge count stays linear.
    """
    key = "establishment_key"
    licenses = star.establishments.where(
        col("license_number") != MISSING_LICENSE
    ).select(key, "license_number")
    names = star.establishments.where(col("dba_name") != UNKNOWN_NAME).select(
        key, "dba_name"
    )
    locations = star.facts.select(key, "geography_key").dropna().distinct()
    named_locations = salted_join(
        locations, names, [key], "inner", "geography_key", like=star.facts
    )

    match_keys = ["license_number", "dba_name", "geography_key"]
    with Scratch(licenses.sparkSession, "traits") as scratch:
        candidates = scratch.keep(union_all([licenses, named_locations]))
        match_groups = candidates.groupBy(match_keys).agg(
            F.min(key).alias("target"), count("*").alias("holders")
        )
        edges = salted_join(
            candidates,
            match_groups.where(col("holders") > 1),
            match_keys,
            "inner",
            key,
            join=lookup,
        )
        return with_component_aggregates(
            star.establishments.join(
                aggregate_measures(star.facts, key), key, "left"
            ).select(key, "inspections", "failures"),
            key,
            edges.select(col(key).alias("source"), "target"),
            F.min(key).alias("lineage_key"),
            count("*").alias("lineage_size"),
            total("inspections").alias("lineage_inspections"),
            total("failures").alias("lineage_failures"),
        ).drop("inspections", "failures")


def hotspot_areas(
    star: Star, cells_per_degree: int = 200, min_inspections: int = 10
) -> DataFrame:
    """Find grid cells with a failure rate above the citywide rate and cluster adjacent ones into areas.

    An area is identified by its southernmost cell, with ties broken by the westernmost.
    """
    y, x = col("cell_y"), col("cell_x")
    geography_cells = star.geographies.select(
        "geography_key",
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    ).dropna()
    cells = roll_up_measures(
        aggregate_measures(star.facts, "geography_key").join(
            geography_cells, "geography_key"
        ),
        ["cell_y", "cell_x"],
    )
    cells = Scratch(cells.sparkSession, "cells").keep(
        cells.select(y, x, "inspections", "failures")
    )

    # Compare failure rates by cross-multiplying. Use decimals because the products can overflow 64 bits.
    total_inspections, total_failures = cells.agg(
        total("inspections"), total("failures")
    ).first()
    inspections, failures = (
        col(name).cast("decimal(19,0)") for name in ("inspections", "failures")
    )
    hotspots = cells.where(
        (inspections >= min_inspections)
        & (failures * total_inspections > inspections * total_failures)
    )
    hotspots = hotspots.select(
        y,
        x,
        col("inspections").alias("cell_inspections"),
        col("failures").alias("cell_failures"),
        _cell_id(y, x).alias("cell"),
    )

    neighbor_ids = array(
        *(_cell_id(y + dy, x + dx) for dy, dx in _FORWARD_NEIGHBOR_OFFSETS)
    )
    candidate_edges = hotspots.select(
        col("cell").alias("source"), explode(neighbor_ids).alias("target")
    )
    return with_component_aggregates(
        hotspots,
        "cell",
        candidate_edges.join(
            hotspots.select(col("cell").alias("target")), "target", "left_semi"
        ),
        min_by(y, "cell").alias("area_y"),
        min_by(x, "cell").alias("area_x"),
        count("*").alias("area_cells"),
        F.sum("cell_inspections").alias("area_inspections"),
        F.sum("cell_failures").alias("area_failures"),
    ).drop("cell")


def _cell_id(y: Column, x: Column) -> Column:
    """Encode cell coordinates as a unique bigint that sorts in row-major order."""
    return y.cast("bigint") * 2**32 + x
