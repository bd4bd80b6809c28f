"""Connected components by randomized contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from platewatch.files import Scratch
from platewatch.operators.salting import salted_join


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each connected ``node`` with a ``component`` id, which is the id of one of the component's nodes.

    ``edges`` has bigint ``source`` and ``target`` columns. Each iteration merges every node into the lowest-hash node
    among itself and its neighbors. This shrinks any graph by a constant factor on average, so even a long chain takes
    only a logarithmic number of progressively smaller iterations. Each iteration is materialized to ``scratch``, and
    the loop ends when no edges remain.
    """
    leader_mappings = []
    edges = scratch.keep(_normalize_edges(edges))
    while not edges.isEmpty():
        leaders = scratch.keep(_select_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = scratch.keep(_contract_edges(edges, leaders))

    components = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        joined = salted_join(
            leaders,
            components.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
            "node",
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def with_component_aggregates(
    df: DataFrame, node_col: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` computed over each row's connected component. An isolated node is its own component."""
    with Scratch(df.sparkSession, "contraction") as scratch:
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", node_col
        )
        members = df.join(components, node_col, "left").withColumn(
            "component", coalesce("component", node_col)
        )
        members = Scratch(df.sparkSession, "members").keep(members)
    component_stats = members.groupBy("component").agg(*aggregates)
    return salted_join(members, component_stats, ["component"], "inner", node_col).drop(
        "component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return ordered.where(col("source") != col("target")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    source, target = col("source"), col("target")
    min_hash_endpoint = when(
        xxhash64(source, lit(seed)) < xxhash64(target, lit(seed)), source
    ).otherwise(target)
    candidates = edges.select(
        explode(array(source, target)).alias("node"), min_hash_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", xxhash64("leader", lit(seed))).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabeled = edges
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        endpoint_leaders = leaders.select(
            col("node").alias(endpoint), col("leader").alias(f"new_{endpoint}")
        )
        relabeled = salted_join(
            relabeled, endpoint_leaders, [endpoint], "inner", other_endpoint, like=edges
        )
    return _normalize_edges(
        relabeled.select(
            col("new_source").alias("source"), col("new_target").alias("target")
        )
    )
