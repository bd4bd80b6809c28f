"""Compute subtree sums over an arbitrary forest using centroid decomposition.

The nodes whose subtree contains more than half of a component form a path from the component's root to its centroid.
Each step adds the centroid's subtree total to every node on that path and removes the centroid. The remaining
components are at most half the size, so even a single long chain takes only a logarithmic number of steps.

Large components are split with joins. Small ones are distributed across tasks, which finish the decomposition in NumPy.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from platewatch.files import Scratch
from platewatch.operators.relational import union_all
from platewatch.operators.salting import salted_join
from platewatch.session import TuningSetting

# Maximum number of nodes in a component that is decomposed within a single task.
COMPONENT_NODES = TuningSetting("spark.platewatch.componentNodes", 1_024)


def compute_subtree_sums(
    nodes: DataFrame, paths: DataFrame, weights: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return ``nodes`` with each bigint column in ``weights`` replaced by its sum over the node and its descendants.

    ``paths`` must cover the forest with paths that start at a root. Each row has a ``path``, a ``node`` on it, and that
    node's ``parent`` and ``depth``. ``nodes`` has one row per node with the same columns, where ``path`` is the minimum
    id of the paths through it, plus a binary ``tree`` label that differs from every other tree's and every ``node``.
    """
    max_nodes = COMPONENT_NODES.get(nodes.sparkSession)
    own_weight_columns = {f"own_{weight}": col(weight) for weight in weights}
    pending = nodes.withColumns(
        {
            "component": col("tree"),
            **own_weight_columns,
            **dict.fromkeys(weights, lit(0).cast("bigint")),
        }
    )
    columns, small_components = pending.columns, []
    while True:
        sizes = pending.groupBy("component").agg(count("*").alias("members"))
        large_components = scratch.keep(sizes.where(col("members") > max_nodes))
        if large_components.isEmpty():
            break
        small_components.append(
            salted_join(pending, large_components, ["component"], "left_anti", "node")
        )
        to_split = salted_join(
            pending, large_components, ["component"], "inner", "node"
        )
        if "size" not in to_split.columns:
            to_split = scratch.keep(
                to_split.join(_compute_subtree_sizes(to_split, paths), "node")
            )
        pending = scratch.keep(
            _split(to_split, paths, weights, scratch).select(*columns, "size")
        )

    def add_local_sums(components: pa.Table) -> pa.Table:
        own_weights = np.column_stack(
            [components[f"own_{weight}"].to_numpy() for weight in weights]
        )
        sums = _decompose_by_centroid(_find_parent_indices(components), own_weights)
        final_sums = {
            weight: pc.add(components[weight], sums[:, i])
            for i, weight in enumerate(weights)
        }
        return pa.table(
            {name: final_sums.get(name, components[name]) for name in schema.names}
        )

    schema = nodes.schema
    # Bucket the components so that each UDF call handles many of them, averaging a quarter of the node limit.
    bucket = pmod(xxhash64("component"), lit(4 * nodes.count() // max_nodes + 1))
    bucketed = union_all(
        df.select(columns) for df in (*small_components, pending)
    ).withColumn("share", bucket)
    return bucketed.groupBy("share").applyInArrow(add_local_sums, schema)


def _compute_subtree_sizes(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute the subtree size of each node.

    The nodes assigned to a path form its suffix, so each path contributes those at or below the node's depth.
    """
    depth_ranges = nodes.groupBy("path").agg(
        F.min("depth").alias("first"), F.max("depth").alias("last")
    )
    contribution = col("last") - greatest("first", "depth") + 1
    return (
        salted_join(paths, depth_ranges, ["path"], "inner", "depth")
        .groupBy("node")
        .agg(F.sum(contribution).alias("size"))
    )


def _split(
    nodes: DataFrame, paths: DataFrame, weights: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Split every component at its centroid.

    ``size`` is a node's subtree size within its component, and ``members`` is the component's node count.
    """
    on_centroid_path = 2 * col("size") > col("members")
    deepest = F.max(struct("depth", "node", "size")).alias("centroid")
    centroids = scratch.keep(
        nodes.where(on_centroid_path).groupBy("component").agg(deepest)
    )

    branch_parents = centroids.select("component", col("centroid.node").alias("parent"))
    branches = salted_join(
        paths, branch_parents, ["parent"], "inner", "path"
    ).selectExpr("component", "path", "node AS branch")
    joined = salted_join(nodes, centroids, ["component"], "inner", "node")
    joined = scratch.keep(
        salted_join(joined, branches, ["component", "path"], "left", "node", like=nodes)
    )

    is_centroid = col("node") == col("centroid.node")
    is_descendant = col("branch").isNotNull() & (col("depth") > col("centroid.depth"))
    total = struct(*(F.sum(f"own_{weight}").alias(weight) for weight in weights)).alias(
        "total"
    )
    totals = joined.where(is_centroid | is_descendant).groupBy("component").agg(total)

    updates = {
        "component": when(is_descendant, col("branch"))
        .when(is_centroid, col("node"))
        .otherwise(col("component")),
        "size": col("size") - when(on_centroid_path, col("centroid.size")).otherwise(0),
    }
    for weight in weights:
        updates[weight] = col(weight) + when(
            on_centroid_path, col("total")[weight]
        ).otherwise(0)
        updates[f"own_{weight}"] = when(is_centroid, 0).otherwise(col(f"own_{weight}"))
    return salted_join(joined, totals, ["component"], "inner", "node").withColumns(
        updates
    )


def _find_parent_indices(components: pa.Table) -> np.ndarray:
    """Return the row index of each node's parent. The root of a component points to itself."""
    indices = np.arange(len(components))
    parents = (
        pc.index_in(components["parent"], components["node"]).fill_null(-1).to_numpy()
    )
    labels = pc.index_in(components["component"], components["component"]).to_numpy()
    return np.where((parents >= 0) & (labels[parents] == labels), parents, indices)


def _decompose_by_centroid(parents: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute subtree sums in NumPy, repeating the ``_split`` step until every node has been a centroid (size 0)."""
    indices = np.arange(len(parents))
    sums = np.zeros_like(weights)
    sizes = _count_subtree_nodes(parents)
    while sizes.any():
        roots = _find_roots(parents)
        on_centroid_path = 2 * sizes > sizes[roots]
        is_centroid = on_centroid_path.copy()
        is_centroid[parents[on_centroid_path & (parents != indices)]] = False
        centroid_by_root = indices.copy()
        centroid_by_root[roots[is_centroid]] = indices[is_centroid]

        parents = np.where(is_centroid, indices, parents)
        totals = np.zeros_like(weights)
        np.add.at(totals, _find_roots(parents), weights)
        centroids = centroid_by_root[roots[on_centroid_path]]
        sums[on_centroid_path] += totals[centroids]
        sizes[on_centroid_path] -= sizes[centroids]
        parents = np.where(is_centroid[parents], indices, parents)
    return sums


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def _count_subtree_nodes(parents: np.ndarray) -> np.ndarray:
    """Count the nodes in each subtree by pointer doubling. An extra sentinel row acts as the parent of all roots."""
    sentinel = len(parents)
    ancestors = np.append(
        np.where(parents == np.arange(sentinel), sentinel, parents), sentinel
    )
    sizes = np.ones(sentinel + 1, np.int64)
    while (ancestors < sentinel).any():
        sizes += np.bincount(
            ancestors[:sentinel], sizes[:sentinel], sentinel + 1
        ).astype(np.int64)
        ancestors = ancestors[ancestors]
    return sizes[:sentinel]
