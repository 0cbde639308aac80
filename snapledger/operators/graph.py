"""Connected components and chain resolution in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage to truncate the query plan and tolerate executor
loss.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from snapledger.operators.skew import get_hot_key_threshold, measure_spread, salted_join
from snapledger.sources.workspace import checkpoint_to_scratch, create_scratch_workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` linked to another by an edge (``node``, ``other``).

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours,
    then relabels the edges. Hashing randomises the order, so a chain shrinks by a constant fraction
    per iteration (see Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Completed components drop out, and adjacency lists are never collected. Once the edge count is
    within the hot key threshold, union-find replaces the remaining iterations.
    """
    spark = edges.sparkSession
    workspace = create_scratch_workspace(spark, "edges")
    edges = workspace.keep(_symmetrize_edges(edges))
    merge_history = []
    while edges.count() > 2 * get_hot_key_threshold(spark):
        spread = measure_spread(edges, ["node"])
        min_endpoint = least(_hash_sort_key("node"), _hash_sort_key("other"))
        merges = checkpoint_to_scratch(
            edges.groupBy("node").agg(F.min(min_endpoint)["id"].alias("component"))
        )
        merge_history.append((merges, spread))
        for _ in ("node", "other"):
            joined = salted_join(edges, merges, ["node"], spread=spread)
            edges = joined.select(
                col("other").alias("node"), col("component").alias("other")
            )
        previous_workspace = workspace
        workspace = create_scratch_workspace(spark, "edges")
        edges = workspace.keep(edges.where(col("node") != col("other")).distinct())
        previous_workspace.remove()
    components = checkpoint_to_scratch(_merge_in_one_task(edges.where("node < other")))
    workspace.remove()

    # Propagate labels in reverse order so that each merge table is joined only to a smaller one.
    for merges, spread in reversed(merge_history):
        merged = merges.select(
            col("node").alias("member"), col("component").alias("node")
        )
        components = salted_join(merged, components, ["node"], "left", spread).select(
            col("member").alias("node"),
            coalesce("component", "node").alias("component"),
        )
    return components


def _merge_in_one_task(edges: DataFrame) -> DataFrame:
    def union_find(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        parents = {node: node for node in (*edges_pdf["node"], *edges_pdf["other"])}

        def find_root(node):
            while (parent := parents[node]) != node:
                parents[node] = node = parents[parent]
            return node

        for node, other in zip(edges_pdf["node"], edges_pdf["other"]):
            min_root, max_root = sorted((find_root(node), find_root(other)))
            parents[max_root] = min_root
        return pd.DataFrame(
            {"node": list(parents), "component": [find_root(node) for node in parents]}
        )

    return edges.groupBy().applyInPandas(
        union_find, edges.toDF("node", "component").schema
    )


def group_by_shared_tokens(links: DataFrame) -> DataFrame:
    """Group ``member`` values that are transitively connected by a shared ``token``.

    Returns one row per member, with the group's minimum member as ``leader`` and its counts of
    ``members`` and ``tokens``. Null tokens are ignored. Members that share a token are linked to a
    single anchor member, so a common token produces a star graph rather than a clique.
    """
    links = checkpoint_to_scratch(links.select("member", "token").distinct())
    non_null_links = links.where(col("token").isNotNull())
    anchors = non_null_links.groupBy("token").agg(
        F.min("member").alias("node"), count("*").alias("holders")
    )
    star_edges = salted_join(
        non_null_links, anchors.where(col("holders") > 1), ["token"]
    )
    components = connected_components(
        star_edges.select("node", col("member").alias("other"))
    )

    # Count each token once by attributing it to its anchor.
    nodes = (
        links.select(col("member").alias("node"), lit(0).alias("tokens"))
        .unionByName(anchors.select("node", lit(1).alias("tokens")))
        .groupBy("node")
        .agg(F.sum("tokens").alias("tokens"))
    )
    labelled_nodes = checkpoint_to_scratch(
        nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    groups = labelled_nodes.groupBy("component").agg(
        F.min("node").alias("leader"),
        count("*").alias("members"),
        F.sum("tokens").alias("tokens"),
    )
    members = labelled_nodes.select(col("node").alias("member"), "component")
    return salted_join(members, groups, ["component"]).drop("component")


def resolve_chain_ends(pointers: DataFrame) -> DataFrame:
    """Follow ``next`` pointers from each unique ``node`` until reaching null or an unlisted node.

    Returns ``node``, ``end`` and ``hops``; the last two are null if the path enters a cycle.
    Pointer jumping doubles the distance covered per iteration. If an iteration resolves no paths,
    only cycles remain.
    """
    workspace = create_scratch_workspace(pointers.sparkSession, "walks")
    paths = workspace.keep(
        pointers.select(
            "node",
            coalesce("next", "node").alias("end"),
            col("next").isNotNull().cast("long").alias("hops"),
            col("next").isNull().alias("arrived"),
        )
    )
    unresolved_count = None
    while True:
        spread = measure_spread(paths.where("NOT arrived"), ["end"])
        if spread.rows in (0, unresolved_count):
            break
        unresolved_count = spread.rows
        successors = paths.select(
            col("node").alias("end"), struct("end", "hops", "arrived").alias("onward")
        )
        extended = salted_join(
            paths.where("NOT arrived"), successors, ["end"], "left", spread
        ).select(
            "node",
            coalesce("onward.end", "end").alias("end"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.arrived", lit(True)).alias("arrived"),
        )
        previous_workspace = workspace
        workspace = create_scratch_workspace(pointers.sparkSession, "walks")
        paths = workspace.keep(paths.where("arrived").unionByName(extended))
        previous_workspace.remove()
    result_cols = (
        when(col("arrived"), col(name)).alias(name) for name in ("end", "hops")
    )
    return paths.select("node", *result_cols)


def _hash_sort_key(node_col: str) -> Column:
    return struct(xxhash64(node_col).alias("hash"), col(node_col).alias("id"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "node", "other", "other", "node").alias(
        "node", "other"
    )
    return edges.where(col("node") != col("other")).select(both_directions)
