"""Connected components within groups, without materialising all pairs or a whole group in one task.

Only connectivity is needed, so each task returns a spanning forest of its rows. A group too large
for one task is partitioned into blocks and searched in two passes:

1. The blocks form a tree. Each is searched together with a few anchor nodes from its children and
   the group's most central member. For a cluster of near-duplicates, or variants of one original,
   this merges nearly all members into one main component at linear cost.
2. Members outside that component are compared against all others, block by block. Any edge not
   already implied has such a member as an endpoint, so no connectivity is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from snapledger.operators.graph import connected_components
from snapledger.operators.skew import KeyDistribution, salted_join
from snapledger.sources.workspace import Workspace

# Roughly one in this many nodes of a block is sampled as an anchor.
ANCHOR_SHARE = 16

# Takes a row index and an array of candidate row indices, and returns a mask of its neighbours.
EdgePredicate = Callable[[int, np.ndarray], np.ndarray]
EdgePredicateFactory = Callable[[pa.Table], EdgePredicate]


def find_linked_components(
    members: DataFrame,
    node_data: DataFrame,
    compare: EdgePredicateFactory,
    block_weight: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``component`` of each ``node`` with an edge to another member of its ``group``.

    ``members`` must be materialised and include each node's ``weight`` and ``centrality``.
    ``block_weight`` is the target total weight per block. ``node_data`` has one row per ``node``,
    with the columns that ``compare`` reads.
    """
    groups = workspace.keep(
        members.groupBy("group").agg(
            count("*").alias("count"),
            ceil(F.sum("weight") / block_weight).alias("blocks"),
            F.max(struct("centrality", "node"))["node"].alias("hub"),
        )
    )
    group_distribution = KeyDistribution.from_counts(groups, ["group"])
    members = members.select("group", "node", "weight")
    members_with_stats = salted_join(
        members, groups, ["group"], spread=group_distribution
    )
    blocks = members_with_stats.select(
        "group", "node", explode(_assign_blocks()).alias("tile")
    )
    hub_distribution = KeyDistribution.from_counts(
        groups.withColumnRenamed("hub", "node"), ["node"], "blocks"
    )
    edges = search_tiles(
        salted_join(blocks, node_data, ["node"], spread=hub_distribution), compare
    )
    components = connected_components(edges)
    if groups.filter("blocks > 1").isEmpty():
        return components

    large_group_members = _with_largest_components(
        members_with_stats.filter("blocks > 1"),
        components,
        group_distribution,
        workspace,
    )
    tile = explode(_assign_grid_tiles(block_weight)).alias("tile")
    grid = large_group_members.join(node_data, "node").select(
        "group", tile, *node_data.columns
    )
    return connected_components(search_tiles(grid, compare).union(components))


def _assign_blocks() -> Column:
    block = _hash_to_block(col("blocks"))
    is_anchor = F.hash("node") % ANCHOR_SHARE == 0
    return (
        when(col("node") == col("hub"), sequence(lit(0), col("blocks") - 1))
        .when(is_anchor & (block > 0), array(block, shiftright(block, 1)))
        .otherwise(array(block))
    )


def _with_largest_components(
    members: DataFrame,
    components: DataFrame,
    spread: KeyDistribution,
    workspace: Workspace,
) -> DataFrame:
    """Add each group's largest component by weight as ``main``, dropping groups with no weight outside it."""
    component = coalesce("component", "node")
    labelled_members = workspace.keep(
        members.join(components, "node", "left").withColumn("component", component)
    )
    component_weights = labelled_members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        (F.sum("weight") - F.max("weight")).alias("stray_weight"),
    )
    return salted_join(
        labelled_members,
        largest_components.filter("stray_weight > 0"),
        ["group"],
        spread=spread,
    )


def _assign_grid_tiles(block_weight: int) -> Column:
    """Assign each member to a full column of tiles, plus a full row if outside the main component."""
    width = col("blocks")
    height = ceil(col("stray_weight") / block_weight)
    row = _hash_to_block(height)
    column = _hash_to_block(width)
    column_tiles = sequence(column, height * width - 1, width)
    row_tiles = sequence(row * width, (row + 1) * width - 1)
    return when(col("component") == col("main"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def search_tiles(tiles: DataFrame, compare: EdgePredicateFactory) -> DataFrame:
    """Return the distinct spanning forest edges (``node``, ``other``) of each ``group`` and ``tile``.

    Trees are rooted at the node with the smallest hash, which is also the node that components
    merge into. Overlapping tiles therefore tend to emit the same edges, and one pass contracts most
    of them.
    """

    def build_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("rank")
        edges = np.array(
            list(spanning_forest(len(tile), compare(tile))), np.int64
        ).reshape(-1, 2)
        nodes = tile["node"].to_numpy()
        return pa.table({"node": nodes[edges[:, 0]], "other": nodes[edges[:, 1]]})

    ranked_nodes = tiles.withColumn("rank", xxhash64("node"))
    return (
        ranked_nodes.groupBy("group", "tile")
        .applyInArrow(build_forest, "node long, other long")
        .distinct()
    )


def spanning_forest(size: int, has_edge: EdgePredicate) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges over ``size`` rows, comparing each only against unvisited rows."""
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        frontier = [int(unvisited[0])]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            row = frontier.pop()
            is_neighbour = has_edge(row, unvisited)
            neighbours, unvisited = (
                unvisited[is_neighbour].tolist(),
                unvisited[~is_neighbour],
            )
            yield from ((row, neighbour) for neighbour in neighbours)
            frontier += neighbours
