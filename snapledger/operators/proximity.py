"""A grid-based spatial join for finding pairs of nearby points."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from snapledger.functions.address import euclidean_distance_metres
from snapledger.functions.rows import image
from snapledger.operators.skew import get_hot_key_threshold

# With cells four radii wide, each point probes 2.25 cells on average.
CELL_SIZE_IN_RADII = 4


def join_nearby(
    left: DataFrame, right: DataFrame, radius: float, alike: Sequence[str] = ()
) -> DataFrame:
    """Join rows less than ``radius`` apart, as structs ``a`` and ``b`` with distance ``metres``.

    Both inputs need numeric ``x`` and ``y`` columns. The ``alike`` columns are additional null-safe
    join keys. Only neighbouring cells are compared, so the candidate count stays within a constant
    factor of the match count. In dense cells, right rows are split into salt buckets and left rows
    are replicated to each bucket, distributing the work across tasks.
    """
    cell_size = CELL_SIZE_IN_RADII * radius
    rows_per_bucket = 10 * isqrt(get_hot_key_threshold(left.sparkSession))

    def to_cell_index(coordinate: Column) -> Column:
        return floor(coordinate / cell_size)

    def explode_cell_indices(axis: str) -> Column:
        bounds = array(
            to_cell_index(col(axis) - radius), to_cell_index(col(axis) + radius)
        )
        return explode(array_distinct(bounds))

    cell = image(["_across", "_along", *alike]).alias("cell")
    right_cells = right.withColumns(
        {"_across": to_cell_index(col("x")), "_along": to_cell_index(col("y"))}
    )
    right_cells = right_cells.select(cell, image(right.columns).alias("b"))
    left_cells = left.withColumn("_across", explode_cell_indices("x")).withColumn(
        "_along", explode_cell_indices("y")
    )
    left_cells = left_cells.select(cell, image(left.columns).alias("a"))

    dense_cells = right_cells.groupBy("cell").agg(
        ceil(count("*") / rows_per_bucket).alias("slices")
    )
    dense_cells = dense_cells.filter(col("slices") > 1)
    num_buckets = coalesce("slices", lit(1))
    right_cells = right_cells.join(dense_cells, "cell", "left").select(
        "cell", "b", pmod(xxhash64("b"), num_buckets).alias("slice")
    )
    left_cells = left_cells.join(dense_cells, "cell", "left").select(
        "cell", "a", explode(sequence(lit(0), num_buckets - 1)).alias("slice")
    )
    distance = euclidean_distance_metres(col("a.x"), col("a.y"), col("b.x"), col("b.y"))
    pairs = left_cells.join(right_cells, ["cell", "slice"]).select(
        "a", "b", distance.alias("metres")
    )
    return pairs.filter(col("metres") < radius)
