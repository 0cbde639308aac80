"""Sliding-window SimHash and multi-index hashing search, implemented as DataFrame operations.

Bit b of a window's fingerprint is set if it is set in the majority of its word hashes (Charikar,
2002). Windows that differ in few words therefore have a small Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    shiftleft,
    shiftright,
    stack,
    transform,
    when,
)

# A window's 64 per-bit counters are packed as the bytes of 8 longs, so one addition updates 8.
LANES = 8
LANE_LOW_BIT_MASK = 0x0101010101010101
MAX_WINDOW_SIZE = 126
WORDS_PER_STEP = 8

BLOCKS = 4
BLOCK_BITS = 16


def compute_window_fingerprints(
    df: DataFrame, window_sizes: Iterable[int], stride: int
) -> DataFrame:
    """Return one row per window over the word hashes in ``words``, for each of ``window_sizes``.

    Adds the window's ``start`` (a multiple of ``stride``), ``size`` and ``fingerprint``. Windows
    with the same start share bit counts, so all sizes together cost as much as the largest.
    """
    window_sizes = sorted(window_sizes)
    if window_sizes[-1] > MAX_WINDOW_SIZE:
        raise ValueError(f"a window has at most {MAX_WINDOW_SIZE} words")
    last_start = F.size("words") - window_sizes[0]
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(stride)))
    initial_counts = {f"lane{lane}": lit(0).cast("long") for lane in range(LANES)}
    windows = df.withColumn("start", explode(starts)).withColumns(initial_counts)
    passthrough_cols = [*df.columns, "start"]
    words_counted = 0
    for size in window_sizes:
        for step_start in range(words_counted, size, WORDS_PER_STEP):
            windows = _accumulate_bit_counts(
                windows,
                passthrough_cols,
                range(step_start, min(step_start + WORDS_PER_STEP, size)),
            )
        windows = windows.withColumn(f"print{size}", _majority_bits(size))
        words_counted = size
        passthrough_cols.append(f"print{size}")
    fingerprints_by_size = stack(
        lit(len(window_sizes)),
        *(arg for n in window_sizes for arg in (lit(n), f"print{n}")),
    )
    stacked_df = windows.select(
        *df.columns, "start", fingerprints_by_size.alias("size", "fingerprint")
    )
    return stacked_df.filter(col("start") + col("size") <= F.size("words"))


def _accumulate_bit_counts(
    windows: DataFrame, passthrough_cols: Sequence[str], offsets: range
) -> DataFrame:
    """Add the bits of the word hashes at ``offsets`` from ``start`` to the lane counters.

    Each row passes through a single-element generator, which Spark compiles into a separate method.
    A chain of projections would instead become one method too large for the JVM to optimise.
    """
    word_exprs = (
        f"coalesce(get(words, start + {offset}), 0L) AS word{offset}"
        for offset in offsets
    )
    lane_exprs = (
        f"lane{lane}"
        + "".join(
            f" + (shiftright(word{offset}, {lane}) & {LANE_LOW_BIT_MASK}L)"
            for offset in offsets
        )
        + f" AS lane{lane}"
        for lane in range(LANES)
    )
    fields = ", ".join([*passthrough_cols, *lane_exprs])
    return windows.selectExpr("*", *word_exprs).selectExpr(
        f"inline(array(struct({fields})))"
    )


def _majority_bits(size: int) -> Column:
    """Build the fingerprint by majority vote on each bit.

    A bias raises only the counts above half of ``size`` to 64 or more, which sets their bit 6.
    """
    bias = (63 - size // 2) * LANE_LOW_BIT_MASK
    bit_exprs = (
        f"shiftleft(shiftright(lane{n} + {bias}L, 6) & {LANE_LOW_BIT_MASK}L, {n})"
        for n in range(LANES)
    )
    return expr(" | ".join(bit_exprs))


def join_within_hamming_radius(
    windows: DataFrame, indexed_df: DataFrame, radius: int
) -> DataFrame:
    """Join each window to the ``indexed_df`` rows of the same ``size`` within ``radius`` bits.

    The index is broadcast, so the caller must limit its size. It stores only fingerprints, since
    nearly all probes are rejected at that stage. A pair that matches in several blocks is
    deduplicated by keeping the first. Indexed rows marked ``exact`` match only identical
    fingerprints and need only one join key.
    """
    exact_postings = indexed_df.filter("exact").select(
        _block_key(0).alias("key"), "fingerprint"
    )
    postings = (
        indexed_df.filter("NOT exact")
        .select(index_keys(radius), "fingerprint")
        .union(exact_postings)
    )
    index = postings.groupBy("key").agg(collect_set("fingerprint").alias("indexed"))
    diff_bits = col("fingerprint").bitwiseXOR(col("indexed"))
    matching_blocks = (
        when(bit_count(_extract_block(diff_bits, block)) <= radius // BLOCKS, block)
        for block in range(BLOCKS)
    )
    is_first_match = shiftright("key", BLOCK_BITS) % BLOCKS == coalesce(
        *matching_blocks
    )
    return (
        windows.select("*", probe_keys())
        .join(broadcast(index), "key")
        .withColumn("indexed", explode("indexed"))
        .filter((bit_count(diff_bits) <= radius) & is_first_match)
        .join(
            broadcast(indexed_df.withColumnRenamed("fingerprint", "indexed")),
            ["size", "indexed"],
        )
        .filter(~col("exact") | (diff_bits == 0))
    )


def probe_keys() -> Column:
    """Generate one join ``key`` for each block of a window's fingerprint."""
    return explode(array(*map(_block_key, range(BLOCKS)))).alias("key")


def index_keys(radius: int) -> Column:
    """Generate a fingerprint's join keys so that any probe within ``radius`` bits matches one.

    Two such fingerprints differ by at most ``radius // BLOCKS`` bits in some block (Norouzi,
    Punjani and Fleet, 2012), so each block is indexed with every set of up to that many bit flips.
    """
    flip_combinations = (
        combinations(range(BLOCK_BITS), n) for n in range(radius // BLOCKS + 1)
    )
    masks = [
        sum(1 << bit for bit in bits)
        for bit_sets in flip_combinations
        for bits in bit_sets
    ]

    def build_flipped_keys(mask: Column) -> Column:
        return array(*(_block_key(block).bitwiseXOR(mask) for block in range(BLOCKS)))

    return explode(flatten(transform(lit(masks), build_flipped_keys))).alias("key")


def _block_key(block: int) -> Column:
    key_prefix = shiftleft(col("size") * BLOCKS + block, BLOCK_BITS)
    return key_prefix + _extract_block(col("fingerprint"), block)


def _extract_block(bits: Column, block: int) -> Column:
    return shiftright(bits, block * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)
