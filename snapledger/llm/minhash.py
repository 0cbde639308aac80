"""Shingling, bottom-k MinHash sketches and pairwise similarity predicates for a tile."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from snapledger.llm.linking import EdgePredicate

# Maximum number of set-by-value incidence matrix cells a task holds in memory at once.
MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts match if their Jaccard similarity is at least ``threshold``. Sketch filtering misses a
    pair exactly at the threshold with probability below ``miss_rate``, misses more similar pairs
    far less often, and never adds false positives to the result. Each task compares two blocks of
    about ``block_size`` documents.
    """

    threshold: Fraction = Fraction(85, 100)
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-6
    block_size: int = 256

    @property
    def most_misses(self) -> int:
        """Maximum union sketch mismatches for a pair at the threshold, given ``miss_rate``."""
        size = self.sketch_size
        prob = float(self.threshold)
        pmf = (
            math.comb(size, n) * (1 - prob) ** n * prob ** (size - n)
            for n in range(size)
        )
        bounds = (
            n for n, cdf in enumerate(accumulate(pmf)) if cdf >= 1 - self.miss_rate
        )
        return next(bounds, size - 1)

    def most_differences(self, set_size):
        """Return the maximum number of shingles by which a set and a near duplicate can differ."""
        return set_size * float(1 / self.threshold - 1) + 1e-6

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a UTF-8 text."""
        words = text.lower().split()
        ngrams = zip(
            *(words[start:] for start in range(min(self.shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(b" ".join, ngrams)), np.uint64
        )
        ordered = np.sort(hashes.view(np.int64))
        return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def build_sketch_predicate(resemblance: MinHashConfig, tile: pa.Table) -> EdgePredicate:
    """Build a predicate accepting pairs whose bottom-k union sketch meets the mismatch limit."""
    sketches = tile["sketch"].to_numpy()
    lengths = np.array([len(sketch) for sketch in sketches])
    max_differences = resemblance.most_differences(tile["n_shingles"].to_numpy())
    max_mismatches = np.minimum(max_differences, resemblance.most_misses)
    overlaps = _count_pairwise_overlaps(sketches)
    size = resemblance.sketch_size
    sentinel = np.iinfo(np.int64).max
    padded = np.full((len(sketches), size), sentinel)
    padded[np.arange(size) < lengths[:, None]] = np.concatenate(sketches)

    def is_candidate(row: int, others: np.ndarray) -> np.ndarray:
        limits = np.minimum(max_mismatches[row], max_mismatches[others])
        passed = (
            np.maximum(lengths[row], lengths[others]) - overlaps[row, others] <= limits
        )
        if passed.any():
            candidates = padded[others[passed]]
            merged = np.sort(
                np.hstack([candidates, np.broadcast_to(padded[row], candidates.shape)])
            )
            is_duplicate = (np.diff(merged, prepend=sentinel) == 0) & (
                merged != sentinel
            )
            in_sample = (np.cumsum(~is_duplicate, axis=1) <= size) & (
                merged != sentinel
            )
            mismatches = in_sample.sum(axis=1) - 2 * (in_sample & is_duplicate).sum(
                axis=1
            )
            passed[passed] = mismatches <= limits[passed]
        return passed

    return is_candidate


def build_jaccard_predicate(
    resemblance: MinHashConfig, tile: pa.Table
) -> EdgePredicate:
    """Build a predicate accepting pairs whose exact Jaccard similarity meets the threshold."""
    sets = [resemblance.shingles(text.as_py()) for text in tile["text"]]
    threshold = resemblance.threshold
    sizes = np.array([len(hashes) for hashes in sets])
    overlaps = _count_pairwise_overlaps(sets)

    def meets_threshold(row: int, others: np.ndarray) -> np.ndarray:
        intersection = overlaps[row, others]
        union = sizes[row] + sizes[others] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator

    return meets_threshold


def _count_pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from an inverted index. The diagonal is not valid."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])[order]
    is_duplicate = np.concatenate([[False], values[order[1:]] == values[order[:-1]]])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    value_ids = np.cumsum(~is_duplicate[is_shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    n_values = value_ids.max(initial=-1) + 1
    chunk_size = max(1, MATRIX_CELLS // len(sets))
    for start in range(0, n_values, chunk_size):
        chunk = slice(*np.searchsorted(value_ids, [start, start + chunk_size]))
        matrix = np.zeros((len(sets), min(chunk_size, n_values - start)), np.float32)
        matrix[set_ids[chunk], value_ids[chunk] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps
