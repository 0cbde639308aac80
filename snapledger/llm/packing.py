"""Order-preserving packing of documents into training sequences of bounded length.

Tokens from consecutive documents are concatenated, and dynamic programming selects the cut points.
The cost of a sequence is its padding. Cuts at document boundaries are free, cuts at sentence
boundaries incur a truncation penalty, and mid-sentence cuts incur a larger one.

The corpus is sharded by id range, and tasks stream each shard in batches of bounded size. Each
batch is packed at minimum cost. Shard and batch boundaries depend only on the data, so the result
is independent of the input partitioning.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from snapledger.llm.arrays import spans
from snapledger.llm.corpus import hash_to_unit_interval, select_texts
from snapledger.llm.tokens import ChunkEncoder, read_vocabulary

PIECES_DDL = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

SHARD_DOCUMENTS = 256
# Shard boundaries come from a capped sample of ids. Once the cap is reached, shards grow larger.
SAMPLES_PER_SHARD = 16
MAX_SAMPLES = 1_000_000
RUN_BYTES = 1_000_000
# A sequence id stores the shard number in its high bits and the index within the shard in the rest.
SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties, with penalties measured in padding tokens.

    A sequence is padded to ``size`` unless its length is a power of two. ``shortest_unpadded`` is
    the smallest such length to target. The ``separator`` token id is appended to every document.
    """

    size: int = 1024
    shortest_unpadded: int = 256
    sentence_penalty: int = 8
    mid_sentence_penalty: int = 64
    separator: int = 0

    def unpadded_lengths(self) -> list[int]:
        powers = (1 << bits for bits in range(self.size.bit_length()))
        return [
            length for length in powers if self.shortest_unpadded <= length < self.size
        ]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: PackingConfig = PackingConfig(),
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences in ``doc_id`` order.

    Returns one row per piece: its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its token
    ``ids`` as little-endian uint32. Sequence ids increase in document order but are not contiguous.

    Null or empty texts produce only the separator, and long texts span multiple sequences. Every
    row is packed, including duplicates. Null ids sort first, and equal ids are ordered by text.
    Ties between equal-cost packings are broken deterministically. Empty input returns no rows.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": read_vocabulary(tokenizer_file)}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers cache broadcast values, so later tasks can reuse the encoder's chunk cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = ChunkEncoder(
                broadcast_state.value["vocabulary"]
            )
        encoder = broadcast_state.value["encoder"]
        rows = (
            row for batch in batches for row in zip(*map(_iter_values, batch.columns))
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            next_sequence_id = shard << SEQUENCE_BITS
            for doc_ids, texts in _iter_text_batches(shard_rows):
                pieces = _pack_batch(
                    doc_ids, *encoder.encode(texts), window, next_sequence_id
                )
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces
                pa.default_memory_pool().release_unused()

    sharded = _assign_shards(select_texts(docs), shard_documents)
    rows = sharded.select(
        "shard", "doc_id", make_valid_utf8("text").cast("binary").alias("text")
    )
    return (
        rows.repartition("shard")
        .sortWithinPartitions(*rows.columns)
        .mapInArrow(pack_partition, PIECES_DDL)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of each ``sequence_id`` in offset order, without padding."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return pieces.groupBy("sequence_id").agg(ids.alias("ids"))


def find_optimal_cuts(
    candidates: np.ndarray, penalties: np.ndarray, window: PackingConfig
) -> np.ndarray:
    """Select the minimum-cost cuts from ascending ``candidates``, including the first and last.

    A padded sequence from i to j costs ``size - (candidates[j] - candidates[i])``. The best start
    for j therefore minimises ``costs[i] + candidates[i]`` within the window, which a monotonic
    queue finds in amortised constant time. The few starts that need no padding are also checked.
    """
    unpadded_starts: dict[int, list[int]] = {}
    for length in reversed(window.unpadded_lengths()):
        starts = np.searchsorted(candidates, candidates - length)
        ends = np.flatnonzero(candidates[starts] == candidates - length)
        for start, end in zip(starts[ends].tolist(), ends.tolist()):
            unpadded_starts.setdefault(end, []).append(start)

    positions, size = candidates.tolist(), window.size
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    keys, queue = positions.copy(), deque([0])
    earliest_starts = np.searchsorted(candidates, candidates - size).tolist()
    for end, penalty in enumerate(penalties[1:].tolist(), 1):
        while (start := queue[0]) < earliest_starts[end]:
            queue.popleft()
        cost = keys[start] + size - positions[end]
        if end in unpadded_starts:
            for unpadded_start in unpadded_starts[end]:
                if costs[unpadded_start] < cost:
                    cost = costs[unpadded_start]
                    start = unpadded_start
        costs[end], predecessors[end] = cost + penalty, start
        key = keys[end] = cost + penalty + positions[end]
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(end)

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return candidates[cut_indices[::-1]]


def _assign_shards(rows: DataFrame, shard_documents: int) -> DataFrame:
    """Bucket ids into shards of similar size, using range boundaries from a hash-based sample."""
    fraction = min(
        SAMPLES_PER_SHARD / shard_documents, MAX_SAMPLES / max(rows.count(), 1)
    )
    ids = (
        rows.select("doc_id")
        .dropna()
        .filter(hash_to_unit_interval(xxhash64("doc_id")) < fraction)
        .distinct()
    )
    sample = sorted(
        doc_id for (doc_id,) in ids.orderBy(xxhash64("doc_id")).take(MAX_SAMPLES)
    )
    boundaries = set(map(float, sample[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]))
    if not boundaries:
        return rows.withColumn("shard", lit(0))
    splits = [-np.inf, *sorted(boundaries), np.inf]
    keyed = rows.withColumn(
        "place", coalesce(col("doc_id").cast("double"), lit(-np.inf))
    )
    sharded = Bucketizer(splits=splits, inputCol="place", outputCol="shard").transform(
        keyed
    )
    return sharded.withColumn("shard", col("shard").cast("long"))


def _iter_values(column: pa.Array) -> Iterator:
    return (value.as_py() for value in column)


def _iter_text_batches(rows: Iterable[tuple]) -> Iterator[tuple[list, list[bytes]]]:
    """Yield the ids and texts of consecutive rows in batches of about ``RUN_BYTES``."""
    doc_ids, texts, batch_bytes = [], [], 0
    for _, doc_id, text in rows:
        if batch_bytes >= RUN_BYTES:
            yield doc_ids, texts
            doc_ids, texts, batch_bytes = [], [], 0
        doc_ids.append(doc_id)
        texts.append(text)
        batch_bytes += len(text) + 1
    yield doc_ids, texts


def _pack_batch(
    doc_ids: list,
    ids: np.ndarray,
    text_ends: np.ndarray,
    sentence_ends: np.ndarray,
    window: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    tokens = np.insert(ids, text_ends, window.separator)
    doc_boundaries = np.concatenate([[0], text_ends + np.arange(1, len(text_ends) + 1)])
    sentence_ends = sentence_ends + np.searchsorted(text_ends, sentence_ends, "right")
    cuts = find_optimal_cuts(
        *_find_candidate_cuts(doc_boundaries, sentence_ends, window), window
    )
    piece_boundaries = np.union1d(cuts, doc_boundaries)
    starts = piece_boundaries[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(boundaries, starts, "right") - 1
        for boundaries in (doc_boundaries, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "start": starts - doc_boundaries[doc_indices],
            "length": np.diff(piece_boundaries),
            "doc_tokens": np.diff(doc_boundaries)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": [
                tokens[start:end].tobytes()
                for start, end in pairwise(piece_boundaries.tolist())
            ],
        }
    )


def _find_candidate_cuts(
    doc_boundaries: np.ndarray, sentence_ends: np.ndarray, window: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions and their penalties.

    Only sentences longer than the mid-sentence penalty or the window size can be split. Their
    candidate cuts are spaced 1/64 of a window apart.
    """
    penalties = np.full(doc_boundaries[-1] + 1, -1, np.int32)
    penalties[sentence_ends], penalties[doc_boundaries] = window.sentence_penalty, 0
    boundaries = np.flatnonzero(penalties >= 0)
    lengths = np.diff(boundaries)
    step = max(window.size // 64, 1)
    is_long = lengths > min(window.mid_sentence_penalty, window.size)
    counts = (lengths[is_long] - 1) // step
    mid_sentence_cuts = np.repeat(boundaries[:-1][is_long], counts) + step * spans(
        np.ones_like(counts), counts
    )
    penalties[mid_sentence_cuts] = window.mid_sentence_penalty
    candidates = np.flatnonzero(penalties >= 0)
    return candidates, penalties[candidates]
