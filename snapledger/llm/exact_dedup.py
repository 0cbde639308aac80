"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id
(the ``name`` column). Adjacent pairs of ids are then assigned ids in the same way, halving each
document until a single id remains. Ids come from comparing block contents, so unlike hashes they
cannot collide. Hashes are only used to partition the sort. Only DataFrame operations are used.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dense_rank,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from snapledger.llm.corpus import (
    DOCUMENT_KEYS,
    lower_ascii,
    find_all_matches,
    select_kept_documents,
    select_texts,
)
from snapledger.operators.skew import KeyDistribution, measure_spread, salted_join
from snapledger.sources.workspace import (
    Workspace,
    checkpoint_to_scratch,
    create_scratch_workspace,
)

BLOCK_CHARS = 2048
# A block id packs the bucket number into the high bits and the rank in that bucket into the low bits.
BUCKETS = 1 << 30
RANK_BITS = 32

IDENTITY = ["level", "name"]
OCCURRENCE = [*DOCUMENT_KEYS, "n_rows", "place"]


def find_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns, for each document, ``doc_id``, ``text_key``, its ``n_rows``, the ``level`` and ``name``
    that identify its text, the ``group_size`` in rows, the group's largest id as ``keep_id``, and a
    ``kept`` flag marking the document to retain.

    Null text is treated as empty, and text length is unlimited. Rows with the same id and text
    count as one document. Null ids rank lowest and ``text_key`` breaks ties between equal ids, so
    exactly one document per group is kept. Empty input produces an empty result.
    """
    text_ids = assign_text_ids(docs, block_chars)
    groups = checkpoint_to_scratch(
        text_ids.groupBy(*IDENTITY).agg(
            F.max(struct(*DOCUMENT_KEYS)).alias("keeper"),
            F.sum("n_rows").alias("group_size"),
        )
    )
    distribution = KeyDistribution.from_counts(groups, IDENTITY, "group_size")
    return salted_join(text_ids, groups, IDENTITY, spread=distribution).select(
        *DOCUMENT_KEYS,
        "n_rows",
        *IDENTITY,
        "group_size",
        col("keeper.doc_id").alias("keep_id"),
        (struct(*DOCUMENT_KEYS) == col("keeper")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row per ``find_exact_duplicates`` group."""
    return select_kept_documents(docs, find_exact_duplicates(docs, block_chars))


def assign_text_ids(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Reduce each document to a single id (``name``) and record the ``level`` that produced it.

    Texts are shuffled once. Each later level shuffles only integers, and at most two thirds as many
    as the previous level.
    """
    blocks = find_all_matches(
        lower_ascii(col("text")), rf"(?s).{{1,{block_chars}}}|\A\z"
    )
    parts = select_texts(docs).select(
        *DOCUMENT_KEYS,
        lit(1).alias("n_rows"),
        posexplode(blocks).alias("place", "part"),
    )
    resolved_dfs = []
    for level in count():
        length_metrics = Observation()
        with create_scratch_workspace(docs.sparkSession, "names") as workspace:
            encoded_docs = _collect_part_ids(_assign_part_ids(parts, workspace))
            encoded_docs = checkpoint_to_scratch(
                encoded_docs.observe(length_metrics, F.max(size("names")).alias("most"))
            )
        part_ids = col("names")
        text_id_cols = (lit(level).alias("level"), part_ids[0].alias("name"))
        resolved_dfs.append(
            encoded_docs.filter(size(part_ids) == 1).select(
                *DOCUMENT_KEYS, "n_rows", *text_id_cols
            )
        )
        if length_metrics.get["most"] in (None, 1):
            return reduce(DataFrame.union, resolved_dfs)
        pairs = posexplode(_adjacent_pairs(part_ids)).alias("place", "part")
        parts = encoded_docs.filter(size(part_ids) > 1).select(
            *DOCUMENT_KEYS, "n_rows", pairs
        )


def _assign_part_ids(parts: DataFrame, workspace: Workspace) -> DataFrame:
    """Replace each ``part`` with an id (``name``) that is unique to its value.

    Hot keys are salted across several buckets and so receive several ids. One representative row
    per id is enough to map them all to the minimum.
    """
    distribution = measure_spread(parts, ["part"])
    bucket = pmod(xxhash64("part", "salt"), lit(BUCKETS))
    bucket_window = Window.partitionBy("bucket").orderBy("part")
    part_id = shiftleft("bucket", RANK_BITS) + dense_rank().over(bucket_window)
    salted_parts = distribution.deal(parts, "salt").withColumn("bucket", bucket)
    if not distribution.hot_keys:
        return salted_parts.select(*OCCURRENCE, part_id.alias("name"))

    is_representative = col("hot") & (row_number().over(bucket_window) == 1)
    parts_with_ids = workspace.keep(
        distribution.mark(salted_parts, "hot").select(
            *OCCURRENCE,
            part_id.alias("name"),
            when(is_representative, col("part")).alias("part"),
        )
    )
    canonical_id = F.min("name").over(Window.partitionBy("part")).alias("agreed")
    id_mapping = parts_with_ids.filter(col("part").isNotNull()).select(
        "name", canonical_id
    )
    mapped_parts = parts_with_ids.drop("part").join(id_mapping, "name", "left")
    return mapped_parts.select(*OCCURRENCE, coalesce("agreed", "name").alias("name"))


def _collect_part_ids(parts_with_ids: DataFrame) -> DataFrame:
    """Collect each document's ordered ids as ``names``, merging duplicate rows before the shuffle."""
    sorted_parts = sort_array(collect_set(struct("place", "name")))
    row_count = F.sum(when(col("place") == 0, col("n_rows")))
    return parts_with_ids.groupBy(*DOCUMENT_KEYS).agg(
        sorted_parts["name"].alias("names"), row_count.alias("n_rows")
    )


def _adjacent_pairs(names: Column) -> Column:
    """Group ids into non-overlapping adjacent pairs, padding an odd-length array with null."""
    return transform(
        sequence(lit(0), size(names) - 1, lit(2)),
        lambda i: struct(get(names, i).alias("left"), get(names, i + 1).alias("right")),
    )
