"""Near-duplicate detection with bottom-k MinHash.

A single hash function maps a text's word shingles to 64-bit values. The k smallest form its sketch.

1. Collapse documents with identical shingle sets into one node.
2. Build an inverted index from sketch hashes to nodes. Each node is indexed only by its rarest
   hashes, using enough of them that a near duplicate shares at least one. Boilerplate hashes are
   frequent, so they are not indexed for documents with enough original text.
3. Compare sketches within each posting list. The k smallest hashes of two sketches are a sample of
   the union of their sets. Pairs with too many mismatches are rejected, and the rest form candidate
   clusters. Lists too long for one task are instead split by exact prefix filtering on full sets.
4. Verify matches within each cluster using the Jaccard similarity of the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from snapledger.llm.corpus import (
    DOCUMENT_KEYS,
    join_documents,
    select_kept_documents,
    select_texts,
)
from snapledger.llm.linking import find_linked_components, search_tiles
from snapledger.llm.minhash import (
    MinHashConfig,
    build_jaccard_predicate,
    build_sketch_predicate,
)
from snapledger.operators.graph import connected_components
from snapledger.operators.prefilter import broadcast_if_small
from snapledger.operators.skew import KeyDistribution, salted_join
from snapledger.session import override_settings
from snapledger.sources.workspace import (
    Workspace,
    checkpoint_to_scratch,
    create_scratch_workspace,
)

# When sizing blocks, a text counts as one unit of weight per this many shingles.
SHINGLES_PER_WEIGHT_UNIT = 2_000
# Keep Arrow batches small: both the JVM and the Python worker hold each one off-heap.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle
    yields one shingle. Returns one row per document with ``doc_id``, ``text_key``, ``n_rows``,
    ``n_shingles``, ``component_id`` (the smallest id in its group) and a ``kept`` flag.

    Null or blank texts have no shingles and match nothing. Long texts are not truncated. Rows with
    the same id and text count as one document. Null ids sort last and ``text_key`` breaks ties
    between equal ids, so exactly one document per group is kept. Empty input returns no rows.
    """
    spark = docs.sparkSession
    with override_settings(spark, _SMALL_ARROW_BATCH_CONF), create_scratch_workspace(
        spark, "near-duplicates"
    ) as workspace:
        sketches = workspace.keep(_compute_sketches(docs, config))
        nodes = workspace.keep(_deduplicate_shingle_sets(sketches))
        candidates = _find_candidate_clusters(docs, nodes, config, workspace)
        components = _verify_components(docs, candidates, config, workspace)
        return checkpoint_to_scratch(
            _build_dedup_results(
                sketches, nodes.join(components, "node", "left"), workspace
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row of ``docs`` per ``near_duplicates`` group, preserving all columns."""
    return select_kept_documents(docs, near_duplicates(docs, config))


def _encode_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", col("text").cast("binary"))


def _compute_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each row's ``n_shingles``, ``sketch`` and 128-bit ``digest`` of its shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, sketches = [], [], []
            for text in batch["text"]:
                hashes = config.shingles(text.as_py())
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                sizes.append(len(hashes))
                sketches.append(hashes[: config.sketch_size].copy())
            yield (
                batch.select(DOCUMENT_KEYS)
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column("n_shingles", pa.array(sizes, pa.int64()))
                .append_column("sketch", pa.array(sketches, pa.list_(pa.int64())))
            )

    schema = (
        "doc_id long, text_key long, digest binary, n_shingles long, sketch array<long>"
    )
    return _encode_texts(docs).mapInArrow(sketch_batches, schema)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty set and record its ``first`` document."""
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *DOCUMENT_KEYS)
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "sketch")
        .agg(F.min(sort_key).alias("first"), count("*").alias("count"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_candidate_clusters(
    docs: DataFrame, nodes: DataFrame, config: MinHashConfig, workspace: Workspace
) -> DataFrame:
    """Return the nodes that may have a near duplicate, with their cluster id as ``component``."""
    postings = workspace.keep(_build_inverted_index(nodes, config, workspace))
    fits_in_block = col("count") <= config.block_size
    tiles = postings.filter(fits_in_block).select("group", "node", lit(0).alias("tile"))
    sketches = nodes.select("node", "n_shingles", "sketch").join(
        broadcast_if_small(tiles), "node"
    )
    edges = search_tiles(sketches, partial(build_sketch_predicate, config))
    if postings.filter(~fits_in_block).isEmpty():
        return nodes.join(connected_components(edges), "node").withColumn(
            "centrality", lit(0)
        )

    hot_key_nodes = nodes.join(
        postings.filter(~fits_in_block), "node", "left_semi"
    ).select("node", "first.*")
    star_edges = workspace.keep(
        _build_star_edges(
            _fetch_node_texts(docs, workspace.keep(hot_key_nodes)), config, workspace
        )
    )
    clusters = connected_components(edges.union(star_edges.select("node", "other")))
    centres = star_edges.filter("node = other").drop("other")
    return nodes.join(clusters, "node").join(centres, "node", "left")


def _build_inverted_index(
    nodes: DataFrame, config: MinHashConfig, workspace: Workspace
) -> DataFrame:
    """Build posting lists (``group``, ``node``, ``count``) so that similar sketches share a list.

    Near duplicates share many lists, so lists with identical members are deduplicated.
    """
    max_differences = floor(config.most_differences(col("n_shingles")))
    min_overlap = size("values") - least(max_differences, lit(config.most_misses))
    sketches = nodes.withColumnRenamed("sketch", "values")
    postings = workspace.keep(
        _build_prefix_postings(sketches, min_overlap, workspace).select("group", "node")
    )
    digest_cols = [
        bit_xor(xxhash64(lit(half), "node")).alias(half) for half in ("low", "high")
    ]
    distinct_groups = workspace.keep(
        postings.groupBy("group")
        .agg(count("*").alias("count"), *digest_cols)
        .filter("count > 1")
        .groupBy("count", "low", "high")
        .agg(F.min("group").alias("group"))
        .drop("low", "high")
    )
    return _join_with_group_counts(postings, distinct_groups)


def _build_prefix_postings(
    sets: DataFrame, min_overlap: Column, workspace: Workspace
) -> DataFrame:
    """Index each ``node`` by the prefix of its ``values``, ordered by ascending frequency.

    The prefix contains every value that could be the rarest one shared with a match. Each such
    value (``group``) occurs in multiple sets and starts a suffix of at least ``min_overlap``
    values. Also returns the suffix length (``sharable``), the set ``size``, and the average
    frequency of the set's values (``centrality``).
    """
    node_cols = ["node", "size", "must_share"]
    sized_sets = sets.withColumns({"size": size("values"), "must_share": min_overlap})
    postings = sized_sets.select(*node_cols, explode("values").alias("group"))
    frequencies = workspace.keep(postings.groupBy("group").count().filter("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "group")))["group"]
    prefix_length = (size("shared") - col("must_share") + 1).cast("int")
    return (
        _join_with_group_counts(postings, frequencies)
        .groupBy(*node_cols)
        .agg(
            rarest_first.alias("shared"),
            (F.sum("count") / col("size")).alias("centrality"),
        )
        .filter(prefix_length > 0)
        .select(
            "*", posexplode(F.slice("shared", 1, prefix_length)).alias("place", "group")
        )
        .withColumn("sharable", size("shared") - col("place"))
        .select("group", "node", "size", "sharable", "centrality")
    )


def _join_with_group_counts(postings: DataFrame, group_counts: DataFrame) -> DataFrame:
    """Run a salted join on ``group``, using each group's ``count`` to identify hot keys."""
    return salted_join(
        postings,
        group_counts,
        ["group"],
        spread=KeyDistribution.from_counts(group_counts, ["group"]),
    )


def _build_star_edges(
    texts: DataFrame, config: MinHashConfig, workspace: Workspace
) -> DataFrame:
    """Build edges from each ``node`` to centre nodes (``other``) to connect near duplicates.

    Uses prefix filtering (Xiao et al., 2008), which is exact and needs no pairwise comparisons. The
    smaller set of a matching pair must share at least 2t / (1 + t) of its values, so posting lists
    where no member can reach that overlap are dropped. This prunes the many pages that share a
    template but differ in the content filled into it.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = (config.shingles(text.as_py()) for text in batch["text"])
            yield batch.set_column(1, "values", pa.array(hashes, pa.list_(pa.int64())))

    sets = workspace.keep(
        texts.mapInArrow(shingle_batches, "node long, values array<long>")
    )
    numerator, denominator = config.threshold.as_integer_ratio()
    min_overlap = ceil(size("values").cast("long") * numerator / denominator)
    postings = workspace.keep(_build_prefix_postings(sets, min_overlap, workspace))
    can_be_smaller = col("sharable") / col("size") >= 2 * numerator / (
        numerator + denominator
    )
    centre = F.max(when(can_be_smaller, struct("centrality", "node")))
    groups = postings.groupBy("group").agg(
        count("*").alias("count"), centre.alias("centre")
    )
    edges = _join_with_group_counts(
        postings, workspace.keep(groups.filter("count > 1 AND centre IS NOT NULL"))
    )
    return edges.select(
        "node", col("centre.node").alias("other"), "centre.centrality"
    ).distinct()


def _fetch_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up each node's ``text`` by its first document's keys. ``nodes`` must be materialised."""
    node_keys = broadcast_if_small(nodes.select(*DOCUMENT_KEYS, "node"))
    return (
        join_documents(_encode_texts(docs), node_keys)
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _verify_components(
    docs: DataFrame, candidates: DataFrame, config: MinHashConfig, workspace: Workspace
) -> DataFrame:
    """Compute components by exact Jaccard similarity, fetching text only for candidate nodes."""
    weight = ceil(col("n_shingles") / SHINGLES_PER_WEIGHT_UNIT).alias("weight")
    group = col("component").alias("group")
    members = workspace.keep(
        candidates.select(group, "node", weight, "centrality", "first.*")
    )
    texts = workspace.keep(_fetch_node_texts(docs, members))
    predicate_factory = partial(build_jaccard_predicate, config)
    return find_linked_components(
        members, texts, predicate_factory, config.block_size, workspace
    )


def _build_dedup_results(
    sketches: DataFrame, node_components: DataFrame, workspace: Workspace
) -> DataFrame:
    component = coalesce("component", "node").alias("component")
    duplicate_nodes = node_components.filter("count > 1 OR component IS NOT NULL")
    sets = workspace.keep(duplicate_nodes.select("digest", "count", "first", component))
    canonical_docs = sets.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical_by_digest = salted_join(sets, canonical_docs, ["component"]).select(
        "digest", "keeper"
    )
    documents = sketches.groupBy(*DOCUMENT_KEYS, "digest", "n_shingles").count()
    distribution = KeyDistribution.from_counts(sets, ["digest"])
    is_singleton = col("keeper").isNull()
    is_canonical = struct(*DOCUMENT_KEYS) == struct("keeper.doc_id", "keeper.text_key")
    return salted_join(
        documents, canonical_by_digest, ["digest"], "left", distribution
    ).select(
        *DOCUMENT_KEYS,
        col("count").alias("n_rows"),
        "n_shingles",
        when(is_singleton, col("doc_id"))
        .otherwise(col("keeper.doc_id"))
        .alias("component_id"),
        (is_singleton | is_canonical).alias("kept"),
    )
