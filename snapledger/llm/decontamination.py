"""Benchmark contamination detection.

Each text is split into sliding windows of roughly the item length, which are looked up by SimHash
in a multi-index of benchmark item windows. The lookup returns all fingerprints within a Hamming
radius. Each candidate match implies a start position for the item, and is verified by computing the
exact weighted fraction of the item's shingles that occur in that passage.

Text windows use a stride of a few words and item windows a stride of one, so a verbatim copy always
has a window at distance 0. The shortest item windows are also matched exactly, so an edited copy
always reaches verification if it preserves 11 consecutive words, or otherwise if one of its windows
stays within the radius. Only DataFrame operations are used, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_remove,
    broadcast,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from snapledger.llm import simhash
from snapledger.llm.corpus import (
    DOCUMENT_KEYS,
    join_documents,
    tokenize_words,
    select_texts,
    exclude_documents,
)
from snapledger.operators.skew import salted_join
from snapledger.sources.workspace import checkpoint_to_scratch

DEFAULT_STRIDE = 4
# Window sizes are multiples of this. Items too short for such a window are searched with stride 1.
WINDOW_SIZE_STEP = 8

_MATCHED_SHINGLES_SCHEMA = pa.schema(
    dict.fromkeys([*DOCUMENT_KEYS, "item_key", "start_word", "shingle"], pa.int64())
    | {"share": pa.float64()}
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match criteria and search settings for contamination detection.

    A passage matches an item if it contains at least ``threshold`` of the item's shingles. Shingles
    are weighted by their IDF across items, to downweight boilerplate shared by a whole benchmark.
    To allow for insertions, the passage extends ``slack`` times the item length beyond each end of
    the item's expected span. An index larger than ``max_index_rows`` is broadcast in batches, with
    one scan of the texts per batch.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 7
    longest_window: int = 64
    max_index_rows: int = 4_000_000
    slack: int = 2


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Pair each document (``doc_id``, ``text_key``) with every benchmark ``item_id`` it contains.

    Also returns the highest ``similarity`` and the earliest approximate ``start_word`` with that
    score. Words are alphanumeric tokens, so case and punctuation are ignored.

    Null or empty texts have no matches, and long texts are not truncated. Items that are null or
    shorter than a shingle never match. Duplicate rows in either input count once, and null ids are
    treated like any other id. If either input is empty, so is the result.
    """
    tokenized_items = checkpoint_to_scratch(
        benchmark.select("item_id", _word_hashes().alias("words"))
        .filter(F.size("words") >= config.shingle_words)
        .withColumn("item_key", xxhash64("words"))
    )
    items = tokenized_items.select("item_key", "words").distinct()
    shingle_weights = checkpoint_to_scratch(_compute_shingle_weights(items, config))
    tokenized_docs = select_texts(docs).select(
        *DOCUMENT_KEYS, _word_hashes().alias("words")
    )
    is_short = F.size("words") < WINDOW_SIZE_STEP + DEFAULT_STRIDE - 1
    short_items = items.filter(is_short).withColumns(
        {"sizes": array(F.size("words")), "seed_size": lit(config.shingle_words)}
    )
    match_dfs = [
        docs.sparkSession.createDataFrame(_MATCHED_SHINGLES_SCHEMA.empty_table()),
        *_search_item_batches(
            tokenized_docs,
            _with_window_sizes(items.filter(~is_short), config),
            shingle_weights,
            DEFAULT_STRIDE,
            config,
        ),
        *_search_item_batches(tokenized_docs, short_items, shingle_weights, 1, config),
    ]
    best_match = F.max(struct("similarity", (-col("start_word")).alias("earliness")))
    leaks = checkpoint_to_scratch(
        reduce(DataFrame.union, match_dfs)
        .distinct()
        .groupBy(*DOCUMENT_KEYS, "item_key", "start_word")
        .agg(F.round(F.sum("share"), 6).alias("similarity"))
        .filter(col("similarity") >= config.threshold)
        .groupBy(*DOCUMENT_KEYS, "item_key")
        .agg(
            best_match["similarity"].alias("similarity"),
            (-best_match["earliness"]).alias("start_word"),
        )
    )
    leaks_with_ids = salted_join(
        leaks, tokenized_items.select("item_key", "item_id").distinct(), ["item_key"]
    )
    return leaks_with_ids.select(*DOCUMENT_KEYS, "item_id", "similarity", "start_word")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each document's ``contaminated`` flag and ``n_items`` matched by ``find_leaks``.

    ``item_id`` is the most similar item, with ties broken by lowest id. ``similarity`` is 0 if no
    item matches.
    """
    leak_summary = (
        find_leaks(docs, benchmark, config)
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            count("*").alias("n_items"),
            min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    joined_df = join_documents(
        select_texts(docs).select(*DOCUMENT_KEYS).distinct(), leak_summary, "left"
    )
    filled_df = joined_df.fillna(0, ["n_items", "similarity"])
    return filled_df.withColumn("contaminated", col("n_items") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the documents matched by ``find_leaks``, preserving all columns of ``docs``."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


def _word_hashes() -> Column:
    return transform(tokenize_words(col("text")), lambda word: xxhash64(word))


def _with_window_sizes(items: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Add the largest window size that fits each item at any stride offset, and the next size down.

    The smaller window can avoid an edit. Windows of ``seed_size`` fit between larger edits.
    """
    size_limit = least(
        F.size("words") - (DEFAULT_STRIDE - 1), lit(config.longest_window)
    )
    max_size = size_limit - size_limit % WINDOW_SIZE_STEP
    sizes = array_remove(array(max_size, max_size - WINDOW_SIZE_STEP), 0)
    return items.withColumns({"sizes": sizes, "seed_size": lit(WINDOW_SIZE_STEP)})


def _search_item_batches(
    tokenized_docs: DataFrame,
    items: DataFrame,
    shingle_weights: DataFrame,
    stride: int,
    config: DecontaminationConfig,
) -> Iterator[DataFrame]:
    """Yield the shingles matched near each candidate, in item batches small enough to broadcast."""
    all_sizes = array_append("sizes", col("seed_size"))
    sizes = [size for (size,) in items.select(explode(all_sizes)).distinct().collect()]
    if not sizes:
        return
    item_windows = checkpoint_to_scratch(
        simhash.compute_window_fingerprints(items, sizes, 1)
        .filter(array_contains(all_sizes, col("size")))
        .withColumn("exact", ~array_contains("sizes", col("size")))
        .withColumns({"offset": col("start"), "length": F.size("words")})
        .select("size", "fingerprint", "exact", "item_key", "offset", "length")
    )
    doc_windows = simhash.compute_window_fingerprints(tokenized_docs, sizes, stride)
    fuzzy_keys = item_windows.filter("NOT exact").select(
        simhash.index_keys(config.radius)
    )
    num_index_rows = fuzzy_keys.count() + item_windows.filter("exact").count()
    num_batches = math.ceil(num_index_rows / config.max_index_rows)
    for batch_id in range(num_batches):
        in_batch = pmod("item_key", lit(num_batches)) == batch_id
        candidates = simhash.join_within_hamming_radius(
            doc_windows, item_windows.filter(in_batch), config.radius
        )
        yield _find_matched_shingles(
            candidates, shingle_weights.filter(in_batch), config
        )


def _find_matched_shingles(
    candidates: DataFrame, shingle_weights: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return the item shingles found in the passage around each candidate's implied position."""
    start = col("start") - col("offset")
    slack = col("length") * config.slack
    passage_start = greatest(start - slack, lit(0))
    passage_end = least(start + col("length") + slack, F.size("words"))
    return (
        _explode_shingles(candidates, passage_start, passage_end, config)
        .withColumn("start_word", greatest(start, lit(0)))
        .join(broadcast(shingle_weights), ["item_key", "shingle"])
        .select(*_MATCHED_SHINGLES_SCHEMA.names)
    )


def _explode_shingles(
    df: DataFrame, start: Column, end: Column, config: DecontaminationConfig
) -> DataFrame:
    """Explode ``words[start:end]`` into one row per ``shingle``."""
    positions = explode(sequence(start, end - config.shingle_words))
    words = (get("words", col("place") + n) for n in range(config.shingle_words))
    return df.withColumn("place", positions).withColumn("shingle", xxhash64(*words))


def _compute_shingle_weights(
    items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return each item's distinct shingles with ``share``, their IDF weight normalised per item."""
    shingles = _explode_shingles(items, lit(0), F.size("words"), config)
    distinct_shingles = checkpoint_to_scratch(
        shingles.select("item_key", "shingle").distinct()
    )
    idf_weights = distinct_shingles.groupBy("shingle").agg(
        log1p(items.count() / count("*")).alias("weight")
    )
    normalised_weight = col("weight") / F.sum("weight").over(
        Window.partitionBy("item_key")
    )
    weighted_shingles = salted_join(distinct_shingles, idf_weights, ["shingle"])
    return weighted_shingles.select(
        "item_key", "shingle", normalised_weight.alias("share")
    )
