"""Shared helpers for reading, keying, sampling and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    row_number,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from snapledger.operators.prefilter import broadcast_if_small
from snapledger.sources.workspace import checkpoint_to_scratch

# Ids may be duplicated or null, so documents are keyed by both id and text hash.
DOCUMENT_KEYS = ["doc_id", "text_key"]

ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text_key``, ``text`` and any ``extra_cols``. Null text becomes empty."""
    text = coalesce("text", lit(""))
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text).alias("text_key"),
        text.alias("text"),
        *extra_cols,
    )


def join_documents(
    left_df: DataFrame, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames on the document keys, treating null ids as equal."""
    keyed_df = right_df.select(struct(*DOCUMENT_KEYS).alias("_document"), "*").drop(
        *DOCUMENT_KEYS
    )
    return left_df.join(keyed_df, struct(*DOCUMENT_KEYS) == col("_document"), how).drop(
        "_document"
    )


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a signed 64-bit hash uniformly onto the unit interval."""
    return hash_col / 2.0**64 + 0.5


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return an array of all non-overlapping matches of a regular expression."""
    return regexp_extract_all(text, lit(pattern), 0)


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return find_all_matches(lower(text), r"[\p{L}\p{M}\p{N}]+")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` documents and attach their ``label`` by id.

    Sampling is deterministic, ordered by a hash of the id, and texts are deduplicated. Null ids and
    labels are dropped. If an id has several labels, the maximum is used.
    """
    valid_labels = labels.select(col("doc_id").cast("long"), "label").dropna()
    sampled_keys = checkpoint_to_scratch(
        docs.select(*DOCUMENT_KEYS)
        .distinct()
        .join(
            valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "doc_id"
        )
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), min_by("label", "doc_id").alias("label"))
        .orderBy(xxhash64("doc_id"), "text_key")
        .limit(sample_size)
    )
    return docs.join(broadcast(sampled_keys), DOCUMENT_KEYS).dropDuplicates(
        ["text_key"]
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on the document keys, preserving all columns."""
    return _join_on_document_keys(
        docs, checkpoint_to_scratch(rejected.select(*DOCUMENT_KEYS)), "left_anti"
    )


def select_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each document marked ``kept`` in ``dedup_results``.

    Only documents with duplicate rows (``n_rows > 1``) are shuffled for deduplication.
    """
    flagged_keys = checkpoint_to_scratch(
        dedup_results.filter("NOT kept OR n_rows > 1").select(*DOCUMENT_KEYS, "kept")
    )
    unique_rows = _join_on_document_keys(docs, flagged_keys, "left_anti")
    duplicate_keys = flagged_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = _join_on_document_keys(docs, duplicate_keys, "left_semi").select(
        struct("*").alias("row")
    )
    doc_window = Window.partitionBy(
        "row.doc_id", xxhash64(coalesce("row.text", lit("")))
    )
    ranked_rows = duplicate_rows.withColumn(
        "rank", row_number().over(doc_window.orderBy(to_json("row")))
    )
    return unique_rows.union(ranked_rows.filter("rank = 1").select("row.*"))


def _join_on_document_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    same_id = col("docs.doc_id").eqNullSafe(col("listed.doc_id"))
    same_text = xxhash64(coalesce("docs.text", lit(""))) == col("listed.text_key")
    keys_df = broadcast_if_small(keys_df).alias("listed")
    return docs.alias("docs").join(keys_df, same_id & same_text, how)
