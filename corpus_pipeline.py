"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory
containing the labels and the benchmark, and consumes the full output of the previous stage. All
stages except the last only filter ``docs``, preserving any extra columns. Every stage returns an
empty result for empty input.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from snapledger.llm.decontamination import drop_contaminated
from snapledger.llm.exact_dedup import drop_exact_duplicates
from snapledger.llm.minhash import MinHashConfig
from snapledger.llm.near_dedup import drop_near_duplicates
from snapledger.llm.packing import pack_documents
from snapledger.llm.plans import TOXICITY_FOLD, read_table, read_training_labels
from snapledger.llm.toxicity import drop_toxic
from snapledger.sources.workspace import create_scratch_workspace

NEAR_DEDUP_CONFIG = MinHashConfig(threshold=Fraction(8, 10), shingle_words=5)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null texts, empty texts and duplicates are retained."""
    labels = read_training_labels(spark, sf_dir, "toxic", TOXICITY_FOLD)
    return drop_toxic(docs, read_table(spark, sf_dir, "documents"), labels)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster. Blank texts are retained."""
    return drop_near_duplicates(docs, NEAR_DEDUP_CONFIG)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the token ids into sequences. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in shared storage, so losing an executor only
    reruns tasks of the current stage. The previous checkpoint is then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = create_scratch_workspace(spark, name)
        docs = workspace.keep(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs
