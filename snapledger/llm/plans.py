"""Plans that run each operator on the full tables in a data directory and return a flat report.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each classifier excludes one fold
of the documents from training and flags it as ``held_out``, so its report can also be used for
evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from snapledger.llm import secrets
from snapledger.llm.corpus import (
    DOCUMENT_KEYS,
    join_documents,
    lower_ascii,
    select_texts,
)
from snapledger.llm.decontamination import flag_contaminated
from snapledger.llm.exact_dedup import find_exact_duplicates
from snapledger.llm.language import fit_language_model, identify_languages
from snapledger.llm.licenses import scan_licenses
from snapledger.llm.near_dedup import near_duplicates
from snapledger.llm.packing import pack_documents
from snapledger.llm.quality import score_quality
from snapledger.llm.toxicity import score_toxicity
from snapledger.llm.urls import ALLOW, BLOCK, UrlRule, count_words, classify_urls
from snapledger.sources.tables import table_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# (number of folds, held-out fold index) for each classifier.
QUALITY_FOLD = LANGUAGE_FOLD = (4, 2)
TOXICITY_FOLD = (3, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(n_folds: int, fold_index: int) -> Column:
    """Flag rows in the given fold, assigned by the CRC-32 of ``doc_id`` cast to a string."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold_index).alias("held_out")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    """Read ``label_col`` from the labels table as ``label``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~held_out(*fold)).select(
        "doc_id", col(label_col).alias("label")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and pass/fail prediction."""
    labels = read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    predicted = col("passed").cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(*QUALITY_FOLD), "score", predicted, "strength"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id kept from its exact-duplicate group and a text digest."""
    docs = read_table(spark, data_dir, "documents")
    digest = sha2(lower_ascii(col("text")), 256).alias("text_sha256")
    groups = join_documents(
        find_exact_duplicates(docs),
        select_texts(docs).select(*DOCUMENT_KEYS, digest).distinct(),
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability with the supporting cue words and examples."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, docs, read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    return scored.select(
        "doc_id",
        held_out(*TOXICITY_FOLD),
        "score",
        col("toxic").cast("int").alias("predicted"),
        _concat_sorted_distinct(col("cues")).alias("cues"),
        to_json("evidence").alias("evidence"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence name positions and the licences matched by name or notice."""
    name_matches = F.filter("findings", lambda finding: finding["is_name"])
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        _concat_sorted_distinct(name_matches["label"]).alias("base_labels"),
        _concat_sorted_distinct(col("findings.label")).alias("labels"),
        coalesce(array_max("findings.score"), lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and language family."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~held_out(*LANGUAGE_FOLD)))
    )
    language = col("language").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out(*LANGUAGE_FOLD), language, "score", "family"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the smallest id in its near-duplicate component."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed. Names are segmented using words from page text."""
    pages = read_table(spark, data_dir, "pages")
    word_counts = count_words(pages, regexp_replace("html", "<[^<>]*>", " "))
    classified = classify_urls(pages, word_counts, URL_RULES)
    tokens = array_join("tokens", " ").alias("tokens")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", tokens
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return secrets.scan_secrets(docs, secrets.find_common_identifiers(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*secrets.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and most similar benchmark item."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    flagged = flag_contaminated(*tables)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def _concat_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
