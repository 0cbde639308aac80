"""Score toxicity with a k-nearest-neighbours classifier over labelled examples.

Abusive words make up only a few percent of a text, so neighbours over the full vocabulary would
match on topic rather than tone. The features are therefore the cue words, which correlate with the
label, plus two pooled terms: all cues and all other words. The pooled terms place texts with a
similar density of abuse close together, and keep a long text with an isolated cue away from them.

Neighbour search is exact and uses TF-IDF cosine similarity. Votes are weighted by inverse distance
and calibrated on the leave-one-out votes of the examples.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    col,
    count_if,
    explode,
    get,
    lit,
    log,
    size,
    transform,
    when,
    xxhash64,
)

from snapledger.llm.block_max import BlockMaxIndex, SparseVector
from snapledger.llm.corpus import (
    DOCUMENT_KEYS,
    sample_labelled_documents,
    tokenize_words,
    select_texts,
    exclude_documents,
)
from snapledger.llm.fitting import PlattScaler
from snapledger.operators.dedup import first_per_group
from snapledger.sources.workspace import checkpoint_to_scratch, create_scratch_workspace

# Keeps the inverse-distance weight of an identical example finite.
MIN_DISTANCE = 0.05
SHINGLE_WORDS = 5

EVIDENCE_DDL = "array<struct<doc_id: long, label: int, similarity: double>>"
_EVIDENCE_ARROW_TYPE = pa.list_(
    pa.struct(
        [("doc_id", pa.int64()), ("label", pa.int32()), ("similarity", pa.float64())]
    )
)


@dataclass(frozen=True)
class ToxicityConfig:
    """Settings for cue selection and toxicity scoring.

    ``max_examples`` and ``max_cues`` limit the size of the index sent to every task.

    A cue must be over ``least_lift`` times as likely to occur in a toxic example as in a clean one,
    with a G statistic of at least ``least_evidence`` (one word in 100,000 reaches the default by
    chance). In a vector, ``words_per_cue`` non-cue words have the weight of one typical cue.
    """

    threshold: float = 0.7
    neighbours: int = 5
    max_examples: int = 20_000
    max_cues: int = 1_000
    least_lift: float = 5.0
    least_evidence: float = 19.5
    words_per_cue: int = 200


def score_toxicity(
    docs: DataFrame,
    examples: DataFrame,
    labels: DataFrame,
    settings: ToxicityConfig = ToxicityConfig(),
) -> DataFrame:
    """Score ``docs`` against the documents in ``examples`` that ``labels`` marks 1 (toxic) or 0.

    Returns each row's ``doc_id``, ``text_key``, probability ``score``, ``toxic`` flag, ``cues``,
    and ``evidence``, which lists its neighbouring examples, nearest first.

    Text is not truncated. Null text or text without words scores 0 with no evidence. Ties between
    equidistant examples are broken deterministically. Duplicate rows and rows with a null id are
    scored normally. Null labels are ignored, and with no examples every score is 0. Empty input
    gives an empty result.
    """
    with create_scratch_workspace(docs.sparkSession, "toxicity") as workspace:
        sampled_df = sample_labelled_documents(
            select_texts(examples), labels, settings.max_examples
        )
        training_df = workspace.keep(_deduplicate_examples(sampled_df))
        cues = select_cue_words(training_df, settings)
        training_table = _with_cues(training_df, cues).filter("n_words > 0").toArrow()
    features_df = checkpoint_to_scratch(_with_cues(select_texts(docs), cues))
    classifier = KnnClassifier.assemble(
        training_table, _compute_idf(features_df, cues), settings
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = list(map(classifier.verdict, *_extract_term_counts(batch)))
            yield (
                batch.select([*DOCUMENT_KEYS, "cues"])
                .append_column(
                    "score", pa.array([score for score, _ in predictions], pa.float64())
                )
                .append_column(
                    "evidence",
                    pa.array(
                        [neighbours for _, neighbours in predictions],
                        _EVIDENCE_ARROW_TYPE,
                    ),
                )
            )

    schema = f"doc_id long, text_key long, cues array<string>, score double, evidence {EVIDENCE_DDL}"
    # Rows are small but expensive to score, so file-based partitioning would give too few tasks.
    scored_df = features_df.repartition(*DOCUMENT_KEYS).mapInArrow(
        score_batches, schema
    )
    return scored_df.withColumn("toxic", col("score") >= settings.threshold)


def drop_toxic(
    docs: DataFrame,
    examples: DataFrame,
    labels: DataFrame,
    settings: ToxicityConfig = ToxicityConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` that ``score_toxicity`` flags as toxic, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, examples, labels, settings).filter("toxic")
    )


def select_cue_words(examples: DataFrame, settings: ToxicityConfig) -> list[str]:
    """Return the words most over-represented in toxic examples, by the G-test of independence."""
    is_toxic = col("label") == 1
    n_toxic, n_clean = examples.agg(count_if(is_toxic), count_if(~is_toxic)).first()
    if not n_toxic or not n_clean:
        return []
    counts = (
        examples.select(
            "label", explode(array_distinct(tokenize_words(col("text")))).alias("word")
        )
        .groupBy("word")
        .agg(
            count_if(is_toxic).alias("in_toxic"), count_if(~is_toxic).alias("in_clean")
        )
    )
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    g_statistic = 2 * (
        _log_likelihood(in_toxic, in_clean)
        + _log_likelihood(n_toxic - in_toxic, n_clean - in_clean)
        - _log_likelihood(lit(n_toxic), lit(n_clean))
    )
    high_lift_df = counts.filter(
        in_toxic / n_toxic > settings.least_lift * in_clean / n_clean
    )
    ranked_df = high_lift_df.filter(g_statistic >= settings.least_evidence).orderBy(
        g_statistic.desc(), "word"
    )
    return [row.word for row in ranked_df.limit(settings.max_cues).collect()]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate by label and shingle MinHash, so words in copied text are not mistaken for cues."""
    shingle_hashes = transform(
        "words",
        lambda _, start: xxhash64(
            *(get("words", start + n) for n in range(SHINGLE_WORDS))
        ),
    )
    tokenized_df = examples.withColumn("words", tokenize_words(col("text")))
    minhash_df = tokenized_df.withColumn("least", array_min(shingle_hashes)).drop(
        "words"
    )
    return first_per_group(minhash_df, ["least", "label"], ["text_key"]).drop("least")


def _log_likelihood(*counts: Column) -> Column:
    """Return the log-likelihood of the class counts under their observed proportions."""
    return sum(when(n > 0, n * log(n / sum(counts))).otherwise(0) for n in counts)


def _with_cues(df: DataFrame, cues: Sequence[str]) -> DataFrame:
    """Replace ``text`` with its ``n_words``, its distinct ``cues`` and their ``counts``."""
    matched_cues = F.filter("words", lambda word: word.isin(*cues))
    distinct_cues = array_distinct("found")
    counts = transform(
        distinct_cues, lambda cue: size("found") - size(array_remove("found", cue))
    )
    return (
        df.withColumn("words", tokenize_words(col("text")))
        .withColumns({"n_words": size("words"), "found": matched_cues})
        .withColumns({"cues": distinct_cues, "counts": counts})
        .drop("text", "words", "found")
    )


def _compute_idf(features_df: DataFrame, cues: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each cue over all documents."""
    doc_frequencies = Counter(
        dict(features_df.select(explode("cues")).groupBy("col").count().collect())
    )
    n_docs = features_df.count()
    return {cue: 1 + np.log((1 + n_docs) / (1 + doc_frequencies[cue])) for cue in cues}


def _extract_term_counts(features: pa.Table | pa.RecordBatch) -> list[list]:
    return [features[name].to_pylist() for name in ("cues", "counts", "n_words")]


class TfidfVectorizer:
    """TF-IDF vectorizer with square-root term frequency. The two pooled terms follow the cues."""

    def __init__(self, idf: Mapping[str, float], words_per_cue: int) -> None:
        self.n_terms = len(idf) + 2
        self._numbers = {cue: term_id for term_id, cue in enumerate(idf)}
        median_idf = np.median([*idf.values()] or [1])
        self._idf = np.array(
            [*idf.values(), median_idf, median_idf / np.sqrt(words_per_cue)]
        )

    def vector(
        self, cues: Sequence[str], counts: Sequence[int], n_words: int
    ) -> SparseVector:
        term_ids = np.array(
            [*map(self._numbers.get, cues), self.n_terms - 2, self.n_terms - 1]
        )
        weights = (
            np.sqrt([*counts, sum(counts), n_words - sum(counts)]) * self._idf[term_ids]
        )
        return term_ids[weights > 0], weights[weights > 0] / np.linalg.norm(weights)


@dataclass
class KnnClassifier:
    """Distance-weighted k-nearest-neighbours classifier, calibrated with Platt scaling."""

    weights: TfidfVectorizer
    neighbours: int
    doc_ids: np.ndarray
    labels: np.ndarray
    index: BlockMaxIndex | None = None
    calibration: PlattScaler | None = None

    @classmethod
    def assemble(
        cls, examples: pa.Table, idf: Mapping[str, float], settings: ToxicityConfig
    ) -> KnnClassifier:
        vectorizer = TfidfVectorizer(idf, settings.words_per_cue)
        examples = examples.sort_by("text_key")
        vectors = list(map(vectorizer.vector, *_extract_term_counts(examples)))
        # Sort so that examples with the same terms share index blocks, tightening the block bounds.
        order = sorted(
            range(len(vectors)), key=lambda i: sorted(vectors[i][0].tolist())
        )
        labels = (examples["label"].to_numpy() == 1).astype(int)
        classifier = cls(
            vectorizer,
            settings.neighbours,
            examples["doc_id"].to_numpy()[order],
            labels[order],
        )
        if vectors:
            vectors = [vectors[i] for i in order]
            classifier.index = BlockMaxIndex(vectors, vectorizer.n_terms)
            votes = [
                classifier._vote_of_others(i, vector)
                for i, vector in enumerate(vectors)
            ]
            classifier.calibration = PlattScaler.fit(np.array(votes), classifier.labels)
        return classifier

    def verdict(
        self, cues: Sequence[str], counts: Sequence[int], n_words: int
    ) -> tuple[float, list]:
        """Return a text's toxicity probability and its (``doc_id``, label, similarity) neighbours."""
        if not n_words or self.index is None:
            return 0.0, []
        return (
            self._judge(self.weights.vector(cues, counts, n_words))
            if cues
            else self._on_no_cues
        )

    @cached_property
    def _on_no_cues(self) -> tuple[float, list]:
        """Cached prediction for texts without cues, which are the majority and share one vector."""
        return self._judge(self.weights.vector([], [], 1))

    def _judge(self, vector: SparseVector) -> tuple[float, list]:
        indices, similarities = self.index.nearest(vector, self.neighbours)
        neighbours = zip(
            self.doc_ids[indices].tolist(),
            self.labels[indices].tolist(),
            similarities.tolist(),
        )
        return round(
            float(self.calibration(self._vote(indices, similarities))), 6
        ), list(neighbours)

    def _vote_of_others(self, held_out_index: int, vector: SparseVector) -> float:
        indices, similarities = self.index.nearest(vector, self.neighbours + 1)
        other_positions = np.flatnonzero(indices != held_out_index)[: self.neighbours]
        return self._vote(indices[other_positions], similarities[other_positions])

    def _vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        vote_weights = 1 / (1 - similarities + MIN_DISTANCE)
        return (
            vote_weights @ self.labels[indices] / vote_weights.sum()
            if len(indices)
            else 0.0
        )
