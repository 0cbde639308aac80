"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs on hashed byte n-grams. Each SVM within a family is trained
on only two related languages, so its weights focus on the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lower, pandas_udf, when

from snapledger.llm.corpus import hash_to_unit_interval, select_texts
from snapledger.llm.fitting import fit_svm, sigmoid
from snapledger.operators.skew import KeyDistribution, salted_join
from snapledger.sources.workspace import checkpoint_to_scratch

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted languages are treated as their own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
FAMILY_OF = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

MAX_EXAMPLES = 8_000
MAX_NGRAM_SIZE = 4
FEATURE_BITS = 11
SVM_COST = 10.0
# Maps the SVM target margin of 1 to a confidence of 0.98.
MARGIN_SLOPE = 4.0
# Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def extract_ngram_features(text: bytes) -> np.ndarray:
    """Return the square roots of a text's hashed n-gram frequencies, a vector of unit L2 norm."""
    byte_values = np.frombuffer(b" " + text + b" ", np.uint8)
    ngrams = np.zeros(len(byte_values) + 1, np.uint32)
    counts = 0
    for offset in range(MAX_NGRAM_SIZE):
        ngrams = ngrams[:-1] << 8 | byte_values[offset:]
        counts += np.bincount(
            ngrams * _HASH_MULTIPLIER >> 32 - FEATURE_BITS, minlength=1 << FEATURE_BITS
        )
    return np.sqrt(counts / counts.sum(), dtype=np.float32)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of ``classes``. Each row of ``pairs`` holds the two class indices."""

    classes: list[str]
    pairs: np.ndarray
    machines: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> OneVsOneClassifier:
        classes, class_indices = np.unique(labels, return_inverse=True)
        pairs = np.array(list(combinations(range(len(classes)), 2)), int).reshape(-1, 2)
        weights = np.zeros((len(pairs), features.shape[1]))
        for pair_weights, pair in zip(weights, pairs):
            mask = np.isin(class_indices, pair)
            pair_weights[:] = fit_svm(
                features[mask], class_indices[mask] == pair[0], SVM_COST
            )
        return cls(classes.tolist(), pairs, weights)

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """Return the top-voted class and its confidence, breaking ties by largest minimum margin."""
        margins = np.full((len(self.classes),) * 2, np.inf)
        first, second = self.pairs.T
        margins[first, second] = self.machines @ features
        margins[second, first] = -margins[first, second]
        min_margins = margins.min(axis=1)
        best_index = np.lexsort((-min_margins, -(margins > 0).sum(axis=1)))[0]
        return self.classes[best_index], float(
            sigmoid(MARGIN_SLOPE * min_margins[best_index])
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``between``) and one language classifier per family (``within``)."""

    between: OneVsOneClassifier | None
    within: Mapping[str, OneVsOneClassifier]

    def identify(self, text: bytes | None) -> tuple[str, str, float]:
        if text is None or self.between is None:
            return UNDETERMINED, UNDETERMINED, 0.0
        features = extract_ngram_features(text)
        family, family_confidence = self.between.winner(features)
        language, confidence = self.within[family].winner(features)
        return family, language, round(family_confidence * confidence, 6)


def fit_language_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    family_by_language: Mapping[str, str] = FAMILY_OF,
) -> LanguageModel:
    """Train on at most ``max_examples`` distinct texts, sampled evenly across ``lang`` values.

    Unused quota from languages with few examples is redistributed to the others. Texts are sampled
    by hash. Rows with a null language or no letters are ignored.
    """
    valid_examples = _normalise_text(select_texts(examples, "lang")).dropna(
        subset=["lang", "text"]
    )
    example_keys = checkpoint_to_scratch(
        valid_examples.select("lang", "text_key").distinct()
    )
    lang_counts = checkpoint_to_scratch(example_keys.groupBy("lang").count())
    keys_with_counts = salted_join(
        example_keys,
        lang_counts,
        ["lang"],
        spread=KeyDistribution.from_counts(lang_counts, ["lang"]),
    )
    # Approximate each text's rank within its language to avoid shuffling a language to one partition.
    rank = hash_to_unit_interval(col("text_key")) * col("count")
    # The cutoff only limits the size of the sort, so raise it until enough texts remain.
    rank_cutoff = 2 * max_examples / max(lang_counts.count(), 1)
    sample_size = min(max_examples, example_keys.count())
    while keys_with_counts.where(rank < rank_cutoff).count() < sample_size:
        rank_cutoff *= 2
    candidates = keys_with_counts.where(rank < rank_cutoff).orderBy(rank, "lang")
    sampled_keys = checkpoint_to_scratch(candidates.limit(max_examples))
    if sampled_keys.isEmpty():
        return LanguageModel(None, {})
    sample = valid_examples.join(
        broadcast(sampled_keys), example_keys.columns
    ).dropDuplicates(example_keys.columns)

    @pandas_udf("array<float>")
    def extract_features(texts: pd.Series) -> pd.Series:
        return texts.map(extract_ngram_features)

    table = sample.select(
        "lang", "text_key", extract_features("text").alias("profile")
    ).toArrow()
    table = table.sort_by([("text_key", "ascending"), ("lang", "ascending")])
    features = np.stack(table["profile"].to_numpy())
    languages = table["lang"].to_numpy()
    families = np.array(
        [family_by_language.get(language, language) for language in languages]
    )
    family_classifier = OneVsOneClassifier.fit(features, families)
    language_classifiers = {
        family: OneVsOneClassifier.fit(
            features[families == family], languages[families == family]
        )
        for family in family_classifier.classes
    }
    return LanguageModel(family_classifier, language_classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``family``, ``language`` and confidence ``score`` from 0 to 1.

    Texts are not truncated. If a text is null or has no letters, or the model had no training
    examples, both labels are ``und`` with score 0. Ties are broken by class name. Duplicate rows
    and rows with a null id are treated like any other. Empty input produces an empty result.
    """

    @pandas_udf("family string, language string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(model.identify, texts), columns=["family", "language", "score"]
        )

    predictions = _normalise_text(select_texts(docs)).select(
        "doc_id", identify("text").alias("found")
    )
    return predictions.select("doc_id", "found.*")


def _normalise_text(df: DataFrame) -> DataFrame:
    """Convert ``text`` to lowercase UTF-8 bytes, or null if it contains no letters."""
    text = col("text")
    return df.withColumn("text", when(text.rlike(r"\p{L}"), lower(text).cast("binary")))
