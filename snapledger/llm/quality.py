"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a weighted sum of its quality signals. One document is preferred to another
with probability sigmoid(difference of strengths). The weights minimise the logistic loss on the
signal differences of preference pairs. Strengths are only relative, so the pass threshold is set at
a quantile of the strengths across the corpus.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    pandas_udf,
    when,
)

from snapledger.llm.corpus import sample_labelled_documents, select_texts
from snapledger.llm.fitting import PlattScaler, fit_logistic
from snapledger.sources.workspace import checkpoint_to_scratch

MAX_EXAMPLES = 20_000
PAIRS_PER_EXAMPLE = 5
RIDGE_PER_PAIR = 1e-4
# Strengths are clipped and quantised so that their histogram is exact and small.
STEPS_PER_UNIT = 100
STRENGTH_LIMIT = 100

# ASCII character classes. The fraction of a text in each class is a quality signal.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
}
SIGNALS = (
    *CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "word_variety",
    "commonest_word",
    "stutters",
    "log_line_length",
    "repeated_lines",
    "finished_lines",
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(n) in chars for n in range(256)] for chars in CHARACTER_CLASSES.values()]
)


def extract_quality_signals(text: bytes) -> list[float] | None:
    """Compute ``SIGNALS`` over a full UTF-8 text, or return None if it has no words."""
    words = text.split()
    if not words:
        return None
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), int, len(words))
    class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        *(class_counts / len(text)),
        math.log(len(words)),
        math.log(word_lengths.mean()),
        np.mean(word_lengths <= 3),
        math.log1p(len(word_counts)) / math.log1p(len(words)),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        math.log(len(words) / len(lines)),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
    ]


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model over quality signals, centred so the average example has strength 0."""

    weights: np.ndarray
    centre: np.ndarray

    @classmethod
    def fit(cls, signals: np.ndarray, preferences: np.ndarray) -> Ranker:
        """Fit on ``preferences``, given as (preferred, rejected) row indices into ``signals``."""
        scale = np.maximum(signals.std(axis=0), 1e-2)
        differences = (signals[preferences[:, 0]] - signals[preferences[:, 1]]) / scale
        targets = np.ones(len(preferences))
        weights = fit_logistic(differences, targets, RIDGE_PER_PAIR * len(preferences))
        return cls(weights / scale, signals.mean(axis=0))

    def strengths(self, signals: np.ndarray) -> np.ndarray:
        return (signals - self.centre) @ self.weights

    def strength(self, signals: Column) -> Column:
        terms = (signals[i] * float(weight) for i, weight in enumerate(self.weights))
        return sum(terms, lit(-float(self.centre @ self.weights)))


def sample_preference_pairs(is_positive: np.ndarray) -> np.ndarray:
    """Sample ``PAIRS_PER_EXAMPLE`` (positive, negative) index pairs per row, covering every row."""
    rng = np.random.default_rng(0)
    n_pairs = PAIRS_PER_EXAMPLE * len(is_positive)
    class_indices = (
        np.resize(np.flatnonzero(mask), n_pairs) for mask in (is_positive, ~is_positive)
    )
    return np.column_stack([rng.permutation(indices) for indices in class_indices])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    pass_threshold: float = 0.7,
    quantile: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` between 0 and 1, and ``passed`` flag.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for high quality, 0 for low). The ranker is
    trained on at most ``max_examples`` of them. The score increases with strength and crosses
    ``pass_threshold`` at the given ``quantile`` of all texts, which defaults to the estimated
    fraction of low-quality texts.

    Null or blank texts have a null strength and score 0. Long texts are not truncated. Rows with
    equal strength pass or fail together. Duplicate rows and rows with null ids are scored normally.
    Null labels are ignored. If either class is missing, no ranker can be trained and every
    non-blank text passes. Empty input returns no rows.
    """
    signals_udf = pandas_udf(_extract_signals_batch, "array<double>")
    doc_signals = checkpoint_to_scratch(
        select_texts(docs).select(
            "doc_id",
            "text_key",
            signals_udf(col("text").cast("binary")).alias("signals"),
        )
    )
    sample = sample_labelled_documents(
        doc_signals.where("signals IS NOT NULL"), labels, max_examples
    )
    examples = sample.toArrow().sort_by("doc_id")
    is_positive = examples["label"].to_numpy() == 1
    is_blank = col("signals").isNull()
    if is_positive.all() or not is_positive.any():
        strength, score = lit(0.0), lit(1.0)
    else:
        signals = np.stack(examples["signals"].to_numpy())
        ranker = Ranker.fit(signals, sample_preference_pairs(is_positive))
        strength = _quantise_strength(ranker.strength(col("signals")))
        histogram = doc_signals.where(~is_blank).groupBy(strength).count()
        levels, counts = np.array(sorted(histogram.collect())).T
        calibrator = PlattScaler.fit(ranker.strengths(signals), is_positive)
        if quantile is None:
            quantile = np.average(calibrator(levels) < 0.5, weights=counts)
        margin = (strength - _find_quantile_threshold(quantile, levels, counts)) * max(
            calibrator.slope, 0.1
        )
        score = 1 / (1 + (1 / pass_threshold - 1) * exp(-margin))
    scored = doc_signals.select(
        "doc_id",
        when(~is_blank, strength).alias("strength"),
        when(is_blank, 0.0).otherwise(score).alias("score"),
    )
    return scored.withColumn("passed", col("score") >= pass_threshold)


def _extract_signals_batch(encoded: pd.Series) -> pd.Series:
    return encoded.map(extract_quality_signals)


def _quantise_strength(strength: Column) -> Column:
    clipped = greatest(least(strength, lit(STRENGTH_LIMIT)), lit(-STRENGTH_LIMIT))
    return floor(clipped * STEPS_PER_UNIT) / STEPS_PER_UNIT


def _find_quantile_threshold(
    quantile: float, levels: np.ndarray, counts: np.ndarray
) -> float:
    """Return the midpoint between adjacent histogram levels that best approximates ``quantile``."""
    split_index = np.abs(np.cumsum([0, *counts]) - quantile * counts.sum()).argmin()
    edges = np.concatenate([levels[:1] - 1, levels, levels[-1:] + 1])
    return float(edges[split_index : split_index + 2].mean())
