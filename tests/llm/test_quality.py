"""Tests for pairwise quality ranking and the quantile-based pass threshold."""

import numpy as np
import pytest

from snapledger.llm import plans
from snapledger.llm.fitting import sigmoid
from snapledger.llm.quality import Ranker, score_quality
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_prose,
    collect_rows,
    with_clashing_columns,
)
from tests.support import row_multiset

HIGH_QUALITY_DOCS = [(n, generate_prose(n, 40 * (n + 1))) for n in range(30)]
LOW_QUALITY_DOCS = [
    (100 + n, generate_prose(n, 40 * (3 * n + 1)).replace(" ", "### "))
    for n in range(10)
]
LABELS = [
    (doc_id, int(doc_id < 100))
    for doc_id, _ in (HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)[::2]
]


def test_held_out_predictions_match_labels(spark, sample_dir):
    true_labels = dict(collect_rows(spark, sample_dir, "labels", ("doc_id", "quality")))
    scored_rows = plans.quality_scores(spark, sample_dir).collect()
    assert len(scored_rows) == len(collect_rows(spark, sample_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_ranker_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(500, 3))
    pairs = rng.integers(500, size=(20_000, 2))
    swap_mask = rng.random(len(pairs)) > sigmoid(
        (features[pairs[:, 0]] - features[pairs[:, 1]]) @ weights
    )
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    assert Ranker.fit(features, pairs).weights == pytest.approx(weights, abs=0.1)


def test_documents_below_quantile_threshold_fail(spark):
    scored_df = score_quality(
        documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS),
        labels(spark, LABELS),
        quantile=0.125,
    )
    passed = [row.passed for row in scored_df.orderBy("strength").collect()]
    assert passed == [False] * 5 + [True] * 35


def test_scores_edge_case_rows_and_ignores_null_labels(spark):
    docs_df = with_clashing_columns(
        documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS)
    )
    labels_df = labels(spark, [*LABELS, *LABELS, (1, None), (None, 0), (901, 1)])
    scored_df = score_quality(docs_df, labels_df)
    failed_ids = [*(doc_id for doc_id, _ in LOW_QUALITY_DOCS), 901, 902, 903]
    assert row_multiset(scored_df.select("doc_id", "passed")) == row_multiset(
        (doc_id, doc_id not in failed_ids)
        for doc_id, _ in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS
    )
    assert row_multiset(
        scored_df.filter("strength IS NULL").select("score")
    ) == row_multiset([(0.0,)] * 3)


def test_every_text_passes_with_single_class_labels(spark):
    scored_df = score_quality(
        documents(spark, [(1, "a"), (2, None)]), labels(spark, [(1, 0)])
    )
    assert row_multiset(scored_df.select("doc_id", "score")) == row_multiset(
        [(1, 1.0), (2, 0.0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, []), labels(spark, [])).isEmpty()
