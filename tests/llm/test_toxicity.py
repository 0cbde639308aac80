"""Tests for exact nearest-neighbour search and k-NN toxicity classification."""

import numpy as np
import pytest

from snapledger.llm import plans
from snapledger.llm.block_max import ROUNDING_DIGITS, BlockMaxIndex
from snapledger.llm.toxicity import ToxicityConfig, score_toxicity
from tests.llm.samples import (
    INSULTS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_toxic_text,
    documents,
    labels,
    generate_prose,
    collect_rows,
    with_clashing_columns,
)
from tests.support import row_multiset

EXAMPLES = [
    (n, generate_toxic_text(n) if n % 4 == 0 else generate_prose(n, 120))
    for n in range(160)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(160)]


def test_held_out_predictions_match_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(collect_rows(spark, data_dir, "labels", ("doc_id", "toxic")))
    scored_rows = plans.toxicity_scores(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    y_true = np.array([true_labels[row.doc_id] for row in held_out_rows])
    y_pred, scores = np.array([(row.predicted, row.score) for row in held_out_rows]).T
    assert y_true @ y_pred >= max(0.85 * y_true.sum(), 0.95 * y_pred.sum())
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.015)


@pytest.mark.parametrize("k", [1, 5, 1_000])
def test_block_max_search_is_exact_and_breaks_ties_by_row_order(k):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 3, (500, 12)) * (rng.random((500, 12)) < 0.2)
    dense = np.array([row / np.linalg.norm(row) for row in dense if row.any()])
    sparse = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(sparse[50:], n_terms=12, block_rows=8)
    for dense_query, sparse_query in zip(dense, sparse[:50]):
        similarities = np.round(dense[50:] @ dense_query, ROUNDING_DIGITS)
        expected = np.argsort(-similarities, kind="stable")[
            : min(k, np.count_nonzero(similarities))
        ]
        assert index.nearest(sparse_query, k)[0].tolist() == expected.tolist()


def test_prunes_blocks_that_cannot_improve_top_k(monkeypatch):
    vector = (np.array([0]), np.array([1.0]))
    scored_blocks = []
    index = BlockMaxIndex([vector] * 6_400, n_terms=1)
    original_score = BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: scored_blocks.extend(args[2]) or original_score(*args),
    )
    assert index.nearest(vector, 3)[0].tolist() == [0, 1, 2]
    assert len(scored_blocks) == 2


def test_scores_edge_case_rows_with_evidence(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, generate_toxic_text("new"))] * 2,
        (906, f"{LONG_TEXT} {INSULTS[0]}"),
    ]
    docs_df, examples_df = (
        with_clashing_columns(documents(spark, records))
        for records in (rows, EXAMPLES * 2)
    )
    scored_rows = score_toxicity(
        docs_df, examples_df, labels(spark, [*LABELS, (1, None), (None, 1)])
    ).collect()
    assert row_multiset((row.doc_id, row.toxic) for row in scored_rows) == row_multiset(
        [
            *((doc_id, False) for doc_id, _ in EDGE_CASE_ROWS),
            (None, True),
            (None, True),
            (906, False),
        ]
    )
    assert [row.cues for row in scored_rows if row.doc_id == 906] == [INSULTS[:1]]
    for row in scored_rows:
        is_blank = row.doc_id in (901, 902, 903)
        assert (row.score == 0, len(row.evidence)) == (is_blank, 0 if is_blank else 5)
        assert all(
            neighbour.label == row.toxic == (neighbour.doc_id % 4 == 0)
            for neighbour in row.evidence
        )


def test_max_examples_limits_candidate_neighbours(spark):
    docs_df = documents(spark, EXAMPLES)
    scored_df = score_toxicity(
        docs_df, docs_df, labels(spark, LABELS), ToxicityConfig(max_examples=3)
    )
    assert (
        len(
            {
                neighbour.doc_id
                for row in scored_df.collect()
                for neighbour in row.evidence
            }
        )
        == 3
    )


def test_scores_zero_without_examples_and_returns_no_rows_for_empty_input(spark):
    docs_df = documents(spark, EXAMPLES[:2])
    empty_df = documents(spark, [])
    assert row_multiset(
        score_toxicity(docs_df, docs_df, labels(spark, [])).select("score")
    ) == row_multiset([(0.0,)] * 2)
    assert score_toxicity(empty_df, docs_df, labels(spark, LABELS)).isEmpty()
