"""Exact top-k cosine similarity search with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from snapledger.llm.arrays import spans

# Round similarities before comparing so floating-point summation order cannot affect ties.
ROUNDING_DIGITS = 9

# A vector's distinct term ids and their positive, L2-normalized weights.
SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive rows, each storing its maximum weight."""

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_rows: int = 64
    ) -> None:
        self._block_rows = block_rows
        self._n_blocks = len(vectors) // block_rows + 1
        row_ids = np.repeat(
            np.arange(len(vectors)), [len(terms) for terms, _ in vectors]
        )
        terms, weights = (np.concatenate(parts) for parts in zip(*vectors))
        block_keys = terms * self._n_blocks + row_ids // block_rows
        order = np.argsort(block_keys, kind="stable")
        self._rows = row_ids[order]
        self._weights = weights[order]
        self._starts = np.searchsorted(
            block_keys[order], np.arange(n_terms * self._n_blocks + 1)
        )
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima.reshape(-1), block_keys, weights)

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and similarities of the top ``k`` rows that share a term with the query.

        Blocks are scored in growing batches, in descending order of their similarity upper bound,
        until no remaining block can change the result. Ties are broken by lowest row id.
        """
        terms, weights = query
        upper_bounds = np.round(weights @ self._maxima[terms] + 1e-13, ROUNDING_DIGITS)
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        row_ids = np.empty(0, int)
        scores = np.empty(0)
        batch_size = 2
        while len(pending_blocks):
            batch_row_ids, batch_scores = self._score(
                query, pending_blocks[:batch_size]
            )
            row_ids = np.append(row_ids, batch_row_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((row_ids, -scores))[:k]
            row_ids, scores = row_ids[top_k], scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(row_ids) == k:
                margins = upper_bounds[pending_blocks] - scores[-1]
                block_starts = pending_blocks * self._block_rows
                pending_blocks = pending_blocks[
                    (margins > 0) | (margins == 0) & (block_starts < row_ids[-1])
                ]
        return row_ids, scores

    def _score(
        self, query: SparseVector, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        terms, weights = query
        block_keys = (terms[:, None] * self._n_blocks + blocks).ravel()
        sizes = self._starts[block_keys + 1] - self._starts[block_keys]
        postings = spans(self._starts[block_keys], sizes)
        products = self._weights[postings] * np.repeat(
            np.repeat(weights, len(blocks)), sizes
        )
        row_ids, inverse_indices = np.unique(self._rows[postings], return_inverse=True)
        return row_ids, np.round(
            np.bincount(inverse_indices, products), ROUNDING_DIGITS
        )
