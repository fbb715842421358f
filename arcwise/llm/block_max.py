"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from arcwise.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128


class BlockMaxIndex:
    """Inverted index of sparse vectors with positive weights, in blocks of consecutive vectors.

    The index stores each term's maximum weight per block, giving an upper bound on the block's
    scores. Search visits blocks in descending order of that bound and stops when no remaining
    block can change the result. Bounds are tightest when similar vectors are stored together.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
        num_terms: int,
        block_size: int = BLOCK_SIZE,
    ):
        """Index postings given as parallel arrays of vector ids, term ids and weights."""
        num_blocks = vector_ids.max(initial=0) // block_size + 1
        term_block_ids = term_ids * num_blocks + vector_ids // block_size
        order = np.argsort(term_block_ids, kind="stable")
        self._vectors = vector_ids[order]
        self._weights = weights[order]
        self._starts = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=num_terms * num_blocks)
        )
        self._maxima = np.zeros((num_terms, num_blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, weights)

    def search(
        self, term_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors that share a term with the query.

        Results are sorted by descending score, with ties broken by id.
        """
        # Sum in the same order as the scores, so rounding cannot push a score above its bound.
        upper_bounds = np.cumsum(self._maxima[term_ids] * weights[:, None], axis=0)[-1]
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while len(pending):
            batch_ids, batch_scores = self._score_blocks(
                term_ids, weights, pending[:batch_size]
            )
            ids = np.append(ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores

    def _score_blocks(
        self, term_ids: np.ndarray, weights: np.ndarray, block_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_block_ids = (term_ids[:, None] * self._maxima.shape[1] + block_ids).ravel()
        lengths = self._starts[term_block_ids + 1] - self._starts[term_block_ids]
        postings = concat_ranges(self._starts[term_block_ids], lengths)
        products = self._weights[postings] * np.repeat(
            np.repeat(weights, len(block_ids)), lengths
        )
        vector_ids, inverse_indices = np.unique(
            self._vectors[postings], return_inverse=True
        )
        return vector_ids, np.bincount(inverse_indices, products)
