"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

The search is vectorized across queries: all cursors are stored in one array and advance in lockstep.
"""

import numpy as np

from studytide.llm.kernels.arrays import sizes_to_offsets, ragged_indices, run_starts

BLOCK_POSTINGS = 32
# Upper bounds and scores are summed in different orders; this keeps rounding errors from pruning a hit.
_SCORE_TOLERANCE = 1e-7

Hit = tuple[int, int, float]


class BlockMaxIndex:
    """Posting lists sorted by entry, with the maximum impact of each block and each list suffix.

    Term and entry ids start at 0. Every list ends with a sentinel block holding a single posting for
    entry ``self.end``. Upper bounds tighten fastest when high-impact entries have the lowest ids.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = BLOCK_POSTINGS,
    ):
        self.end = int(entries.max()) + 1
        n_terms = int(terms.max()) + 1
        keys = np.concatenate(
            [self._key(terms, entries), self._key(np.arange(n_terms), self.end)]
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.impact = np.concatenate([impacts, np.zeros(n_terms)])[order]
        term_ids, self.entry = np.divmod(self.keys, self.end + 1)
        self.list_start = np.flatnonzero(run_starts(term_ids))
        levels, level_idx = np.unique(self.impact, return_inverse=True)
        self.rest_max = levels[
            np.maximum.accumulate((level_idx - term_ids * len(levels))[::-1])[::-1]
            % len(levels)
        ]

        is_block_start = (
            ragged_indices(np.bincount(term_ids))[1] % block_size == 0
        ) | (self.entry == self.end)
        block_starts = np.flatnonzero(is_block_start)
        self.block_of = np.cumsum(is_block_start) - 1
        self.block_max = np.maximum.reduceat(self.impact, block_starts)
        self.block_last = np.maximum.reduceat(self.entry, block_starts)
        self.block_keys = self._key(term_ids[block_starts], self.block_last)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[Hit]:
        """Return every (query, entry, score) meeting a positive ``threshold``. Each query's terms must be distinct."""
        hits, cursors = [], self.list_start[terms]
        while len(cursors):
            order = np.argsort(self._key(queries, self.entry[cursors]), kind="stable")
            queries, cursors = queries[order], cursors[order]
            entries = self.entry[cursors]
            starts = np.flatnonzero(run_starts(queries))
            sizes = np.diff(starts, append=len(cursors))

            # A query's pivot is the first entry where the cumulative upper bound of its lists reaches the threshold.
            cum_bounds = np.concatenate([[0], np.cumsum(self.rest_max[cursors])])
            pivot_idx = np.maximum(
                np.searchsorted(
                    cum_bounds, cum_bounds[starts] + threshold - _SCORE_TOLERANCE
                )
                - 1,
                starts,
            )
            has_pivot = pivot_idx < starts + sizes
            pivots = np.where(has_pivot, entries.take(pivot_idx, mode="clip"), -1)
            is_leading = entries <= np.repeat(pivots, sizes)
            leading_idx = np.flatnonzero(is_leading)
            n_leading = np.add.reduceat(is_leading, starts)
            next_entries = np.where(
                n_leading < sizes,
                entries.take(starts + n_leading, mode="clip"),
                self.end,
            )

            pivots = pivots[has_pivot]
            pivot_queries = queries[starts[has_pivot]]
            advanced, scores = self._try(
                cursors[leading_idx],
                n_leading[has_pivot],
                pivots,
                next_entries[has_pivot],
                threshold,
            )
            hit_idx = np.flatnonzero(scores >= threshold)
            hits += zip(
                pivot_queries[hit_idx].tolist(),
                pivots[hit_idx].tolist(),
                scores[hit_idx].tolist(),
                strict=True,
            )

            cursors[leading_idx] = advanced
            active = np.flatnonzero(
                np.repeat(has_pivot, sizes) & (self.entry[cursors] < self.end)
            )
            queries = queries[active]
            cursors = cursors[active]
        return hits

    def _try(
        self,
        cursors: np.ndarray,
        sizes: np.ndarray,
        pivots: np.ndarray,
        next_entries: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score each pivot whose block-max bound meets the threshold; otherwise skip towards the end of a block.

        Returns the ``cursors`` advanced past the pivot, and the scores, which are 0 for pruned pivots.
        """
        query_idx = np.repeat(np.arange(len(sizes)), sizes)
        starts = sizes_to_offsets(sizes)[:-1]
        targets = pivots[query_idx]
        blocks = _seek(
            self.block_of[cursors], targets, self.block_last, self.block_keys
        )
        is_candidate = (
            np.add.reduceat(self.block_max[blocks], starts)
            >= threshold - _SCORE_TOLERANCE
        )

        probed = np.flatnonzero(is_candidate[query_idx])
        postings = cursors[probed] = _seek(
            cursors[probed], targets[probed], self.entry, self.keys
        )
        scores = np.bincount(
            query_idx[probed],
            self.impact[postings] * (self.entry[postings] == targets[probed]),
        )

        skip_to = np.minimum(
            np.minimum.reduceat(self.block_last[blocks], starts) + 1, next_entries
        )
        return (
            _seek(
                cursors,
                np.where(is_candidate, pivots + 1, skip_to)[query_idx],
                self.entry,
                self.keys,
            ),
            scores,
        )

    def _key(self, group_ids: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return group_ids.astype(np.int64, copy=False) * (self.end + 1) + entries


def _seek(
    cursors: np.ndarray, targets: np.ndarray, entries: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Advance each cursor to the first entry in its list at or after the target. Most need at most one step."""
    cursors = cursors + (entries[cursors] < targets)
    gaps = targets - entries[cursors]
    lagging = np.flatnonzero(gaps > 0)
    cursors[lagging] = np.searchsorted(keys, keys[cursors[lagging]] + gaps[lagging])
    return cursors
