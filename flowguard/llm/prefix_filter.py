"""PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008) for a set similarity join within a single task.

With shingles in a global order of ascending frequency, two sets can share ``n`` shingles only if each has at
least ``n`` remaining from their first common shingle onwards. Similar sets must therefore share a prefix shingle.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np

from flowguard.llm.buffers import (
    offsets_of,
    owners,
    concat_ranges,
    run_offsets,
    run_sums,
)

_SUFFIX_PARTS = 16


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap each set needs with any match, which is also the minimum size of a matching set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def required_pair_overlap(summed_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap two sets need to reach the Jaccard similarity threshold."""
    return -(
        -summed_sizes
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


class PrefixIndex:
    """An inverted index of set prefixes, built from the set sizes and their sorted shared shingles.

    Each set probes with its prefix only for matches no larger than itself, so the indexed prefixes can be shorter.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        shingles: np.ndarray,
        frequencies: np.ndarray,
        offsets: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self.sizes = sizes
        self._offsets = offsets
        self._threshold = threshold
        self.owners = owners(offsets)
        self._remaining = offsets[self.owners + 1] - np.arange(len(shingles))
        self.probing = self._remaining >= min_overlap(sizes, threshold)[self.owners]

        order = np.lexsort((shingles, frequencies))
        self._ranks = np.empty_like(order)
        self._ranks[order] = owners(run_offsets(shingles[order]))
        self._keys = self.owners << 32 | self._ranks
        self._marks = np.zeros(len(shingles), bool)

    def largest_partners(self) -> np.ndarray:
        """For each shingle of each set, return the maximum size of a match if that is their first common shingle."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            self._remaining * (numerator + denominator) // numerator
            - self.sizes[self.owners]
        )

    def merge_labels(self, labels: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """Assign each connected component its minimum label. Only sets on different join sides are compared.

        Each pair is verified at most once, and is skipped if both sets are already in the same component.
        A cluster of near-duplicates therefore needs only a few verifications per member.
        """
        labels = labels.copy()
        for set_id, probe_pos, candidate_pos in self._candidates(
            lambda i: (labels != labels[i]) & (sides != sides[i])
        ):
            batch_size = 4
            while len(probe_pos):
                to_merge = np.append(
                    labels[
                        self._linked(
                            set_id, probe_pos[:batch_size], candidate_pos[:batch_size]
                        )
                    ],
                    labels[set_id],
                )
                labels[np.isin(labels, to_merge)] = to_merge.min()
                pending = batch_size + np.flatnonzero(
                    labels[self.owners[candidate_pos[batch_size:]]] != labels[set_id]
                )
                probe_pos = probe_pos[pending]
                candidate_pos = candidate_pos[pending]
                batch_size = 16 * batch_size
        return labels

    def sum_over_links(self, weights: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """For each set, sum the weights of all matching sets on other join sides."""
        sums = np.zeros_like(weights)
        for set_id, probe_pos, candidate_pos in self._candidates(
            lambda i: sides != sides[i]
        ):
            match_ids = self._linked(set_id, probe_pos, candidate_pos)
            sums[set_id] += weights[match_ids].sum()
            sums[match_ids] += weights[set_id]
        return sums

    def _candidates(
        self, is_eligible: Callable[[int], np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each set's id and its candidates among the sets that precede it in size order.

        A candidate is represented by the positions of the first common shingle in the probe and candidate sets.
        """
        size_order = np.argsort(self.sizes, kind="stable")
        size_ranks = np.argsort(size_order)
        max_sizes = self.largest_partners()
        postings = np.flatnonzero(max_sizes >= self.sizes[self.owners])
        posting_keys = self._ranks[postings] << 32 | size_ranks[self.owners[postings]]
        postings = postings[np.argsort(posting_keys)]
        posting_keys = np.sort(posting_keys)
        # Length filter: posting lists are sorted by set size, so a probe can skip sets that are too small.
        start_ranks = np.searchsorted(
            self.sizes[size_order], min_overlap(self.sizes, self._threshold)
        )

        for set_id in size_order[1:].tolist():
            probes = self._offsets[set_id] + np.flatnonzero(
                self.probing[self._offsets[set_id] : self._offsets[set_id + 1]]
            )
            # Positional filter: the later the first common shingle occurs in either set, the smaller the other must be.
            end_ranks = np.searchsorted(
                self.sizes[size_order], max_sizes[probes], side="right"
            ).clip(max=size_ranks[set_id])
            starts = np.searchsorted(
                posting_keys, self._ranks[probes] << 32 | start_ranks[set_id]
            )
            hit_counts = (
                np.searchsorted(posting_keys, self._ranks[probes] << 32 | end_ranks)
                - starts
            ).clip(0)
            candidate_pos = postings[concat_ranges(starts, hit_counts)]
            probe_pos = np.repeat(probes, hit_counts)
            valid_hits = np.flatnonzero(
                is_eligible(set_id)[self.owners[candidate_pos]]
                & (max_sizes[candidate_pos] >= self.sizes[set_id])
            )
            first_hits = valid_hits[
                np.unique(self.owners[candidate_pos[valid_hits]], return_index=True)[1]
            ]
            yield set_id, probe_pos[first_hits], candidate_pos[first_hits]

    def _linked(
        self, set_id: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        required_overlap = required_pair_overlap(
            self.sizes[set_id] + self.sizes[self.owners[candidate_pos]], self._threshold
        )
        passed = (
            self._suffix_bounds(set_id, probe_pos, candidate_pos) >= required_overlap
        )
        return self.owners[
            candidate_pos[passed][
                self._overlaps(set_id, candidate_pos[passed])
                >= required_overlap[passed]
            ]
        ]

    def _suffix_bounds(
        self, set_id: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Return the suffix filter's upper bound on the overlap with each candidate.

        Both suffixes are split at the same pivots. Each pair of parts overlaps by at most the smaller part's size.
        """
        end = self._offsets[set_id + 1]
        candidate_ids = self.owners[candidate_pos]
        suffix_length = min_overlap(self.sizes[set_id], self._threshold)
        pivots = (
            end
            - suffix_length
            + suffix_length * np.arange(1, _SUFFIX_PARTS) // _SUFFIX_PARTS
        )
        candidate_splits = np.searchsorted(
            self._keys,
            (candidate_ids[:, None] << 32) + np.append(self._ranks[pivots], 1 << 32),
        )
        probe_splits = np.broadcast_to(np.append(pivots, end), candidate_splits.shape)
        probe_lengths = np.diff(probe_splits, prepend=probe_pos[:, None])
        candidate_lengths = np.diff(candidate_splits, prepend=candidate_pos[:, None])
        return np.minimum(probe_lengths, candidate_lengths).sum(axis=1)

    def _overlaps(self, set_id: int, candidate_pos: np.ndarray) -> np.ndarray:
        probe_ranks = self._ranks[self._offsets[set_id] : self._offsets[set_id + 1]]
        lengths = self._remaining[candidate_pos]
        self._marks[probe_ranks] = True
        overlaps = run_sums(
            self._marks[self._ranks[concat_ranges(candidate_pos, lengths)]],
            offsets_of(lengths),
        )
        self._marks[probe_ranks] = False
        return overlaps
