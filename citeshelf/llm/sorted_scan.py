"""Find pairs of strings at edit distance 1 in a sorted list, using banded dynamic programming.

Each query string is compared with the candidates after it. Each row of the edit distance matrix corresponds to a
prefix of the candidate, so rows up to the longest common prefix (LCP) with the previous candidate are reused. Only the
three cells around the diagonal can be within distance 1. Once all three exceed it, every candidate with that prefix is
pruned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from citeshelf.llm.batches import to_code_points

# Padding for the rows and characters that the band accesses beyond either end of a string.
_MARGIN = 4


class SortedLists:
    """Concatenated sorted lists of distinct strings. `is_list_start` marks the first string of each list."""

    def __init__(self, strings: pa.Array, is_list_start: np.ndarray) -> None:
        self.codes, offsets = to_code_points(strings)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self.owners = np.repeat(np.arange(len(strings)), self.lengths)
        self.depths = np.arange(len(self.codes)) - self.starts[self.owners]
        self.lcp = np.append(
            np.where(is_list_start, -1, self._shared_with_previous()), -1
        )

    def _shared_with_previous(self) -> np.ndarray:
        previous_codes = self.codes.take(
            self.starts[self.owners - 1] + self.depths, mode="clip"
        )
        is_mismatch = (self.depths >= self.lengths[self.owners - 1]) | (
            self.codes != previous_codes
        )
        prefix_lengths = self.lengths.copy()
        np.minimum.at(
            prefix_lengths, self.owners[is_mismatch], self.depths[is_mismatch]
        )
        return prefix_lengths

    def _range_ends(self) -> np.ndarray:
        """For each character, return the index of the next string that does not share the prefix ending there."""
        depth_order = np.argsort(self.depths, kind="stable")
        string_idx = self.owners[depth_order]
        is_range_start = self.lcp[string_idx] <= self.depths[depth_order]
        ends = np.empty_like(string_idx)
        ends[depth_order] = (
            string_idx[np.roll(is_range_start, -1)][np.cumsum(is_range_start) - 1] + 1
        )
        return ends

    def near_pairs(self) -> np.ndarray:
        """Return the (earlier, later) indices of pairs at edit distance 1. All scans advance one row per iteration."""
        query = np.flatnonzero(self.lcp[1:] >= 0)
        candidate, depth, range_ends = (
            query + 1,
            self.lcp[query + 1],
            self._range_ends(),
        )
        padded_starts = self.starts + _MARGIN * np.arange(len(self.starts))
        padded_codes = np.full(
            len(self.codes) + _MARGIN * len(padded_starts), -1, np.int32
        )
        padded_codes[padded_starts[self.owners] + self.depths + 1] = self.codes

        # Each scan starts from the query compared with itself, where every row of the band is 1, 0, 1.
        lower, diagonal, upper = (
            np.full(len(padded_codes), distance, np.int8) for distance in (1, 0, 1)
        )
        pairs = [np.empty((2, 0), np.int64)]
        while len(query):
            row = padded_starts[query] + depth
            char_idx = self.starts[candidate] + depth
            code = self.codes[char_idx]
            prev_middle = diagonal[row]
            prev_right = upper[row]
            left = np.minimum(lower[row] + (padded_codes[row] != code), prev_middle + 1)
            middle = np.minimum(
                prev_middle + (padded_codes[row + 1] != code),
                np.minimum(prev_right, left) + 1,
            )
            right = np.minimum(prev_right + (padded_codes[row + 2] != code), middle + 1)
            lower[row + 1], diagonal[row + 1], upper[row + 1] = left, middle, right

            at_end = depth + 1 == self.lengths[candidate]
            len_diff = self.lengths[query] - depth - 1
            is_match = at_end & (
                np.select(
                    [len_diff == -1, len_diff == 0, len_diff == 1],
                    [left, middle, right],
                )
                == 1
            )
            if is_match.any():
                pairs.append(np.stack([query[is_match], candidate[is_match]]))

            can_prune = np.minimum(np.minimum(left, middle), right) > 1
            candidate = np.where(can_prune, range_ends[char_idx], candidate + at_end)
            depth = np.where(can_prune | at_end, self.lcp[candidate], depth + 1)
            query, candidate, depth = (
                values[depth >= 0] for values in (query, candidate, depth)
            )
        return np.hstack(pairs)
