"""Viterbi search over the piece lattice of normalized text, using max-plus arithmetic."""

from __future__ import annotations

import itertools
import re
from functools import reduce

import numpy as np
import pyarrow as pa

from citeshelf.llm.batches import (
    to_code_points,
    distinct,
    lengths_to_offsets,
    from_utf8_bytes,
    to_utf8_bytes,
)
from citeshelf.llm.piece_model import CODE_BITS, PieceModel

# Sentinel outside the Unicode range, so no piece can match across it.
BARRIER = (1 << CODE_BITS) - 1

_WHOLE_WORDS = re.compile(r"(?<=[^ ]) .*[^ ](?= )", re.DOTALL)


class Lattice:
    """Segmentation lattice with one edge (`start`, `end`, `piece`) per piece match. `codes` must end with a BARRIER.

    `stops` marks the positions that no edge spans, which every path must visit. The segments between stops are
    independent, so they are searched together in one vectorized step per character of the longest segment.
    """

    def __init__(self, model: PieceModel, codes: np.ndarray) -> None:
        self.model = model
        positions = np.arange(len(codes), dtype=np.int32)
        start = positions
        node = np.zeros(len(codes), np.int64)
        edges = []
        max_end = positions + 1
        for length in range(1, model.longest + 1):
            node = (
                model.branches.get_indexer(
                    node << CODE_BITS | codes[start + length - 1]
                )
                + 1
            )
            piece = model.piece_at_node[node]
            if length == 1:
                piece = np.where(piece < 0, model.unknown, piece)
            match_starts = start[piece >= 0]
            edges.append((match_starts, match_starts + length, piece[piece >= 0]))
            max_end[match_starts] = match_starts + length
            start, node = start[node > 0], node[node > 0]
            if not len(start):
                break
        self.stops = np.append(True, np.maximum.accumulate(max_end) == positions + 1)

        start, end, piece = map(np.concatenate, zip(*edges))
        depth = positions - np.maximum.accumulate(positions * self.stops[:-1])
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max()))[start], kind="stable"
        )
        self.start = start[order]
        self.end = end[order]
        self.piece = piece[order]
        self.depth = depth[start[order]]

    def covering(self, position: int) -> np.ndarray:
        """Return the edges covering a position, sorted by start and end. These are the possible path states there."""
        edges = np.flatnonzero((self.start <= position) & (position < self.end))
        return edges[np.lexsort((self.end[edges], self.start[edges]))]

    def sweep(
        self,
        scores: np.ndarray,
        backpointers: np.ndarray,
        edges: np.ndarray | slice = slice(None),
    ) -> None:
        """Run the Viterbi forward pass, updating `scores` and `backpointers` in place.

        For each position, they hold the best weight since the previous stop and the last piece on that path. Each
        column is an independent search.
        """
        start = self.start[edges]
        end = self.end[edges]
        piece = self.piece[edges]
        depth = self.depth[edges]
        for step, (low, high) in enumerate(
            itertools.pairwise(lengths_to_offsets(np.bincount(depth)))
        ):
            starts = start[low:high]
            ends = end[low:high]
            pieces = piece[low:high, None]
            candidates = self.model.weights[pieces]
            if step:
                candidates = (
                    candidates
                    + scores.take(starts, 0)
                    + self.model.link_weights(backpointers.take(starts, 0), pieces)
                )
            edge, search = np.nonzero(candidates > scores.take(ends, 0))
            scores[ends[edge], search] = candidates[edge, search if step else 0]
            backpointers[ends[edge], search] = pieces[edge, 0]

    def unreached(self, num_searches: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(self.stops), num_searches
        return np.full(shape, -np.inf), np.full(shape, self.model.unknown, np.int32)

    def best_path(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and piece ids of the best path, backtracking from all stops at once."""
        scores, backpointers = self.unreached(1)
        self.sweep(scores, backpointers)
        on_path = self.stops.copy()
        positions = np.flatnonzero(on_path)[1:]
        while len(positions):
            positions = positions - self.model.lengths[backpointers[positions, 0]]
            positions = positions[~self.stops[positions]]
            on_path[positions] = True
        ends = np.flatnonzero(on_path)[1:]
        return ends, backpointers[ends, 0]


def encode_normalized(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Encode normalized texts as piece ids. Pieces never span words, so each distinct word is encoded only once."""
    data, offsets = to_utf8_bytes(texts)
    is_word_start = np.append((data == ord(" ")) & (np.roll(data, 1) != ord(" ")), True)
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words, word_indices = distinct(from_utf8_bytes(data, word_offsets))
    encoded = _encode_words(model, words).take(word_indices)
    return pa.LargeListArray.from_arrays(
        encoded.offsets.take(np.searchsorted(word_offsets, offsets)), encoded.values
    )


def _encode_words(model: PieceModel, words: pa.Array) -> pa.Array:
    codes, offsets = to_code_points(words)
    codes = np.insert(codes, offsets, BARRIER)
    ends, pieces = Lattice(model, codes).best_path()

    # Apply byte fallback to out-of-vocabulary characters and drop the barriers.
    is_barrier = codes[ends - 1] == BARRIER
    is_unknown = (pieces == model.unknown) & ~is_barrier
    fallback_bytes = [
        chr(code).encode() for code in codes[ends[is_unknown] - 1].tolist()
    ]
    id_counts = (~is_barrier).astype(np.int64)
    id_counts[is_unknown] = [len(char_bytes) for char_bytes in fallback_bytes]
    ids = np.repeat(pieces, id_counts)
    ids[np.repeat(is_unknown, id_counts)] = model.byte_pieces[
        np.frombuffer(b"".join(fallback_bytes), np.uint8)
    ]
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(id_counts)[:-1][is_barrier], ids
    )


def transfer_matrix(
    model: PieceModel, text: str, begin: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's transfer matrix and how many characters before `end` each exit state starts.

    The matrix holds the best path weight from each state at `begin` to each state at `end`. `text` must extend the
    maximum piece length beyond both positions, or to the document boundaries. Whole words in between add the same
    weight to every path and are skipped.
    """
    if words := _WHOLE_WORDS.search(
        text, begin + model.longest, max(end - model.longest, 0)
    ):
        text = text[: words.start()] + text[words.end() :]
        end = end - len(words[0])
    lattice = Lattice(
        model, np.append(np.frombuffer(text.encode("utf-32-le"), np.int32), BARRIER)
    )
    entries = lattice.covering(begin)
    exits = lattice.covering(end)
    scores, backpointers = lattice.unreached(len(entries))
    entry_indices = lattice.end[entries], np.arange(len(entries))
    scores[entry_indices], backpointers[entry_indices] = (
        model.weights[lattice.piece[entries]],
        lattice.piece[entries],
    )
    lattice.sweep(scores, backpointers, lattice.start > begin)

    stops = begin + 1 + np.flatnonzero(lattice.stops[begin + 1 :])
    exit_starts = lattice.start[exits]
    weights = np.array(
        [
            scores[stops[stops < position]].sum(axis=0) + scores[position]
            for position in exit_starts
        ]
    )
    return (
        weights
        + model.link_weights(backpointers[exit_starts], lattice.piece[exits, None])
    ).T, end - exit_starts


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two consecutive chunks with the associative max-plus product."""
    return (left[:, :, None] + right[None]).max(axis=1)


def find_boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at every chunk boundary, including both ends, by tree reduction and backtracking."""
    if len(matrices) == 1:
        return list(np.unravel_index(matrices[0].argmax(), matrices[0].shape))
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    outer_states = find_boundary_states([reduce(max_plus, pair) for pair in pairs])
    states = outer_states[:1]
    for pair, (entry_state, exit_state) in zip(pairs, itertools.pairwise(outer_states)):
        if len(pair) == 2:
            states.append((pair[0][entry_state] + pair[1][:, exit_state]).argmax())
        states.append(exit_state)
    return states
