"""Represent a SentencePiece model as max-plus lattice weights whose best path matches the model's own encoding.

For a unigram model, each piece's weight is its score. For a BPE model, every piece has weight 0, and a transition
between two pieces has weight minus infinity unless encoding their concatenation yields the same two pieces. A sequence
is a BPE encoding if and only if this holds for every adjacent pair, so exactly one valid path remains.
"""

from __future__ import annotations

import itertools
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
CODE_BITS = 21
UNKNOWN_PENALTY = 10.0
MEMO_BITS = 20


class PieceModel:
    """SentencePiece vocabulary stored as a trie, with the model's space markers replaced by plain spaces."""

    def __init__(self, serialized: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=serialized)
        self.size = processor.get_piece_size()
        self.unknown = processor.unk_id()
        ids = range(self.size)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_texts = [
            processor.id_to_piece(piece).replace(SPACE_MARK, " ") for piece in ids
        ]
        self.pieces = {
            piece_texts[piece]: piece
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }
        self.byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if self.unknown in self.byte_pieces or any(
            " " in text.lstrip(" ") for text in self.pieces
        ):
            raise ValueError(
                "The model must have byte fallback and no piece that spans several words."
            )
        self.longest = max(map(len, self.pieces))
        self.lengths = np.array(
            [1 if piece == self.unknown else len(piece_texts[piece]) for piece in ids]
        )
        self.adds_space = self.normalize("a").startswith(" ")

        surfaces = [
            b"" if processor.is_control(piece) else piece_texts[piece].encode()
            for piece in ids
        ]
        surfaces[self.unknown] = processor.decode([self.unknown]).encode()
        for byte, piece in enumerate(self.byte_pieces):
            surfaces[piece] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())

        scores = np.array([processor.get_score(piece) for piece in ids])
        if _is_unigram(processor):
            self.merges, self.weights, usable_pieces = None, scores, self.pieces
            self.weights[self.unknown] = (
                scores[list(self.pieces.values())].min() - UNKNOWN_PENALTY
            )
        else:
            self.merges, self.weights = Merges(
                self.pieces, scores, self.unknown
            ), np.zeros(self.size)
            usable_pieces = self.merges.reachable
        self._build_trie(usable_pieces)

    def _build_trie(self, pieces: dict[str, int]) -> None:
        """Build the trie. Node 0 is the root; `branches` holds the parent and character of the rest, in node order."""
        prefixes = sorted(
            {text[:end] for text in pieces for end in range(1, len(text) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(["", *prefixes])}
        self.branches = pd.Index(
            [nodes[prefix[:-1]] << CODE_BITS | ord(prefix[-1]) for prefix in prefixes]
        )
        self.piece_at_node = np.array(
            [pieces.get(prefix, -1) for prefix in nodes], np.int32
        )

    def normalize(self, text: str) -> str:
        return (
            self.processor.normalize(text.encode())
            .replace(SPACE_MARK.encode(), b" ")
            .decode()
        )

    def link_weights(
        self, prev_ids: np.ndarray, next_ids: np.ndarray
    ) -> np.ndarray | float:
        """Return the transition weight for each pair of consecutive pieces."""
        return (
            0.0
            if self.merges is None
            else np.where(self.merges.stay_apart(prev_ids, next_ids), 0.0, -np.inf)
        )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


class Merges:
    """BPE merge history for each piece: the next merge score and the first and last parts at every step."""

    def __init__(
        self, pieces: dict[str, int], scores: np.ndarray, unknown: int
    ) -> None:
        self.size = len(scores)
        shape = self.size, max(map(len, pieces))
        self.next_score = np.full(shape, -np.inf, np.float32)
        self.first_part = np.full(shape, unknown, np.int32)
        self.last_part = np.full(shape, unknown, np.int32)
        score_by_text = {text: float(scores[piece]) for text, piece in pieces.items()}
        self.reachable = {}
        for text, piece in pieces.items():
            parts = list(text)
            for step in itertools.count():
                self.first_part[piece, step] = pieces.get(parts[0], unknown)
                self.last_part[piece, step] = pieces.get(parts[-1], unknown)
                pair_scores = [
                    score_by_text.get(left + right, -np.inf)
                    for left, right in itertools.pairwise(parts)
                ]
                if max(pair_scores, default=-np.inf) == -np.inf:
                    break
                best_index = pair_scores.index(max(pair_scores))
                self.next_score[piece, step] = pair_scores[best_index]
                parts[best_index : best_index + 2] = [
                    parts[best_index] + parts[best_index + 1]
                ]
            if len(parts) == 1:
                self.reachable[text] = piece

        splits = (
            (text, text[:i], text[i:]) for text in pieces for i in range(1, len(text))
        )
        score_by_pair = {
            pieces[left] * self.size + pieces[right]: score_by_text[text]
            for text, left, right in splits
            if left in pieces and right in pieces
        }
        self.joinable = pd.Index(list(score_by_pair), np.int64)
        self.join_scores = np.array([*score_by_pair.values(), -np.inf], np.float32)

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache of `stay_apart` results, each packed as `2 * pair_key + result`."""
        return np.full(1 << MEMO_BITS, -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces."""
        pair_keys = left.astype(np.int64) * self.size + right
        slots = (pair_keys * 0x9E3779B1 >> 13) & ((1 << MEMO_BITS) - 1)
        entries = self._memo[slots]
        is_miss = entries >> 1 != pair_keys
        if is_miss.any():
            index, new_keys = pd.factorize(pair_keys[is_miss])
            entries[is_miss] = (
                2 * new_keys + self._replay(*np.divmod(new_keys, self.size))
            )[index]
            self._memo[slots[is_miss]] = entries[is_miss]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return True where no merge crosses their boundary.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(pending):
            left_score = self.next_score[left, left_step]
            right_score = self.next_score[right, right_step]
            boundary_keys = (
                self.last_part[left, left_step].astype(np.int64) * self.size
                + self.first_part[right, right_step]
            )
            boundary_score = self.join_scores[self.joinable.get_indexer(boundary_keys)]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_separate[pending[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            left_step = (left_step + left_first)[is_active]
            right_step = (right_step + ~left_first)[is_active]
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_separate
