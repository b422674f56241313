"""Reference implementation that finds spelling variants by enumerating all single-character edits of each word."""

from __future__ import annotations

from collections.abc import Mapping


def brute_force_variants(counts: Mapping[str, int]) -> list[tuple]:
    alphabet = ["", *set("".join(counts))]
    neighbors = {}
    parents = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        edits = {
            prefix + char + suffix for prefix, suffix in splits for char in alphabet
        } - {word}
        neighbors[word] = [edit for edit in edits if edit in counts]
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        parents[word] = (
            most_frequent
            if most_frequent is not None and counts[most_frequent] >= 5 * n
            else None
        )

    def find_root(word: str) -> str:
        return word if parents[word] is None else find_root(parents[word])

    return sorted(
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(parent),
        )
        for word, parent in parents.items()
    )
