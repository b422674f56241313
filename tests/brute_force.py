"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def read_target_entries(data_dir: Path) -> Iterator[tuple[str, str, str | None]]:
    for file in pq.read_table(data_dir / "target_lists.parquet").to_pylist():
        # A bare carriage return counts as whitespace, but the csv module would treat it as a line terminator.
        text = re.sub(r"\r(?!\n)", " ", file["content"].decode("utf-8-sig", "replace"))
        reader = csv.reader(io.StringIO(text, newline=""))
        header = [cell.strip() for cell in next(reader, [])]
        for record in reader:
            cells = {
                name: cell.strip() for name, cell in reversed(list(zip(header, record)))
            }
            if cells.get("issn_l"):
                yield file["file_name"], cells["issn_l"], cells.get("title") or None


def occurs_as_whole_phrase(phrase: str, text: str) -> bool:
    phrase, padded = phrase.lower(), f" {text.lower()} "
    starts = [
        i for i in range(1, len(padded) - len(phrase)) if padded.startswith(phrase, i)
    ]
    return bool(phrase) and any(
        not (padded[i - 1].isalnum() or padded[i + len(phrase)].isalnum())
        for i in starts
    )


def find_component_roots(edges: Sequence[tuple[str, str]]) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find_root(node: str) -> str:
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def resolve_chain(links: Mapping[str, str], node: str) -> str:
    path = []
    while node in links and node not in path:
        path.append(node)
        node = links[node]
    return min(path[path.index(node) :]) if node in path else node


def solve_page_rank(
    nodes: Sequence[str], weights: Mapping[tuple[str, str], int]
) -> dict[str, float]:
    """Compute PageRank by solving the linear system directly."""
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return dict(zip(nodes, scores))
