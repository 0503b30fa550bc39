from __future__ import annotations

from collections.abc import Callable
from itertools import combinations


def brute_force_components(n: int, has_edge: Callable[[int, int], bool]) -> list[int]:
    """Label each of ``n`` nodes with the smallest node in its connected component by checking all pairs."""
    labels = list(range(n))
    for a, b in combinations(range(n), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
