"""Maximal scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def maximal_segments(
    hits: Iterable[tuple[int, float]], gap_cost: float
) -> list[tuple[int, int, float]]:
    """Return all maximal scoring segments as (first position, last position, score) in linear time (Ruzzo-Tompa).

    ``hits`` holds the (position, score) pairs with positive scores, in ascending position order. Every other position
    costs ``gap_cost``. If two nested segments have the same score, the shorter one is returned.
    """
    # Each candidate segment holds its first and last position, the cumulative score before and after it, and the index
    # of the nearest earlier segment that starts at a lower cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    total, prev_position = 0.0, -1
    for position, score in hits:
        first, start_total = position, total - gap_cost * (position - prev_position - 1)
        total = start_total + score
        prev_position = position
        while True:
            lower_idx = len(stack) - 1
            while lower_idx >= 0 and stack[lower_idx][2] >= start_total:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= total:
                break
            first, start_total = stack[lower_idx][0], stack[lower_idx][2]
            del stack[lower_idx:]
        stack.append((first, position, start_total, total, lower_idx))
    return [
        (first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in stack
    ]


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null model that expects ``rate * n * exp(-decay * s)`` segments scoring at least ``s`` in ``n`` tokens.

    The maximum segment score then follows a Gumbel distribution (Karlin-Altschul statistics).
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_segments: int, total_score: float, n_tokens: int, floor: float
    ) -> ExtremeValueModel:
        """Fit the tail distribution to segments of background text, all of which score at least ``floor``.

        A pseudo-count of one segment per 1,000 tokens, with decay 1 as for true log-odds, keeps the fit well defined.
        """
        decay = (n_segments + 1) / (total_score - n_segments * floor + 1)
        # Cap the decay: low-variance scores would imply a thinner tail than is possible for log-odds.
        decay = min(decay, 1.0)
        return cls(
            (n_segments + 1) / (n_tokens + 1000) * float(np.exp(decay * floor)), decay
        )

    def surprise(self, scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return the negative log E-value, where E is the number of such segments expected in ``n_tokens`` tokens."""
        return self.decay * scores - np.log(self.rate * n_tokens)
