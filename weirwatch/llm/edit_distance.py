"""Levenshtein similarity checks for detecting near-duplicate lines."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from weirwatch.llm.arrays import lengths_to_offsets, run_offsets

# Near-duplicates are split roughly every ``_PIECE`` characters, at exact matches of length ``_ANCHOR``. Each segment is
# aligned with ``_DRIFT`` extra diagonals, unless it exceeds ``_LONGEST_PIECE`` and is treated as entirely different.
_PIECE = 60
_ANCHOR = 10
_DRIFT = 12
_LONGEST_PIECE = 500
# Lengths above which piecewise alignment is cheaper than the full band and than the prefix check, respectively.
_LONG, _VERY_LONG = 600, 3000
# Approximate number of characters per edit when aligning unrelated text.
_CHARACTERS_PER_EDIT = 1.5
_BITS_AT_ONCE = 1 << 15
_CHARACTERS_AT_ONCE = 1 << 21
_CELLS_AT_ONCE = 1 << 18
# Padding budget per batch. This much padding costs about the same as one more pass over the columns.
_SPARE_BITS = 3000
# Minimum and maximum number of diagonals in a bit-sliced batch, summed over all its pairs.
_CROWD, _LARGEST_CROWD = 1 << 15, 1 << 19


def similar(a: str, b: str, min_similarity: float) -> bool:
    """Return whether ``1 - levenshtein(a, b) / max(len(a), len(b))`` is at least ``min_similarity``."""
    max_edits = math.floor((1 - min_similarity) * max(len(a), len(b)) + 1e-9)
    if abs(len(a) - len(b)) > max_edits:
        return False
    for _ in ("start", "end"):
        common_len = len(commonprefix([a, b]))
        a, b = a[common_len:][::-1], b[common_len:][::-1]
    return max(len(a), len(b)) <= max_edits or levenshtein(a, b) <= max_edits


def levenshtein(a: str, b: str) -> int:
    """Compute the Levenshtein distance with Myers' bit-parallel algorithm.

    Each column of the DP matrix is stored as two bit vectors of positive and negative vertical deltas, ``vp`` and
    ``vn``. ``hp`` and ``hn`` hold the horizontal deltas, and ``d0`` marks the cells whose diagonal delta is zero.
    """
    char_masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(a):
        char_masks[char] |= 1 << position
    vp = all_ones = (1 << len(a)) - 1
    vn = 0
    for char in b:
        match = char_masks[char] | vn
        d0 = ((match & vp) + vp ^ vp) | match
        hp = (vn | all_ones ^ (d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | all_ones ^ (d0 | hp)) & all_ones
        vn = hp & d0 & all_ones
    return len(b) + vp.bit_count() - vn.bit_count()


class EncodedLines:
    """Lines encoded as one array of character codes for vectorised pairwise comparison. Code 0 is used for padding."""

    def __init__(self, lines: Sequence[str]):
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
        is_used = np.zeros(int(code_points.max(initial=0)) + 1, bool)
        is_used[code_points] = True
        self._lines = lines
        lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        # Pad enough to keep the widest window read around any line in bounds.
        padding = 4 * int(lengths.max(initial=0)) + 64
        self._codes = np.pad(
            np.cumsum(is_used, dtype=np.min_scalar_type(is_used.sum()))[code_points],
            padding,
        )
        self._code_bits = max(int(is_used.sum()).bit_length(), 1)
        self._spans = np.array([padding + lengths_to_offsets(lengths)[:-1], lengths])

    def similar(
        self, a: np.ndarray, b: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        """Evaluate ``similar`` for each pair of line indices.

        An alignment with ``k`` edits stays within ``k + 1`` diagonals of the DP matrix, so only that band is computed.
        Two cheaper bounds resolve most pairs first: piecewise alignment gives an upper bound on the distance, and
        truncating both lines by the same amount gives a lower bound.
        """
        spans_a = self._spans[:, a]
        spans_b = self._spans[:, b]
        max_edits = np.floor(
            (1 - min_similarity) * np.maximum(spans_a[1], spans_b[1]) + 1e-9
        ).astype(np.int64)
        len_diff = np.abs(spans_a[1] - spans_b[1])
        self._trim_common_ends(spans_a, spans_b)
        min_len = np.minimum(spans_a[1], spans_b[1])
        is_similar = min_len + len_diff <= max_edits
        pending = ~is_similar & (len_diff <= max_edits)

        mask = pending & (min_len > _VERY_LONG)
        is_similar[mask] = self._piecewise(a[mask], b[mask]) <= max_edits[mask]
        trim = np.outer(
            [0, 1],
            min_len
            - (_CHARACTERS_PER_EDIT * (max_edits + 4)).astype(np.int64)
            + len_diff,
        )
        mask = pending & ~is_similar & (3 * trim[1] > min_len)
        pending[mask] = (
            self._distances(
                (spans_a - trim)[:, mask], (spans_b - trim)[:, mask], max_edits[mask]
            )
            <= max_edits[mask]
        )
        mask = pending & (min_len > _LONG) & (min_len <= _VERY_LONG)
        is_similar[mask] = self._piecewise(a[mask], b[mask]) <= max_edits[mask]
        pending &= ~is_similar
        is_similar[pending] = (
            self._distances(
                spans_a[:, pending], spans_b[:, pending], max_edits[pending]
            )
            <= max_edits[pending]
        )
        return is_similar

    def _trim_common_ends(self, spans_a: np.ndarray, spans_b: np.ndarray) -> None:
        """Trim each pair's common prefix and suffix from the spans in place. This preserves the edit distance."""
        for from_end in (False, True):
            pairs, size = np.arange(spans_a.shape[1]), 16
            while len(pairs):
                windows, still_matching = sliding_window_view(self._codes, size), []
                for batch in np.array_split(
                    pairs, len(pairs) * size // _CHARACTERS_AT_ONCE + 1
                ):
                    x, y = (
                        windows[spans[0, batch] + from_end * (spans[1, batch] - size)]
                        for spans in (spans_a, spans_b)
                    )
                    mismatches = np.ones((len(batch), size + 1), bool)
                    mismatches[:, :-1] = (x != y)[:, :: -1 if from_end else 1]
                    common_len = np.minimum.reduce(
                        [
                            mismatches.argmax(axis=1),
                            spans_a[1, batch],
                            spans_b[1, batch],
                        ]
                    )
                    for spans in (spans_a, spans_b):
                        spans[0, batch] += 0 if from_end else common_len
                        spans[1, batch] -= common_len
                    still_matching.append(batch[common_len == size])
                pairs, size = np.concatenate(still_matching), 2 * size

    def _piecewise(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pairs = enumerate(zip(a.tolist(), b.tolist(), strict=True))
        segments = [
            (pair, *seg)
            for pair, (i, j) in pairs
            for seg in _find_differing_segments(self._lines[i], self._lines[j])
        ]
        (pair,), spans_a, spans_b = np.split(
            np.array(segments, np.int64).reshape(-1, 5).T, [1, 3]
        )
        spans_a[0] += self._spans[0, a[pair]]
        spans_b[0] += self._spans[0, b[pair]]
        costs = np.maximum(spans_a[1], spans_b[1])
        max_edits = np.abs(spans_a[1] - spans_b[1]) + _DRIFT
        is_short = costs <= _LONGEST_PIECE
        costs[is_short] = self._distances(
            spans_a[:, is_short], spans_b[:, is_short], max_edits[is_short]
        )
        return np.bincount(pair, costs, len(a))

    def _distances(
        self, a: np.ndarray, b: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return edit distances between (start, length) spans: exact up to ``max_edits``, upper bounds beyond it."""
        longer, shorter = np.where(a[1] >= b[1], [a, b], [b, a])
        lengths = shorter[1]
        distances = np.empty(len(max_edits), np.int64)
        widths = -(-(np.maximum(max_edits, np.frexp(lengths)[1] + 1) + 2) // 8) * 8
        pending = np.ones(len(max_edits), bool)
        for batch in _group_pairs_by_size(lengths, widths):
            distances[batch] = self._side_by_side(
                longer[:, batch], shorter[:, batch], int(widths[batch].max()) - 1
            )
            pending[batch] = False
        for batch in _batch_pairs_by_shape(np.flatnonzero(pending), lengths, widths):
            distances[batch] = self._in_band(
                longer[:, batch], shorter[:, batch], int(widths[batch].max())
            )
        return distances

    def _side_by_side(
        self, longer: np.ndarray, shorter: np.ndarray, width: int
    ) -> np.ndarray:
        """Compute edit distances within ``width`` diagonals, bit-sliced with one bit of each word per pair.

        This is efficient for hundreds of pairs or more. Each row of the DP matrix stores its latest vertical delta and
        each column its latest horizontal delta. Cells on an antidiagonal are independent and are computed together.
        """
        len_diff = longer[1] - shorter[1]
        n_columns = int(shorter[1].max())
        n_upper = (width - len_diff) // 2
        n_rows = n_columns + width - 1
        rows = _bit_planes(self._padded(longer, n_upper, n_rows), self._code_bits)
        columns = _bit_planes(
            self._padded(shorter, np.zeros_like(n_upper), n_columns)[:, ::-1],
            self._code_bits,
        )
        row_vn = np.packbits(np.arange(n_rows)[:, None] < n_upper, axis=1)
        col_hn = np.zeros_like(columns[0])
        row_vp, col_hp = ~row_vn, ~col_hn
        for antidiag in range(n_rows + n_columns - 1):
            start = max((antidiag - width) // 2 + 1, 0)
            end = min(antidiag // 2 + 1, n_columns)
            i = slice(antidiag - end + 1, antidiag - start + 1)
            j = slice(n_columns - end, n_columns - start)
            vp = row_vp[i]
            vn = row_vn[i]
            hp = col_hp[j]
            hn = col_hn[j]
            d0 = ~np.bitwise_or.reduce(rows[:, i] ^ columns[:, j]) | vn | hn
            deltas = hn | ~(d0 | hp), d0 & hp, vn | ~(d0 | vp), d0 & vp
            vp[:], vn[:], hp[:], hn[:] = deltas

        def unpack_deltas(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
            return np.subtract(
                *np.unpackbits([positive, negative], axis=2, count=len(n_upper)).view(
                    np.int8
                )
            )

        # Sum deltas from the origin down to the lowest diagonal, along it to the last column, and up to the final cell.
        overshoot = unpack_deltas(row_vp[n_columns:], row_vn[n_columns:]) * (
            np.arange(width - 1)[:, None] >= n_upper + len_diff
        )
        return (
            n_rows
            - n_upper
            + unpack_deltas(col_hp, col_hn).sum(axis=0)
            - overshoot.sum(axis=0)
        )

    def _in_band(
        self, longer: np.ndarray, shorter: np.ndarray, width: int
    ) -> np.ndarray:
        """Compute edit distances with Hyyro's (2003) banded variant of Myers' algorithm.

        Pairs are packed into shared bit vectors, ``width`` bits each. The highest is a guard bit that stops carries
        into the next pair. The distance is read along the diagonal that ends in the DP matrix's final cell, where
        padding matches padding at no cost.
        """
        len_diff = longer[1] - shorter[1]
        n_columns = int(shorter[1].max())
        n_upper = (width - 1 - len_diff) // 2
        bits = np.tile(np.arange(width), (len(len_diff), 1))
        rows = sliding_window_view(
            self._padded(longer, n_upper, n_columns + width), width, axis=1
        ).swapaxes(0, 1)
        columns = self._padded(shorter, np.zeros_like(n_upper), n_columns).T[:, :, None]
        masks = (
            bits < width - 1,
            bits == width - 1,
            bits < n_upper[:, None],
            bits == (n_upper + len_diff)[:, None],
        )
        band, guards, vn, final_diag = (
            int.from_bytes(np.packbits(m, bitorder="little"), "little") for m in masks
        )
        vp = band ^ vn
        zero_counts = 0
        step = _CELLS_AT_ONCE // bits.size + 1
        for start in range(0, n_columns, step):
            block = slice(start, min(start + step, n_columns))
            equal = np.equal(rows[block], columns[block], order="C")
            for packed in (
                np.packbits(equal, bitorder="little")
                .view(f"V{bits.size // 8}")
                .tolist()
            ):
                match = int.from_bytes(packed, "little") | vn
                d0 = (((match & vp) + vp ^ vp) | match) & band
                hp = vn | band ^ (d0 | vp)
                shifted_d0 = d0 >> 1 & band
                vp = vp & d0 | band ^ (shifted_d0 | hp)
                vn = shifted_d0 & hp
                zero_counts += (d0 & final_diag) + band & guards
        counts = np.frombuffer(
            (zero_counts >> width - 1).to_bytes(bits.size // 8, "little"), np.uint8
        )
        counts = counts.reshape(len(len_diff), -1)[:, :4]
        return len_diff + n_columns - counts @ 256 ** np.arange(counts.shape[1])

    def _padded(
        self, spans: np.ndarray, left_padding: np.ndarray, size: int
    ) -> np.ndarray:
        padded = sliding_window_view(self._codes, size)[spans[0] - left_padding]
        prefix_masks = sliding_window_view(np.arange(2 * size) < size, size)[::-1]
        padded *= (
            prefix_masks[np.minimum(left_padding + spans[1], size)]
            ^ prefix_masks[left_padding]
        )
        return padded


def _bit_planes(codes: np.ndarray, n_bits: int) -> np.ndarray:
    """Convert one row of codes per pair into bit planes, indexed by bit and position and packed across pairs."""
    transposed = codes.T.copy()
    return np.array(
        [np.packbits(transposed & 1 << bit, axis=1) for bit in range(n_bits)]
    )


def _group_pairs_by_size(
    lengths: np.ndarray, widths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of pairs with similar length and band width, skipping groups too small for bit slicing."""
    buckets = [np.floor(np.log2(sizes + 16) * 1.5) for sizes in (lengths, widths)]
    order = np.lexsort((lengths, *buckets))
    for pairs in np.split(
        order, run_offsets(*(bucket[order] for bucket in buckets))[1:-1]
    ):
        n_diagonals = widths[pairs].sum()
        n_batches = (
            max(
                n_diagonals // _LARGEST_CROWD,
                lengths[pairs].sum() // _CHARACTERS_AT_ONCE,
            )
            + 1
        )
        if n_diagonals >= _CROWD and len(pairs) >= 8 * n_batches:
            yield from np.array_split(pairs, n_batches)


def _batch_pairs_by_shape(
    pairs: np.ndarray, lengths: np.ndarray, widths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the given pairs in batches of similar length and band width to limit padding."""
    order = pairs[np.argsort(lengths[pairs])]
    sorted_lengths = lengths[order]
    bits = lengths_to_offsets(widths[order])
    start = 0
    while start < len(order):
        max_len = 2 * sorted_lengths[start] + 1
        end = min(
            np.searchsorted(sorted_lengths, max_len, "right"),
            np.searchsorted(bits, bits[start] + 4 * _BITS_AT_ONCE),
        )
        pairs = order[start:end][np.argsort(-widths[order[start:end]])]
        while len(pairs):
            batch_widths = widths[
                pairs[
                    : max(
                        min(
                            _BITS_AT_ONCE // widths[pairs[0]],
                            _CHARACTERS_AT_ONCE // max_len,
                        ),
                        1,
                    )
                ]
            ]
            batch, pairs = np.split(
                pairs,
                [
                    np.searchsorted(
                        np.cumsum(batch_widths[0] - batch_widths), _SPARE_BITS
                    )
                ],
            )
            yield batch
        start = end


def _find_differing_segments(a: str, b: str) -> Iterator[tuple[int, int, int, int]]:
    """Split both lines at shared anchors and yield ``(start_a, len_a, start_b, len_b)`` for segments that differ."""
    i = j = 0
    for anchor_a in range(_PIECE, len(a) - _ANCHOR, _PIECE):
        expected = j + anchor_a - i
        search_radius = min((anchor_a - i) // 2, _LONGEST_PIECE)
        anchor_b = b.find(
            a[anchor_a : anchor_a + _ANCHOR],
            expected - search_radius,
            expected + search_radius + _ANCHOR,
        )
        if anchor_b >= 0:
            if a[i:anchor_a] != b[j:anchor_b]:
                yield i, anchor_a - i, j, anchor_b - j
            i, j = anchor_a, anchor_b
    if a[i:] != b[j:]:
        yield i, len(a) - i, j, len(b) - j
