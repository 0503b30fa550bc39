"""Count aggregation, backoff weights and lookups for one shard of a Katz model's n-gram table.

An n-gram is a pair of ids: its context (an n-gram of the next lower order) and its last word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from weirwatch.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    reduce_rows,
    run_offsets,
    sort_by_key_in_place,
)
from weirwatch.llm.parcels import pack_columns, unpack

# Unigrams share one empty context and are identified by a word hash of this many bits.
HASH_BITS = 63
_WORD_ID_BITS = 38
# Column indices in a payload from Block.tallies. A lookup request has only the first three.
_CONTEXTS, _LENGTHS, _WORDS, _TOTALS, _COUNTS, _LOWER_DENOMINATORS, _LOWER_COUNTS = (
    range(7)
)


@dataclass(frozen=True)
class OrderMetadata:
    """Metadata that every task needs for the n-gram table of one order. Its size is independent of the corpus.

    ``discounts[c]`` is the discount factor for count ``c``; the last entry applies to all higher counts. The n-gram in
    row ``r`` of shard ``s`` has the id ``s * stride + r``.
    """

    order: int
    n_shards: int
    train_tokens: int
    min_count: int
    discounts: tuple[float, ...] = (1.0,)
    stride: int = 1

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.discounts, counts, mode="clip")

    def homes(
        self, contexts: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's primary shard and the number of shards it spans to fill at most a quarter of each."""
        spans = np.clip(
            np.ceil(totals * (4 * self.n_shards / max(self.train_tokens, 1))),
            1,
            self.n_shards,
        )
        return (mix64(contexts) % np.uint64(self.n_shards)).astype(
            np.int64
        ), spans.astype(np.int64)


def good_turing_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Compute Katz discount factors from the number of n-grams that occur 1 to ``k + 1`` times.

    Counts above ``k`` are not discounted. If sparse data makes a factor undefined or puts it outside (0, 1), an absolute
    discount of 0.5 is used instead.
    """
    n = np.array(count_of_counts, float)
    counts = np.arange(1, len(n))
    with np.errstate(all="ignore"):
        correction = len(n) * n[-1] / n[0]
        factors = ((counts + 1) * n[1:] / (counts * n[:-1]) - correction) / (
            1 - correction
        )
    return (
        1.0,
        *np.where(
            (factors > 0) & (factors < 1) & (correction < 1), factors, 1 - 0.5 / counts
        ).tolist(),
        1.0,
    )


class Shard(NamedTuple):
    """One partition of the n-gram table, sorted by context and word.

    ``totals`` and ``lengths`` hold each context's total count and its number of ``words``. ``covered`` is the lower-order
    probability mass of a context's words in this shard. ``weighted`` lists every context assigned to this shard, even if
    its words are stored in others, and is aligned with ``denominators`` and ``backoffs``.
    """

    contexts: np.ndarray
    totals: np.ndarray
    lengths: np.ndarray
    covered: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    weighted: np.ndarray
    denominators: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def read(cls, payload: bytes | None = None) -> Shard:
        return cls(*unpack(payload)) if payload else cls(*[np.zeros(0, np.int64)] * 9)

    def parcel(self) -> bytes:
        return pack_columns(*self)

    @classmethod
    def tally(
        cls,
        payloads: Sequence[bytes],
        metadata: OrderMetadata,
        lower_metadata: OrderMetadata | None,
    ) -> tuple[Shard, np.ndarray, list[bytes]]:
        """Aggregate per-block counts into a shard, unpacking one column at a time.

        Returns the shard, all counts including those below ``min_count``, and the ``locate`` result for each payload.
        """

        def read_column(index: int) -> np.ndarray:
            return np.concatenate(
                [unpack(payload, slice(index, index + 1))[0] for payload in payloads]
            )

        contexts, ranks = _unique_with_inverse(read_column(_CONTEXTS))
        source_rows = np.empty(len(contexts), np.int32)
        source_rows[ranks] = np.arange(len(ranks), dtype=np.int32)
        keys = read_column(_WORDS)
        word_bits = int(keys.max(initial=0)).bit_length()
        keys |= np.repeat(ranks.astype(np.int64) << word_bits, read_column(_LENGTHS))
        keys, ngram_indices = _unique_with_inverse(keys)
        counts = np.zeros(len(keys), np.int64)
        lower_counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, ngram_indices, read_column(_COUNTS))
        # Take the maximum, because a block that looks up an n-gram without counting it sends zero.
        np.maximum.at(lower_counts, ngram_indices, read_column(_LOWER_COUNTS))
        is_frequent = counts >= metadata.min_count
        keys = keys[is_frequent]
        lower_counts = lower_counts[is_frequent]
        packed_indices = list(
            _pack_row_indices_per_payload(
                payloads,
                np.where(is_frequent, np.cumsum(is_frequent, dtype=np.int32) - 1, -1)[
                    ngram_indices
                ],
            )
        )
        del ranks, ngram_indices

        offsets = run_offsets(keys >> word_bits)
        context_indices = keys[offsets[:-1]] >> word_bits
        contexts = contexts[context_indices]
        source_rows = source_rows[context_indices]
        lower_mass = np.zeros(len(context_indices))
        if lower_metadata:
            lower_mass = reduce_rows(
                np.add, lower_metadata.discounted(lower_counts), offsets
            )
            lower_mass /= read_column(_LOWER_DENOMINATORS)[source_rows]
        keys &= (1 << word_bits) - 1
        columns = (
            contexts,
            read_column(_TOTALS)[source_rows],
            np.diff(offsets),
            lower_mass,
            keys,
            counts[is_frequent],
        )
        return cls(*columns, *[np.zeros(0, np.int64)] * 3), counts, packed_indices

    def masses(self, metadata: OrderMetadata) -> dict[str, np.ndarray]:
        """Return each context's ``total`` and three partial sums over its words, which are additive across shards."""
        offsets = lengths_to_offsets(self.lengths)
        return {
            "context": self.contexts,
            "total": self.totals,
            "stored": reduce_rows(np.add, self.counts, offsets),
            "freed": reduce_rows(
                np.add, self.counts - metadata.discounted(self.counts), offsets
            ),
            "covered": self.covered.astype(float),
        }

    def with_weights(
        self, metadata: OrderMetadata, salted_masses: dict[str, np.ndarray]
    ) -> Shard:
        """Return the shard with backoff weights that make each context's probabilities sum to one.

        ``salted_masses`` holds the aggregated ``masses`` of contexts that span several shards. If discounting leaves a
        context no mass for unseen words, its denominator is incremented so that no word has zero probability.
        """
        is_unsalted = metadata.homes(self.contexts, self.totals)[1] == 1
        masses = self.masses(metadata)

        def pop_column(name: str) -> np.ndarray:
            return np.concatenate([masses.pop(name)[is_unsalted], salted_masses[name]])

        denominators = pop_column("total")
        backoffs = denominators - pop_column("stored") + pop_column("freed")
        denominators += backoffs == 0
        backoffs[backoffs == 0] = 1.0
        backoffs /= denominators
        backoffs /= 1 - pop_column("covered")
        contexts = pop_column("context")
        order = np.argsort(contexts, kind="stable")
        weights = {
            "weighted": contexts[order],
            "denominators": denominators[order],
            "backoffs": backoffs[order],
        }
        return self._replace(
            totals=np.zeros(0, np.int64), covered=np.zeros(0), **weights
        )

    def locate(self, requests: Iterable[bytes]) -> Iterator[bytes]:
        """Resolve each request's n-grams to packed row indices, which are much smaller and replace the request."""
        keys = np.append(
            (offsets_to_row_indices(lengths_to_offsets(self.lengths)) << _WORD_ID_BITS)
            + self.words,
            -1,
        )
        shard_contexts = np.append(self.contexts, -1)
        for contexts, lengths, words in map(unpack, requests):
            rows = _find_sorted_indices(
                keys,
                (
                    np.repeat(_find_sorted_indices(shard_contexts, contexts), lengths)
                    << _WORD_ID_BITS
                )
                + words,
            )
            yield _pack_row_indices(
                contexts, lengths, np.where(rows < len(self.words), rows, -1)
            )

    def answers(
        self, packed_indices: Iterable[bytes], with_rows: bool
    ) -> Iterator[bytes]:
        """Yield a response per resolved request: n-gram counts and rows, and context denominators and backoff weights.

        Values the requesting block does not need are omitted. A context missing from this shard has denominator zero.
        """
        weighted_contexts = np.append(self.weighted, -1)
        all_denominators = np.append(self.denominators, 0)
        row_to_weight_index = np.repeat(
            _find_sorted_indices(weighted_contexts, self.contexts).astype(np.int32),
            self.lengths,
        )
        for lengths, missing, rows, unmatched_contexts in map(unpack, packed_indices):
            runs = offsets_to_row_indices(lengths_to_offsets(lengths))
            found = np.delete(np.arange(len(runs)), missing)
            counts = np.zeros(len(runs), np.int64)
            weight_indices = np.full(len(lengths), -1)
            counts[found], weight_indices[runs[found]] = (
                self.counts[rows],
                row_to_weight_index[rows],
            )
            weight_indices[weight_indices < 0] = _find_sorted_indices(
                weighted_contexts, unmatched_contexts
            )
            denominators = all_denominators[weight_indices]
            needs_backoff = (np.bincount(runs[missing], minlength=len(lengths)) > 0) & (
                denominators > 0
            )
            yield pack_columns(
                counts,
                rows if with_rows else rows[:0],
                denominators,
                self.backoffs[weight_indices[needs_backoff]],
            )


def _pack_row_indices(
    contexts: np.ndarray, lengths: np.ndarray, rows: np.ndarray
) -> bytes:
    """Pack each n-gram's row index, where -1 means missing. Ids are stored only for contexts with no matching row."""
    found = rows >= 0
    is_unmatched = np.ones(len(contexts), bool)
    is_unmatched[offsets_to_row_indices(lengths_to_offsets(lengths))[found]] = False
    return pack_columns(
        lengths, np.flatnonzero(~found), rows[found], contexts[is_unmatched]
    )


def _pack_row_indices_per_payload(
    payloads: Iterable[bytes], rows: np.ndarray
) -> Iterator[bytes]:
    """Split the concatenated row indices by payload and apply ``_pack_row_indices`` to each slice."""
    for payload in payloads:
        contexts, lengths = unpack(payload, slice(_WORDS))
        payload_rows, rows = np.split(rows, [lengths.sum()])
        yield _pack_row_indices(contexts, lengths, payload_rows)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and each input key's index among them. Overwrites ``keys``."""
    order = np.arange(len(keys), dtype=np.int32)
    inverse = np.empty(len(keys), np.int32)
    sort_by_key_in_place(keys, order)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys[is_first], inverse


def _find_sorted_indices(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return each ``wanted`` value's index in a sorted array ending in a sentinel, or the sentinel's index if missing."""
    indices = np.searchsorted(sorted_values[:-1], wanted)
    return np.where(sorted_values[indices] == wanted, indices, len(sorted_values) - 1)
