"""Process a block of tokenised documents through successive orders of a Katz backoff model.

At each order the block sends its distinct n-grams, in one payload per model shard, and applies the responses. Only the
tokens and responses are persisted; all other state is recomputed whenever the block is read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weirwatch.llm.arrays import (
    mix64,
    lengths_to_offsets,
    reduce_rows,
    run_offsets,
    sort_by_key_in_place,
)
from weirwatch.llm.ngram_shards import HASH_BITS, OrderMetadata
from weirwatch.llm.parcels import pack_columns, unpack
from weirwatch.llm.texts import TextBatch


def tokenise(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token count per text, a dictionary code per token, and the sorted word hashes that the codes index."""
    words = TextBatch.of(pc.ascii_lower(column)).between_spaces()
    codes, vocabulary = words.encoded()
    # The empty string is the end-of-text token.
    word_bytes = [*vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False), b""]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64
    ) >> np.uint64(64 - HASH_BITS)
    hashes, inverse = np.unique(hashes.astype(np.int64), return_inverse=True)
    return (
        np.diff(words.offsets) + 1,
        inverse[np.insert(codes, words.offsets[1:], len(vocabulary))],
        hashes,
    )


@dataclass(frozen=True)
class BlockNgrams:
    """A block's distinct n-grams of one order, sorted by shard, context and word.

    ``codes`` holds the index of the n-gram ending at each token, or -1 if there is none. ``words`` holds word codes.
    ``runs`` holds the offsets of runs with the same shard and context, and ``contexts`` their lower-order codes.
    """

    codes: np.ndarray
    words: np.ndarray
    runs: np.ndarray
    contexts: np.ndarray
    shards: np.ndarray


class Block:
    """A block of tokenised documents and its n-gram state at the last processed order.

    After ``take_in``, ``log_probabilities`` holds each token's log probability under the model up to that order. It is
    only needed for scoring, so it is None unless ``unseen_words`` is given.
    """

    def __init__(
        self,
        lengths: np.ndarray,
        codes: np.ndarray,
        hashes: np.ndarray,
        unseen_words: int | None = None,
    ):
        self.offsets = lengths_to_offsets(lengths)
        self._word_codes = codes.astype(np.int32)
        self._word_ids = hashes
        self.log_probabilities = (
            None
            if unseen_words is None
            else np.full(len(codes), -np.log10(unseen_words))
        )
        # State of the last processed order: a code per token, and an id, count and denominator per code (zeros for -1).
        self._codes = np.full(len(codes), -1, np.int32)
        self._ids = self._counts = self._denominators = np.zeros(1, np.int64)

    def token_counts(self) -> np.ndarray:
        """Return the count of the n-gram ending at each token, at the last processed order."""
        return self._counts[self._codes]

    def requests(self, metadata: OrderMetadata) -> Iterator[tuple[int, bytes]]:
        """Return ``(shard, payload)`` pairs with the n-grams to look up in each shard."""
        return self._parcels(self._grams(metadata))

    def tallies(
        self, metadata: OrderMetadata, is_train_doc: np.ndarray
    ) -> Iterator[tuple[int, bytes]]:
        """Return the ``requests`` payloads, extended with counts from training documents and lower-order statistics."""
        ngrams = self._grams(metadata)
        train_mask = np.repeat(is_train_doc, np.diff(self.offsets))
        if metadata.order > 1:
            train_mask &= (self._counts >= metadata.min_count)[self._codes]
        counts = np.bincount(
            ngrams.codes[train_mask] + 1, minlength=len(ngrams.words) + 1
        )[1:]
        totals = (
            self._counts[ngrams.contexts]
            if metadata.order > 1
            else np.full(len(ngrams.contexts), metadata.train_tokens)
        )
        suffix_codes = np.full(len(counts) + 1, -1, np.int32)
        suffix_codes[ngrams.codes] = self._codes
        run_columns = [totals, self._denominators[suffix_codes[ngrams.runs[:-1]]]]
        return self._parcels(
            ngrams,
            run_columns,
            [counts, self._counts[np.where(counts > 0, suffix_codes[:-1], -1)]],
        )

    def take_in(
        self, metadata: OrderMetadata, responses: Sequence[tuple[int, bytes]]
    ) -> None:
        """Advance to the next order by applying the responses from its shards."""
        ngrams = None if metadata.order == 1 else self._grams(metadata)
        decoded = [unpack(payload) for _, payload in responses]
        shard_offsets = lengths_to_offsets([len(columns[0]) for columns in decoded])
        for (shard, _), columns in zip(responses, decoded, strict=True):
            columns[1] += shard * metadata.stride
        counts, known_ids, denominators, backoffs = map(
            np.concatenate, zip(*decoded, strict=True)
        )
        self._codes, runs = (
            (ngrams.codes, ngrams.runs) if ngrams else (self._word_codes, shard_offsets)
        )
        del decoded, ngrams

        self._ids = np.full(len(counts) + 1, metadata.n_shards * metadata.stride)
        if len(known_ids):
            self._ids[:-1][counts > 0] = known_ids
        self._counts = np.append(counts, 0)
        self._denominators = np.append(np.repeat(denominators, np.diff(runs)), 0)
        del counts, known_ids, denominators
        if self.log_probabilities is not None:
            self._back_off(metadata, runs, backoffs)
        if metadata.order == 1:
            self._word_ids, inverse = np.unique(self._ids, return_inverse=True)
            self._word_codes = inverse.astype(np.int32)[self._codes]

    def _back_off(
        self, metadata: OrderMetadata, runs: np.ndarray, shard_backoffs: np.ndarray
    ) -> None:
        """Apply one step of Katz backoff.

        Seen n-grams get their discounted probability; the rest get the lower-order probability times the backoff weight.
        """
        seen = self._counts > 0
        backoffs = np.ones(len(runs) - 1)
        backoffs[
            ~reduce_rows(np.logical_and, seen[:-1], runs)
            & (self._denominators[runs[:-1]] > 0)
        ] = shard_backoffs
        factors = np.append(np.repeat(backoffs, np.diff(runs)), 1.0)
        np.divide(
            metadata.discounted(self._counts),
            self._denominators,
            out=factors,
            where=seen,
        )
        self.log_probabilities[seen[self._codes]] = 0.0
        self.log_probabilities += np.log10(factors, out=factors)[self._codes]

    def _grams(self, metadata: OrderMetadata) -> BlockNgrams:
        """Return the distinct n-grams that need a lookup.

        An n-gram cannot be more frequent than its lower-order prefix (the context) or suffix. If the context is below
        ``min_count``, no lookup is needed. If the suffix is, only the context's backoff weight is needed, as for an
        unknown word.
        """
        if metadata.order == 1:
            shards = (self._word_ids >> HASH_BITS - 32) * metadata.n_shards >> 32
            runs = run_offsets(shards)
            words = np.arange(len(shards))
            return BlockNgrams(
                self._word_codes,
                words,
                runs,
                np.zeros(len(runs) - 1, np.intp),
                shards[runs[:-1]],
            )

        # A document's first word has the end token as its context, but longer contexts never cross document boundaries.
        contexts = np.roll(self._codes, 1)
        n_words = len(self._word_ids)
        if metadata.order > 2:
            contexts[self.offsets[:-1]] = -1
        is_frequent = self._counts >= metadata.min_count
        word_bits = n_words.bit_length()
        token_indices = np.flatnonzero(is_frequent[contexts])
        keys = contexts[token_indices].astype(np.int64) << word_bits
        keys |= np.where(is_frequent[self._codes], self._word_codes, n_words - 1)[
            token_indices
        ]
        sort_by_key_in_place(keys, token_indices)
        is_first = np.ones(len(keys), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        keys = keys[is_first]

        shards = self._shards(metadata, keys >> word_bits, keys & (1 << word_bits) - 1)
        order = np.argsort(shards, kind="stable")
        ranks = np.empty(len(order), np.int32)
        codes = np.full(len(self._codes), -1, np.int32)
        ranks[order] = np.arange(len(order), dtype=np.int32)
        codes[token_indices] = ranks[np.cumsum(is_first) - 1]
        shards, keys = shards[order], keys[order]
        del token_indices, order, ranks
        contexts = (keys >> word_bits).astype(np.int32)
        words = (keys & (1 << word_bits) - 1).astype(np.int32)
        runs = run_offsets(shards, contexts)
        return BlockNgrams(codes, words, runs, contexts[runs[:-1]], shards[runs[:-1]])

    def _shards(
        self, metadata: OrderMetadata, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Assign each n-gram to its context's primary shard, salting by word if the context spans several shards."""
        primary_shards, spans = metadata.homes(self._ids, self._counts)
        shards = primary_shards.astype(np.min_scalar_type(metadata.n_shards))[contexts]
        salted_indices = np.flatnonzero((spans > 1)[contexts])
        contexts = contexts[salted_indices]
        salts = (mix64(self._word_ids) >> np.uint64(32)).astype(np.int64)[
            words[salted_indices]
        ]
        shards[salted_indices] = (
            primary_shards[contexts] + (salts * spans[contexts] >> 32)
        ) % metadata.n_shards
        return shards

    def _parcels(
        self,
        ngrams: BlockNgrams,
        run_columns: Sequence[np.ndarray] = (),
        ngram_columns: Sequence[np.ndarray] = (),
    ) -> Iterator[tuple[int, bytes]]:
        """Serialize the n-grams into one payload per shard.

        A block with no n-grams yields one empty payload, so that every block gets a response at every order.
        """
        for start, end in list(pairwise(run_offsets(ngrams.shards).tolist())) or [
            (0, 0)
        ]:
            run_slice, ngram_slice = slice(start, end), slice(
                ngrams.runs[start], ngrams.runs[end]
            )
            contexts = self._ids[ngrams.contexts[run_slice]]
            lengths = np.diff(ngrams.runs[start : end + 1])
            extras = [
                column
                for a, b in zip(run_columns, ngram_columns, strict=True)
                for column in (a[run_slice], b[ngram_slice])
            ]
            payload = pack_columns(
                contexts, lengths, self._word_ids[ngrams.words[ngram_slice]], *extras
            )
            yield int(ngrams.shards[start]) if end else 0, payload
