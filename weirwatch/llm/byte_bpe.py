"""Byte-level BPE encoding and decoding from a rank table, implemented with Spark's higher-order functions.

Encoding runs in a single stage with no shuffle. Each task pre-tokenises its texts and emits words only for chunks it
has not seen. Spark applies the BPE merges to those words, and the task assembles each text's ids from the results.

Each task therefore runs two Python workers, each holding its own Arrow batches. On small executors, lower
``spark.sql.execution.arrow.maxBytesPerBatch`` to a few megabytes.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from weirwatch.llm.chunks import MEMORY_BYTES, ChunkTokenCache, ChunkIndexer
from weirwatch.llm.frames import coalesce_small_partitions, let
from weirwatch.llm.texts import slice_by_bytes, sanitize_text
from weirwatch.runtime import share

# Pre-tokenisation pattern assumed by the rank files. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Merging in Spark is quadratic in word length. Longer words, such as a megabyte of one letter, are merged with a heap.
MAX_FOLD_BYTES = 254
_BATCH_BYTES = 4 << 20
_FINISHED = -1

Ranks = Mapping[bytes, int]
Id = TypeVar("Id", int, Column)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its token id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    id_col: str = "doc_id",
    text_col: str = "text",
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Tokenise each document, returning its id and ``ids``, the token ids of its full text without special tokens.

    ``id_bytes`` holds the same ids as little-endian unsigned 32-bit integers, the input format for packing.
    Within a word, the lowest-ranked pair merges first, with ties going to the leftmost. Null and empty texts produce
    no tokens. Duplicate rows and null ids are preserved. Other columns are not read.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"every single byte needs a rank, but {missing[0]} has none")
    shared_ranks = share(
        docs.sparkSession,
        pa.table({"token": list(ranks), "rank": list(ranks.values())}),
    )
    texts_df = coalesce_small_partitions(docs).select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    id_type = texts_df.schema["id"].dataType.simpleString()
    vocab_size = max(ranks.values()) + 1

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexer = ChunkIndexer(memory_bytes)
        find_words = regex.compile(SPLIT_PATTERN).findall
        local_ranks = dict(zip(*shared_ranks.value.to_pydict().values(), strict=True))
        for sub_batch in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], _BATCH_BYTES)
        ):
            chunked = indexer.add(sub_batch["text"])
            words_by_chunk = list(map(find_words, chunked.new))
            words = _initial_token_ids(
                list(map(str.encode, chain.from_iterable(words_by_chunk))), local_ranks
            )
            layout = [
                lengths_to_offsets(list(map(len, words_by_chunk))),
                chunked.numbers,
                chunked.offsets,
            ]
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(
                        sub_batch["id"], np.array([0, len(sub_batch)])
                    ),
                    "n_known": [chunked.n_known],
                    "layout": [
                        [values.astype(np.int32).tobytes() for values in layout]
                    ],
                    "words": to_list_array(words, np.array([0, len(words)])),
                }
            )

    def assemble_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = ChunkTokenCache()
        for doc_ids, n_known, layout, words in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            chunk_offsets, chunk_ids, text_offsets = (
                np.frombuffer(buf.as_buffer(), np.int32) for buf in layout.values
            )
            word_offsets = lengths_to_offsets(words.values.value_lengths())
            cache.extend(
                n_known.as_py(),
                words.values.flatten().to_numpy(),
                word_offsets[chunk_offsets],
            )
            ids, offsets = cache.spell(chunk_ids, text_offsets)
            yield pa.record_batch(
                {
                    "id": doc_ids.values,
                    "ids": to_list_array(ids.view("<i4"), offsets),
                    "id_bytes": to_binary_array(ids, offsets),
                }
            )

    def encode_words(rank_map: Column) -> Column:
        return F.transform(
            "words", lambda word: _apply_merges(word, rank_map, vocab_size)
        )

    batch_schema = f"doc_ids array<{id_type}>, n_known bigint, layout array<binary>, words array<array<int>>"
    return (
        texts_df.mapInArrow(pretokenize, batch_schema)
        .withColumn("words", let(_build_rank_map(ranks, vocab_size), encode_words))
        .mapInArrow(
            assemble_token_ids, f"id {id_type}, ids array<int>, id_bytes binary"
        )
        .withColumnRenamed("id", id_col)
    )


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. A null array returns null; unknown and null ids are skipped.

    The result is binary because a token may hold only part of a character.
    """
    vocab = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        vocab[rank] = token
    # Only strings can be joined in linear time. Casting to string and back preserves the bytes.
    lookup_table = _literal(
        [_encode_base64(entry) for entry in vocab], "array<binary>"
    ).cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(lookup_table, token_id)), ""
    ).cast("binary")


def _initial_token_ids(words: list[bytes], ranks: Ranks) -> pa.Array:
    """Return each word's byte-level ids, or its final ids if it is a single token or exceeds ``MAX_FOLD_BYTES``."""
    final_ids = [
        (
            [ranks[word]]
            if word in ranks
            else merge_by_heap(word, ranks) if len(word) > MAX_FOLD_BYTES else None
        )
        for word in words
    ]
    data, offsets = from_binary_array(pa.array(words, pa.binary()))
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return pc.coalesce(
        pa.array(final_ids, pa.list_(pa.int32())),
        to_list_array(byte_ids[data], offsets),
    )


def _pair_bucket_index(left: Id, right: Id, n_buckets: int) -> Id:
    """Hash a token pair to a bucket. The bucket and left id determine the right id, so the left id is a unique key."""
    return (left * ((2**31 - 1) // n_buckets - 1) + right) % n_buckets


def _build_rank_map(ranks: Ranks, n_buckets: int) -> Column:
    """Build a constant lookup of the rank of each mergeable pair, shifted to leave the low byte free for a position.

    Map lookups in Spark are linear scans, so the entries are bucketed into an array of small maps.
    """
    buckets: list[list[dict]] = [[] for _ in range(n_buckets)]
    for token, rank in ranks.items():
        for left, right in ((token[:i], token[i:]) for i in range(1, len(token))):
            if left in ranks and right in ranks:
                buckets[
                    _pair_bucket_index(ranks[left], ranks[right], n_buckets)
                ].append({"k": ranks[left], "v": rank << 8})
    return F.transform(
        _literal(buckets, "array<array<struct<k int, v int>>>"),
        lambda bucket: F.map_from_entries(bucket),
    )


def _apply_merges(word: Column, rank_map: Column, n_buckets: int) -> Column:
    """Merge the lowest-ranked pair at each step. Once none remain, a leading sentinel short-circuits later steps."""

    def merge_step(ids: Column, _: Column) -> Column:
        def merge_pair(best_pair: Column) -> Column:
            index = best_pair.bitwiseAND(0xFF)
            token_id = F.shiftright(best_pair, 8)
            return F.concat(
                F.slice(ids, 1, index),
                F.array(token_id),
                F.slice(ids, index + 3, MAX_FOLD_BYTES),
            )

        ranks = F.zip_with(
            ids,
            F.slice(ids, 2, MAX_FOLD_BYTES),
            lambda a, b: rank_map[_pair_bucket_index(a, b, n_buckets)][a],
        )
        best_pair = F.array_min(
            F.transform(ranks, lambda rank, position: rank + position)
        )
        finished_ids = F.concat(F.array(F.lit(_FINISHED)), ids)
        return F.when(ids[0] == _FINISHED, ids).otherwise(
            F.coalesce(let(best_pair, merge_pair), finished_ids)
        )

    return F.aggregate(
        word, word, merge_step, lambda ids: F.array_remove(ids, _FINISHED)
    )


def _literal(value: list, schema: str) -> Column:
    """Build a literal from a JSON string that the optimiser constant-folds, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def _encode_base64(token: bytes) -> str:
    return base64.b64encode(token).decode()


def merge_by_heap(word: bytes, ranks: Ranks) -> list[int]:
    """Apply BPE merges with a heap in ``O(n log n)`` time, producing the same ids as the Spark implementation."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Linked list of tokens indexed by start byte: the end offset (0 once merged away) and the previous token's start.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = []

    def push_pair(start: int) -> None:
        if (
            start >= 0
            and ends[start] < size
            and (rank := ranks.get(word[start : ends[ends[start]]])) is not None
        ):
            heapq.heappush(heap, (rank, start, ends[ends[start]]))

    for position in range(size):
        push_pair(position)
    while heap:
        _, start, end = heapq.heappop(heap)
        if ends[start] and ends[ends[start]] == end:
            ends[ends[start]], ends[start], prev_starts[end] = 0, end, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]
