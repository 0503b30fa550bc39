"""64-bit SimHash fingerprints and near-duplicate search by Hamming distance.

A mask scheme generates bit masks such that two near-duplicate fingerprints match on all bits of at least one mask.
Fingerprints are then self-joined on the masked bits. Oversized buckets are split recursively by applying the scheme
to the unmasked bits, so no bucket is truncated or dropped and no task runs an all-pairs comparison on a skewed bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.arrays import mix64, reduce_rows, run_offsets
from weirwatch.llm.components import find_component_roots
from weirwatch.llm.frames import materialize
from weirwatch.runtime import create_small_dataframe

BUCKET_SIZE = 1024
MaskScheme = Callable[[Sequence[int], int], list[int]]


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each row of unsigned hashes as a signed 64-bit integer. Ties give a zero bit."""
    # Count eight bit positions at once, one per byte lane. Chunks hold at most 255 hashes so no lane overflows.
    chunk_starts = np.union1d(
        offsets[offsets < len(hashes)], np.arange(0, len(hashes), 255)
    )
    counts = np.empty((len(chunk_starts), 8, 8), np.uint8)
    lanes = np.empty_like(hashes)
    for shift in range(8):
        np.right_shift(hashes, np.uint64(shift), out=lanes)
        lanes &= np.uint64(0x0101010101010101)
        counts[:, :, shift] = (
            np.add.reduceat(lanes, chunk_starts)
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
    totals = reduce_rows(
        np.add, counts.reshape(-1, 64), np.searchsorted(chunk_starts, offsets)
    )
    return (
        np.packbits(2 * totals > np.diff(offsets)[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def pigeonhole_blocks(bits: Sequence[int], max_distance: int) -> list[int]:
    """Return masks for ``max_distance + 1`` disjoint blocks. Near duplicates match exactly on at least one block."""
    return [sum(block) for block in _split_bits(bits, max_distance + 1)]


def deletion_variants(bits: Sequence[int], max_distance: int) -> list[int]:
    """Return masks for all single-bit deletions of ``max_distance // 2 + 1`` segments.

    Near duplicates differ by at most one bit in some segment, so they match on the variant that omits that bit.
    """
    return [
        sum(segment) - wildcard
        for segment in _split_bits(bits, max_distance // 2 + 1)
        for wildcard in segment
    ]


def _split_bits(bits: Sequence[int], n: int) -> list[Sequence[int]]:
    return [bits[i * len(bits) // n : (i + 1) * len(bits) // n] for i in range(n)]


def group_near_fingerprints(
    fingerprints: DataFrame,
    scheme: MaskScheme,
    max_distance: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group a column of distinct fingerprints such that any two within ``max_distance`` share a group.

    Returns one row per ``group`` and member ``fingerprint``, with one member as ``root``. Each group is connected by
    verified matches and has between two and ``bucket_size`` members. Groups may overlap and rows may be duplicated.
    """
    if not 0 <= max_distance <= 12:
        raise ValueError(f"max_distance must lie in 0..12, not {max_distance}")
    # A bucket can only be split while it has more than max_distance unmasked bits.
    entries = _build_index(
        fingerprints.toDF("fingerprint"),
        scheme,
        max_distance,
        max(bucket_size, 4 << max_distance),
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [carryover, [batch["mask"].to_numpy(), batch["fingerprint"].to_numpy()]]
            )
            complete_buckets, carryover = np.hsplit(
                rows, [run_offsets(rows[0], rows[0] & rows[1])[-2]]
            )
            yield _join_buckets(*complete_buckets, max_distance)
        yield _join_buckets(*carryover, max_distance)

    bucket_keys = [F.col("fingerprint").bitwiseAND(F.col("mask")), F.col("mask")]
    sorted_entries = entries.repartition(*bucket_keys).sortWithinPartitions(
        *bucket_keys
    )
    return sorted_entries.mapInArrow(
        join_partition, "group bigint, fingerprint bigint, root bigint"
    )


def _build_index(
    fingerprints: DataFrame, scheme: MaskScheme, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return ``(mask, fingerprint)`` entries, with at most ``bucket_size`` sharing the same mask and masked bits."""
    all_bits = [*(1 << position for position in range(63)), -(1 << 63)]

    def refine_mask(mask: int) -> list[int]:
        return [
            mask | submask
            for submask in scheme(
                [bit for bit in all_bits if not bit & mask], max_distance
            )
        ]

    initial_masks = F.from_json(F.lit(str(refine_mask(0))), "array<bigint>")
    entries = fingerprints.select(F.explode(initial_masks).alias("mask"), "fingerprint")
    finished = []
    while True:
        entries = entries.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = materialize(
            entries.groupBy("mask", "bits").count().filter(F.col("count") > bucket_size)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, entries).select(
                "mask", "fingerprint"
            )
        finished.append(entries.join(oversized, ["mask", "bits"], "left_anti"))
        pending = materialize(entries.join(oversized, ["mask", "bits"], "left_semi"))
        # Safe to collect: the scheme bounds the number of masks regardless of the number of fingerprints.
        splits = [
            (mask, refine_mask(mask))
            for (mask,) in oversized.select("mask").distinct().collect()
        ]
        splits = F.broadcast(
            create_small_dataframe(
                fingerprints.sparkSession, splits, "mask bigint, finer array<bigint>"
            )
        )
        entries = (
            pending.join(splits, "mask")
            .select(F.explode("finer").alias("mask"), "fingerprint")
            .distinct()
        )


def _join_buckets(
    masks: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Self-join sorted entries within each bucket, verify the Hamming distance, and return connected components."""
    bucket_offsets = run_offsets(masks, masks & fingerprints)
    unsigned = fingerprints.astype(np.uint64)
    left = np.arange(len(masks))
    bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    edges, step = [np.empty((2, 0), np.intp)], 1
    while len(left := left[left + step < bucket_ends[left]]):
        matches = left[
            np.bitwise_count(unsigned[left] ^ unsigned[left + step]) <= max_distance
        ]
        edges.append([matches, matches + step])
        step += 1
    edges = np.hstack(edges)
    members = np.unique(edges)
    roots = find_component_roots(len(masks), *edges)[members]
    # Derive the group ID from its members so a group found in several buckets gets the same ID.
    group_ids = np.zeros(len(masks), np.int64)
    np.bitwise_xor.at(group_ids, roots, mix64(unsigned[members]).view(np.int64))
    return pa.record_batch(
        {
            "group": group_ids[roots],
            "fingerprint": fingerprints[members],
            "root": fingerprints[roots],
        }
    )
