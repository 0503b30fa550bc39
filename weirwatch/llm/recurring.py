"""A bitmap of the hashes that occur more than once, so that a self-join need not shuffle rows that meet no other.

It errs in one direction only: a hash that recurs is always marked, and a few that do not are marked with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.arrays import from_binary_array, run_offsets, to_binary_array
from weirwatch.llm.frames import materialize, task_count
from weirwatch.runtime import BROADCAST_BYTES

# The top bits of a hash select its section. Each section of the bitmap is small enough to broadcast.
SECTION_BITS = 3
_HASHES_PER_TASK = 1 << 22


@dataclass(frozen=True)
class DuplicateHashFilter:
    """Bitmap indexed by the top ``place_bits`` bits of a hash, staged in ``pieces`` with one row per ``task``."""

    pieces: DataFrame
    task_bits: int
    place_bits: int

    @classmethod
    def among(
        cls,
        df: DataFrame,
        hash_fn: Callable[[pa.RecordBatch], np.ndarray],
        n_hashes: int,
    ) -> DuplicateHashFilter:
        """Build the filter from the ``n_hashes`` unsigned 64-bit hashes of ``df``. Shuffles four bytes per hash."""
        task_bits = max(
            (task_count(df, n_hashes, _HASHES_PER_TASK) - 1).bit_length(), SECTION_BITS
        )
        place_bits = max(
            min(n_hashes, 8 * BROADCAST_BYTES << SECTION_BITS).bit_length() - 1,
            task_bits + 3,
        )

        def partition_hashes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                hashes = hash_fn(batch) >> 32 - task_bits
                hashes.sort()
                # Two copies are enough to detect a duplicate. Drop the rest so frequent hashes do not cause skew.
                hashes = np.append(hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]])
                offsets = run_offsets(hashes >> 32)
                task_ids = (hashes[offsets[:-1]] >> 32).astype(np.int32)
                yield pa.record_batch(
                    {
                        "task": task_ids,
                        "hashes": to_binary_array(hashes.astype(np.uint32), offsets),
                    }
                )

        def mark_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if buffered := list(filter(len, batches)):
                hashes = np.concatenate(
                    [
                        from_binary_array(batch["hashes"], np.uint32)[0]
                        for batch in buffered
                    ]
                )
                hashes.sort()
                bit_indices = hashes >> 32 + task_bits - place_bits
                mask = np.zeros(1 << place_bits - task_bits, bool)
                mask[bit_indices[1:][hashes[1:] == hashes[:-1]]] = True
                bits = np.packbits(mask, bitorder="little").tobytes()
                n_unmarked = np.count_nonzero(~mask[bit_indices])
                yield pa.record_batch(
                    {
                        "task": buffered[0]["task"][:1],
                        "bits": [bits],
                        "n_unmarked": [n_unmarked],
                    }
                )

        partitioned = df.mapInArrow(
            partition_hashes, "task int, hashes binary"
        ).repartitionById(1 << task_bits, "task")
        return cls(
            materialize(
                partitioned.mapInArrow(
                    mark_duplicates, "task int, bits binary, n_unmarked bigint"
                )
            ),
            task_bits,
            place_bits,
        )

    @property
    def n_bytes(self) -> int:
        return 1 << self.place_bits - 3

    def count_unmarked(self) -> int:
        return self.pieces.agg(F.sum("n_unmarked")).first()[0] or 0

    def bitmap(self, sections: range) -> np.ndarray:
        """Collect the bitmap for ``may_be_duplicate``, covering all, half, a quarter or an eighth of the sections."""
        start_task, end_task = (
            section << self.task_bits - SECTION_BITS
            for section in (sections.start, sections.stop)
        )
        bitmap = np.zeros(
            (end_task - start_task, self.n_bytes >> self.task_bits), np.uint8
        )
        for row in self.pieces.filter(
            F.col("task").between(start_task, end_task - 1)
        ).collect():
            bitmap[row["task"] - start_task] = np.frombuffer(row["bits"], np.uint8)
        return bitmap.ravel()


def may_be_duplicate(
    hashes: np.ndarray, bitmap: np.ndarray, place_bits: int
) -> np.ndarray:
    """Flag possible duplicates. All hashes must fall in the sections of the given ``DuplicateHashFilter.bitmap``."""
    bit_indices = (hashes >> 64 - place_bits).view(np.int64)
    return (
        bitmap.take(bit_indices >> 3 & len(bitmap) - 1)
        >> (bit_indices.astype(np.uint8) & 7)
        & 1
    ).view(bool)
