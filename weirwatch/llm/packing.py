"""Bin-pack tokenised documents into training sequences with little padding and no unnecessary splits.

Chunks of equal length are interchangeable, so packing is planned for the whole corpus from a length histogram, whose
size depends only on the capacity. Spark ranks the chunks of each length, and the rank determines a chunk's placement.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.llm.frames import materialize, task_count
from weirwatch.llm.tokenization import ID_BYTES, id_count
from weirwatch.runtime import create_small_dataframe

CAPACITY = 2048
ROWS_PER_GROUP = 200_000


class Placement(NamedTuple):
    """An assignment of chunks of ``length`` to consecutive sequences, ``per_sequence`` each, starting at ``first_rank``."""

    length: int
    first_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def split_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    ids_col: str = "ids",
    capacity: int = CAPACITY,
) -> DataFrame:
    """Return one row per chunk: document id, zero-based ``piece`` index, ``start`` offset, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split, into full chunks and a remainder. Documents with empty or null ids
    produce no rows. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    n_ids, start = id_count("ids"), F.col("start")
    starts = F.when(n_ids > 0, F.sequence(F.lit(0), n_ids - 1, F.lit(capacity)))
    return docs.select("*", F.posexplode(starts).alias("piece", "start")).select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        F.least(n_ids - start, F.lit(capacity)).alias("length"),
        F.substring(
            "ids", (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
        ).alias("ids"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan the placement of all chunks, given a histogram that maps length to count.

    At most two chunks longer than a third of the capacity fit in a sequence, so those are paired first: the longest
    unpaired chunk opens a sequence and takes the longest other chunk that still fits. Smaller chunks are packed best-fit
    decreasing: longest first, each into the smallest gap that fits it, or into a new sequence.
    """
    remaining = dict(histogram)
    placements = []
    n_sequences = 0
    # Runs of consecutive sequences with equal free space, sorted ascending: (free space, first sequence, count).
    gaps: list[tuple[int, int, int]] = []

    def add_placement(
        length: int, first_sequence: int, n: int, per_sequence: int, free_space: int
    ) -> int:
        placements.append(
            Placement(
                length,
                histogram[length] - remaining[length],
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
        )
        remaining[length] -= n * per_sequence
        return free_space - per_sequence * length

    large_lengths = sorted(
        length for length in remaining if 3 * length > capacity and remaining[length]
    )
    while large_lengths:
        longest = large_lengths[-1]
        n_fitting = min(
            bisect_left(large_lengths, capacity - longest + 1),
            len(large_lengths) - (remaining[longest] == 1),
        )
        pair = [longest, *large_lengths[n_fitting - 1 : n_fitting]]
        n, free_space = (
            min(remaining[length] // pair.count(length) for length in pair),
            capacity,
        )
        for length in pair:
            free_space = add_placement(length, n_sequences, n, 1, free_space)
            if not remaining[length]:
                large_lengths.pop(bisect_left(large_lengths, length))
        insort(gaps, (free_space, n_sequences, n))
        n_sequences += n

    for length in sorted(remaining, reverse=True):
        while remaining[length]:
            best_fit = bisect_left(gaps, (length,))
            if best_fit == len(gaps):
                gaps.append(
                    (
                        capacity,
                        n_sequences,
                        -(-remaining[length] // (capacity // length)),
                    )
                )
                n_sequences += gaps[-1][2]
            free_space, first_sequence, n_available = gaps.pop(best_fit)
            per_sequence = min(free_space // length, remaining[length])
            n = min(n_available, remaining[length] // per_sequence)
            insort(
                gaps,
                (
                    add_placement(length, first_sequence, n, per_sequence, free_space),
                    first_sequence,
                    n,
                ),
            )
            if n < n_available:
                insort(gaps, (free_space, first_sequence + n, n_available - n))
    return placements


def pack_pieces(
    chunks: DataFrame,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "length",
    capacity: int = CAPACITY,
) -> DataFrame:
    """Add each chunk's zero-based ``sequence_id`` and its ``offset`` in that sequence, packing chunks contiguously.

    ``key_cols`` break ties between equal lengths. Duplicate rows and null keys are packed like any others. A chunk whose
    length is null or outside 1 to ``capacity`` gets nulls. Existing ``sequence_id`` and ``offset`` columns are replaced;
    all others pass through.
    """
    length = F.col(length_col).cast("bigint")
    valid_length = F.when(length.between(1, capacity), length).otherwise(0)
    rows = materialize(
        chunks.select(
            F.struct("*").alias("row"),
            F.struct(*key_cols).alias("key"),
            valid_length.alias("length"),
        )
    )
    histogram = dict(
        rows.filter(F.col("length") > 0).groupBy("length").count().collect()
    )
    placements_by_length: dict[int, list[dict]] = {}
    for placement in plan_packing(histogram, capacity):
        placements_by_length.setdefault(placement.length, []).append(
            placement._asdict()
        )
    fields = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_small_dataframe(
        chunks.sparkSession,
        placements_by_length.items(),
        f"length bigint, placements array<struct<{fields}>>",
    )

    # Lengths can be heavily skewed, so rank within salted groups and offset by the row count of the preceding groups.
    n_salts = 16 * task_count(
        rows, max(histogram.values(), default=0), 16 * ROWS_PER_GROUP
    )
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(n_salts)))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    group_offsets = (
        rows.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("earlier"))
    )
    rank = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("length", "salt").orderBy("key"))
        - 1
    )
    assigned = (
        rows.join(group_offsets, ["length", "salt"])
        .withColumn("rank", rank)
        .join(F.broadcast(plan), "length", "left")
        .select(
            "row",
            "rank",
            F.expr(
                "element_at(filter(placements, p -> p.first_rank <= rank), -1) AS p"
            ),
        )
    )
    row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.expr("p.first_sequence + (rank - p.first_rank) div p.per_sequence"),
        )
        .withField(
            "offset",
            F.expr("p.offset + (rank - p.first_rank) % p.per_sequence * p.length"),
        )
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and the ``offsets`` where attention should reset."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", F.col(ids_col).alias("ids")))
    )
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(chunks.alias("parts"))
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )
