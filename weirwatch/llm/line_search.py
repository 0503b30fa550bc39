"""Find candidate near-duplicate lines by edit distance, using MinHash LSH over character n-grams.

Replacing 20% of a line's words leaves about half of the n-grams in common. Such a pair collides in at least one band
with 99% probability, and more similar pairs almost always do. Single-character edits scattered across a line change
more n-grams for the same edit distance, so those pairs can be missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_binary_array,
    to_list_array,
)
from weirwatch.llm.components import connected_components, find_component_roots
from weirwatch.llm.frames import (
    NO_DICTIONARY_OPTIONS,
    coalesce_small_partitions,
    materialize,
    task_count,
)
from weirwatch.llm.recurring import SECTION_BITS, DuplicateHashFilter, may_be_duplicate
from weirwatch.llm.texts import slice_by_bytes
from weirwatch.operators.skew import join_lookup
from weirwatch.runtime import BROADCAST_BYTES, release, setting, shared_for_now

N_BANDS, BAND_HASHES = 32, 3
# (max line length, n-gram width) per tier. Width grows with length because unrelated long lines share most short n-grams.
GRAM_WIDTHS = ((16, 2), (40, 3), (160, 5), (640, 7), (2560, 9), (math.inf, 14))
SIGNATURES_SCHEMA = "array<struct<tier int, minima binary, sketch binary>>"
_N_HASHES = N_BANDS * BAND_HASHES
_MULTIPLIERS = (
    mix64(np.arange(1, _N_HASHES + 1)).astype(np.uint32) | np.uint32(1)
).tolist()
# Ratios of consecutive multipliers (mod 2**32), so that each product can be computed in place from the previous one.
_RATIOS = np.uint32(
    [
        curr * pow(prev, -1, 1 << 32) % (1 << 32)
        for prev, curr in pairwise([1, *_MULTIPLIERS])
    ]
)
# Expected sketch agreement at 25% n-gram overlap, including chance matches. Below it, lines rarely share a band anyway.
_MIN_AGREEMENT = 0.3
# Chunk sizes in characters, small enough for the hashes to stay in the CPU cache.
_HASHED_AT_ONCE, _MIXED_AT_ONCE = 1 << 17, 1 << 14
_JOINED_AT_ONCE = 1 << 15
_SKETCHES_AT_ONCE = 1 << 12
_BUCKET_ROWS = 100_000
_SMALL_GROUP, _LONGEST_CHAIN = 16, 8192
_LINES_PER_PASS = 50_000
_MAX_PASSES = 1 << SECTION_BITS
_ENTRIES_PER_TASK = 400_000
_BANDED_SCHEMA = "task int, buckets binary, entries array<bigint>, sketches binary"
_MEMBERS_SCHEMA = "group bigint, size bigint, entry bigint, root bigint, sketch binary"

_BucketFilter = Callable[[np.ndarray], np.ndarray]


def signatures(lines: pa.Array, min_similarity: float) -> pa.Array:
    """Compute each line's MinHash signatures for its own length ``tier`` and the tiers of longer lines it could match.

    ``minima`` stores 16 bits of each MinHash, and ``sketch`` stores 4.
    """
    lengths = pc.utf8_length(lines).to_numpy()[:, None]
    limits = np.array([0, *(limit for limit, _ in GRAM_WIDTHS)])
    tier_mask = (lengths <= limits[1:]) & (lengths > min_similarity * limits[:-1])
    rows, tiers = np.nonzero(tier_mask)
    minhashes = np.empty((len(rows), _N_HASHES), np.uint16)
    for tier, (_, width) in enumerate(GRAM_WIDTHS):
        indices = np.flatnonzero(tiers == tier)
        minhashes[indices] = _min_hashes(
            lines.take(rows[indices]), lengths[rows[indices], 0], width
        )
    sketches = (minhashes[:, ::2] << 4 | minhashes[:, 1::2] & 15).astype(np.uint8)
    offsets = np.arange(len(rows) + 1)
    packed = [
        to_binary_array(values.ravel(), offsets * values.shape[1])
        for values in (minhashes, sketches)
    ]
    structs = pa.StructArray.from_arrays(
        [tiers.astype(np.int32), *packed], ["tier", "minima", "sketch"]
    )
    return to_list_array(structs, lengths_to_offsets(tier_mask.sum(axis=1)))


def _min_hashes(lines: pa.Array, lengths: np.ndarray, width: int) -> np.ndarray:
    # Pad each line so that its first and last characters appear in as many n-grams as the others.
    padding = "\0" * (width - 1)
    data, offsets = from_binary_array(pc.binary_join_element_wise(lines, "", padding))
    minhashes = np.empty((_N_HASHES, len(lines)), np.uint32)
    for chunk in slice_by_bytes(lines, _HASHED_AT_ONCE):
        text = padding + str(data[offsets[chunk.start] : offsets[chunk.stop]], "utf-8")
        hashes = _gram_hashes(np.frombuffer(text.encode("utf-32-le"), "<u4"), width)
        starts = lengths_to_offsets(lengths[chunk] + len(padding))[:-1]
        for ratio, minhash_row in zip(_RATIOS, minhashes[:, chunk], strict=True):
            hashes *= ratio
            np.minimum.reduceat(hashes, starts, out=minhash_row)
    return mix64(minhashes).astype(np.uint16).T


def _gram_hashes(code_points: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` code points, by repeated doubling."""
    hashes, size = code_points, 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-size] * np.uint32(pow(_MULTIPLIERS[0], size, 1 << 32))
        doubled += hashes[size:]
        hashes, size = doubled, 2 * size
        if bit == "1":
            hashes = hashes[:-1]
            hashes *= np.uint32(_MULTIPLIERS[0])
            hashes += code_points[size:]
            size += 1
    for start in range(0, len(hashes), _MIXED_AT_ONCE):
        chunk = hashes[start : start + _MIXED_AT_ONCE]
        chunk[:] = mix64(chunk)
    return hashes


def sketch_words(sketches: np.ndarray | bytes) -> np.ndarray:
    """View concatenated sketch bytes as one row of 64-bit words per sketch."""
    return np.frombuffer(sketches, np.uint64).reshape(-1, _N_HASHES // 16)


def sketches_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return whether each pair of ``sketch_words`` rows shares enough MinHashes to justify computing edit distance."""
    diff_bits = a ^ b
    diff_bits |= diff_bits >> np.uint64(2)
    diff_bits |= diff_bits >> np.uint64(1)
    diff_bits &= np.uint64(0x1111111111111111)
    return sum(np.bitwise_count(diff_bits).T) <= (1 - _MIN_AGREEMENT) * _N_HASHES


def stage_band_entries(lines: DataFrame) -> DataFrame:
    """Explode each ``line``'s ``signatures`` into rows and materialize them for ``find_candidate_groups``.

    ``place`` is the signature's zero-based index within its line, and other columns are preserved. The bands are split
    across several columns so that each pass reads only the ones it needs.
    """
    size = 2 * _N_HASHES // _MAX_PASSES
    section_cols = (
        F.substring("own.minima", i * size + 1, size).alias(f"minima_{i}")
        for i in range(_MAX_PASSES)
    )
    other_cols = lines.drop("signatures").columns
    entries = lines.select(
        *other_cols, F.posexplode("signatures").alias("place", "own")
    )
    return materialize(
        entries.select(*other_cols, "place", "own.tier", "own.sketch", *section_cols),
        **NO_DICTIONARY_OPTIONS,
    )


def find_candidate_groups(lines: DataFrame) -> DataFrame:
    """Group lines from ``stage_band_entries`` so that any pair with a common band and matching sketches shares a group.

    Returns one row per ``group`` and ``line``, with its ``sketch``. Groups can overlap, especially those with the same
    ``home``. Large inputs are searched a few bands at a time, so that the shuffle files for all bands never exist at
    once. In that case the bucket keys are scanned first, to avoid shuffling the much larger sketches for singleton
    buckets.
    """
    # Each pass reads so little of each file that startup overhead would dominate with one task per file.
    lines = coalesce_small_partitions(lines)
    n_entries = lines.count() * N_BANDS
    with setting(
        lines.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
    ):
        single_pass = n_entries < _LINES_PER_PASS * N_BANDS
        member_dfs = (
            [_search_bands(lines, range(_MAX_PASSES), n_entries)]
            if single_pass
            else _search_in_passes(lines, n_entries)
        )
    groups = _merge_overlapping_groups(
        coalesce_small_partitions(reduce(DataFrame.union, member_dfs))
    )
    release(*member_dfs)
    return groups


def _entry_and_minima(sections: range) -> list[Column]:
    entry = (F.col("line") * len(GRAM_WIDTHS) + F.col("tier")).alias("entry")
    return [
        entry,
        F.concat(*(f"minima_{section}" for section in sections)).alias("minima"),
    ]


def _search_bands(
    lines: DataFrame,
    sections: range,
    n_entries: int,
    wanted: _BucketFilter | None = None,
) -> DataFrame:
    """Return the group members found in the given ``sections`` of the bands.

    ``n_entries`` is the estimated number of entries in the buckets that pass the ``wanted`` filter.
    """
    bands = np.arange(N_BANDS).reshape(_MAX_PASSES, -1)[sections].ravel()
    entries = lines.select(*_entry_and_minima(sections), "sketch")
    n_tasks = task_count(lines, n_entries, _ENTRIES_PER_TASK)
    banded = entries.mapInArrow(
        partial(_banded, bands=bands, n_tasks=n_tasks, wanted=wanted), _BANDED_SCHEMA
    )
    members = banded.repartitionById(n_tasks, "task").mapInArrow(
        lambda batches: _join_partition_buckets(map(_unnested, batches)),
        _MEMBERS_SCHEMA,
    )
    return materialize(members, **NO_DICTIONARY_OPTIONS)


def _search_in_passes(lines: DataFrame, n_entries: int) -> list[DataFrame]:
    """Run ``_search_bands`` on non-singleton buckets in the fewest passes that each shuffle at most 1/8 of all entries."""
    entries = lines.select(*_entry_and_minima(range(_MAX_PASSES)))
    bands = np.arange(N_BANDS)
    duplicate_filter = DuplicateHashFilter.among(
        entries, lambda batch: _hash_buckets(_assign_buckets(batch, bands)), n_entries
    )
    n_candidates = n_entries - duplicate_filter.count_unmarked()
    member_dfs = []
    n_sections = _MAX_PASSES
    while n_sections > max(
        min(
            n_entries / max(n_candidates, 1),
            _MAX_PASSES * BROADCAST_BYTES / duplicate_filter.n_bytes,
        ),
        1,
    ):
        n_sections //= 2
    for start in range(0, _MAX_PASSES, n_sections):
        sections = range(start, start + n_sections)
        with shared_for_now(
            lines.sparkSession, duplicate_filter.bitmap(sections)
        ) as bitmap:
            bucket_filter = partial(
                _may_be_duplicate_bucket,
                bitmap=bitmap,
                place_bits=duplicate_filter.place_bits,
            )
            member_dfs.append(
                _search_bands(
                    lines,
                    sections,
                    n_candidates * n_sections // _MAX_PASSES,
                    bucket_filter,
                )
            )
    release(duplicate_filter.pieces)
    return member_dfs


def _hash_buckets(buckets: np.ndarray) -> np.ndarray:
    """Hash bucket keys, setting the top ``SECTION_BITS`` to the section that contains each bucket's band."""
    bands = buckets.view(np.uint64) >> 16 * BAND_HASHES & N_BANDS - 1
    return (
        bands // (N_BANDS // _MAX_PASSES) << 64 - SECTION_BITS
        | mix64(buckets) >> SECTION_BITS
    )


def _may_be_duplicate_bucket(
    buckets: np.ndarray, bitmap: Broadcast, place_bits: int
) -> np.ndarray:
    return may_be_duplicate(_hash_buckets(buckets), bitmap.value, place_bits)


def _merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Merge overlapping groups so that a large cluster of near-duplicates is verified only once.

    Each band finds a slightly different subset of such a cluster. In a large corpus, overlaps also link unrelated groups
    into unbounded connected components, where comparing all lines would be quadratic. Within an oversized component,
    only groups with the same ``root`` are merged. Groups are never split.
    """
    large = members.filter(F.col("size") > _SMALL_GROUP)
    components = connected_components(large.select("entry", "root"))
    labelled = (
        large.select("entry", "root", "sketch")
        .distinct()
        .join(components.toDF("entry", "chain"), "entry", "left")
    )
    labelled = labelled.withColumn("chain", F.coalesce("chain", "entry"))
    oversized = (
        components.groupBy(F.col("root").alias("chain"))
        .count()
        .filter(F.col("count") >= _LONGEST_CHAIN)
    )
    group_id = F.when(F.col("count").isNull(), F.col("chain")).otherwise(F.col("root"))
    merged = join_lookup(
        labelled, oversized, ["chain"], spread_by="entry", how="left"
    ).select(group_id, group_id, "entry", "sketch")
    small = members.filter(F.col("size") <= _SMALL_GROUP).select(
        F.col("root").alias("home"), "group", "entry", "sketch"
    )
    line = F.expr(f"entry div {len(GRAM_WIDTHS)}").alias("line")
    groups = materialize(
        small.union(merged).select("home", "group", line, "sketch").distinct()
    )
    release(components)
    return groups


def _assign_buckets(batch: pa.RecordBatch, bands: np.ndarray) -> np.ndarray:
    """Return a bucket key per entry and band, ordered by entry. ``minima`` must start with the MinHashes of ``bands``."""
    keys = np.empty((len(batch), len(bands), BAND_HASHES + 1), np.uint16)
    minhashes = from_binary_array(batch["minima"], np.uint16)[0].reshape(
        len(batch), -1, BAND_HASHES
    )
    for i in range(BAND_HASHES):
        keys[..., i] = minhashes[:, : len(bands), i]
    keys[..., -1] = (
        batch["entry"].to_numpy()[:, None] % len(GRAM_WIDTHS) * N_BANDS + bands
    )
    return keys.view(np.int64).ravel()


def _banded(
    batches: Iterator[pa.RecordBatch],
    bands: np.ndarray,
    n_tasks: int,
    wanted: _BucketFilter | None = None,
) -> Iterator[pa.RecordBatch]:
    """Assign entries to buckets, apply the ``wanted`` filter, and pack each batch into one row per target task.

    Shuffling a separate row for every bucket entry would cost more than the join itself.
    """
    for batch in filter(len, batches):
        entries = batch["entry"].to_numpy()
        sketches = sketch_words(from_binary_array(batch["sketch"])[0])
        buckets = _assign_buckets(batch, bands)
        indices = np.flatnonzero(wanted(buckets)) if wanted else np.arange(len(buckets))
        buckets = buckets[indices]
        tasks = (mix64(buckets) % np.uint64(n_tasks)).astype(
            np.min_scalar_type(n_tasks)
        )
        order = np.argsort(tasks, kind="stable")
        offsets = run_offsets(tasks[order])
        rows = indices[order] // len(bands)
        yield pa.record_batch(
            {
                "task": tasks[order[offsets[:-1]]].astype(np.int32),
                "buckets": to_binary_array(buckets[order], offsets),
                "entries": to_list_array(entries[rows], offsets),
                "sketches": to_binary_array(
                    sketches.take(rows, axis=0).ravel(), offsets * sketches.shape[1]
                ),
            }
        )


def _unnested(banded: pa.RecordBatch) -> pa.RecordBatch:
    words = sketch_words(from_binary_array(banded["sketches"])[0])
    sketches = to_binary_array(
        words.ravel(), np.arange(len(words) + 1) * words.shape[1]
    )
    columns = [
        from_binary_array(banded["buckets"], np.int64)[0],
        banded["entries"].flatten(),
        sketches,
    ]
    return pa.record_batch(columns, ["bucket", "entry", "sketch"])


def _join_partition_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the groups in a partition's buckets. A bucket too large to buffer is streamed out as a single group."""
    buffered, hot_buckets, row_budget = [], {}, _BUCKET_ROWS
    for batch in batches:
        for bucket, size_and_root in hot_buckets.items():
            in_bucket = batch["bucket"].to_numpy() == bucket
            yield _build_members_batch(batch.filter(in_bucket), bucket, *size_and_root)
            batch = batch.filter(~in_bucket)
        buffered.append(batch)
        row_budget -= len(batch)
        if row_budget < 0:
            buckets = np.sort(
                np.concatenate([rows["bucket"].to_numpy() for rows in buffered])
            )
            for bucket in np.unique(
                buckets[_BUCKET_ROWS:][
                    buckets[_BUCKET_ROWS:] == buckets[:-_BUCKET_ROWS]
                ]
            ).tolist():
                rows = _concat_batches(buffered)
                in_bucket = rows["bucket"].to_numpy() == bucket
                hot_buckets[bucket] = (
                    in_bucket.sum(),
                    rows["entry"].to_numpy()[in_bucket].min(),
                )
                yield _build_members_batch(
                    rows.filter(in_bucket), bucket, *hot_buckets[bucket]
                )
                buffered = [rows.filter(~in_bucket)]
            row_budget = max(2 * sum(map(len, buffered)), _BUCKET_ROWS)
    if any(map(len, buffered)):
        rows = _concat_batches(buffered)
        buffered.clear()
        order = np.argsort(rows["bucket"].to_numpy())
        sizes = np.diff(run_offsets(rows["bucket"].to_numpy()[order]))
        order = order[np.repeat(sizes > 1, sizes)]
        offsets = lengths_to_offsets(sizes[sizes > 1])
        for start, end in pairwise(
            offsets[run_offsets(offsets[:-1] // _JOINED_AT_ONCE)]
        ):
            yield _join_buckets(rows.take(order[start:end]))


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _join_buckets(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Find the connected components of entries with matching sketches within each bucket.

    Adjacent entries are compared first, then the first entries of the resulting runs. This connects a large cluster of
    near-duplicates in linear time. Only entries outside a bucket's largest component are then compared exhaustively.
    """
    bucket_offsets = run_offsets(rows["bucket"].to_numpy())
    sketches = sketch_words(from_binary_array(rows["sketch"])[0])
    bucket_indices = offsets_to_row_indices(bucket_offsets)
    roots = np.arange(len(rows))
    in_hot_bucket = np.diff(bucket_offsets)[bucket_indices] > _BUCKET_ROWS
    for step in (1, 1, 2, 3):
        root_indices = np.flatnonzero(roots == np.arange(len(rows)))
        same_bucket = (
            bucket_indices[root_indices[:-step]] == bucket_indices[root_indices[step:]]
        )
        a = root_indices[:-step][same_bucket]
        b = root_indices[step:][same_bucket]
        matches = in_hot_bucket[a] | sketches_match(
            sketches.take(a, axis=0), sketches.take(b, axis=0)
        )
        roots = find_component_roots(len(rows), a[matches], b[matches])[roots]

    order = np.lexsort((roots, np.bincount(roots)[roots], bucket_indices))
    labels = roots[order]
    sketches = sketches[order]
    ends = bucket_offsets[1:][bucket_indices]
    pending = np.flatnonzero(labels != labels[ends - 1])
    edges = [np.empty((2, 0), np.intp)]
    step = 1
    n_edges = 0
    while len(pending := pending[pending + step < ends[pending]]):
        n_steps = max(_SKETCHES_AT_ONCE // len(pending), 1)
        counts = np.minimum(ends[pending] - pending - step, n_steps)
        a = np.repeat(pending, counts)
        b = concat_ranges(pending + step, counts)
        disconnected = labels[a] != labels[b]
        a, b = a[disconnected], b[disconnected]
        matches = np.flatnonzero(
            sketches_match(sketches.take(a, axis=0), sketches.take(b, axis=0))
        )
        edges.append([labels[a[matches]], labels[b[matches]]])
        step = step + n_steps
        n_edges = n_edges + len(matches)
        if n_edges > len(rows):
            roots = find_component_roots(len(rows), *np.hstack(edges))[roots]
            labels = roots[order]
            edges = edges[:1]
            n_edges = 0
    roots = find_component_roots(len(rows), *np.hstack(edges))[roots]

    # Derive the group id from its members, so that a group found in several buckets can be deduplicated.
    entries = rows["entry"].to_numpy()
    group_ids = np.zeros(len(rows), np.int64)
    sizes = np.bincount(roots)[roots]
    np.add.at(group_ids, roots, mix64(entries + 1).view(np.int64))
    min_entries = entries.copy()
    np.minimum.at(min_entries, roots, entries)
    return _build_members_batch(
        rows, group_ids[roots], sizes, min_entries[roots]
    ).filter(sizes > 1)


def _build_members_batch(
    rows: pa.RecordBatch, *group_size_root: np.ndarray | int
) -> pa.RecordBatch:
    group, size, root = (
        np.full(len(rows), values, np.int64) for values in group_size_root
    )
    columns = [group, size, rows["entry"], root, rows["sketch"]]
    return pa.record_batch(columns, ["group", "size", "entry", "root", "sketch"])
