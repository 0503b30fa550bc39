"""Remove exact and near-duplicate lines, such as menus, footers and notices, across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_binary_array,
    to_list_array,
)
from weirwatch.llm.components import connected_components, find_component_roots
from weirwatch.llm.edit_distance import EncodedLines
from weirwatch.llm.frames import (
    NO_DICTIONARY_OPTIONS,
    document_key,
    coalesce_small_partitions,
    let,
    materialize,
    unique_column_name,
    task_count,
    with_struct_fields,
)
from weirwatch.llm.line_search import (
    SIGNATURES_SCHEMA,
    sketches_match,
    find_candidate_groups,
    stage_band_entries,
    signatures,
    sketch_words,
)
from weirwatch.llm.texts import (
    CharKind,
    TextBatch,
    slice_by_bytes,
    map_texts,
    sanitize_text,
)
from weirwatch.operators.skew import join_lookup
from weirwatch.runtime import release, setting

_N_REPRESENTATIVES = 16
_ROWS_PER_TASK = 40_000
_SORT_FALLBACK_THRESHOLD = 1 << 16
_BYTES_AT_ONCE = 1 << 24
_PAIRS_AT_ONCE = 1 << 21
_SKETCHES_AT_ONCE = 1 << 12
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for near-duplicate line matching.

    Two normalised lines match if their edit similarity is at least ``min_similarity``. Candidate search is tuned for
    0.8, and recall drops at lower thresholds. ``tile_size`` bounds how many lines a task compares at once and does not
    affect results.
    """

    min_similarity: float = 0.8
    tile_size: int = 512


def dedup_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    match: LineMatchConfig = LineMatchConfig(),
) -> DataFrame:
    """Keep only the first occurrence in each connected component of matching lines, and add ``n_removed``.

    Occurrences are ordered by ID (nulls first), then by line number. Lines are split on line feeds and compared in
    lowercase without punctuation or extra spaces. Retained lines are not modified, and lines without a letter or digit
    are always retained. No rows are dropped: null text stays null, and text with all lines removed becomes empty. Rows
    with the same ID and text count as one document and get the same result. An existing ``n_removed`` column is
    overwritten, and all other columns pass through.
    """
    texts = docs.select(
        document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")
    )
    schema = f"array<struct<number int, digest binary, signatures {SIGNATURES_SCHEMA}>>"
    line_signatures = map_texts(
        "text", lambda column: _compute_line_signatures(column, match), schema
    )
    band_entries = stage_band_entries(
        texts.select("doc", F.inline_outer(line_signatures))
        .filter(F.col("number").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc", "number")).alias("first"),
            F.first("signatures").alias("signatures"),
        )
        .select(F.monotonically_increasing_id().alias("line"), "signatures", "first")
    )
    # The signatures are as large as the texts, so release them before shuffling the texts.
    groups = find_candidate_groups(band_entries)
    lines = materialize(
        coalesce_small_partitions(band_entries)
        .filter(F.col("place") == 0)
        .select("line", "first")
    )
    release(band_entries)
    candidates = _fetch_candidates(lines, groups, texts, match)
    clustered = _with_component_labels(
        candidates.select("line", "first"), _cluster_candidates(candidates, match)
    )
    canonical = (
        clustered.groupBy("label").agg(F.min("first").alias("first")).select("first")
    )
    first_occurrences = (
        lines.join(candidates.hint("shuffle_hash"), "line", "left_anti")
        .select("first")
        .union(canonical)
    )
    key_col = unique_column_name(docs, "key")
    line_numbers_col = unique_column_name(docs, "numbers")
    retained_df = (
        first_occurrences.select("first.*")
        .repartition("doc")
        .groupBy("doc")
        .agg(F.collect_list("number"))
    )
    retained_df = _materialize_list_aggregation(
        retained_df.toDF(key_col, line_numbers_col)
    )
    release(lines, groups, candidates)

    def rebuild_text(doc_lines: Column) -> Column:
        canonical_indices = F.coalesce(line_numbers_col, F.array())
        other_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(doc_lines) - 1), canonical_indices
        )
        retained_indices = F.sort_array(
            F.array_union(
                canonical_indices,
                F.filter(other_indices, lambda i: ~doc_lines[i].rlike(_WORD_CHARACTER)),
            )
        )
        return let(
            F.transform(retained_indices, lambda i: doc_lines[i]),
            lambda retained_lines: F.struct(
                F.array_join(retained_lines, "\n").alias(text_col),
                F.coalesce(
                    F.array_size(doc_lines) - F.array_size(retained_lines), F.lit(0)
                ).alias("n_removed"),
            ),
        )

    joined = docs.withColumn(key_col, document_key(id_col, text_col)).join(
        retained_df.hint("shuffle_hash"), key_col, "left"
    )
    return with_struct_fields(joined, let(F.split(text_col, "\n"), rebuild_text)).drop(
        key_col, line_numbers_col
    )


def _materialize_list_aggregation(df: DataFrame) -> DataFrame:
    """Materialize an aggregation that collects a short list per document.

    Raises the threshold at which Spark falls back to sort-based aggregation, which defaults to 128 groups.
    """
    with setting(
        df.sparkSession,
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
        str(_SORT_FALLBACK_THRESHOLD),
    ):
        return materialize(df, **NO_DICTIONARY_OPTIONS)


def _normalise_lines(lowercased: TextBatch) -> TextBatch:
    """Reduce each line to its alphanumeric runs, separated by single spaces."""
    is_alnum = lowercased.kinds() <= CharKind.DIGIT.value
    follows_alnum = np.append(False, is_alnum)
    follows_alnum[lowercased.offsets] = False
    keep_mask = is_alnum | follows_alnum[:-1]
    cleaned = (lowercased.data ^ 0x20) * is_alnum.view(np.uint8) ^ 0x20
    offsets = lowercased.offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), lowercased.offsets
    )
    return TextBatch.of(
        pc.ascii_rtrim(
            to_binary_array(cleaned[keep_mask], offsets).view(pa.string()), " "
        )
    )


def _compute_line_signatures(column: pa.Array, match: LineMatchConfig) -> pa.Array:
    """For each text, return the line number, 128-bit digest and signatures of every line that contains a word."""
    texts = TextBatch.of(pc.utf8_lower(column))
    line_offsets = np.union1d(texts.offsets, np.flatnonzero(texts.data == 0x0A) + 1)
    lines = _normalise_lines(TextBatch(texts.data, line_offsets))
    doc_offsets = np.searchsorted(line_offsets, texts.offsets)
    data = lines.data.tobytes()
    has_words = np.diff(lines.offsets) > 0
    fields = {
        "number": (
            np.arange(len(has_words))
            - np.repeat(doc_offsets[:-1], np.diff(doc_offsets))
        ).astype(np.int32),
        "digest": pa.array(
            [
                xxhash.xxh3_128_digest(data[a:b])
                for a, b in pairwise(lines.offsets.tolist())
            ],
            "binary",
        ),
        "signatures": signatures(
            to_binary_array(lines.data, lines.offsets).view(pa.string()),
            match.min_similarity,
        ),
    }
    line_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(
        line_structs.filter(has_words), lengths_to_offsets(has_words)[doc_offsets]
    )


def _fetch_candidates(
    lines: DataFrame, groups: DataFrame, texts: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Return near-duplicate candidates with their ``text``, one row per line and ``group``.

    Text is fetched only for this small subset of lines. Groups larger than one tile have ``n_slices`` above one.
    """
    slice_counts = groups.groupBy("group").agg(
        F.ceil(F.count("*") / match.tile_size).alias("n_slices")
    )
    memberships = join_lookup(
        groups,
        slice_counts.filter(F.col("n_slices") > 1),
        ["group"],
        spread_by="line",
        how="left",
    )
    member_struct = F.struct(
        "home",
        "group",
        F.coalesce("n_slices", F.lit(1)).alias("n_slices"),
        "line",
        "sketch",
        "first",
    )
    # A document's lines are scattered across partitions, so map-side aggregation would not shrink the shuffle.
    doc_candidates = (
        lines.join(memberships.hint("shuffle_hash"), "line")
        .withColumn("doc", F.col("first.doc"))
        .repartition("doc")
    )
    doc_candidates = doc_candidates.groupBy(F.col("doc").alias("owner")).agg(
        F.collect_list(member_struct).alias("members")
    )
    with_text = let(
        F.split(sanitize_text("text"), "\n"),
        lambda doc_lines: F.transform(
            "members",
            lambda member: member.withField(
                "text", doc_lines[member["first"]["number"]]
            ),
        ),
    )
    # Duplicate documents are colocated after the join, so dropping them needs no extra shuffle.
    fetched = texts.join(
        doc_candidates.hint("shuffle_hash"), F.col("doc") == F.col("owner")
    )
    fetched = fetched.select("owner", with_text.alias("members")).dropDuplicates(
        ["owner"]
    )
    return _materialize_list_aggregation(fetched.select(F.inline("members")))


def _cluster_candidates(candidates: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the connected components of all verified matches.

    Large groups are first compared slice by slice, with the same few group representatives added to every slice. This
    connects large clusters of near duplicates in linear time. Lines still outside the group's largest component are
    then compared with all slices so that no match is missed.
    """
    slice_id = F.pmod(F.xxhash64("line"), "n_slices")
    all_slices = F.sequence(F.lit(0), F.col("n_slices") - 1)
    large_groups = candidates.filter(F.col("n_slices") > 1)
    tiles = candidates.withColumn("tile", slice_id)
    n_candidates = candidates.count()
    if large_groups.isEmpty():
        return connected_components(
            _verify_candidate_pairs(
                tiles.withColumn("label", F.col("line")), n_candidates, match
            )
        )
    representatives = large_groups.groupBy(
        "group", F.pmod(F.xxhash64("sketch"), F.lit(_N_REPRESENTATIVES))
    )
    representatives = representatives.agg(
        F.min_by(F.struct(*large_groups.columns), "line").alias("envoy")
    ).select("envoy.*")
    tiles = tiles.unionByName(representatives.withColumn("tile", F.explode(all_slices)))
    components = connected_components(
        _verify_candidate_pairs(
            tiles.withColumn("label", F.col("line")), n_candidates, match
        )
    )

    large_groups = materialize(_with_component_labels(large_groups, components))
    main_components = large_groups.groupBy("group", "label").count().groupBy("group")
    main_components = main_components.agg(
        F.max_by("label", "count").alias("main"),
        (F.sum("count") - F.max("count")).alias("n_strays"),
    )
    disconnected_groups = large_groups.join(
        materialize(main_components.filter(F.col("n_strays") > 0)), "group"
    )
    n_rows = F.ceil(F.col("n_strays") / match.tile_size)
    tile_row = F.pmod(F.xxhash64("line"), n_rows)
    all_tile_rows = F.sequence(F.lit(0), n_rows - 1)
    row_tiles = F.transform(
        all_slices, lambda column: tile_row * F.col("n_slices") + column
    )
    column_tiles = F.transform(
        all_tile_rows, lambda row: row * F.col("n_slices") + slice_id
    )
    outliers = disconnected_groups.filter(F.col("label") != F.col("main"))
    tiles = outliers.withColumns(
        {"asks": F.lit(True), "answers": F.lit(False)}
    ).withColumn("tile", F.explode(row_tiles))
    targets = disconnected_groups.withColumns(
        {"asks": F.lit(False), "answers": F.lit(True)}
    ).withColumn("tile", F.explode(column_tiles))
    # A null rank sorts the main component before all outliers, so a line only needs to probe the rows before it.
    tiles = tiles.union(targets).withColumn(
        "rank", F.when(F.col("label") != F.col("main"), F.col("line"))
    )
    return connected_components(
        components.union(_verify_candidate_pairs(tiles, tiles.count(), match))
    )


def _with_component_labels(lines: DataFrame, components: DataFrame) -> DataFrame:
    return lines.join(components.toDF("line", "label"), "line", "left").withColumn(
        "label", F.coalesce("label", "line")
    )


def _verify_candidate_pairs(
    tiles: DataFrame, n_rows: int, match: LineMatchConfig
) -> DataFrame:
    """Return edges spanning each tile's components, skipping pairs that share a ``label`` or are already connected.

    Each probe line (``asks``) is paired with every target line (``answers``) of lower ``rank``. Without these columns,
    all lines in a tile are paired. Groups with the same ``home`` overlap, so they are verified together to avoid
    recomputing shared pairs.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield pa.record_batch(
                list(_find_spanning_edges(batch, match)), ["line", "other"]
            )

    if "rank" not in tiles.columns:
        tiles = tiles.withColumns(
            {"asks": F.lit(True), "answers": F.lit(True), "rank": F.col("line")}
        )
    # Set the partition count explicitly: Spark sizes tasks by bytes, which underestimates this CPU-bound work.
    partitioned = tiles.repartition(
        task_count(tiles, n_rows, _ROWS_PER_TASK), "home", "tile"
    )
    sorted_tiles = partitioned.sortWithinPartitions("home", "group", "tile", "rank")
    sorted_tiles = sorted_tiles.select(
        "group", "tile", "line", "label", "asks", "answers", "sketch", "text"
    )
    return sorted_tiles.mapInArrow(verify_partition, "line bigint, other bigint")


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(batch["group"].to_numpy(), batch["tile"].to_numpy())


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows at tile boundaries so that each batch has a bounded number of pairs."""
    buffered = []
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        buffered.append(batch)
        if (
            next_batch is None
            or sum(rows.nbytes for rows in buffered) >= _BYTES_AT_ONCE
        ):
            rows = pa.Table.from_batches(buffered).combine_chunks().to_batches()[0]
            offsets = _tile_offsets(rows)[: None if next_batch is None else -1]
            buffered = [rows[offsets[-1] :]]
            split_points = offsets[
                run_offsets(np.cumsum(np.diff(offsets) ** 2 // 2) // _PAIRS_AT_ONCE)
            ]
            yield from (rows[start:end] for start, end in pairwise(split_points))


def _find_candidate_pairs(batch: pa.RecordBatch) -> np.ndarray:
    """Return the row indices of probe-target pairs that share a tile, differ in label and pass ``sketches_match``."""
    offsets = _tile_offsets(batch)
    labels = batch["label"].to_numpy()
    sketches = sketch_words(from_binary_array(batch["sketch"])[0])
    probes, targets = (
        np.flatnonzero(batch[role].to_numpy(zero_copy_only=False))
        for role in ("asks", "answers")
    )
    target_starts = np.searchsorted(
        targets, offsets[offsets_to_row_indices(offsets)[probes]]
    )
    counts = np.searchsorted(targets, probes) - target_starts
    pairs = [np.empty((2, 0), np.intp)]
    for start, end in pairwise(run_offsets(np.cumsum(counts) // _SKETCHES_AT_ONCE)):
        a = np.repeat(probes[start:end], counts[start:end])
        b = targets[concat_ranges(target_starts[start:end], counts[start:end])]
        is_candidate = sketches_match(
            sketches.take(a, axis=0), sketches.take(b, axis=0)
        ) & (labels[a] != labels[b])
        pairs.append([a[is_candidate], b[is_candidate]])
    return np.hstack(pairs)


def _find_spanning_edges(batch: pa.RecordBatch, match: LineMatchConfig) -> np.ndarray:
    """Return edges that connect the labels of matching lines.

    Each line is compared with one candidate, then with exponentially more per round, so large clusters of near
    duplicates are connected after few comparisons.
    """
    _, first_rows, line_indices = np.unique(
        batch["line"].to_numpy(), return_index=True, return_inverse=True
    )
    pairs = line_indices[_find_candidate_pairs(batch)]
    is_paired = np.bincount(pairs.ravel(), minlength=len(first_rows)) > 0
    pairs = lengths_to_offsets(is_paired)[pairs]
    first_rows = first_rows[is_paired]
    pair_keys = np.sort(pairs.max(axis=0) << 32 | pairs.min(axis=0))
    a, b = np.divmod(pair_keys[run_offsets(pair_keys)[:-1]], 1 << 32)

    texts = batch["text"].take(first_rows)
    chunks = (
        _normalise_lines(TextBatch.of(pc.utf8_lower(texts[row_slice])))
        for row_slice in slice_by_bytes(texts)
    )
    encoded_lines = EncodedLines(
        [
            line.decode()
            for chunk in chunks
            for line in to_binary_array(chunk.data, chunk.offsets).tolist()
        ]
    )
    labels, label_indices = np.unique(
        batch["label"].to_numpy()[first_rows], return_inverse=True
    )
    roots, pairs_per_line = np.arange(len(labels)), 1
    while len(a):
        in_round = np.arange(len(a)) - np.searchsorted(a, a) < pairs_per_line
        matched = np.flatnonzero(in_round)[
            encoded_lines.similar(a[in_round], b[in_round], match.min_similarity)
        ]
        roots = find_component_roots(
            len(labels),
            roots[label_indices[a[matched]]],
            roots[label_indices[b[matched]]],
        )[roots]
        pending = ~in_round & (roots[label_indices[a]] != roots[label_indices[b]])
        a = a[pending]
        b = b[pending]
        pairs_per_line = 4 * pairs_per_line
    return np.array([labels, labels[roots]])[:, labels != labels[roots]]
