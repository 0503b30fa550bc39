import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.llm.graphs import brute_force_components
from weirwatch.llm import edit_distance, line_dedup, line_search
from weirwatch.llm.arrays import mix64, to_binary_array
from weirwatch.llm.edit_distance import EncodedLines, levenshtein, similar
from weirwatch.llm.line_dedup import LineMatchConfig, dedup_lines
from weirwatch.llm.texts import TextBatch
from weirwatch.runtime import setting


@given(st.text("abcé", max_size=30), st.text("abcé", max_size=30))
@settings(deadline=None, database=None, max_examples=300)
def test_edit_distance_matches_dynamic_programming_reference(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    assert levenshtein(a, b) == row[-1]
    assert similar(a, b, 0.5) == (2 * row[-1] <= max(len(a), len(b)))


def reference_dedup_lines(texts, config):
    doc_lines = [
        (doc, line) for doc, text in enumerate(texts) for line in text.split("\n")
    ]
    lines = [
        " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))
        for _, line in doc_lines
    ]

    def is_duplicate(a, b):
        return (
            lines[a] and lines[b] and similar(lines[a], lines[b], config.min_similarity)
        )

    deduped = [
        entry
        for i, (entry, root) in enumerate(
            zip(doc_lines, brute_force_components(len(lines), is_duplicate))
        )
        if i == root
    ]
    return [
        "\n".join(line for line_doc, line in deduped if line_doc == doc)
        for doc in range(len(texts))
    ]


@pytest.mark.parametrize(
    "match",
    [LineMatchConfig(), LineMatchConfig(tile_size=6)],
    ids=["whole groups", "sliced groups"],
)
def test_dedup_matches_all_pairs_reference(spark, match):
    rng = random.Random(2)
    near_duplicates = [f"{prose(1, 150)} {number}" for number in range(40)]
    # These lines share the same n-grams, but only those of similar length match, so they connect transitively.
    repetitive_lines = [
        "spam " * n for n in (20, 22, 26, 31, 37, 60, 70, 80, 95, 200, 400, 410, 900)
    ]
    lines = [
        *near_duplicates,
        *repetitive_lines,
        *(prose(seed % 50, 12) for seed in range(70)),
    ]
    lines += ["Home | ABOUT", "home - about!", "", "---"] * 4
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    actual = sorted(dedup_lines(documents(spark, texts), match=match).collect())
    assert [row["text"] for row in actual] == reference_dedup_lines(texts, match)
    assert (
        sum(
            line in row["text"].split("\n")
            for row in actual
            for line in near_duplicates
        )
        == 1
    )
    assert sum(row["text"].count("---") for row in actual) == 4


def test_detects_near_duplicates_of_any_length_down_to_min_similarity(spark):
    rng, texts = random.Random(3), []
    for seed in range(240):
        # Synthetic data: a line and a copy with up to a fifth of its words replaced.
        words = prose(seed, rng.choice([5, 8, 15, 30, 60, 120, 500])).split()
        edit_positions = rng.sample(
            range(len(words)), max(len(words) * (seed % 5) // 20, 1)
        )
        edited = [
            prose(1000 * seed + i, 1) if i in edit_positions else word
            for i, word in enumerate(words)
        ]
        texts.append(f"{' '.join(words)}\n{' '.join(edited)}")
    pairs = [
        text
        for text in texts
        if reference_dedup_lines([text], LineMatchConfig()) != [text]
    ]
    false_negatives = [
        row
        for row in dedup_lines(documents(spark, pairs)).collect()
        if row["n_removed"] == 0
    ]
    assert len(pairs) > 150 and len(false_negatives) <= 0.01 * len(pairs)


def test_oversized_bucket_is_kept_as_one_group(monkeypatch):
    monkeypatch.setattr(line_search, "_BUCKET_ROWS", 5)
    sketches = [random.Random(seed).randbytes(48) for seed in [*range(23), 22]]
    rows = pa.record_batch(
        {
            "bucket": [1, *[2] * 20, 3, 3, 3],
            "entry": list(range(24)),
            "sketch": sketches,
        }
    )
    for size in (4, 24):
        actual = pa.Table.from_batches(
            line_search._join_partition_buckets(
                rows[i : i + size] for i in range(0, 24, size)
            )
        ).to_pydict()
        assert dict(zip(actual["entry"], actual["root"])) == dict.fromkeys(
            range(1, 21), 1
        ) | {22: 22, 23: 22}


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "\n".join(prose(seed, 9) for seed in range(1500))
    texts = [
        "a b\r\nc",
        "A, b\nd\nd",
        "A, b\nd\nd",
        "c",
        None,
        "",
        long_text,
        f"{long_text}\nnew\n",
        "e",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, 1, 1, 2, 3, 4, 5, 6, 6])
    )
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    rows = result.orderBy("doc_id", "text").collect()
    assert [(row["text"], row["n_removed"]) for row in rows] == [
        *[
            ("a b\r\nc", 0),
            ("d", 2),
            ("d", 2),
            ("", 1),
            (None, 0),
            ("", 0),
            (long_text, 0),
            ("e", 0),
            ("new\n", 1500),
        ]
    ]
    assert {
        row[name] for row in rows for name in ("key", "numbers", "fields", "a.b")
    } == {"theirs"}
    assert dedup_lines(docs.limit(0)).collect() == []


@pytest.mark.parametrize("least", [0.0, 0.5, 0.8, 0.99, 1.0])
def test_batched_similarity_matches_scalar(least):
    rng, lines = random.Random(4), ["", "\0", "".join(map(chr, range(0x4E00, 0x4F40)))]
    for length in (1, 4, 9, 35, 80, 330, 700):
        # Synthetic data: random strings, rotated, truncated and mutated by up to a third.
        line = "".join(rng.choices("abcé ", k=length))
        for n in (0, length // 11, length // 9, length // 5, length // 3):
            mutated = "".join(
                "x" if rng.randrange(length) < n else char for char in line
            )
            lines += [line[n:] + line[:n], line[n:], mutated]
    a, b = np.triu_indices(len(lines))
    assert EncodedLines(lines).similar(a, b, least).tolist() == [
        similar(lines[i], lines[j], least) for i, j in zip(a, b)
    ]


def test_long_chain_of_overlapping_groups_is_not_merged(spark, monkeypatch):
    monkeypatch.setattr(line_search, "_LONGEST_CHAIN", 100)
    chain = [range(start, start + 20) for start in range(0, 380, 19)]
    nested = [range(1000, 1200), range(1000, 1210)]
    short_chain = [range(2000, 2020), range(2019, 2039)]
    step = len(line_search.GRAM_WIDTHS)
    rows = [
        (-n, len(ids), i * step, ids[0] * step, b"")
        for n, ids in enumerate(chain + nested + short_chain)
        for i in ids
    ]
    members = spark.createDataFrame(
        rows, "group long, size long, entry long, root long, sketch binary"
    )
    groups = (
        line_search._merge_overlapping_groups(members)
        .groupBy("group")
        .agg({"line": "collect_list"})
        .collect()
    )
    assert sorted(sorted(ids) for _, ids in groups) == [
        list(ids) for ids in (*chain, nested[1], range(2000, 2039))
    ]


def test_bands_are_packed_into_one_row_per_task_and_duplicates_still_join():
    lines = [prose(seed, 40) for seed in range(200)]
    signatures = line_search.signatures(pa.array(lines + lines[:30]), 1.0).flatten()
    entries = (
        np.arange(230) * len(line_search.GRAM_WIDTHS)
        + signatures.field("tier").to_numpy()
    )
    batch = pa.record_batch(
        {
            "entry": entries,
            "minima": signatures.field("minima"),
            "sketch": signatures.field("sketch"),
        }
    )
    (banded,) = line_search._banded([batch], np.arange(4), n_tasks=3)
    assert (
        banded["task"].to_pylist() == [0, 1, 2]
        and len(banded["entries"].flatten()) == 4 * 230
    )
    joined = [
        rows
        for task in range(3)
        for rows in line_search._join_partition_buckets(
            [line_search._unnested(banded[task : task + 1])]
        )
    ]
    edges = [
        (row["root"], row["entry"])
        for rows in joined
        for row in rows.to_pylist()
        if row["root"] != row["entry"]
    ]
    assert sorted(edges) == sorted(4 * list(zip(entries[:30], entries[200:])))


def test_bands_are_staged_in_one_column_per_pass(spark):
    signatures = line_search.signatures(
        pa.array([prose(1, 60)[:length] for length in (5, 38, 100)]), 0.8
    )
    entries = line_search.stage_band_entries(
        spark.createDataFrame(pa.table({"line": [0, 1, 2], "signatures": signatures}))
    )
    band_cols = [name for name in entries.columns if name.startswith("minima")]
    rows = entries.orderBy("line", "place").collect()
    assert len(band_cols) == line_search._MAX_PASSES and [
        row["place"] for row in rows
    ] == [0, 0, 1, 0]
    assert [
        b"".join(row[name] for name in band_cols) for row in rows
    ] == signatures.flatten().field("minima").to_pylist()


def test_band_pass_coalesces_small_files_into_fewer_tasks(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    n_tasks = spark.sparkContext.accumulator(0)
    banded = line_search._banded

    def banded_spy(batches, **kwargs):
        n_tasks.add(1)
        return banded(batches, **kwargs)

    monkeypatch.setattr(line_search, "_banded", banded_spy)
    signatures = line_search.signatures(
        pa.array([prose(seed % 12, 40) for seed in range(24)]), 1.0
    )
    lines = spark.createDataFrame(
        pa.table({"line": range(24), "signatures": signatures})
    ).repartition(12)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        members = line_search.find_candidate_groups(
            line_search.stage_band_entries(lines)
        )
    groups = members.groupBy("group").agg({"line": "collect_list"}).collect()
    assert sorted(sorted(ids) for _, ids in groups) == [
        [line, line + 12] for line in range(12)
    ]
    assert n_tasks.value == 2


def test_singleton_prefilter_reduces_shuffle_without_losing_groups(spark, monkeypatch):
    # Synthetic data: random hex strings, a few of which are repeated with a different suffix.
    lines = [random.Random(seed).randbytes(50).hex() for seed in range(3000)]
    lines += [f"{lines[number % 100]} {number}" for number in range(250)]
    table = pa.table(
        {
            "line": range(len(lines)),
            "signatures": line_search.signatures(pa.array(lines), 1.0),
        }
    )
    entries = line_search.stage_band_entries(spark.createDataFrame(table))
    unfiltered = sorted(line_search.find_candidate_groups(entries).collect())
    n_shuffled = spark.sparkContext.accumulator(0)
    unnested = line_search._unnested

    def unnested_spy(banded):
        n_shuffled.add(len(banded["entries"].flatten()))
        return unnested(banded)

    monkeypatch.setattr(line_search, "_unnested", unnested_spy)
    monkeypatch.setattr(line_search, "_LINES_PER_PASS", 100)
    assert sorted(line_search.find_candidate_groups(entries).collect()) == unfiltered
    assert {row["line"] for row in unfiltered} == {*range(100), *range(3000, 3250)}
    assert n_shuffled.value < 0.2 * len(lines) * line_search.N_BANDS
    assert (
        line_search.find_candidate_groups(entries.filter("line < 200")).collect() == []
    )


def test_lines_sharing_only_a_substring_are_rejected_early_by_prefix(monkeypatch):
    lines = [
        f"{prose(seed, 60)} {prose(100, 60)} {prose(200 + seed, 20)}"[:600]
        for seed in range(12)
    ]
    n_columns, distances = [], EncodedLines._distances

    def distances_spy(self, a, b, max_distance):
        n_columns.append(np.minimum(a[1], b[1]).sum())
        return distances(self, a, b, max_distance)

    monkeypatch.setattr(EncodedLines, "_distances", distances_spy)
    a, b = np.triu_indices(len(lines), 1)
    assert not EncodedLines(lines).similar(a, b, 0.8).any()
    assert 0 < sum(n_columns) < 0.4 * len(a) * max(map(len, lines))


@pytest.mark.parametrize(
    "alphabet", ["ab", "abcdefgh ", "".join(map(chr, range(0x4E00, 0x5000)))], ids=len
)
@pytest.mark.parametrize("least", [0.3, 0.8, 0.95])
def test_vectorised_similarity_matches_scalar(monkeypatch, alphabet, least):
    monkeypatch.setattr(edit_distance, "_CROWD", 1)
    monkeypatch.setattr(edit_distance, "_VERY_LONG", 680)
    rng, lines = random.Random(5), []
    for length in (3, 10, 40, 130, 700):
        # Synthetic data: a random string with progressively more substrings replaced.
        line = "".join(rng.choices(alphabet, k=length))
        for _ in range(25):
            start, (n_old, n_new) = rng.randint(0, len(line)), rng.choices(
                range(length // 15 + 2), k=2
            )
            line = (
                line[:start]
                + "".join(rng.choices(alphabet, k=n_new))
                + line[start + n_old :]
            )
            lines.append(line)
    a, b = np.triu_indices(len(lines))
    assert EncodedLines(lines).similar(a, b, least).tolist() == [
        similar(lines[i], lines[j], least) for i, j in zip(a, b)
    ]


@given(st.lists(st.text("aé7語 ,\n—\0", max_size=12), min_size=1, max_size=6))
@settings(deadline=None, database=None)
def test_normalise_lines_joins_words_with_single_spaces(lines):
    actual = line_dedup._normalise_lines(TextBatch.of(pa.array(lines)))
    expected = [" ".join(regex.findall(r"\w+", line)).encode() for line in lines]
    assert to_binary_array(actual.data, actual.offsets).to_pylist() == expected


@pytest.mark.parametrize("width", [width for _, width in line_search.GRAM_WIDTHS])
def test_min_hashes_match_reference(width):
    lines = ["a", "é語 b", prose(1, 20)]
    factors = line_search._MULTIPLIERS
    for line, actual in zip(
        lines,
        line_search._min_hashes(pa.array(lines), np.array([*map(len, lines)]), width),
    ):
        code_points = [*[0] * (width - 1), *map(ord, line), *[0] * (width - 1)]
        ngrams = [
            code_points[start : start + width][::-1]
            for start in range(len(code_points) - width + 1)
        ]
        hashes = mix64(
            np.array(
                [
                    sum(x * factors[0] ** i for i, x in enumerate(ngram)) % 2**32
                    for ngram in ngrams
                ]
            )
        )
        min_hashes = [
            min(value * factor % 2**32 for value in hashes.tolist())
            for factor in factors
        ]
        assert actual.tolist() == mix64(np.array(min_hashes)).astype(np.uint16).tolist()


@pytest.mark.parametrize("n_bytes", [1, 200, 1 << 20])
def test_rebatching_never_splits_a_tile(monkeypatch, n_bytes):
    monkeypatch.setattr(line_dedup, "_BYTES_AT_ONCE", n_bytes)
    rows = pa.record_batch(
        {"group": np.repeat(np.arange(6), [1, 20, 2, 3, 9, 5]), "tile": [0] * 40}
    )
    batches = [
        batch["group"].to_pylist()
        for batch in line_dedup._rebatch_by_tile(
            rows[i : i + 4] for i in range(0, 44, 4)
        )
    ]
    assert [group for batch in batches for group in batch] == rows["group"].to_pylist()
    assert sum(len(set(batch)) for batch in batches) == 6
