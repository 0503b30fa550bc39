import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.llm.graphs import brute_force_components
from weirwatch.llm import hamming
from weirwatch.llm.components import connected_components
from weirwatch.llm.simhash_dedup import drop_near_duplicates, near_duplicate_components
from weirwatch.runtime import create_small_dataframe


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_near_duplicate_chain(n):
    words = prose(7, 900).split()
    rng = random.Random(7)
    for _ in range(n):
        words[rng.randrange(len(words))] = "changed"
        yield " ".join(words)


def test_near_duplicate_components_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicate_chain(50),
        *(prose(seed % 15) for seed in range(40)),
        prose(3, 20_000),
    ]
    simhashes = [reference_simhash(text) for text in texts]
    expected = brute_force_components(
        len(texts), lambda a, b: (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    )
    actual = sorted(
        near_duplicate_components(
            with_conflicting_columns(documents(spark, texts))
        ).collect()
    )
    assert [(value % 2**64, component) for _, value, component in actual] == list(
        zip(simhashes, expected, strict=True)
    )
    assert any(
        (simhashes[i] ^ simhashes[root]).bit_count() > 2
        for i, root in enumerate(expected)
    )


@pytest.mark.parametrize(
    ("scheme", "distance", "bucket_size"),
    [
        (hamming.deletion_variants, 2, 60),
        (hamming.deletion_variants, 5, 1024),
        (hamming.pigeonhole_blocks, 3, 48),
    ],
)
def test_splitting_oversized_buckets_preserves_all_edges(
    spark, scheme, distance, bucket_size
):
    rng = random.Random(distance)
    base_hash = rng.getrandbits(64)
    bit_flips = [
        rng.sample(range(width), rng.randint(1, 6))
        for width in (32, 64)
        for _ in range(120)
    ]
    simhashes = np.array(
        [base_hash ^ sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    simhashes = np.unique(simhashes.view(np.int64)).tolist()
    df = create_small_dataframe(spark, zip(simhashes), "simhash bigint")
    members_by_group = {}
    groups = {value: set() for value in simhashes}
    for group, value, _ in hamming.group_near_fingerprints(
        df, scheme, distance, bucket_size
    ).collect():
        groups[value].add(group)
        members_by_group.setdefault(group, set()).add(value)

    def is_near(a, b):
        return ((a ^ b) % 2**64).bit_count() <= distance

    assert all(
        groups[a] & groups[b]
        for a in simhashes
        for b in simhashes
        if a < b and is_near(a, b)
    )
    for members in map(sorted, members_by_group.values()):
        assert 2 <= len(members) <= bucket_size
        assert set(
            brute_force_components(
                len(members),
                lambda a, b, members=members: is_near(members[a], members[b]),
            )
        ) == {0}


@pytest.mark.parametrize("links_per_task", [1000, 60])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(3)
    edges = (
        {(i, i + 1) for i in range(20)}
        | {(120, i) for i in range(50, 120)}
        | {(7, 7), (200, 200)}
    )
    edges |= {(rng.randrange(130, 199), rng.randrange(130, 199)) for _ in range(50)}
    roots = brute_force_components(201, lambda a, b: (a, b) in edges or (b, a) in edges)
    result_df = connected_components(
        create_small_dataframe(spark, [*edges, *edges], "a bigint, b bigint"),
        links_per_task,
    )
    assert sorted(result_df.collect()) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        prose(1),
        prose(1),
        prose(1).replace(" ", "\n"),
        prose(2),
        prose(3),
        prose(4),
        None,
        "",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [5, 5, 9, None, 6, 6, 8, 7])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(map(str, deduped_df.collect())) == sorted(
        {str(row) for row in docs.collect() if row[0] not in (8, 9)}
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []
