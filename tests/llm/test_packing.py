import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from weirwatch.llm.packing import (
    assemble_sequences,
    split_documents,
    pack_pieces,
    plan_packing,
)
from weirwatch.llm.tokenization import tokenize, vocabulary_file
from weirwatch.runtime import create_small_dataframe


def unpack_token_ids(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def reference_packing_fills(lengths, capacity):
    """Return the sorted sequence lengths after pairing large pieces and packing the rest by best-fit decreasing."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large:
        fills.append(large.pop())
        if paired_length := max(
            (length for length in large if fills[-1] + length <= capacity), default=0
        ):
            large.remove(paired_length)
            fills[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (fill for fill in fills if fill + length <= capacity), default=0
        ):
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


def check_contiguous_fills(placements):
    fills = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == fills[sequence]
        fills[sequence] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


@given(st.lists(st.integers(1, 30), max_size=80))
@settings(deadline=None, database=None, max_examples=400)
def test_histogram_plan_matches_per_piece_packing(lengths):
    plan = plan_packing(Counter(lengths), 30)
    placements = []
    for length, count in Counter(lengths).items():
        for rank in range(count):
            plan_entry = [
                entry
                for entry in plan
                if entry.length == length and entry.first_rank <= rank
            ][-1]
            sequence_index, slot = divmod(
                rank - plan_entry.first_rank, plan_entry.per_sequence
            )
            placements.append(
                (
                    plan_entry.first_sequence + sequence_index,
                    plan_entry.offset + slot * length,
                    length,
                )
            )
    assert check_contiguous_fills(placements) == reference_packing_fills(lengths, 30)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokenising_distinct_words_matches_full_text_tokenisation(
    spark, library_ids, name
):
    rng = random.Random(4)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    alphabet = "aAst'l  \n\n\t\r.<|1éΣ漢̸́  　\u0085 ﻿\x0b\x1c"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 20_000),
        *("".join(rng.choices(alphabet, k=25)) for _ in range(1500)),
    ]
    docs = with_conflicting_columns(documents(session, texts))
    rows = sorted(tokenize(docs, vocabulary_file(name), memory_bytes=9000).collect())
    assert [unpack_token_ids(row) for row in rows] == [
        library_ids(name, text) for text in texts
    ]


def test_falls_back_to_full_text_when_vocabulary_merges_across_words(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(str(tmp_path / "other.json"))
    (row,) = tokenize(
        documents(spark, ["a.\n\nb"]), str(tmp_path / "other.json")
    ).collect()
    assert unpack_token_ids(row) == tokenizer.encode("a.\n\nb").ids


def test_documents_round_trip_through_packed_sequences(spark, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, seed) for seed in range(70)),
        *["a " * 63] * 30,
        "a " * 64,
        prose(1, 3000),
    ]
    encoded = tokenize(
        documents(spark, texts), vocabulary_file("word_bpe_49k.json"), end_id=0
    )
    packed = pack_pieces(
        split_documents(with_conflicting_columns(encoded), capacity=64), capacity=64
    )
    pieces = sorted(packed.collect())
    sequences = {row[0]: row for row in assemble_sequences(packed).collect()}
    placements = [(row["sequence_id"], row["offset"], row["length"]) for row in pieces]
    assert check_contiguous_fills(placements) == reference_packing_fills(
        [row["length"] for row in pieces], 64
    )
    restored = [[] for _ in texts]
    for row in pieces:
        assert row["start"] == 64 * row["piece"] == len(restored[row["doc_id"]])
        assert row["offset"] in sequences[row["sequence_id"]]["offsets"]
        restored[row["doc_id"]] += unpack_token_ids(sequences[row["sequence_id"]])[
            row["offset"] :
        ][: row["length"]]
    assert restored == [[*library_ids("word_bpe_49k.json", text), 0] for text in texts]


def test_pack_pieces_handles_duplicates_nulls_and_invalid_lengths(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 3), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, piece int, length int")
    )
    actual = pack_pieces(pieces, capacity=10).collect()
    placements = [
        (row["sequence_id"], row["offset"], row["length"])
        for row in actual
        if row["sequence_id"] is not None
    ]
    assert check_contiguous_fills(placements) == [3, 10]
    assert [(row["rank"], row["salt"], row["row"]) for row in actual] == [
        ("theirs",) * 3
    ] * 6
    assert pack_pieces(pieces.limit(0)).collect() == []
