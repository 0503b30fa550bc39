import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from weirwatch.llm.winnowing import (
    BASE,
    CHARACTER_PATTERN,
    MODULUS,
    WORD_PATTERN,
    fingerprint,
    jaccard_similarity,
    winnow,
)


def reference_winnow(text, k, window, pattern):
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), 42) >> 33
        for token in regex.findall(pattern, (text or "").lower())
    ]
    kgrams = [token_hashes[i : i + k] for i in range(max(len(token_hashes) - k, 0) + 1)]
    hashes = [
        sum(value * BASE**power for power, value in enumerate(reversed(kgram)))
        % MODULUS
        for kgram in kgrams
    ]
    windows = (
        range(i, min(i + window, len(hashes)))
        for i in range(max(len(hashes) - window, 0) + 1)
    )
    min_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return (
        [(hashes[position], position) for position in sorted(min_positions)]
        if token_hashes
        else []
    )


@pytest.mark.parametrize(
    ("k", "window", "tokens"),
    [(5, 8, WORD_PATTERN), (1, 1, WORD_PATTERN), (20, 11, CHARACTER_PATTERN)],
)
def test_fingerprints_match_reference_implementation(spark, k, window, tokens):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, n) for n in range(1, 42)),
        "tie " * 30,
        "tie break " * 30,
        prose(0, 9000),
    ]
    result_df = winnow(
        with_conflicting_columns(documents(spark, texts)),
        k=k,
        window=window,
        tokens=tokens,
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row["fingerprint"] for row in rows] == [
        reference_winnow(text, k, window, tokens) for text in texts
    ]
    assert {row["score"] for row in rows} == {"theirs"}


def test_shared_passage_of_guaranteed_length_matches_at_correct_offset(spark):
    passages = [prose(500 + n, 12) for n in range(40)]
    pairs = [
        (
            n,
            f"{prose(n, n)} {passage} {prose(n + 100)}",
            f"{passage.replace(' ', '; ')}! {prose(n + 200)}",
        )
        for n, passage in enumerate(passages)
    ]
    df = spark.createDataFrame(pairs, "shift int, a string, b string")
    for shift, a, b in df.select("shift", fingerprint("a"), fingerprint("b")).collect():
        assert {(value, position - shift) for value, position in a} & set(b)


def test_jaccard_similarity_duplicate_rows_and_empty_input(spark):
    pairs = [
        (prose(1), prose(1)),
        (prose(1), prose(2)),
        ("", None),
        ("", "word"),
        (prose(1), f"{prose(1)} {prose(2)}"),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    *exact_scores, partial_score = (
        value
        for (value,) in df.select(jaccard_similarity(F.col("a"), F.col("b"))).collect()
    )
    assert exact_scores == [1, 0, 1, 0] and 0.3 < partial_score < 0.7
    first, second = winnow(documents(spark, [prose(1)] * 2, [None] * 2)).collect()
    assert first == second
    assert winnow(documents(spark, [])).collect() == []
