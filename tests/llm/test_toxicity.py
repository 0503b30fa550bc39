import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from weirwatch.llm.examples import labelled_texts
from weirwatch.llm.segments import ExtremeValueModel, maximal_segments
from weirwatch.llm.toxicity import fit_toxicity, score_toxicity
from weirwatch.runtime import create_small_dataframe

# Synthetic placeholders for real insults.
INSULTS = ["grubnik", "grubnok", "snarf", "zölk"]


def abusive(seed):
    words = prose(seed).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        abusive(seed) if seed % 8 == 0 else f"{prose(seed)} {'snarl' * (seed % 9 == 0)}"
        for seed in range(400)
    ]
    labels = create_small_dataframe(
        spark,
        [(seed, int(seed % 8 == 0)) for seed in range(400)],
        "doc_id bigint, toxic int",
    )
    return fit_toxicity(documents(spark, texts), labels)


@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 5]), max_size=22))
@settings(deadline=None, database=None, max_examples=300)
def test_maximal_segments_match_brute_force(scores):
    def find_segments(start, end):
        spans = [
            (sum(scores[a:b]), a - b, a, b)
            for a, b in combinations(range(start, end + 1), 2)
        ]
        total, _, a, b = max(spans, default=(0, 0, 0, 0))
        return (
            [*find_segments(start, a), (a, b - 1, total), *find_segments(b, end)]
            if total > 0
            else []
        )

    assert maximal_segments(
        [hit for hit in enumerate(scores) if hit[1] > 0], 1
    ) == find_segments(0, len(scores))


def test_extreme_value_model_predicts_exceedance_count():
    scores = 2 + np.random.default_rng(0).exponential(2.5, 20_000)
    null_model = ExtremeValueModel.fit(len(scores), scores.sum(), 10**7, floor=2)
    assert np.exp(
        -null_model.surprise(np.array(10), np.array(10**7))
    ) == pytest.approx((scores >= 10).sum(), rel=0.1)


def test_classifies_unseen_documents(spark, model):
    texts = [
        *map(abusive, range(1000, 1030)),
        *map(prose, range(2000, 2100)),
        "snarl snarl",
        "grubnuk grubnak",
    ]
    rows = sorted(
        score_toxicity(documents(spark, texts), model)
        .select("doc_id", "predicted")
        .collect()
    )
    assert [predicted for _, predicted in rows] == [1] * 30 + [0] * 101 + [1]


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grubnik, lo ZÖLK", "snarf—grubnok"]
    clean = [prose(seed, 7000) for seed in range(3)]
    text = f"{clean[0]} {passages[0]} {clean[1]} “{passages[1]}” {clean[2]}"
    clean_row, toxic_row = sorted(
        score_toxicity(documents(spark, [" ".join(clean), text]), model).collect()
    )
    assert (clean_row["predicted"], clean_row["passages"], toxic_row["predicted"]) == (
        0,
        [],
        1,
    )
    assert [
        text[span["start"] : span["end"]] for span in toxic_row["passages"]
    ] == passages


def test_edge_case_rows_get_lowest_score(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    )
    rows = score_toxicity(docs, model).collect()
    assert (
        len(rows) == 2 * len(EDGE_CASE_TEXTS)
        and len({row["score"] for row in rows}) == 1
    )
    assert all(0 <= row["score"] < 0.05 and row["fields"] == "theirs" for row in rows)
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, None), (None, 1)]], ids=["no labels", "one class"]
)
def test_flags_nothing_when_trained_without_both_classes(spark, labels):
    docs = documents(spark, [prose(1), abusive(2)])
    fallback_model = fit_toxicity(
        docs, create_small_dataframe(spark, labels, "doc_id bigint, toxic int")
    )
    assert (
        score_toxicity(docs, fallback_model).select("score", "predicted").collect()
        == [(0, 0)] * 2
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(
        spark, [prose(seed, 5) for seed in range(90)], [seed // 3 for seed in range(90)]
    )
    labels = create_small_dataframe(
        spark, [(id_, id_ % 2) for id_ in range(30)] * 2, "doc_id bigint, toxic int"
    )
    samples = [
        labelled_texts(df, labels, "toxic", max_examples=10)
        for df in (docs, docs.coalesce(1))
    ]
    samples = [sorted(sample.collect()) for sample in samples]
    assert len(samples[0]) == 10 and samples[0] == samples[1]
