import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from weirwatch.llm.boosting import BoostingConfig, fit_forest
from weirwatch.llm.quality import (
    STATISTICS,
    fit_quality,
    score_quality,
    compute_text_statistics,
)
from weirwatch.runtime import create_small_dataframe


def make_corrupted_text(seed):
    """Generate synthetic low-quality text by corrupting prose."""
    words = prose(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 60][seed % 3]


def test_text_statistics_match_expected_values():
    actual = compute_text_statistics(pa.array(["", "Éa Éa b,\n12 €!", " "]))
    byte_counts = {"letter": 3, "capital": 4, "digit": 2, "space": 3, "newline": 1}
    byte_counts |= {"comma": 1, "punctuation": 1, "symbol": 3}
    expected = dict.fromkeys(STATISTICS, 0) | {
        f"{kind}_share": n / 18 for kind, n in byte_counts.items()
    }
    expected |= {
        "log_bytes": np.log(19),
        "log_words": np.log(6),
        "log_line_bytes": np.log(10),
    }
    expected |= {"mean_word_bytes": 14 / 5, "longest_word_bytes": 4}
    word_counts = {
        "short": 4,
        "capitalised": 2,
        "marked": 1,
        "distinct": 4,
        "top": 2,
        "echoed": 1,
    }
    expected |= {f"{kind}_word_share": n / 5 for kind, n in word_counts.items()}
    assert dict(zip(STATISTICS, actual[1], strict=True)) == pytest.approx(expected)
    assert not actual[0].any()


def test_forest_learns_interaction_and_matches_recursive_traversal():
    x = np.random.default_rng(0).normal(size=(3000, 4))
    y = ((x[:, 0] > 0.3) != (x[:, 1] > -0.2)).astype(int)
    forest = fit_forest(x[:2000], y[:2000], BoostingConfig(n_trees=25, depth=3))
    assert ((forest.probabilities(x[2000:]) > 0.5) == y[2000:]).mean() > 0.96

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + 1 + goes_right)

    log_odds = np.array(
        [
            forest.intercept + sum(get_leaf_value(tree, row) for tree in range(25))
            for row in x[:50]
        ]
    )
    np.testing.assert_allclose(
        forest.probabilities(x[:50]), 1 / (1 + np.exp(-log_odds))
    )


def test_rejects_unseen_corrupted_text_and_scores_edge_cases(spark):
    texts = [
        make_corrupted_text(seed) if seed % 5 == 0 else prose(seed)
        for seed in range(400)
    ]
    labels = create_small_dataframe(
        spark,
        [(seed, int(seed % 5 > 0)) for seed in range(300)],
        "doc_id bigint, quality int",
    )
    forest = fit_quality(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(labels),
    )
    holdout_rows = sorted(
        score_quality(documents(spark, texts[300:]), forest).collect()
    )
    assert [row["predicted"] for row in holdout_rows] == [
        int(seed % 5 > 0) for seed in range(300, 400)
    ]

    edge_cases = [*EDGE_CASE_TEXTS, prose(1, 30_000)]
    docs = with_conflicting_columns(
        documents(spark, edge_cases * 2, [None] * 2 * len(edge_cases))
    )
    rows = score_quality(docs, forest).collect()
    assert len(rows) == 2 * len(set(rows)) == 2 * len(edge_cases)
    assert all(0 <= row["score"] <= 1 and row["label"] == "theirs" for row in rows)
    assert score_quality(docs.limit(0), forest).collect() == []


def test_rejects_nothing_without_valid_labels(spark):
    docs = documents(spark, [make_corrupted_text(1), None])
    forest = fit_quality(
        docs,
        create_small_dataframe(
            spark, [(0, None), (1, 7)], "doc_id bigint, quality int"
        ),
    )
    assert (
        score_quality(docs, forest).select("score", "predicted").collect()
        == [(0.5, 1)] * 2
    )
