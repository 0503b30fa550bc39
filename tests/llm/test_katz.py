import math
import tracemalloc
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from weirwatch.llm import katz
from weirwatch.llm.katz import KatzConfig, KatzModel, fit_and_score, score_katz
from weirwatch.llm.ngram_shards import OrderMetadata, Shard, good_turing_discounts
from weirwatch.llm.parcels import pack_columns, unpack

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(seed % 70, 80) for seed in range(90)),
    prose(99, 6000),
]
TEXTS += ["hot pair " * 1500, *["only ever so"] * 9]


def split_tokens(text):
    return [*(text or "").encode().lower().split(), b""]


class ReferenceKatz:
    """Dictionary-based reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, order, keep_singletons=False):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][word] += 1
        self.discounts = []
        for width in range(order):
            n = Counter(
                c
                for context, counts in self.followers.items()
                if len(context) == width
                for c in counts.values()
            )
            self.discounts.append(
                good_turing_discounts([n[count] for count in range(1, 7)])
            )
        self.least = [1, 1, *[1 if keep_singletons else 2] * order]
        self.row = cache(self._row)

    def events(self, text):
        tokens = [b"", *split_tokens(text)]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def _row(self, context):
        counts = self.followers[context]
        width = len(context)
        discounted = {
            word: c * self.discounts[width][min(c, 6)]
            for word, c in counts.items()
            if c >= self.least[width]
        }
        total = counts.total() + (sum(discounted.values()) == counts.total())
        lower_mass = (
            sum(self.probability(context[1:], word) for word in discounted)
            if context
            else 0
        )
        return {word: c / total for word, c in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_mass)

    def probability(self, context, word):
        seen, backoff = self.row(context)
        if word in seen:
            return seen[word]
        return backoff * (
            self.probability(context[1:], word)
            if context
            else 1 / len(self.followers[()])
        )

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def test_discounts_match_katz_formula_and_fall_back_when_undefined():
    assert good_turing_discounts([100, 30, 10]) == pytest.approx(
        (1, (0.6 - 0.3) / 0.7, (0.5 - 0.3) / 0.7, 1)
    )
    assert good_turing_discounts([0, 0, 0]) == (1, 0.5, 0.75, 1)


@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1)), max_size=3),
    st.lists(st.floats(allow_nan=False)),
)
@settings(deadline=None, database=None)
def test_pack_columns_round_trips(integers, floats):
    columns = [*integers, *map(sorted, integers)]
    restored = unpack(
        pack_columns(
            *(np.array(column, np.int64) for column in columns), np.array(floats)
        )
    )
    assert [column.tolist() for column in restored] == [*columns, floats]


@pytest.mark.parametrize(
    "chosen",
    [
        KatzConfig(order=1),
        KatzConfig(block_bytes=9000, shard_tokens=2500),
        KatzConfig(order=3, keep_singletons=True),
        KatzConfig(order=4),
    ],
    ids=["unigrams", "small blocks and shards", "all trigrams", "four words"],
)
def test_scores_match_reference_and_reference_probabilities_sum_to_one(spark, chosen):
    docs = with_conflicting_columns(documents(spark, TEXTS))
    _, scores = fit_and_score(docs, F.col("doc_id") % 4 != 0, settings=chosen)
    reference = ReferenceKatz(
        [text for i, text in enumerate(TEXTS) if i % 4],
        chosen.order,
        chosen.keep_singletons,
    )
    counts = reference.followers[()]
    for row, text in zip(sorted(scores.collect()), TEXTS, strict=True):
        token_counts = [counts[token] for token in split_tokens(text)]
        unigram_score = sum(
            math.log10((c + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        assert row[1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row[4:] == pytest.approx(
            (unigram_score, reference.score(text)), rel=1e-10
        )
    for context, _ in reference.events(f"hot pair only ever so {prose(3, 9)} unheard"):
        unseen_mass = len(counts) * reference.probability(context, b"unheard")
        assert sum(
            reference.probability(context, word) for word in counts
        ) + unseen_mass == pytest.approx(1, abs=1e-12)


def test_saved_model_scores_new_documents_and_prefers_training_word_order(
    spark, tmp_path
):
    fit_and_score(documents(spark, TEXTS))[0].save(str(tmp_path / "model"))
    texts = [
        prose(5, 80),
        " ".join(reversed(prose(5, 80).split())),
        "zz yy",
        "zz yy",
        None,
    ]
    scores = score_katz(
        documents(spark, texts, [1, 2, 3, 3, None]),
        KatzModel.load(spark, str(tmp_path / "model")),
    )
    actual = [
        row["score"] for row in scores.orderBy(F.asc_nulls_last("doc_id")).collect()
    ]
    assert actual == pytest.approx(
        [ReferenceKatz(TEXTS, 3).score(text) for text in texts], rel=1e-10
    )
    assert actual[0] > actual[1]


def test_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, ["a b", None])
    assert sorted(fit_and_score(docs, F.lit(None))[1].collect()) == [
        (0, 3, 0, 0, 0, 0),
        (1, 1, 0, 0, 0, 0),
    ]
    assert fit_and_score(docs.limit(0))[1].collect() == []


def test_processing_shards_in_waves_preserves_scores_and_deletes_staged_files(
    spark, monkeypatch
):
    files, stage_parts = [], katz.stage_parts

    def stage_parts_spy(*args, **kwargs):
        parts = stage_parts(*args, **kwargs)
        files.extend(Path(urlparse(name).path) for name in parts[0].inputFiles())
        return parts

    docs = documents(spark, TEXTS).repartition(5)
    monkeypatch.setattr(katz, "stage_parts", stage_parts_spy)
    monkeypatch.setattr(katz, "_MAX_WAVES", 3)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    _, scores = fit_and_score(
        docs, settings=KatzConfig(keep_singletons=True, shard_tokens=2500)
    )
    expected = list(map(ReferenceKatz(TEXTS, 3, True).score, TEXTS))
    assert [row["score"] for row in sorted(scores.collect())] == pytest.approx(
        expected, rel=1e-10
    )
    assert len({file.parent for file in files}) >= 4 and not any(
        file.exists() for file in files
    )


def test_shard_tally_peak_memory_is_under_twice_result_size():
    rng = np.random.default_rng(0)
    ones = np.ones(20_000, np.int64)
    contexts = np.sort(rng.integers(1 << 26, size=(10, len(ones))))
    words = rng.integers(1 << 18, size=len(ones))
    payloads = [
        pack_columns(context_ids, ones, words, ones, ones, 9 * ones, ones)
        for context_ids in contexts
    ]
    tracemalloc.start()
    try:
        shard, *_ = Shard.tally(
            payloads, OrderMetadata(3, 1, 10**6, 1), OrderMetadata(2, 1, 10**6, 1)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert shard.counts.sum() == contexts.size
    assert peak < 2 * sum(column.nbytes for column in shard)


def test_fit_sends_each_ngram_order_once_and_matches_separate_scoring(
    spark, monkeypatch
):
    orders = []
    send = katz._send
    docs = documents(spark, TEXTS)

    def send_spy(blocks, model, level, payloads):
        orders.append(level.order)
        return send(blocks, model, level, payloads)

    monkeypatch.setattr(katz, "_send", send_spy)
    model, scores = fit_and_score(
        docs, F.col("doc_id") % 3 > 0, settings=KatzConfig(keep_singletons=True)
    )
    assert orders == [1, 2, 3]
    assert sorted(scores.collect()) == sorted(score_katz(docs, model).collect())
