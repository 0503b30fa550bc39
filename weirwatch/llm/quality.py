"""Document quality classifier using gradient-boosted trees over language-agnostic text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.arrays import offsets_to_row_indices, reduce_rows, run_offsets
from weirwatch.llm.boosting import BoostingConfig, Forest, fit_forest
from weirwatch.llm.examples import MAX_EXAMPLES, labelled_texts
from weirwatch.llm.texts import CharKind, TextBatch, map_texts
from weirwatch.operators.batches import to_matrix, to_vectors
from weirwatch.runtime import staging_scope

STATISTICS = (
    *(f"{kind.name.lower()}_share" for kind in CharKind),
    *(
        "log_bytes",
        "log_words",
        "log_line_bytes",
        "mean_word_bytes",
        "longest_word_bytes",
    ),
    *("short_word_share", "capitalised_word_share", "marked_word_share"),
    *("distinct_word_share", "top_word_share", "echoed_word_share"),
)
THRESHOLD = 0.5


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, computed over the full text. Empty texts yield all zeros."""
    texts = TextBatch.of(column)
    kinds = texts.kinds()
    words = texts.between_spaces()
    n_bytes = np.diff(texts.offsets)
    n_words = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    bin_indices = np.repeat(np.arange(len(column)) * len(CharKind), n_bytes) + kinds
    kind_counts = np.bincount(
        bin_indices, minlength=len(column) * len(CharKind)
    ).reshape(-1, len(CharKind))

    row_word_keys = offsets_to_row_indices(words.offsets) << 32 | words.encoded()[0]
    repeats_previous = np.diff(row_word_keys, prepend=-1) == 0
    row_word_keys.sort()
    key_offsets = run_offsets(row_word_keys)
    distinct_offsets = np.searchsorted(key_offsets, words.offsets)
    flags = (
        word_lengths <= 3,
        kinds[words.starts] == CharKind.CAPITAL,
        kinds[words.ends - 1] >= CharKind.PUNCTUATION,
    )
    word_counts = (
        *(reduce_rows(np.add, flag, words.offsets) for flag in flags),
        np.diff(distinct_offsets),
        reduce_rows(np.maximum, np.diff(key_offsets), distinct_offsets),
        reduce_rows(np.add, repeats_previous, words.offsets),
    )
    return np.column_stack(
        [
            kind_counts / np.maximum(n_bytes, 1)[:, None],
            *np.log1p(
                [n_bytes, n_words, n_bytes / (kind_counts[:, CharKind.NEWLINE] + 1)]
            ),
            reduce_rows(np.add, word_lengths, words.offsets) / np.maximum(n_words, 1),
            reduce_rows(np.maximum, word_lengths, words.offsets),
            *(count / np.maximum(n_words, 1) for count in word_counts),
        ]
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train the classifier on at most ``max_examples`` labelled documents, selected by ``labelled_texts``.

    Texts are processed on the executors; only their statistics are collected to the driver. Without usable labels the
    model scores every document 0.5, so nothing is rejected.
    """
    features = map_texts(
        "text",
        lambda texts: to_vectors(compute_text_statistics(texts)),
        "array<double>",
    )
    with staging_scope():
        examples = labelled_texts(
            docs, labels, label_col, id_col, text_col, max_examples
        )
        table = examples.select(features.alias("x"), "label").toArrow()
    x = to_matrix(table["x"], len(STATISTICS))
    y = table["label"].to_numpy()
    order = np.lexsort((y, *x.T))
    return fit_forest(x[order], y[order], config)


def score_quality(
    docs: DataFrame,
    forest: Forest,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Each row is scored independently on its full text, without a shuffle, so duplicate rows get the same score. Null
    text is treated as empty. Existing columns with either name are overwritten; all others pass through.
    """
    score = map_texts(
        text_col,
        lambda texts: pa.array(forest.probabilities(compute_text_statistics(texts))),
        "double",
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
