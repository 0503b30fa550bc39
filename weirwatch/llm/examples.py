"""Build a size-limited sample of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.frames import materialize
from weirwatch.llm.texts import sanitize_text

MAX_EXAMPLES = 100_000


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return up to ``max_examples`` distinct ``text`` and ``label`` (0 or 1) rows, sampled deterministically by hash.

    Rows with a null id or a label other than 0 or 1 are ignored. Null texts become empty strings. Texts are
    deduplicated per label so that heavily duplicated documents do not dominate training.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("double").alias("label")
    )
    valid_labels = valid_labels.filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    )
    texts_df = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined_df = texts_df.join(
        F.broadcast(_sample_by_hash(valid_labels, max_examples)), "id"
    )
    examples = joined_df.select(
        sanitize_text("text").alias("text"), F.col("label").cast("int")
    ).distinct()
    return _sample_by_hash(materialize(examples), max_examples)


def _sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return ``df`` if it has at most ``limit`` rows, otherwise up to ``limit`` distinct rows with the smallest hashes.

    Only the hashes are sorted, after pre-filtering to the low end of the hash range, about ``4 * limit`` rows.
    """
    if (n_rows := df.count()) <= limit:
        return df
    row_hash = F.xxhash64(*df.columns)
    threshold = min(2**64 * 4 * limit // n_rows - 2**63, 2**63 - 1)
    min_hashes = (
        df.filter(row_hash <= threshold)
        .select(row_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(limit)
    )
    return df.filter(row_hash <= min_hashes.agg(F.max("draw")).first()[0]).distinct()
