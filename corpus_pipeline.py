"""Pipeline that turns raw documents into packed training sequences.

The filters run first because they need no shuffle and reduce the input to later stages. Each stage's output is
materialized as Parquet in the shared directory, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.llm.frames import materialize
from weirwatch.llm.line_dedup import dedup_lines
from weirwatch.llm.quality import score_quality
from weirwatch.llm.queries import quality_model, sequence_layout, toxicity_model
from weirwatch.llm.simhash_dedup import drop_near_duplicates
from weirwatch.llm.toxicity import score_toxicity
from weirwatch.runtime import release, spread
from weirwatch.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``sf_dir``'s labels. Null text is scored as empty."""
    scored = score_quality(_nest_source_row(docs), quality_model(spark, sf_dir))
    return scored.filter(F.col("predicted") == 1).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``sf_dir``'s labels. Null text is scored as empty."""
    scored = score_toxicity(_nest_source_row(docs), toxicity_model(spark, sf_dir))
    return scored.filter(F.col("predicted") == 0).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and update ``n_chars``.

    Documents that become blank are dropped. Those with no lines removed, such as null or empty texts, are unchanged.
    """
    text = F.col("text")
    changed = F.col("n_removed") > 0
    deduped = dedup_lines(_nest_source_row(docs)).filter(~changed | text.rlike(r"\S"))
    row = (
        F.col("row")
        .withField("text", text)
        .withField("n_chars", F.char_length(text).cast("bigint"))
    )
    return deduped.select(
        F.when(changed, row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def keep_one_per_near_duplicate_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash component. Duplicate rows share a component, as do texts with no words."""
    return drop_near_duplicates(spread(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and assign each piece to a sequence. Null or empty text yields only the end token."""
    return sequence_layout(spread(docs.select("doc_id", "text")))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_per_near_duplicate_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous = docs
        docs = materialize(stage_fn(spark, docs, sf_dir))
        release(previous)
    return docs


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the source columns in a ``row`` struct so operators cannot overwrite them."""
    return spread(docs).select("doc_id", "text", F.struct("*").alias("row"))
