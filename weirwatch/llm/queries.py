"""Queries that run the text operators on a data folder's standard tables with production settings.

Large outputs, such as token ids, are reported as digests so that runs or implementations can be compared.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.llm.boosting import Forest
from weirwatch.llm.byte_bpe import decode, encode, read_ranks
from weirwatch.llm.frames import materialize
from weirwatch.llm.katz import KatzConfig, fit_and_score
from weirwatch.llm.line_dedup import dedup_lines
from weirwatch.llm.packing import split_documents, pack_pieces
from weirwatch.llm.quality import fit_quality, score_quality
from weirwatch.llm.simhash_dedup import near_duplicate_components
from weirwatch.llm.token_files import read_token_files, write_token_files
from weirwatch.llm.tokenization import id_count, tokenize, vocabulary_file
from weirwatch.llm.top_k import quantise_vector, top_k_inner_products
from weirwatch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from weirwatch.runtime import new_staging_path, setting, spread
from weirwatch.sources.folders import Folder
from weirwatch.sources.tables import read_table

END_ID = 0


def _small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Reduce the Arrow batch size, as word caches in tokenising tasks leave little memory for the usual 64 MB."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "3m")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_classifier_holdout() -> Column:
    return (_assign_fold(3) == 1).alias("held_out")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~_is_classifier_holdout())
    return read_table(spark, data_dir, "documents"), labels


def quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality classifier on two thirds of the labels in ``data_dir``."""
    return fit_quality(*_read_training_tables(spark, data_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on two thirds of the labels in ``data_dir``."""
    return fit_toxicity(*_read_training_tables(spark, data_dir))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = split_documents(
        tokenize(docs, vocabulary_file("word_bpe_49k.json"), end_id=END_ID)
    )
    with _small_arrow_batches(docs.sparkSession):
        return pack_pieces(
            pieces.select(
                "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
            )
        )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_classifier_holdout(), "score", "predicted", "passages"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality."""
    scored = score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored.select("doc_id", _is_classifier_holdout(), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an unpruned trigram model trained on 90% of the documents."""
    held_out = (_assign_fold(10) == 0).alias("held_out")
    _, scores = fit_and_score(
        _read_documents(spark, data_dir),
        learn=~held_out,
        settings=KatzConfig(keep_singletons=True),
    )
    return scores.select("doc_id", held_out, *scores.columns[1:])


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks = read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    digests = encode(_read_documents(spark, data_dir), ranks).select(
        "doc_id",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2(decode("ids", ranks), 256).alias("decoded_sha256"),
    )
    with _small_arrow_batches(spark):
        return materialize(digests)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed, plus the number removed."""
    return dedup_lines(_read_documents(spark, data_dir))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest document id in its near-duplicate component."""
    components = near_duplicate_components(_read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``sequence_layout`` of all documents."""
    return sequence_layout(_read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_vector("embedding").alias("embedding")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, read them back, and return each one's offset and checksum."""
    path = new_staging_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        vocabulary_file("byte_bpe_50k.json"),
        END_ID,
    )
    Folder(spark, path).remove_at_exit()
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id",
        "start",
        id_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
