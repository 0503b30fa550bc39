"""Near-duplicate document detection using SimHash fingerprints indexed by single-wildcard segment variants."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.arrays import lengths_to_offsets, concat_ranges
from weirwatch.llm.components import connected_components
from weirwatch.llm.frames import document_key, materialize, unique_column_name
from weirwatch.llm.hamming import (
    BUCKET_SIZE,
    deletion_variants,
    majority_bits,
    group_near_fingerprints,
)
from weirwatch.llm.texts import TextBatch, map_texts
from weirwatch.runtime import release

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def simhash(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed bigint: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts without words have fingerprint zero.
    """

    def compute_fingerprints(column: pa.Array) -> pa.Array:
        words = TextBatch.of(pc.ascii_lower(column)).between_spaces()
        joined, starts = words.joined()
        n_words = np.diff(words.offsets)
        shingle_sizes = np.clip(n_words, 1, shingle_words)
        n_shingles = n_words - shingle_sizes + 1
        first_words = concat_ranges(words.offsets[:-1], n_shingles)
        ends = (starts + words.ends - words.starts)[
            first_words + np.repeat(shingle_sizes - 1, n_shingles)
        ]
        data = joined.data.tobytes()
        digest = xxhash.xxh64_intdigest
        hashes = [
            digest(data[a:b], HASH_SEED)
            for a, b in zip(starts[first_words].tolist(), ends.tolist(), strict=True)
        ]
        return pa.array(
            majority_bits(np.array(hashes, np.uint64), lengths_to_offsets(n_shingles))
        )

    return map_texts(text_col, compute_fingerprints, "bigint", limit=1 << 19)


def near_duplicate_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id among its transitive near duplicates.

    Fingerprints are deduplicated before the search, so exact copies cost a single entry. Texts without words share
    fingerprint zero and are matched like any others. Duplicate rows are preserved. ``component_id`` is null only if
    every id in the component is null. Other columns are not read.
    """
    hashed = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("id").alias("id")))
    groups = group_near_fingerprints(
        distinct.select("fingerprint"), deletion_variants, max_distance, bucket_size
    )
    roots = connected_components(
        groups.select("fingerprint", "root")
    ).withColumnRenamed("node", "fingerprint")
    with_roots = materialize(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    # Both sides of these joins are materialized, so Spark can split partitions skewed by huge components or many copies.
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    release(distinct)
    labelled = hashed.join(
        with_roots.drop("id").join(component_ids, "root"), "fingerprint"
    )
    return labelled.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id (nulls first). All columns are preserved."""
    key_col = unique_column_name(docs, "key")
    keyed = docs.withColumn(key_col, document_key(id_col, text_col))
    components = near_duplicate_components(
        keyed, key_col, text_col, shingle_words, max_distance
    )
    canonical_keys = (
        components.filter(F.col(key_col) == F.col("component_id"))
        .select(key_col)
        .distinct()
    )
    return (
        keyed.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )
