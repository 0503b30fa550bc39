"""Validation, deduplication and averaging of client weight uploads.

An upload has ``upload_id``, ``received_at``, ``n_rows`` and ``tensors``, which stores a model as one array per tensor.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions import vectors


def upload_rejection_reason(sizes: Sequence[int]) -> Column:
    """Return the first failed check (``bad_count``, ``bad_shape`` or ``bad_value``), or null for a valid upload."""
    expected_sizes = vectors.constant_vector(sizes).cast("array<int>")
    all_finite = vectors.all_between(F.flatten("tensors"), -math.inf, math.inf)
    return (
        F.when(F.coalesce("n_rows", F.lit(0)) <= 0, "bad_count")
        .when(
            ~F.transform("tensors", lambda tensor: F.array_size(tensor)).eqNullSafe(
                expected_sizes
            ),
            "bad_shape",
        )
        .when(~all_finite, "bad_value")
    )


def sound_uploads(uploads: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the uploads with a positive ``n_rows`` and finite tensors of the given sizes."""
    return uploads.filter(upload_rejection_reason(sizes).isNull())


def get_latest_uploads(uploads: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest upload per group, breaking ties by the highest ``upload_id``.

    With partial aggregation, each task shuffles only its latest upload per group.
    """
    value_cols = [name for name in uploads.columns if name not in by]
    latest = F.max_by(F.struct(*value_cols), F.struct("received_at", "upload_id"))
    return uploads.groupBy(*by).agg(latest.alias("newest")).select(*by, "newest.*")


def flatten_weights() -> Column:
    """Flatten an upload's tensors into a single array of doubles."""
    return F.flatten("tensors").cast("array<double>")


def average_weights(
    df: DataFrame, by: Sequence[str] = (), weighted: bool = False, **extra_aggs: Column
) -> DataFrame:
    """Return the element-wise mean of the clients' flat ``weights``, with ``n_clients`` and the total ``n_rows``.

    Clients are weighted equally, or by row count if ``weighted``. ``extra_aggs`` are computed in the same pass.
    """
    return df.groupBy(*by).agg(
        F.count("*").alias("n_clients"),
        F.sum("n_rows").alias("n_rows"),
        vectors.mean_vector(
            F.col("weights"), F.col("n_rows") if weighted else None
        ).alias("weights"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def explode_tensors(df: DataFrame, sizes: Sequence[int], *columns: str) -> DataFrame:
    """Explode flat weight columns into one row per tensor, indexed by ``tensor_no``."""
    tensors = F.arrays_zip(
        *(vectors.split_vector(F.col(name), sizes).alias(name) for name in columns)
    )
    other_cols = [name for name in df.columns if name not in columns]
    exploded = df.select(
        *other_cols, F.posexplode(tensors).alias("tensor_no", "tensor")
    )
    return exploded.select(*other_cols, "tensor_no", "tensor.*")
