"""Building, scaling and reshaping feature vectors, which are ``array<double>`` columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions import keys, vectors
from weirwatch.functions.cells import as_numbers, is_finite
from weirwatch.models.network import CONSTANT_FEATURE_SCALED_VALUE, Bounds
from weirwatch.operators.cleaning import require_columns
from weirwatch.runtime import create_small_dataframe


def assemble_features(
    df: DataFrame,
    columns: Sequence[str],
    output: str = "features",
    skip_invalid: bool = False,
) -> DataFrame:
    """Assemble columns into a numeric vector, in the given order.

    A null or NaN raises an error, so clean the table first or set ``skip_invalid`` to keep only all-finite rows.
    """
    require_columns(df, columns)
    if skip_invalid:
        # Use explode to drop rows: a filter would be pushed below the projection and parse every value twice.
        valid_vectors = F.filter(
            F.array(as_numbers(columns)), lambda vector: F.forall(vector, is_finite)
        )
        return df.withColumn(output, F.explode(valid_vectors))
    missing_error = F.raise_error("cannot assemble a null or NaN feature")
    validated = F.transform(
        as_numbers(columns),
        lambda x: F.when(x.isNull() | F.isnan(x), missing_error).otherwise(x),
    )
    return df.withColumn(output, validated)


def to_dense_array(df: DataFrame, col: str) -> DataFrame:
    """Convert a column of sparse or dense MLlib vectors to the arrays that the other operators expect."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def feature_name(features: Sequence[str], pos: str = "pos") -> Column:
    return vectors.constant_string_array(features)[F.col(pos)].alias("feature")


def reindex_by_feature(statistics: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``feature`` name for each ``pos``. Features without statistics, as with empty input, get nulls."""
    feature_lookup = create_small_dataframe(
        statistics.sparkSession, enumerate(features), "pos int, feature string"
    )
    return feature_lookup.join(statistics, "pos", "left")


def fit_minmax(df: DataFrame, col: str, features: Sequence[str]) -> Bounds | None:
    """Compute each feature's minimum and maximum in one pass. Returns ``None`` for empty input."""
    # Group by a constant so that empty input yields no rows; an ungrouped summary would fail.
    summary = (
        df.groupBy(F.lit("all"))
        .agg(vectors.vector_summary(F.col(col), "min", "max").alias("range"))
        .first()
    )
    if summary is None:
        return None
    return Bounds(
        tuple(features),
        *(tuple(bound.toArray().tolist()) for bound in summary["range"]),
    )


def apply_minmax(
    df: DataFrame, bounds: Bounds, col: str = "features", output: str = "scaled"
) -> DataFrame:
    """Add the min-max scaled vector, ``(x - lo) / (hi - lo)``.

    Constant features map to 0.5, and values outside the bounds are not clipped.
    """
    lo = vectors.constant_vector(bounds.lo)
    span = vectors.constant_vector(np.subtract(bounds.hi, bounds.lo))
    return df.withColumn(
        output, F.transform(col, lambda x, pos: scaled(x, lo[pos], span[pos]))
    )


def scaled(value: Column, lo: Column, span: Column) -> Column:
    return F.when(span == 0, CONSTANT_FEATURE_SCALED_VALUE).otherwise(
        (value - lo) / span
    )


def rescale(df: DataFrame, col: str, divisor: float = 255.0) -> DataFrame:
    """Divide every element by ``divisor``, for example to normalize greyscale values to [0, 1]."""
    return df.withColumn(col, F.transform(col, lambda x: x / float(divisor)))


def flatten_tensor(df: DataFrame, col: str, output: str | None = None) -> DataFrame:
    """Flatten a 2D array into a vector in row-major order."""
    return df.withColumn(output or col, F.flatten(col))


def reshape_tensor(
    df: DataFrame, col: str, shape: tuple[int, int] = (28, 28)
) -> DataFrame:
    """Reshape a vector into a 2D array; the inverse of ``flatten_tensor``."""
    height, width = shape
    shape_error = F.raise_error(f"{col} does not hold {height} by {width} values")
    matrix = vectors.split_vector(F.col(col), [width] * height)
    return df.withColumn(
        col,
        F.when(F.array_size(col) == height * width, matrix).when(
            F.col(col).isNotNull(), shape_error
        ),
    )


def assign_clients(
    df: DataFrame,
    key: str,
    n_clients: int = 10,
    output: str = "client_no",
    seed: int = 42,
) -> DataFrame:
    """Assign rows uniformly to clients by key. Assignments are stable when rows are added, removed or reordered."""
    return df.withColumn(
        output, (keys.draw(F.col(key), seed) * n_clients / 2**32).cast("int")
    )


def row_error(
    df: DataFrame, col: str, reconstruction: str, output: str = "error"
) -> DataFrame:
    """Add the mean squared error between two vector columns."""
    return df.withColumn(
        output,
        vectors.squared_distance(F.col(col), F.col(reconstruction)) / F.array_size(col),
    )
