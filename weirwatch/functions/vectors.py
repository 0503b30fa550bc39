"""Arithmetic and aggregates on ``array<double>`` columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_vector(values: Iterable[float]) -> Column:
    """Build an array literal from one string that Catalyst constant-folds, avoiding ``lit``'s JVM call per value."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def constant_string_array(values: Iterable[str]) -> Column:
    """Build a string array literal from one JSON string, avoiding a JVM call per value."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def vector_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    return vector_sum(F.zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance. Raises an error if the vector lengths differ."""
    length_error = F.raise_error(
        F.format_string("cannot compare %d values with %d", F.size(left), F.size(right))
    )
    total = vector_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))
    return F.when(F.array_size(left) != F.array_size(right), length_error).otherwise(
        total
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance."""
    return F.sqrt(squared_distance(left, right))


def arg_max(vector: Column) -> Column:
    """Return the zero-based index of the maximum value, taking the first on a tie."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def all_between(values: Column, lo: float, hi: float) -> Column:
    """Check that the array is non-empty and all values are strictly between the bounds. Null and NaN fail the check."""
    # ``array_contains`` returns null for an absent value if the array has nulls. Unlike ``exists``, it supports codegen.
    no_nulls = ~F.array_contains(values, hi)
    return F.coalesce(
        (F.array_min(values) > lo) & (F.array_max(values) < hi) & no_nulls, F.lit(False)
    )


def split_vector(vector: Column, sizes: Sequence[int]) -> Column:
    """Split the vector into an array of consecutive slices of the given sizes."""
    return F.array(
        *(
            F.slice(vector, start, size)
            for start, size in zip(accumulate(sizes, initial=1), sizes)
        )
    )


def mean_vector(vector: Column, weight: Column | None = None) -> Column:
    """Aggregate to the element-wise mean. With partial aggregation, even a hot key shuffles only one row per task."""
    return vector_to_array(
        Summarizer.mean(
            array_to_vector(vector), None if weight is None else weight.cast("double")
        )
    )


def vector_summary(vector: Column, *metrics: str) -> Column:
    """Aggregate element-wise statistics, such as ``min`` and ``max``, into a struct of MLlib vectors."""
    return Summarizer.metrics(*metrics).summary(array_to_vector(vector))
