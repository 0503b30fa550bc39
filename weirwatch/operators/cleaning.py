"""Cleaning of raw string columns into finite numbers. Each step is one projection, regardless of column count."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions import cells, vectors


def _replace(
    df: DataFrame, columns: Sequence[str] | None, transform: Callable[[Column], Column]
) -> DataFrame:
    names = df.columns if columns is None else columns
    return df.withColumns(
        {name: transform(F.col(cells.quoted(name))) for name in names}
    )


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if any of the columns is missing. Names must match exactly, including case."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"the input lacks the columns {missing}")


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from column names. Raises ``ValueError`` if the result has duplicates."""
    names = [name.strip() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"the columns {duplicates} occur more than once")
    return df.toDF(*names)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(df, columns)
    return df.select(*(cells.quoted(name) for name in columns))


def select_features(df: DataFrame, exclude: Collection[str] = ("Label",)) -> DataFrame:
    """Drop the columns in ``exclude``, ignoring any that do not exist."""
    return df.drop(*exclude)


def trim_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim leading and trailing spaces, but not tabs, from every value."""
    return _replace(df, columns, F.trim)


def fill_missing_label(
    df: DataFrame, label: str = "Label", fill: str = "0"
) -> DataFrame:
    """Replace labels that are null or parse as NaN with ``fill``."""
    return _replace(
        df,
        [label],
        lambda c: F.when(c.isNull() | F.isnan(cells.as_number(c)), fill).otherwise(c),
    )


def binarize_label(
    df: DataFrame, label: str = "Label", positive: str = cells.BENIGN
) -> DataFrame:
    """Set the label to 1.0 where it exactly matches ``positive``, and to 0.0 otherwise."""
    return _replace(df, [label], lambda c: c.eqNullSafe(positive).cast("double"))


def cast_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast columns to double. Values that cannot be parsed become null."""
    return _replace(df, columns, cells.as_number)


def fill_missing(
    df: DataFrame, columns: Sequence[str] | None = None, value: float = 0.0
) -> DataFrame:
    """Replace null and NaN with ``value``."""
    return _replace(df, columns, lambda c: cells.filled(c, value))


def replace_infinite(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    magnitude: float = cells.INFINITY_REPLACEMENT,
) -> DataFrame:
    """Replace infinities with ``magnitude``, preserving the sign. Larger finite values are not clipped."""
    return _replace(df, columns, lambda c: cells.replace_infinity(c, magnitude))


def clean_table(
    df: DataFrame,
    label: str | None = "Label",
    positive: str = cells.BENIGN,
    keep: Collection[str] = (),
) -> DataFrame:
    """Run all cleaning steps to produce a 0/1 label and finite features.

    Columns in ``keep`` pass through unchanged, and no rows are dropped.
    """
    df = strip_column_names(df)
    if label is not None:
        df = binarize_label(
            fill_missing_label(trim_values(df, [label]), label), label, positive
        )
        keep = [*keep, label]
    features = select_features(df, keep).columns
    return fill_missing(
        replace_infinite(cast_numeric(df, features), features), features
    )


def unpivot_cells(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot to one row per cell for computing per-column statistics.

    Returns the ``keep`` columns, the column index ``pos``, the raw ``cell``, parsed ``number`` and cleaned ``value``.
    """
    require_columns(df, columns)
    row_values = F.expr(f"array({', '.join(map(cells.quoted, columns))})")
    return (
        df.select(*keep, F.posexplode(row_values).alias("pos", "cell"))
        .withColumn("number", cells.as_number(F.col("cell")))
        .withColumn("value", cells.cleaned(F.col("number")))
    )


def clean_features(
    df: DataFrame, columns: Sequence[str], output: str = "features"
) -> DataFrame:
    """Parse and clean string columns, and add them as a single feature vector.

    The result equals ``clean_table`` followed by ``assemble_features``. It is much faster on wide tables, where a cast
    or branch per column makes the generated code too large for the JVM to compile. Strings are parsed in one loop per
    row, and only rows with a missing or infinite value go through ``transform``, which Spark runs without codegen.
    """
    require_columns(df, columns)
    dtypes = dict(df.dtypes)
    numbers = F.col(cells.quoted(output))
    parse = (
        cells.texts_as_numbers
        if all(dtypes[name] == "string" for name in columns)
        else cells.as_numbers
    )
    is_clean = vectors.all_between(numbers, -math.inf, math.inf)
    cleaned = F.when(is_clean, numbers).otherwise(F.transform(numbers, cells.cleaned))
    return df.withColumn(output, parse(columns)).withColumn(output, cleaned)
