"""Shared inputs for the heart jobs. Raw exams have ``exam_id``, ``clinic_id`` and 14 string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions import cells
from weirwatch.operators.cleaning import cast_numeric, clean_features, select_columns
from weirwatch.operators.features import assemble_features
from weirwatch.plans.csv_inputs import read_csv_records
from weirwatch.runtime import spread
from weirwatch.sources.tables import (
    HEART_COLUMNS,
    HEART_FEATURES,
    HEART_TARGET,
    read_table,
)


def read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    # Exams compress so well that hundreds of thousands fit in one input split. Repartition to parse them in parallel.
    return spread(read_table(spark, data_dir, "heart_exams"), below=0.5)


def read_exam_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw exams from CSV files with a header."""
    return read_csv_records(spark, path, "exam_id", "clinic_id")


def prepare_valid_exams(
    exams: DataFrame,
    features: Sequence[str] = HEART_FEATURES,
    label: str = HEART_TARGET,
) -> DataFrame:
    """Return exams with a ``features`` vector and a numeric 0/1 label. Invalid rows are dropped, not imputed."""
    id_columns = [name for name in ("exam_id", "clinic_id") if name in exams.columns]
    labelled = cast_numeric(
        select_columns(exams, [*id_columns, *features, label]), [label]
    ).filter(F.col(label).isin(0, 1))
    return assemble_features(labelled, features, skip_invalid=True).select(
        *id_columns, "features", label
    )


def vectorize_exams(
    exams: DataFrame, columns: Sequence[str] = HEART_COLUMNS
) -> DataFrame:
    """Build each exam's autoencoder input: a cleaned ``features`` vector, which includes the target by default.

    ``target`` is also kept as a numeric column, without imputation, so an unlabelled exam never counts as correct.
    """
    target = cells.as_number(
        F.col(HEART_TARGET) if HEART_TARGET in exams.columns else F.lit(None)
    )
    return (
        clean_features(exams, columns)
        .drop(*HEART_FEATURES)
        .withColumn(HEART_TARGET, target)
    )
