"""Evaluation metrics for classifiers and anomaly detectors."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.operators.ranking import ranked_values
from weirwatch.runtime import create_small_dataframe

_log = logging.getLogger(__name__)


def is_correct(label_col: str, prediction_col: str) -> Column:
    """Return whether the prediction equals the label. A null label counts as incorrect."""
    return F.coalesce(F.col(label_col) == F.col(prediction_col), F.lit(False))


def filter_correct(
    df: DataFrame, label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    return df.filter(is_correct(label_col, prediction_col))


def count_rows(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return a single row with the row count ``n_rows``, optionally filtering by ``condition`` first."""
    return (df if condition is None else df.filter(condition)).agg(
        F.count("*").alias("n_rows")
    )


def accuracy(
    df: DataFrame,
    label_col: str,
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Compute ``n_rows``, ``correct`` and ``accuracy`` (null for empty input), plus ``extra_aggs``, in one pass."""
    n_correct = F.count_if(is_correct(label_col, prediction_col))
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        n_correct.alias("correct"),
        F.try_divide(n_correct, F.count("*")).alias("accuracy"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def mean_error(df: DataFrame, col: str = "error", by: Sequence[str] = ()) -> DataFrame:
    """Compute ``mse``, the mean of the per-row reconstruction errors."""
    return df.groupBy(*by).agg(F.avg(col).alias("mse"))


def percent(count: Column, total: Column) -> Column:
    """Return ``count / total`` as a percentage, rounded half up to two decimals without floating-point error."""
    return F.round(
        F.try_divide(count.cast("decimal(19)") * 100, total.cast("decimal(19)")), 2
    ).cast("double")


def area_under_roc(
    df: DataFrame, score_col: str, is_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc``.

    AUC is the fraction of positive-negative pairs in which the positive row scores higher, with ties counting as half.
    It is derived from ranks, so the pairs are never materialized.
    """
    ranked_df = ranked_values(
        df, score_col, by, positive=is_positive, negative=~is_positive
    )
    u_statistic = F.sum(
        F.col("positive") * (F.col("negative_before") + F.col("negative") / 2)
    )
    return ranked_df.groupBy(*by).agg(
        F.sum("positive").alias("n_positive"),
        F.sum("negative").alias("n_negative"),
        F.try_divide(
            u_statistic, F.sum("positive").cast("double") * F.sum("negative")
        ).alias("auc"),
    )


def log_metrics(job_name: str, metrics: Mapping[str, object]) -> None:
    _log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{metric}={value}" for metric, value in metrics.items()),
    )


def build_metrics_report(job_name: str, summary_df: DataFrame) -> DataFrame:
    """Log the metrics in a single-row summary and unpivot them into ``metric`` and ``value`` columns."""
    metrics = summary_df.first().asDict()
    log_metrics(job_name, metrics)
    rows = [
        (metric, None if value is None else float(value))
        for metric, value in metrics.items()
    ]
    return create_small_dataframe(
        summary_df.sparkSession, rows, "metric string, value double"
    )
