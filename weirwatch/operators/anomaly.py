"""Anomaly flagging and threshold selection based on reconstruction errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.operators import ranking
from weirwatch.operators.skew import join_lookup
from weirwatch.runtime import repartition_for_sketch, create_small_dataframe, stage


def flag_by_threshold(
    df: DataFrame,
    col: str = "error",
    threshold: float | Column = 150.0,
    output: str = "is_anomaly",
) -> DataFrame:
    """Add a flag that is 1 where the error is strictly above the threshold."""
    return df.withColumn(output, (F.col(col) > threshold).cast("int"))


def flag_by_percentile(
    df: DataFrame,
    col: str = "error",
    q: float = 0.95,
    baseline_filter: Column | None = None,
    exact: bool = True,
) -> DataFrame:
    """Add a percentile ``threshold`` and an ``is_anomaly`` flag.

    The percentile is computed over the rows matching ``baseline_filter``, or over all rows by default.
    ``df`` is staged to avoid recomputing its errors, so select only the columns you need beforehand.
    """
    df = stage(df)
    threshold = ranking.error_percentile(
        df if baseline_filter is None else df.filter(baseline_filter), col, q, exact
    )
    return flag_by_threshold(
        df.withColumn("threshold", F.lit(threshold).cast("double")),
        col,
        F.col("threshold"),
    )


def flag_by_approx_group_percentile(
    df: DataFrame, by: str, key: str, col: str = "error", q: float = 0.95
) -> DataFrame:
    """Add each group's approximate percentile as ``threshold``, and an ``is_anomaly`` flag."""
    df = stage(df)
    estimate = F.percentile_approx(col, q, ranking.SKETCH_ACCURACY)
    thresholds = (
        repartition_for_sketch(df.select(by, col))
        .groupBy(by)
        .agg(estimate.alias("threshold"))
    )
    return flag_by_threshold(
        join_lookup(df, thresholds, [by], spread_by=key), col, F.col("threshold")
    )


def top_errors_per_group(
    df: DataFrame, by: str, key: str, n: int, col: str = "error"
) -> DataFrame:
    """Return the top ``n`` rows by error per group, with their rank in ``place``. Ties are broken by ascending key.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc(col), key))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def threshold_sweep(
    df: DataFrame, is_positive: Column, quantiles: Sequence[float], col: str = "error"
) -> DataFrame:
    """Compute classification metrics at several exact percentile thresholds, ranking the errors only once.

    Returns one row per ``q``: ``threshold``, ``n_flagged``, ``n_caught``, ``precision``, ``recall`` and ``accuracy``.
    """
    thresholds = ranking.percentiles(
        ranking.ranked_values(df, col, positive=is_positive), quantiles
    )
    n_rows = F.col("floor.n_total")
    n_positive = F.col("floor.positive_total")
    n_flagged = ranking.count_above_threshold("n")
    true_positives = ranking.count_above_threshold("positive")
    n_misclassified = (n_positive - true_positives) + (n_flagged - true_positives)
    return thresholds.select(
        "q",
        "threshold",
        n_flagged.alias("n_flagged"),
        true_positives.alias("n_caught"),
        F.try_divide(true_positives, n_flagged).alias("precision"),
        F.try_divide(true_positives, n_positive).alias("recall"),
        ((n_rows - n_misclassified) / n_rows).alias("accuracy"),
    )


def evaluate_integer_thresholds(
    df: DataFrame, label: str, col: str = "error", also: Sequence[int] = ()
) -> DataFrame:
    """Return ``n_rows`` and the number of ``correct`` predictions for each candidate integer ``threshold``.

    The candidates are 0, the values in ``also`` and every integer at which a prediction changes. A row is predicted 1
    while its error exceeds the threshold, so the counts are running totals over the errors rounded up. A label other
    than 0 or 1 counts as misclassified at every threshold.
    """
    rounded = F.rint(col)
    breakpoints = df.select(
        F.when(rounded < F.col(col), rounded + 1).otherwise(rounded).alias("threshold"),
        F.lit(1).alias("n"),
        F.col(label).eqNullSafe(0).cast("int").alias("zeros"),
        F.col(label).eqNullSafe(1).cast("int").alias("ones"),
    )
    extra_rows = [(float(threshold), 0, 0, 0) for threshold in (0, *also)]
    count_cols = ["n", "zeros", "ones"]
    counts = (
        breakpoints.union(
            create_small_dataframe(
                df.sparkSession,
                extra_rows,
                "threshold double, n int, zeros int, ones int",
            )
        )
        .groupBy("threshold")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    correct = F.expr("zeros_before + zeros + ones_total - ones_before - ones")
    return ranking.running_totals(counts, "threshold", count_cols).select(
        "threshold", F.col("n_total").alias("n_rows"), correct.alias("correct")
    )
