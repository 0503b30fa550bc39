"""Exact ranks and percentiles for tables or groups that are too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirwatch.operators.skew import join_on
from weirwatch.runtime import repartition_for_sketch, stage

SKETCH_ACCURACY = 10_000
_RANGE, _ALL = "_range", "_all"


def running_totals(
    df: DataFrame, order_col: str, sum_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<col>_before`` (sum of the group's preceding rows) and ``<col>_total`` for each column in ``sum_cols``.

    ``order_col`` must be unique within a group. Rows are range-partitioned into roughly equal partitions, so a large
    group spans many. Cumulative sums are computed per partition and offset by the sum of the preceding partitions. The
    only window over an entire group processes one row per partition.
    """
    group_cols = list(by) or [_ALL]
    ranged_df = stage(
        df.repartitionByRange(*by, order_col).withColumns(
            {_RANGE: F.spark_partition_id(), _ALL: F.lit(0)}
        )
    )

    def sum_preceding(col: str, window: WindowSpec) -> Column:
        return F.sum(col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col(col)

    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        ranged_df.groupBy(*group_cols, _RANGE)
        .agg(*(F.sum(col).alias(col) for col in sum_cols))
        .select(
            *group_cols,
            _RANGE,
            *(
                sum_preceding(col, group_window.orderBy(_RANGE)).alias(f"{col}_before")
                for col in sum_cols
            ),
            *(F.sum(col).over(group_window).alias(f"{col}_total") for col in sum_cols),
        )
    )
    range_window = Window.partitionBy(*group_cols, _RANGE).orderBy(order_col)
    return (
        join_on(ranged_df, offsets_df, [*group_cols, _RANGE])
        .withColumns(
            {
                f"{col}_before": F.col(f"{col}_before")
                + sum_preceding(col, range_window)
                for col in sum_cols
            }
        )
        .drop(_RANGE, _ALL)
    )


def ranked_values(
    df: DataFrame, col: str, by: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Return one row per group and distinct non-null ``value`` of ``col``, with counts and their running totals.

    ``n`` counts all rows, and each keyword argument adds a conditional count. Equal values are aggregated before any
    shuffle, so even a heavily skewed value reduces to one row.
    """
    counts = [
        F.count("*").alias("n"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    ]
    value_counts_df = (
        df.filter(F.col(col).isNotNull())
        .groupBy(*by, F.col(col).alias("value"))
        .agg(*counts)
    )
    return running_totals(value_counts_df, "value", ["n", *conditions], by)


def percentiles(
    ranked_df: DataFrame, quantiles: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact percentiles from ``ranked_values``, interpolating linearly at zero-based rank ``q * (n - 1)``.

    Returns one row per group and ``q``, with ``threshold`` and ``floor`` (the full ranked row of the largest value at
    or below the threshold). Ranks use integer arithmetic, since floating-point error could put an integer rank just
    below its true value.
    """
    if not all(0 <= q <= 1 for q in quantiles):
        raise ValueError(f"quantiles must lie in 0..1: {quantiles}")
    fractions = [(float(q), Fraction(q).limit_denominator(10**6)) for q in quantiles]
    structs = ", ".join(
        f"struct({q!r}D AS q, {f.numerator}L AS above, {f.denominator}L AS below)"
        for q, f in fractions
    )

    def contains_rank(rank: Column) -> Column:
        return (F.col("n_before") <= rank) & (rank < F.col("n_before") + F.col("n"))

    lower_rank = F.expr("above * (n_total - 1) div below")
    fraction = F.expr("above * (n_total - 1) % below / below")
    upper_rank = lower_rank + (fraction > 0).cast("int")
    low, high = F.col("floor.value"), F.col("high")
    return (
        ranked_df.select("*", F.inline(F.expr(f"array({structs})")))
        .filter(contains_rank(lower_rank) | contains_rank(upper_rank))
        .groupBy(*by, "q")
        .agg(
            F.min_by(F.struct(*ranked_df.columns), "value").alias("floor"),
            F.max("value").alias("high"),
            F.max(fraction).alias("fraction"),
        )
        .withColumn(
            "threshold",
            F.when(low == high, low).otherwise(low + F.col("fraction") * (high - low)),
        )
        .drop("high", "fraction")
    )


def count_above_threshold(count_col: str) -> Column:
    """For a row of ``percentiles``, return the sum of ``count_col`` over values strictly above the threshold."""
    floor = F.col("floor")
    return floor[f"{count_col}_total"] - floor[f"{count_col}_before"] - floor[count_col]


def error_percentile(
    df: DataFrame, col: str = "error", q: float = 0.95, exact: bool = True
) -> float | None:
    """Return one percentile of a column, or ``None`` if it has no values. ``df`` is read twice when ``exact`` is set.

    A quantile sketch provides the estimate and two bounds guaranteed to contain the exact result. Clamping values to
    these bounds preserves the ranks between them and leaves only about 0.1% of the values to rank.
    """
    margin = 4 / SKETCH_ACCURACY
    quantiles = [max(q - margin, 0.0), float(q), min(q + margin, 1.0)]
    sketch = F.percentile_approx(col, quantiles, SKETCH_ACCURACY)
    n_values, estimates = (
        repartition_for_sketch(df.select(col)).agg(F.count(col), sketch).first()
    )
    if n_values == 0:
        return None
    lower, estimate, upper = estimates
    if not exact:
        return estimate
    if n_values > SKETCH_ACCURACY:
        df = df.filter(F.col(col).isNotNull()).select(
            F.least(F.greatest(col, F.lit(lower)), F.lit(upper)).alias(col)
        )
    return percentiles(ranked_values(df, col), [q]).first()["threshold"]
