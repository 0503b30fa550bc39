"""Gap-based sessionization of events into episodes.

A span has ``first_at``, ``last_at``, ``n_alerts`` and ``max_error``. Episodes have the same schema, so stored episodes
and new events can be merged in any order with the same result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions import clock


def build_alert_spans(
    alerts: DataFrame, by: str, event_time: Column, gap: timedelta
) -> DataFrame:
    """Pre-aggregate each group's alerts into one span per tumbling window of length ``gap``.

    Alerts in the same window always belong to the same episode. The number of spans per group is bounded by its time
    range, regardless of how many alerts it has.
    """
    return (
        alerts.groupBy(by, clock.period_start(event_time, gap).alias("period"))
        .agg(
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            F.count("*").alias("n_alerts"),
            F.max("error").alias("max_error"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, by: str, gap: timedelta) -> DataFrame:
    """Merge the spans in each group that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(by).orderBy("first_at", "last_at")
    max_prev_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = F.coalesce(
        F.unix_micros("first_at") - F.unix_micros(max_prev_end)
        > clock.to_microseconds(gap),
        F.lit(True),
    )
    return (
        spans.withColumn("opens", is_new_episode)
        .withColumn("episode", F.count_if("opens").over(window))
        .groupBy(by, "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_alerts").alias("n_alerts"),
            F.max("max_error").alias("max_error"),
        )
        .drop("episode")
    )
