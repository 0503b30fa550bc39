"""Streaming flow monitoring: alerts, alert episodes, hourly metrics and scaler bounds.

Flows can arrive arbitrarily late and none may be dropped, which rules out watermarks. To avoid an unbounded state
store, state is kept in the output tables, and each micro-batch rewrites only the day partitions it affects.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirwatch.functions import clock
from weirwatch.models.network import Model
from weirwatch.operators import anomaly, episodes, inference
from weirwatch.operators.batches import to_matrix
from weirwatch.plans.flow_anomalies import DETECTOR, resolve_alert_threshold
from weirwatch.plans.flow_inputs import (
    FLOW_IDENTITY,
    vectorize_flows,
    get_measure_columns,
)
from weirwatch.runtime import new_staging_path
from weirwatch.sources.model_store import load_model
from weirwatch.sources.snapshots import SnapshotTable
from weirwatch.sources.tables import stream_table
from weirwatch.streaming import queries

EPISODE_GAP = timedelta(minutes=10)

_ALERTS_SCHEMA = "flow_id bigint, sensor_id bigint, started_at timestamp, received_at timestamp, error double"
_EPISODES_SCHEMA = "sensor_id bigint, first_at timestamp, last_at timestamp, n_alerts bigint, max_error double"
_HOURLY_METRICS_SCHEMA = "sensor_id bigint, hour_start timestamp, n_rows bigint, error_sum double, n_flagged bigint, correct bigint"
_BOUNDS_SCHEMA = "pos int, feature string, n_rows bigint, lo double, hi double, lo_since timestamp, hi_since timestamp"


def _score_flows(flows: DataFrame, model: Model, threshold: float | None) -> DataFrame:
    """Score flows, adding ``error``, ``is_anomaly`` and ``time`` (event time, falling back to arrival time)."""
    scored_df = inference.score_errors(
        vectorize_flows(flows, model.features), "features", model
    ).drop("features")
    flagged_df = anomaly.flag_by_threshold(
        scored_df, threshold=resolve_alert_threshold(model, threshold)
    )
    return flagged_df.withColumn("time", F.coalesce("started_at", "received_at"))


def start_alerts(
    flows: DataFrame,
    model: Model,
    output_dir: str,
    every: str | None = None,
    threshold: float | None = None,
) -> StreamingQuery:
    """Append every flow whose error is above the threshold to a Parquet table, exactly once."""
    alerts = (
        _score_flows(flows, model, threshold)
        .filter("is_anomaly = 1")
        .select(*FLOW_IDENTITY, "error")
    )
    return queries.start(
        alerts.writeStream.format("parquet").option("path", f"{output_dir}/alerts"),
        output_dir,
        every,
    )


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(_ALERTS_SCHEMA).parquet(f"{output_dir}/alerts")


def stream_flow_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flows through the stored autoencoder and return the alerts."""
    output_dir = new_staging_path(spark, "alerts")
    model = load_model(spark, data_dir, DETECTOR)
    start_alerts(
        stream_table(spark, data_dir, "flows"), model, output_dir
    ).awaitTermination()
    return read_alerts(spark, output_dir)


def episode_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    return SnapshotTable(
        spark,
        f"{output_dir}/episodes",
        _EPISODES_SCHEMA,
        clock.epoch_day(F.col("last_at")),
    )


def start_episodes(
    flows: DataFrame,
    model: Model,
    output_dir: str,
    every: str | None = None,
    threshold: float | None = None,
) -> StreamingQuery:
    """Sessionize each sensor's alerts into a table of episodes, including open ones. A late alert can merge two."""
    table = episode_table(flows.sparkSession, output_dir)

    def get_affected_days(days: set[int]) -> set[int]:
        """Return the partitions to rewrite. Episodes are partitioned by end day, which may be long after an alert."""
        nearby_days = {day + offset for day in days for offset in (-1, 0, 1)}
        later_days = {
            day for day in table.parts if day > min(nearby_days)
        } - nearby_days
        first_day = clock.epoch_day(F.col("first_at"))
        last_day = clock.epoch_day(F.col("last_at"))
        overlaps = F.exists(
            F.lit(sorted(nearby_days)), lambda day: day.between(first_day, last_day)
        )
        return (
            nearby_days | table.parts_of(table.read(later_days).filter(overlaps))
            if later_days
            else nearby_days
        )

    def upsert_episodes(batch_df: DataFrame, batch_id: int) -> None:
        spans = episodes.build_alert_spans(
            batch_df, "sensor_id", F.col("time"), EPISODE_GAP
        )
        table.merge(
            spans,
            lambda df: episodes.merge_spans(df, "sensor_id", EPISODE_GAP),
            batch_id,
            get_affected_days,
        )

    alerts = (
        _score_flows(flows, model, threshold)
        .filter("is_anomaly = 1")
        .select("sensor_id", "time", "error")
    )
    return queries.for_each_batch(alerts, upsert_episodes, output_dir, every)


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flows and return each sensor's episodes: sequences of alerts at most ten minutes apart."""
    output_dir = new_staging_path(spark, "episodes")
    model = load_model(spark, data_dir, DETECTOR)
    start_episodes(
        stream_table(spark, data_dir, "flows"), model, output_dir
    ).awaitTermination()
    return episode_table(spark, output_dir).read()


def _hourly_metrics_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    return SnapshotTable(
        spark,
        f"{output_dir}/hours",
        _HOURLY_METRICS_SCHEMA,
        clock.epoch_day(F.col("hour_start")),
    )


def start_hourly_metrics(
    flows: DataFrame,
    model: Model,
    output_dir: str,
    every: str | None = None,
    threshold: float | None = None,
) -> StreamingQuery:
    """Maintain running totals per sensor and UTC hour. Late flows count toward their event-time hour."""
    table = _hourly_metrics_table(flows.sparkSession, output_dir)
    metric_exprs = {
        "n_rows": F.lit(1),
        "error_sum": F.col("error"),
        "n_flagged": F.col("is_anomaly"),
        "correct": (F.col("is_anomaly") != F.col("is_benign")).cast("int"),
    }

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy("sensor_id", "hour_start").agg(
            *(F.sum(name).alias(name) for name in metric_exprs)
        )

    flow_metrics = _score_flows(flows, model, threshold).select(
        "sensor_id",
        clock.period_start(F.col("time"), timedelta(hours=1)).alias("hour_start"),
        *(expr.alias(name) for name, expr in metric_exprs.items()),
    )
    return queries.for_each_batch(
        flow_metrics,
        lambda df, batch_id: table.merge(sum_metrics(df), sum_metrics, batch_id),
        output_dir,
        every,
    )


def read_hourly_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    mean_error = (F.col("error_sum") / F.col("n_rows")).alias("mean_error")
    hourly_df = _hourly_metrics_table(spark, output_dir).read()
    return hourly_df.select(
        "sensor_id", "hour_start", "n_rows", mean_error, "n_flagged", "correct"
    )


def stream_hourly_sensor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flows and return the mean error and flow, alert and correct prediction counts per sensor and hour."""
    output_dir = new_staging_path(spark, "hourly-metrics")
    model = load_model(spark, data_dir, DETECTOR)
    start_hourly_metrics(
        stream_table(spark, data_dir, "flows"), model, output_dir
    ).awaitTermination()
    return read_hourly_metrics(spark, output_dir)


def bounds_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output_dir}/bounds", _BOUNDS_SCHEMA)


def _compute_partial_bounds(flows: DataFrame) -> DataFrame:
    """Compute each measure's min and max per Arrow batch, with the earliest arrival time of each.

    Doing this in SQL requires a second pass or a sort of all values, at more than twice the cost.
    """
    measures = get_measure_columns(flows)

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("received_at")
            x = to_matrix(batch["features"], len(measures))
            arrival_times = batch["received_at"]
            yield pa.record_batch(
                {
                    "pos": np.arange(len(measures), dtype=np.int32),
                    "feature": measures,
                    "n_rows": np.full(len(measures), len(x), np.int64),
                    "lo": x.min(axis=0),
                    "hi": x.max(axis=0),
                    "lo_since": arrival_times.take(x.argmin(axis=0)),
                    "hi_since": arrival_times.take(x.argmax(axis=0)),
                }
            )

    return (
        vectorize_flows(flows)
        .select("received_at", "features")
        .mapInArrow(compute_bounds, _BOUNDS_SCHEMA)
    )


def _merge_bounds(bounds: DataFrame) -> DataFrame:
    """Merge partial bounds, breaking ties by earliest arrival time."""
    return bounds.groupBy("pos", "feature").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.min_by("lo_since", F.struct("lo", "lo_since")).alias("lo_since"),
        F.min_by("hi_since", F.struct(-F.col("hi"), "hi_since")).alias("hi_since"),
    )


def start_bounds(
    flows: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the scaler's ``bounds`` table for ``load_bounds``, recording when each bound was first reached."""
    table = bounds_table(flows.sparkSession, output_dir)

    def upsert_bounds(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(_merge_bounds(batch_df), _merge_bounds, batch_id)

    return queries.for_each_batch(
        _compute_partial_bounds(flows), upsert_bounds, output_dir, every
    )


def stream_minmax_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flows and return each measure's min and max, with the time each was first reached."""
    output_dir = new_staging_path(spark, "live-bounds")
    start_bounds(stream_table(spark, data_dir, "flows"), output_dir).awaitTermination()
    return bounds_table(spark, output_dir).read()
