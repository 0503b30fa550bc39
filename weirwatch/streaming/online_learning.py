"""Streaming anomaly detection with an autoencoder that is trained incrementally on each batch after scoring it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirwatch.functions import clock
from weirwatch.models.network import Model
from weirwatch.operators import anomaly, inference
from weirwatch.operators.training import Recipe, fit_autoencoder
from weirwatch.plans.flow_anomalies import DETECTOR, resolve_alert_threshold
from weirwatch.plans.flow_inputs import build_flow_dataset, vectorize_flows, read_flows
from weirwatch.runtime import kept, new_staging_path
from weirwatch.sources.folders import Folder
from weirwatch.sources.model_store import load_checkpoint, load_model, save_model
from weirwatch.sources.snapshots import SnapshotTable
from weirwatch.sources.tables import stream_folder
from weirwatch.streaming import queries

# A low learning rate lets the model track gradual drift without catastrophic forgetting after a single burst of
# attacks. Gradients are clipped because new flows can lie far outside the model's feature bounds.
ONLINE_TRAINING_CONFIG = Recipe(
    epochs=1, batch_size=256, rate=0.0002, max_gradient_norm=0.25
)

_SCORES_SCHEMA = (
    "flow_id bigint, sensor_id bigint, received_at timestamp, batch_id bigint, "
    "error double, is_anomaly int, starting_error double"
)


def score_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    return SnapshotTable(
        spark,
        f"{output_dir}/scores",
        _SCORES_SCHEMA,
        clock.epoch_day(F.col("received_at")),
    )


def start_online_autoencoder(
    flows: DataFrame,
    start: Model,
    output_dir: str,
    every: str | None = None,
    threshold: float | None = None,
    training_config: Recipe = ONLINE_TRAINING_CONFIG,
) -> StreamingQuery:
    """Start a query that appends each micro-batch's scores to ``scores``, then trains on the batch and saves ``model``.

    Flows are always scored before they are used for training. ``starting_error`` is the baseline reconstruction error
    from the initial model, ``start``. The scores table and model checkpoint both record their last batch ID, so each
    is updated exactly once per batch across restarts.
    """
    spark, model_path = flows.sparkSession, f"{output_dir}/model"
    scores, checkpoint = score_table(spark, output_dir), load_checkpoint(
        spark, model_path
    )
    model, checkpoint_batch_id = (
        (checkpoint.model, checkpoint.progress["batch_id"])
        if checkpoint
        else (start, -1)
    )

    def score_and_train(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal model
        if batch_id <= checkpoint_batch_id:
            return
        with kept(batch_df):
            errors_df = inference.score_errors(
                batch_df, "features", {"error": model, "starting_error": start}
            )
            flagged_df = anomaly.flag_by_threshold(
                errors_df, threshold=resolve_alert_threshold(start, threshold)
            )
            scores.append(
                flagged_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).drop(
                    "features"
                ),
                batch_id,
            )
            dataset = build_flow_dataset(batch_df, model.bounds, "float32")
            model = fit_autoencoder(
                dataset,
                model,
                replace(training_config, seed=training_config.seed + batch_id),
            )
        save_model(spark, model, model_path, {"batch_id": batch_id})

    features_df = vectorize_flows(flows, start.features).select(
        "flow_id", "sensor_id", "received_at", "features"
    )
    return queries.for_each_batch(features_df, score_and_train, output_dir, every)


def stream_online_autoencoder(
    spark: SparkSession, data_dir: str, n_periods: int = 3
) -> DataFrame:
    """Return each flow's reconstruction error from the stored autoencoder after training on all earlier periods.

    The ``received_at`` range is split into equal periods, with null timestamps assigned to the last. Each period is one
    micro-batch, regardless of file or core count. The query stops after each period and resumes from the saved model.
    """
    if n_periods < 1:
        raise ValueError(f"there must be at least one period, not {n_periods}")
    flows = read_flows(spark, data_dir)
    model = load_model(spark, data_dir, DETECTOR)
    input_dir = new_staging_path(spark, "inbox")
    output_dir = new_staging_path(spark, "online-detector")
    arrival_ts = F.unix_seconds("received_at")
    input_folder = Folder(spark, input_dir)
    min_ts, max_ts = (
        ts or 0 for ts in flows.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    )
    period = F.coalesce(
        F.floor((arrival_ts - min_ts) * n_periods / (max_ts + 1 - min_ts)),
        F.lit(n_periods - 1),
    )
    for period_index in range(n_periods):
        flows.filter(period == period_index).write.mode("append").parquet(input_dir)
        input_folder.remove_at_exit()
        start_online_autoencoder(
            stream_folder(spark, input_dir, "flows"), model, output_dir
        ).awaitTermination()
    input_folder.remove_early()
    return score_table(spark, output_dir).read()
