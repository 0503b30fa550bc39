"""The server side of federated training: validating sensor uploads, averaging them and publishing the global model."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirwatch.functions import vectors
from weirwatch.models.network import Model
from weirwatch.operators import averaging, inference, ranking
from weirwatch.operators.client_models import score_with_client_models
from weirwatch.operators.skew import join_lookup
from weirwatch.plans.flow_inputs import (
    vectorize_flows,
    load_flows_and_model,
    read_flows,
)
from weirwatch.runtime import new_staging_path, create_small_dataframe, stage
from weirwatch.sources.model_store import ModelTables, load_model, save_model
from weirwatch.sources.snapshots import SnapshotTable
from weirwatch.sources.tables import STREAM_SCHEMAS, read_table

# The stored model from which every training run starts, and whose shape uploads must match.
INITIAL_MODEL = "flow_tiny"
ROUND_KEYS = ("run_id", "round_no")
ROUND_SENSOR_KEYS = (*ROUND_KEYS, "sensor_id")


def _read_uploads_and_sizes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[int]]:
    return (
        read_table(spark, data_dir, "weight_uploads"),
        ModelTables(spark, data_dir, INITIAL_MODEL).tensor_sizes(),
    )


def counted_uploads(uploads: DataFrame, tensor_sizes: Sequence[int]) -> DataFrame:
    """Return the latest valid upload per sensor and round, with ``weights`` flattened for averaging."""
    latest = averaging.get_latest_uploads(
        averaging.sound_uploads(uploads, tensor_sizes), ROUND_SENSOR_KEYS
    )
    return latest.withColumn("weights", averaging.flatten_weights()).drop("tensors")


def check_uploads(uploads: DataFrame, tensor_sizes: Sequence[int]) -> DataFrame:
    """Return deduplicated upload metadata with a ``status``: a rejection reason, ``superseded`` or ``counted``."""
    rejection_reason = averaging.upload_rejection_reason(tensor_sizes).alias("fault")
    checked = stage(
        uploads.select("upload_id", *ROUND_SENSOR_KEYS, "received_at", rejection_reason)
    )
    accepted = averaging.get_latest_uploads(
        checked.filter(F.col("fault").isNull()), ROUND_SENSOR_KEYS
    )
    return (
        checked.distinct()
        .join(
            accepted.select("upload_id", F.lit("counted").alias("status")),
            "upload_id",
            "left",
        )
        .withColumn("status", F.coalesce("fault", "status", F.lit("superseded")))
        .drop("fault")
    )


def uploads_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload is accepted for averaging, rejected (and why), or superseded by a newer valid one."""
    return check_uploads(*_read_uploads_and_sizes(spark, data_dir)).drop("received_at")


def uploads_round_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each round's uploads by status, and the accepted uploads that arrived after a later round had started."""
    checked = stage(check_uploads(*_read_uploads_and_sizes(spark, data_dir)))
    later_rounds = (
        Window.partitionBy("run_id")
        .orderBy(F.desc("round_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    round_starts = checked.groupBy(*ROUND_KEYS).agg(
        F.min("received_at").alias("began_at")
    )
    round_starts = round_starts.withColumn(
        "overtaken_at", F.min("began_at").over(later_rounds)
    )
    status = F.col("status")
    return (
        join_lookup(checked, round_starts, ROUND_KEYS, spread_by="upload_id")
        .groupBy(*ROUND_KEYS, "began_at")
        .agg(
            F.count_distinct("sensor_id").alias("n_sensors"),
            F.count_if(status == "counted").alias("n_counted"),
            F.count_if(status == "superseded").alias("n_superseded"),
            F.count_if(status.startswith("bad_")).alias("n_faulty"),
            F.count_if(
                (status == "counted") & (F.col("received_at") > F.col("overtaken_at"))
            ).alias("n_late"),
        )
    )


def uploads_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's global model, one row per tensor, as both unweighted and row-count-weighted averages."""
    uploads, tensor_sizes = _read_uploads_and_sizes(spark, data_dir)
    weighted_mean = vectors.mean_vector(F.col("weights"), F.col("n_rows"))
    averages = averaging.average_weights(
        counted_uploads(uploads, tensor_sizes),
        ROUND_KEYS,
        weighted_weights=weighted_mean,
    )
    return averaging.explode_tensors(
        averages, tensor_sizes, "weights", "weighted_weights"
    ).selectExpr(
        *ROUND_KEYS,
        "tensor_no",
        "n_clients AS n_sensors",
        "n_rows",
        "weights AS mean_weights",
        "weighted_weights",
    )


def uploads_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted upload's distance from its round's average and from the round's starting weights."""
    uploads, tensor_sizes = _read_uploads_and_sizes(spark, data_dir)
    initial_weights = vectors.constant_vector(
        ModelTables(spark, data_dir, INITIAL_MODEL).weights(tensor_sizes)
    )
    accepted = stage(counted_uploads(uploads, tensor_sizes))
    previous_weights = F.lag("weights").over(
        Window.partitionBy("run_id").orderBy("round_no")
    )
    reference_weights = averaging.average_weights(accepted, ROUND_KEYS).select(
        *ROUND_KEYS,
        F.col("weights").alias("average"),
        F.coalesce(previous_weights, initial_weights).alias("start"),
    )
    return join_lookup(
        accepted,
        reference_weights,
        ROUND_KEYS,
        spread_by="sensor_id",
        row_bytes=2 * 8 * sum(tensor_sizes) + 1024,
    ).select(
        *ROUND_SENSOR_KEYS,
        "upload_id",
        vectors.distance(F.col("weights"), F.col("average")).alias(
            "distance_to_average"
        ),
        vectors.distance(F.col("weights"), F.col("start")).alias("distance_to_start"),
    )


def uploads_clipped_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's global model, using norm clipping to limit the effect of finite but extreme weights.

    Before averaging, each upload's distance from the initial model is clipped to ``radius``, the round's median
    distance (Sun et al., 2019). No sensor can then shift the average more than a typical sensor does.
    """
    uploads, tensor_sizes = _read_uploads_and_sizes(spark, data_dir)
    initial_weights = vectors.constant_vector(
        ModelTables(spark, data_dir, INITIAL_MODEL).weights(tensor_sizes)
    )
    accepted = stage(
        counted_uploads(uploads, tensor_sizes).withColumn(
            "distance", vectors.distance(F.col("weights"), initial_weights)
        )
    )
    ranked = ranking.ranked_values(accepted, "distance", ROUND_KEYS)
    # Use the lower median: with only two uploads, interpolating would let a single outlier set the radius.
    radii = ranking.percentiles(ranked, [0.5], ROUND_KEYS).select(
        *ROUND_KEYS, F.col("floor.value").alias("radius")
    )
    exceeds_radius = F.col("distance") > F.col("radius")
    clipped_weights = F.zip_with(
        "weights",
        initial_weights,
        lambda w, w0: w0 + (w - w0) * F.col("radius") / F.col("distance"),
    )
    clipped = join_lookup(accepted, radii, ROUND_KEYS, spread_by="sensor_id")
    clipped = clipped.withColumn(
        "weights", F.when(exceeds_radius, clipped_weights).otherwise(F.col("weights"))
    )
    averages = averaging.average_weights(
        clipped,
        ROUND_KEYS,
        n_clipped=F.count_if(exceeds_radius),
        radius=F.max("radius"),
    )
    return averaging.explode_tensors(averages, tensor_sizes, "weights").selectExpr(
        *ROUND_KEYS,
        "tensor_no",
        "n_clients AS n_sensors",
        "n_clipped",
        "radius",
        "weights",
    )


def publish_model(
    uploads: DataFrame, flows: DataFrame, initial_model: Model, path: str
) -> DataFrame:
    """Average the latest round of the run with the most sensors and save the resulting model to ``path``.

    Returns one row comparing the MSE of the saved model and ``initial_model`` on the raw flows. If there are no valid
    uploads, nothing is saved and the result is empty.
    """
    spark = uploads.sparkSession
    tensor_sizes = initial_model.architecture.tensor_sizes
    schema = "run_id bigint, round_no int, n_sensors bigint, n_flows bigint, start_mse double, mse double"
    largest_run = (
        averaging.sound_uploads(uploads, tensor_sizes)
        .groupBy("run_id")
        .agg(
            F.count_distinct("sensor_id").alias("n_sensors"),
            F.max("round_no").alias("round_no"),
        )
        .orderBy(F.desc("n_sensors"), F.desc("run_id"))
        .first()
    )
    if largest_run is None:
        return create_small_dataframe(spark, [], schema)
    run_id = largest_run["run_id"]
    round_no = largest_run["round_no"]
    round_uploads = uploads.filter(
        (F.col("run_id") == run_id) & (F.col("round_no") == round_no)
    )
    average = averaging.average_weights(
        counted_uploads(round_uploads, tensor_sizes)
    ).first()
    save_model(
        spark,
        initial_model.with_weights(average["weights"]),
        path,
        {"run_id": run_id, "round_no": round_no},
    )

    models = {"start_error": initial_model, "error": load_model(spark, path)}
    scored = inference.score_errors(
        vectorize_flows(flows, initial_model.features), "features", models
    )
    error_stats = scored.agg(F.count("*"), F.avg("start_error"), F.avg("error")).first()
    return create_small_dataframe(
        spark, [(run_id, round_no, average["n_clients"], *error_stats)], schema
    )


def uploads_publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the global model and compare its MSE on all flows with that of the initial model."""
    uploads = read_table(spark, data_dir, "weight_uploads")
    initial_model = load_model(spark, data_dir, INITIAL_MODEL)
    return publish_model(
        uploads,
        read_flows(spark, data_dir),
        initial_model,
        new_staging_path(spark, "global-model"),
    )


def upsert_sensor_models(
    uploads: DataFrame,
    tensor_sizes: Sequence[int],
    path: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """Upsert each sensor's latest valid upload into the table at ``path`` and return the updated table.

    The upsert is idempotent and accepts out-of-order batches. Only the buckets of sensors in the batch are rewritten.
    """
    schema = STREAM_SCHEMAS["weight_uploads"]
    table = SnapshotTable.bucketed(
        uploads.sparkSession, path, schema, ["sensor_id"], n_buckets
    )

    def get_latest_per_sensor(df: DataFrame) -> DataFrame:
        return averaging.get_latest_uploads(df, ["sensor_id"])

    table.merge(
        get_latest_per_sensor(
            averaging.sound_uploads(uploads.select(*table.schema.names), tensor_sizes)
        ),
        get_latest_per_sensor,
    )
    return table.read().select(
        "sensor_id", "upload_id", *ROUND_KEYS, "received_at", "n_rows", "tensors"
    )


def backfill_sensor_models(
    uploads: DataFrame, tensor_sizes: Sequence[int], path: str, n_batches: int = 3
) -> DataFrame:
    """Upsert historical uploads in batches of equal duration, so that a failure loses at most one batch of work."""
    received_seconds = F.unix_seconds("received_at")
    min_seconds, max_seconds = (
        seconds or 0
        for seconds in uploads.agg(
            F.min(received_seconds), F.max(received_seconds)
        ).first()
    )
    boundaries = [
        min_seconds + (max_seconds + 1 - min_seconds) * batch_no // n_batches
        for batch_no in range(n_batches + 1)
    ]
    for start, end in pairwise(
        F.timestamp_seconds(F.lit(boundary)) for boundary in boundaries
    ):
        batch = uploads.filter(
            (F.col("received_at") >= start) & (F.col("received_at") < end)
        )
        sensor_models = upsert_sensor_models(batch, tensor_sizes, path)
    return sensor_models


def sensor_models_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploads into an empty table in batches and return each sensor's current model."""
    return backfill_sensor_models(
        *_read_uploads_and_sizes(spark, data_dir),
        new_staging_path(spark, "sensor-models"),
    )


def flow_own_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flow with the shared model and with its sensor's latest valid upload, if there is one."""
    flows, shared_model = load_flows_and_model(spark, data_dir, INITIAL_MODEL)
    valid_uploads = averaging.sound_uploads(
        read_table(spark, data_dir, "weight_uploads"),
        shared_model.architecture.tensor_sizes,
    )
    sensor_models = averaging.get_latest_uploads(valid_uploads, ["sensor_id"]).select(
        "sensor_id",
        F.col("upload_id").alias("model_id"),
        F.flatten("tensors").alias("weights"),
    )
    flows = flows.select("flow_id", "sensor_id", "features")
    scored = score_with_client_models(
        flows, "features", "sensor_id", "flow_id", sensor_models, shared_model
    )
    return scored.withColumnRenamed("model_id", "upload_id")
