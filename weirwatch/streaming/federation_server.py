"""Incrementally update each round's global model from new, late and replacement uploads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirwatch.operators import averaging
from weirwatch.operators.skew import join_lookup
from weirwatch.plans.uploads import ROUND_KEYS, ROUND_SENSOR_KEYS, INITIAL_MODEL
from weirwatch.runtime import kept, new_staging_path
from weirwatch.sources.model_store import ModelTables
from weirwatch.sources.snapshots import SnapshotTable
from weirwatch.sources.tables import STREAM_SCHEMAS, stream_table
from weirwatch.streaming import queries

_GLOBAL_MODELS_SCHEMA = "run_id bigint, round_no int, tensor_no int, n_sensors bigint, last_received_at timestamp, weights array<double>"


def read_global_models(spark: SparkSession, output_dir: str) -> DataFrame:
    return SnapshotTable(
        spark, f"{output_dir}/global_models", _GLOBAL_MODELS_SCHEMA
    ).read()


def start_round_averages(
    uploads: DataFrame,
    sizes: Sequence[int],
    output_dir: str,
    every: str | None = None,
    runs_per_partition: int = 16,
) -> StreamingQuery:
    """Maintain ``sound_uploads`` and ``global_models``, partitioned into ranges of ``runs_per_partition`` runs.

    Each micro-batch is appended to ``sound_uploads``, and the averages of the affected rounds are recomputed. Only the
    partitions for the batch's runs are read and rewritten, so the cost does not grow with history. Subtracting a
    superseded upload from a running sum would be cheaper, but a very large value would leave a permanent rounding
    error. Do not change ``runs_per_partition`` across restarts.
    """
    spark = uploads.sparkSession
    schema = STREAM_SCHEMAS["weight_uploads"]
    partition_expr = F.expr(f"run_id div {int(runs_per_partition)}")
    uploads_table = SnapshotTable(
        spark, f"{output_dir}/sound_uploads", schema, partition_expr
    )
    models_table = SnapshotTable(
        spark, f"{output_dir}/global_models", _GLOBAL_MODELS_SCHEMA, partition_expr
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return averaging.get_latest_uploads(df, ROUND_SENSOR_KEYS)

    def upsert_averages(batch_df: DataFrame, batch_id: int) -> None:
        if models_table.has_batch(batch_id):
            return
        with kept(batch_df):
            uploads_table.append(batch_df, batch_id, condense=deduplicate)
            partitions = uploads_table.parts_of(batch_df)
            changed_rounds = batch_df.select(*ROUND_KEYS).distinct()
            latest_df = deduplicate(
                join_lookup(
                    uploads_table.read(partitions),
                    changed_rounds,
                    ROUND_KEYS,
                    spread_by="upload_id",
                    how="left_semi",
                )
            )
            latest_df = latest_df.withColumn("weights", averaging.flatten_weights())
            averages = averaging.average_weights(
                latest_df, ROUND_KEYS, last_received_at=F.max("received_at")
            )
            averages = averages.withColumnRenamed("n_clients", "n_sensors").drop(
                "n_rows"
            )
            unchanged_df = models_table.read(partitions).join(
                changed_rounds, list(ROUND_KEYS), "left_anti"
            )
            tensors = averaging.explode_tensors(averages, sizes, "weights")
            models_table.write(
                unchanged_df.unionByName(tensors), replace=partitions, batch_id=batch_id
            )

    return queries.for_each_batch(
        averaging.sound_uploads(uploads, sizes), upsert_averages, output_dir, every
    )


def stream_round_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads and return each round's global model, one row per tensor."""
    output_dir = new_staging_path(spark, "round-averages")
    sizes = ModelTables(spark, data_dir, INITIAL_MODEL).tensor_sizes()
    start_round_averages(
        stream_table(spark, data_dir, "weight_uploads"), sizes, output_dir
    ).awaitTermination()
    return read_global_models(spark, output_dir)
