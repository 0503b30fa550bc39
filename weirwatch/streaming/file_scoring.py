"""Score flow CSV files as they arrive, producing one result row per file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirwatch.functions import clock
from weirwatch.models.network import Model
from weirwatch.operators import deliveries, inference
from weirwatch.plans.file_loads import flow_records
from weirwatch.plans.flow_anomalies import DETECTOR, resolve_alert_threshold
from weirwatch.runtime import new_staging_path, stage
from weirwatch.sources.csv_files import (
    delivered_chunks,
    empty_deliveries,
    watch_csv_folder,
)
from weirwatch.sources.model_store import load_model
from weirwatch.sources.snapshots import SnapshotTable
from weirwatch.sources.tables import FLOW_FILE_COLUMNS, FLOW_MEASURES, stream_table
from weirwatch.streaming import queries

_FILE_RESULTS_SCHEMA = (
    "file_id bigint, sensor_id bigint, file_name string, received_at timestamp, "
    "accepted boolean, n_records bigint, n_flagged bigint, max_error double"
)


def file_result_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    return SnapshotTable(
        spark,
        f"{output_dir}/verdicts",
        _FILE_RESULTS_SCHEMA,
        clock.epoch_day(F.col("received_at")),
    )


def file_verdicts(
    chunks: DataFrame, model: Model, threshold: float | None = None
) -> DataFrame:
    """Return each file's header validation result, scored and flagged record counts, and maximum error."""
    if model.features != FLOW_MEASURES:
        raise ValueError(
            f"model {model.name} does not read the measures of a flow file"
        )
    scores = (
        inference.score_errors(flow_records(chunks), "features", model)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(
                F.col("error") > resolve_alert_threshold(model, threshold)
            ).alias("n_flagged"),
            F.max("error").alias("max_error"),
        )
    )
    headers = deliveries.check_headers(chunks, FLOW_FILE_COLUMNS).withColumn(
        "accepted", F.col("status") == "ok"
    )
    return (
        headers.drop("status", "missing_names")
        .join(scores, "file_id", "left")
        .fillna(0, ["n_records", "n_flagged"])
    )


def start_file_scoring(
    files: DataFrame,
    model: Model,
    output_dir: str,
    every: str | None = None,
    threshold: float | None = None,
    unstreamed: Callable[[SparkSession], DataFrame] | None = None,
) -> StreamingQuery:
    """Score each file in the stream once, skipping duplicate deliveries.

    The results table also serves as deduplication state. A duplicate has the same arrival time as the original, so
    only the batch's day partitions are checked. ``unstreamed`` supplies additional files for each micro-batch.
    """
    table = file_result_table(files.sparkSession, output_dir)

    def append_results(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        chunks = stage(
            delivered_chunks(
                batch_df.unionByName(unstreamed(batch_df.sparkSession))
                if unstreamed
                else batch_df
            )
        )
        existing_days = (
            table.parts_of(chunks) & table.parts.keys() if table.parts else set()
        )
        new_chunks = (
            deliveries.unseen(chunks, table.read(existing_days), "records_before")
            if existing_days
            else chunks
        )
        table.append(file_verdicts(new_chunks, model, threshold), batch_id)

    return queries.for_each_batch(files, append_results, output_dir, every)


def start_folder_scoring(
    spark: SparkSession,
    path: str,
    model: Model,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``start_file_scoring`` on CSV files arriving in a directory, including empty files."""
    files = watch_csv_folder(spark, path, "sensor_id")
    return start_file_scoring(
        files,
        model,
        output_dir,
        every,
        unstreamed=lambda session: empty_deliveries(session, path, "sensor_id"),
    )


def stream_flow_files_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flow files through the stored autoencoder and return the per-file results."""
    output_dir = new_staging_path(spark, "file-verdicts")
    model = load_model(spark, data_dir, DETECTOR)
    start_file_scoring(
        stream_table(spark, data_dir, "flow_files"), model, output_dir
    ).awaitTermination()
    return file_result_table(spark, output_dir).read().drop("file_name", "received_at")
