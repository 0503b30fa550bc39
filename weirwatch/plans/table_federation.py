"""Federated autoencoder training on client tables or files with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.models import presets
from weirwatch.models.network import Bounds, Model
from weirwatch.operators import deliveries, federation, metrics, training
from weirwatch.operators.shards import TrainingDataset, Shards
from weirwatch.operators.training import Recipe
from weirwatch.plans.results import JobResult
from weirwatch.runtime import (
    new_staging_path,
    create_small_dataframe,
    stage,
    staging_scope,
)
from weirwatch.sources.csv_files import delivered_chunks
from weirwatch.sources.model_store import load_model, save_model
from weirwatch.sources.tables import FLOW_FILE_LABEL, HEART_TARGET, read_table

DEFAULT_TRAINING_CONFIG = Recipe(epochs=1, batch_size=256)

_FEDERATED_RESULT_SCHEMA = (
    "feature_names array<string>, n_clients bigint, n_rows bigint, tensors array<array<double>>, "
    "initial_mse double, mse double"
)


def init_autoencoder(name: str, columns: Sequence[str], seed: int) -> Model:
    """Initialize an untrained deep autoencoder for unscaled columns."""
    return Model.fresh(
        name,
        presets.build_autoencoder("deep_linear", len(columns)),
        Bounds.uniform(columns),
        seed,
    )


def train_federated_from_scratch(
    name: str,
    dataset: TrainingDataset,
    client_col: str,
    output_dir: str,
    config: Recipe,
    rounds: int,
) -> tuple[Model, Shards, list[float | None]]:
    """Save a new autoencoder as ``initial_model``, train that copy by federated averaging, and save it as ``model``.

    Returns the reloaded model, the client shards, and the loss before each round followed by the reloaded model's loss.
    """
    spark, losses = dataset.df.sparkSession, []
    save_model(
        spark,
        init_autoencoder(name, dataset.bounds.features, config.seed),
        f"{output_dir}/initial_model",
    )
    model = load_model(spark, f"{output_dir}/initial_model")
    with dataset.by_client(client_col, order=config.order).cached() as client_shards:
        for round_no in range(1, rounds + 1):
            loss, model = federation.run_federated_round(
                client_shards, model, config, round_no
            )
            losses.append(loss)
        save_model(spark, model, f"{output_dir}/model")
        model = load_model(spark, f"{output_dir}/model")
        return (
            model,
            client_shards,
            losses + training.compute_mean_losses(client_shards, [model])[1],
        )


def train_federated_on_files(
    chunks: DataFrame,
    client_col: str,
    output_dir: str,
    exclude: Sequence[str] = (HEART_TARGET, FLOW_FILE_LABEL),
    config: Recipe = DEFAULT_TRAINING_CONFIG,
    rounds: int = 1,
) -> JobResult:
    """Train a federated autoencoder on clients' CSV files, using the union of their columns minus ``exclude``.

    Files with no header or with duplicate column names are skipped. Columns missing from a file are filled with 0.
    The result has one row describing the model, or no rows and no model if there are no records or no features.
    """
    spark, rows, model = chunks.sparkSession, [], None
    with staging_scope():
        if feature_names := [
            name for name in deliveries.column_names(chunks) if name not in exclude
        ]:
            record_key = F.struct("file_id", "record_no")
            features = deliveries.cleaned_cells(len(feature_names))
            records = deliveries.accepted_records(chunks, (), feature_names)
            records = stage(
                records.select(
                    client_col, record_key.alias("place"), features.alias("features")
                )
            )
            if not records.isEmpty():
                dataset = TrainingDataset(
                    records, Bounds.uniform(feature_names), key="place", unique_key=True
                )
                model, client_shards, losses = train_federated_from_scratch(
                    "files", dataset, client_col, output_dir, config, rounds
                )
                tensors = [
                    tensor.ravel()
                    for tensor in model.architecture.tensors(model.weights).values()
                ]
                rows.append(
                    (
                        feature_names,
                        client_shards.n_clients,
                        client_shards.n_rows,
                        tensors,
                        losses[0],
                        losses[-1],
                    )
                )
    result_df = create_small_dataframe(spark, rows, _FEDERATED_RESULT_SCHEMA)
    stats = result_df.withColumn("n_features", F.size("feature_names")).drop(
        "feature_names", "tensors"
    )
    summary = stats.agg(*(F.max(name).alias(name) for name in stats.columns))
    return JobResult(
        result_df, metrics.build_metrics_report("federated autoencoder", summary), model
    )


def files_federated_any_width_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one federated autoencoder on the heart files and one on the flow files, excluding their label columns."""

    def train_on_source(source: str, client_col: str, label: str) -> DataFrame:
        chunks = delivered_chunks(read_table(spark, data_dir, source))
        result = train_federated_on_files(
            chunks,
            client_col,
            new_staging_path(spark, "federated-files"),
            exclude=[label],
        )
        return result.rows.select(F.lit(source).alias("source"), "*")

    heart_result = train_on_source("heart_files", "clinic_id", HEART_TARGET)
    return heart_result.union(
        train_on_source("flow_files", "sensor_id", FLOW_FILE_LABEL)
    )
