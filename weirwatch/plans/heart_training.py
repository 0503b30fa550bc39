"""Federated and centralized training of the heart autoencoder on the 14 unscaled exam columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.models.arithmetic import Adam
from weirwatch.models.network import Bounds, Model
from weirwatch.operators import federation, metrics, training
from weirwatch.operators.shards import TrainingDataset, Shards
from weirwatch.operators.training import Recipe
from weirwatch.plans.heart_inputs import vectorize_exams, read_exams
from weirwatch.plans.heart_screening import SCREENING_MODEL, screen_exams
from weirwatch.plans.results import JobResult
from weirwatch.plans.table_federation import (
    DEFAULT_TRAINING_CONFIG,
    train_federated_from_scratch,
    init_autoencoder,
)
from weirwatch.runtime import new_staging_path, create_small_dataframe
from weirwatch.sources.model_store import load_checkpoint, load_model, save_model
from weirwatch.sources.tables import HEART_COLUMNS

# Smaller batches give small clinics several steps per round, so that fewer rounds are needed.
HEART_TRAINING_CONFIG = Recipe(epochs=1, batch_size=64)


def _shard_by_clinic(exams: DataFrame, model: Model, config: Recipe) -> Shards:
    dataset = TrainingDataset(
        vectorize_exams(exams, model.features), model.bounds, key="exam_id"
    )
    return dataset.by_client("clinic_id", order=config.order)


def train_federated(
    exams: DataFrame,
    output_dir: str,
    config: Recipe = DEFAULT_TRAINING_CONFIG,
    rounds: int = 1,
    columns: Sequence[str] = HEART_COLUMNS,
) -> JobResult:
    """Train a new autoencoder on raw exams by federated averaging across clinics. Returns one row per final tensor.

    The untrained model is saved as ``initial_model`` in ``output_dir``, and every clinic starts from that copy. The
    trained model is saved there as ``model``. By default ``columns`` includes the target; exclude it if the model
    will screen unlabelled exams.
    """
    spark = exams.sparkSession
    dataset = TrainingDataset(
        vectorize_exams(exams, columns), Bounds.uniform(columns), key="exam_id"
    )
    model, clinic_shards, losses = train_federated_from_scratch(
        "heart_federated", dataset, "clinic_id", output_dir, config, rounds
    )

    stats = (clinic_shards.n_clients, clinic_shards.n_rows, losses[0], losses[-1])
    stats_schema = "n_clients bigint, n_rows bigint, initial_mse double, mse double"
    tensors = model.architecture.tensors(model.weights)
    rows = [
        (layer, kind, tensor.size, tensor.ravel(), *stats)
        for (layer, kind), tensor in tensors.items()
    ]
    result_df = create_small_dataframe(
        spark,
        rows,
        f"layer int, kind string, n_values int, weights array<double>, {stats_schema}",
    )
    report = metrics.build_metrics_report(
        "federated heart autoencoder",
        create_small_dataframe(spark, [stats], stats_schema),
    )
    return JobResult(result_df, report, model)


def heart_federated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a heart autoencoder's tensors after one round of federated averaging, with its initial and final MSE."""
    return train_federated(
        read_exams(spark, data_dir), new_staging_path(spark, "heart-federated")
    ).rows


def train_until_below_baseline(
    exams: DataFrame,
    model_path: str,
    config: Recipe = HEART_TRAINING_CONFIG,
    max_rounds: int = 50,
    columns: Sequence[str] = HEART_COLUMNS,
) -> tuple[float | None, int]:
    """Train and save a new federated autoencoder, stopping once its MSE is below the baseline or at ``max_rounds``.

    The baseline always predicts each feature's mean. Returns the baseline MSE and the number of rounds run.
    """
    model = init_autoencoder("heart_federated", columns, config.seed)
    with _shard_by_clinic(exams, model, config).cached() as clinic_shards:
        baseline_mse = training.compute_baseline_mse(
            clinic_shards, training.compute_mean_vector(clinic_shards)
        )
        model, losses = federation.fit_federated(
            clinic_shards, model, config, max_rounds, stop_below=baseline_mse or 0.0
        )
    n_rounds = len(losses) - 1
    progress = {"n_rounds": n_rounds, "mse": losses[-1], "baseline_mse": baseline_mse}
    save_model(exams.sparkSession, model, model_path, progress)
    return baseline_mse, n_rounds


def heart_train_then_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a federated model, stopping early below the baseline MSE, and screen every exam with the saved copy."""
    exams = read_exams(spark, data_dir)
    model_path = new_staging_path(spark, "heart-model")
    baseline_mse, n_rounds = train_until_below_baseline(exams, model_path)
    stats_columns = {
        "baseline_mse": F.lit(baseline_mse).cast("double"),
        "n_rounds": F.lit(n_rounds),
    }
    return screen_exams(exams, model_path).rows.withColumns(stats_columns)


def resume_training(
    exams: DataFrame,
    initial_model: Model,
    path: str,
    steps: int = 20,
    checkpoint_every: int = 5,
    learning_rate: float = 0.001,
) -> DataFrame:
    """Continue training ``initial_model`` on raw exams with full-batch Adam. Returns one row per step, starting at 0.

    Weights and optimizer state are saved to ``path`` every ``checkpoint_every`` steps and at the end. If ``path``
    already holds a checkpoint, the job resumes from it and returns the same result as an uninterrupted run.
    """
    spark = exams.sparkSession
    model, progress, state = load_checkpoint(spark, path) or (
        initial_model,
        {"history": []},
        Adam.fresh_state(initial_model.weights),
    )
    optimizer = Adam(state.copy(), learning_rate)
    history = progress["history"]
    with TrainingDataset(
        vectorize_exams(exams, model.features), model.bounds
    ).in_place().cached() as shards:
        for step in range(len(history), steps):
            n_rows, loss, gradient = training.table_gradient(shards, model)
            history.append((step, n_rows, loss))
            optimizer.step(gradient)
            model = model.with_weights(optimizer.weights)
            if len(history) % checkpoint_every == 0 or len(history) == steps:
                save_model(spark, model, path, {"history": history}, optimizer.state)
        n_rows, (loss,) = training.compute_mean_losses(shards, [model])
    rows = [*history, (len(history), n_rows, loss)]
    return create_small_dataframe(
        spark, rows[: steps + 1], "step_no int, n_rows bigint, mse double"
    )


def heart_resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored heart autoencoder's loss history over 20 additional full-batch training steps."""
    initial_model = load_model(spark, data_dir, SCREENING_MODEL)
    return resume_training(
        read_exams(spark, data_dir),
        initial_model,
        new_staging_path(spark, "heart-resumed"),
    )
