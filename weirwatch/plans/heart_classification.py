"""Heart disease prediction with logistic regression, using pooled, per-clinic or federated training."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions import keys, vectors
from weirwatch.models.network import Bounds, Model
from weirwatch.operators import client_logistic, logistic, metrics
from weirwatch.operators.features import fit_minmax
from weirwatch.operators.shards import TrainingDataset, Shards
from weirwatch.operators.skew import join_lookup
from weirwatch.plans.heart_inputs import read_exams, prepare_valid_exams
from weirwatch.plans.results import JobResult
from weirwatch.runtime import materialize_summary, kept, create_small_dataframe
from weirwatch.sources.tables import HEART_FEATURES, HEART_TARGET

IDENTITY_BOUNDS = Bounds.uniform(HEART_FEATURES)


def classify_records(
    exams: DataFrame,
    features: Sequence[str] = HEART_FEATURES,
    label: str = HEART_TARGET,
    fit: Callable[
        [DataFrame, str, str, Sequence[str]], Model
    ] = logistic.fit_logistic_newton,
) -> JobResult:
    """Fit a binary classifier on the valid raw exams and return one row with its metrics and the rejected row count."""
    n_rejected = (metrics.count_rows(exams).scalar() - F.col("n_rows")).alias(
        "n_rejected"
    )
    valid_exams = prepare_valid_exams(exams, features, label)
    model = fit(valid_exams, "features", label, features)
    summary = metrics.accuracy(
        logistic.predict_logistic(valid_exams, "features", model),
        label,
        n_positive=F.count_if(F.col(label) == 1),
        log_loss=logistic.log_loss(label),
    )
    summary = materialize_summary(
        summary.select(
            "n_rows", n_rejected, "n_positive", "correct", "accuracy", "log_loss"
        )
    )
    return JobResult(
        summary, metrics.build_metrics_report("heart classifier", summary), model
    )


def heart_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training accuracy and log-loss of a logistic regression on all valid exams."""
    return classify_records(read_exams(spark, data_dir)).rows


def heart_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum-likelihood intercept and coefficients, in log-odds of disease per original unit."""
    valid_exams = prepare_valid_exams(read_exams(spark, data_dir))
    model = logistic.fit_logistic_newton(
        valid_exams, "features", HEART_TARGET, HEART_FEATURES, tolerance=1e-20
    )
    intercept, coefficients = logistic.original_units(model)
    rows = zip(("intercept", *HEART_FEATURES), (intercept, *coefficients))
    return create_small_dataframe(spark, rows, "term string, coefficient double")


def _shard_by_clinic(valid_exams: DataFrame, bounds: Bounds) -> Shards:
    return TrainingDataset(
        valid_exams, bounds, key="exam_id", label=HEART_TARGET
    ).by_client("clinic_id")


def heart_logistic_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's local classifier and training metrics, as a baseline for federated training."""
    clinic_shards = _shard_by_clinic(
        prepare_valid_exams(read_exams(spark, data_dir)), IDENTITY_BOUNDS
    )
    return client_logistic.fit_logistic_per_client(clinic_shards).withColumnRenamed(
        "client", "clinic_id"
    )


def train_federated_classifier(
    valid_exams: DataFrame,
    rounds: int = 20,
    local_steps: int = 5,
    learning_rate: float = 0.5,
) -> tuple[Model, DataFrame]:
    """Train on the min-max scaled output of ``prepare_valid_exams`` without pooling rows across clinics.

    Returns the model and a training history with one row per round.
    """
    bounds = fit_minmax(valid_exams, "features", HEART_FEATURES) or IDENTITY_BOUNDS
    rows = []
    coefficients = np.zeros(1 + len(HEART_FEATURES))
    with _shard_by_clinic(valid_exams, bounds).cached() as clinic_shards:
        for round_no, coefficients, loss in client_logistic.federated_logistic_rounds(
            clinic_shards, rounds, local_steps, learning_rate
        ):
            rows.append((round_no, clinic_shards.n_clients, coefficients, loss))
    schema = (
        "round_no int, n_clients bigint, coefficients array<double>, log_loss double"
    )
    return logistic.logistic_model(bounds, coefficients), create_small_dataframe(
        valid_exams.sparkSession, rows, schema
    )


def heart_federated_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global coefficients and log-loss after each of 20 rounds of federated averaging across clinics."""
    with kept(prepare_valid_exams(read_exams(spark, data_dir))) as valid_exams:
        return train_federated_classifier(valid_exams)[1]


def heart_strategies_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout accuracy of the pooled, federated and local (``own``) classifiers at each clinic.

    The split holds out 20% of exam IDs, so duplicate exams cannot leak between the training and test sets. A clinic
    has no ``own`` row if its training exams lack one of the classes.
    """
    is_held_out = keys.is_held_out(F.col("exam_id"))
    valid_exams = prepare_valid_exams(read_exams(spark, data_dir))
    with kept(valid_exams.filter(~is_held_out)) as train_exams:
        global_models = {
            "pooled": logistic.fit_logistic_newton(
                train_exams, "features", HEART_TARGET, HEART_FEATURES
            ),
            "federated": train_federated_classifier(train_exams)[0],
        }
        local_models = client_logistic.fit_logistic_per_client(
            _shard_by_clinic(train_exams, IDENTITY_BOUNDS)
        )
        local_models = local_models.select(
            F.col("client").alias("clinic_id"), "coefficients"
        )
        test_exams = join_lookup(
            valid_exams.filter(is_held_out),
            local_models,
            ["clinic_id"],
            spread_by="exam_id",
            how="left",
            row_bytes=256,
        )
    log_odds = {
        name: logistic.log_odds(F.col("features"), model)
        for name, model in global_models.items()
    }
    log_odds["own"] = vectors.dot(
        F.array_prepend("features", 1.0), F.col("coefficients")
    )
    scored = (
        test_exams.withColumns(log_odds)
        .unpivot(["clinic_id", HEART_TARGET], [*log_odds], "strategy", "log_odds")
        .dropna(subset="log_odds")
        .withColumn("prediction", (F.col("log_odds") > 0).cast("int"))
    )
    loss = logistic.log_loss(HEART_TARGET)
    return metrics.accuracy(
        scored, HEART_TARGET, by=["clinic_id", "strategy"], log_loss=loss
    )
