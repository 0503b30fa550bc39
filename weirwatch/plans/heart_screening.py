"""Screening heart exams with a saved autoencoder: a large reconstruction error is taken as a sign of disease."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions.cells import is_finite, quoted
from weirwatch.models.network import Model
from weirwatch.operators import anomaly, features, inference, metrics
from weirwatch.plans.heart_inputs import vectorize_exams, read_exams
from weirwatch.plans.results import JobResult
from weirwatch.runtime import materialize_summary, stage
from weirwatch.sources.model_store import load_model
from weirwatch.sources.tables import HEART_TARGET

SCREENING_MODEL = "heart_ae"
# Reconstruction error, in unscaled feature units, above which an exam is flagged for disease.
DISEASE_THRESHOLD = 150


def _screen_exams(
    exams: DataFrame, model: Model, threshold: float = DISEASE_THRESHOLD
) -> DataFrame:
    scored = inference.score_errors(
        vectorize_exams(exams, model.features), "features", model
    )
    return anomaly.flag_by_threshold(scored, threshold=threshold, output="flagged")


def _screen_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _screen_exams(
        read_exams(spark, data_dir), load_model(spark, data_dir, SCREENING_MODEL)
    )


def evaluate_saved(
    exams: DataFrame,
    model_path: str,
    model_name: str | None = None,
    threshold: float = DISEASE_THRESHOLD,
) -> JobResult:
    """Evaluate a saved model on raw exams and return one row of metrics. Fails if an input column is missing."""
    model = load_model(exams.sparkSession, model_path, model_name)
    summary = metrics.accuracy(
        _screen_exams(exams, model, threshold),
        HEART_TARGET,
        "flagged",
        mse=F.avg("error"),
        n_flagged=F.count_if(F.col("flagged") == 1),
    )
    n_features = F.lit(
        sum(feature != HEART_TARGET for feature in model.features)
    ).alias("n_features")
    accuracy_percent = metrics.percent(F.col("correct"), F.col("n_rows")).alias(
        "accuracy_percent"
    )
    summary = materialize_summary(
        summary.select(
            n_features, "n_rows", "mse", "n_flagged", "correct", accuracy_percent
        )
    )
    return JobResult(summary, metrics.build_metrics_report("heart screening", summary))


def heart_evaluate_saved_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored heart autoencoder's MSE and its screening accuracy at the fixed threshold."""
    return evaluate_saved(read_exams(spark, data_dir), data_dir, SCREENING_MODEL).rows


def screen_exams(
    exams: DataFrame,
    model_path: str,
    model_name: str | None = None,
    threshold: float = DISEASE_THRESHOLD,
) -> JobResult:
    """Return ``n_copies``, ``error`` and ``flagged`` for each distinct exam. Reported accuracy includes duplicates."""
    model = load_model(exams.sparkSession, model_path, model_name)
    distinct_exams = exams.groupBy(*map(quoted, exams.columns)).agg(
        F.count("*").alias("n_copies")
    )
    screened = _screen_exams(distinct_exams, model, threshold)
    screened = stage(
        screened.select("exam_id", "n_copies", "error", "flagged", HEART_TARGET)
    )
    n_correct = F.sum(
        F.col("n_copies") * metrics.is_correct(HEART_TARGET, "flagged").cast("int")
    )
    summary = screened.agg(
        F.count("*").alias("n_exams"), (n_correct / F.sum("n_copies")).alias("accuracy")
    )
    return JobResult(
        screened.drop(HEART_TARGET),
        metrics.build_metrics_report("heart screening", summary),
    )


def heart_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate exams and return each one's reconstruction, error and disease flag from the stored model."""
    model = load_model(spark, data_dir, SCREENING_MODEL)
    exams = vectorize_exams(read_exams(spark, data_dir).distinct(), model.features)
    return (
        inference.reconstruct(exams, "features", model)
        .transform(features.apply_minmax, model.bounds)
        .transform(features.row_error, "scaled", "reconstruction")
        .transform(anomaly.flag_by_threshold, threshold=DISEASE_THRESHOLD)
        .select("exam_id", "clinic_id", "reconstruction", "error", "is_anomaly")
    )


def heart_clinic_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's MSE and accuracy per clinic. An ``mse_ratio`` well above 1 indicates a poor fit."""
    screened = _screen_with_stored_model(spark, data_dir)
    clinic_metrics = stage(
        metrics.accuracy(
            screened,
            HEART_TARGET,
            "flagged",
            by=["clinic_id"],
            mse=F.avg("error"),
            n_flagged=F.sum("flagged"),
        )
    )
    overall_mse = clinic_metrics.agg(
        F.sum(F.col("mse") * F.col("n_rows")) / F.sum("n_rows")
    ).scalar()
    mse_ratio = F.try_divide("mse", overall_mse).alias("mse_ratio")
    return clinic_metrics.select(
        "clinic_id", "n_rows", "mse", mse_ratio, "n_flagged", "correct", "accuracy"
    )


def heart_target_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage: the stored model's inputs include the target, which is unavailable in real screening.

    Returns one row with the MSE and accuracy before and after zeroing the target, and the number of changed flags.
    """
    model = load_model(spark, data_dir, SCREENING_MODEL)
    exams = vectorize_exams(read_exams(spark, data_dir), model.features)
    target_pos = model.features.index(HEART_TARGET)
    masked_features = F.transform(
        "features", lambda x, pos: F.when(pos == target_pos, 0.0).otherwise(x)
    )
    scored = inference.score_errors(exams, "features", model).withColumn(
        "features", masked_features
    )
    scored = (
        inference.score_errors(scored, "features", {"blind_error": model})
        .transform(anomaly.flag_by_threshold, "error", DISEASE_THRESHOLD, "flagged")
        .transform(
            anomaly.flag_by_threshold, "blind_error", DISEASE_THRESHOLD, "blind_flagged"
        )
    )
    return metrics.accuracy(
        scored,
        HEART_TARGET,
        "flagged",
        blind_accuracy=F.avg(
            metrics.is_correct(HEART_TARGET, "blind_flagged").cast("int")
        ),
        mse=F.avg("error"),
        blind_mse=F.avg("blind_error"),
        n_changed=F.count_if(F.col("flagged") != F.col("blind_flagged")),
    ).drop("correct")


def heart_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most accurate integer threshold (the smallest on a tie) and compare it with the fixed threshold."""
    screened = _screen_with_stored_model(spark, data_dir)
    threshold = F.col("threshold")
    n_correct = F.col("correct")
    n_rows = F.max("n_rows")
    threshold_metrics = anomaly.evaluate_integer_thresholds(
        screened, HEART_TARGET, also=[DISEASE_THRESHOLD]
    )
    return threshold_metrics.filter(is_finite(threshold)).agg(
        F.max_by(threshold, F.struct(n_correct, -threshold)).alias("best_threshold"),
        n_rows.alias("n_rows"),
        F.max(n_correct).alias("correct"),
        F.try_divide(F.max(n_correct), n_rows).alias("accuracy"),
        F.try_divide(
            F.max(F.when(threshold == DISEASE_THRESHOLD, n_correct)), n_rows
        ).alias("accuracy_at_150"),
    )
