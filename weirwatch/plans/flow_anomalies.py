"""Detect and explain anomalous flows with the stored autoencoder, and evaluate it as an attack detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions import vectors
from weirwatch.models.network import Model
from weirwatch.operators import anomaly, features, inference, metrics, ranking
from weirwatch.operators.logistic import predict_logistic
from weirwatch.plans.flow_inputs import load_flows_and_model
from weirwatch.runtime import repartition_for_sketch, create_small_dataframe, stage
from weirwatch.sources.model_store import load_model

DETECTOR = "flow_ae"
ANOMALY_QUANTILE = 0.95
# Fixed threshold for the stored detector, used when a table-wide percentile cannot be computed.
ALERT_THRESHOLD = 0.02
# Round scores before ranking so that ties and flags do not depend on floating-point noise in matrix products.
SCORE_DECIMALS = 10


def _score_flows(spark: SparkSession, data_dir: str, *keep_columns: str) -> DataFrame:
    flows, model = load_flows_and_model(spark, data_dir, DETECTOR)
    scored = inference.score_errors(flows, "features", model)
    return scored.select(*keep_columns, F.round("error", SCORE_DECIMALS).alias("error"))


def _load_compatible_model(
    spark: SparkSession, data_dir: str, model_name: str, reference_model: Model
) -> Model:
    """Load a stored model and validate that it has the same input features as ``reference_model``."""
    model = load_model(spark, data_dir, model_name)
    if model.features != reference_model.features:
        raise ValueError(
            f"the models {model_name} and {reference_model.name} do not read the same measures"
        )
    return model


def resolve_alert_threshold(model: Model, override: float | None = None) -> float:
    """Return ``override`` if set, otherwise the model's threshold, falling back to ``ALERT_THRESHOLD``."""
    return next(
        threshold
        for threshold in (override, model.threshold, ALERT_THRESHOLD)
        if threshold is not None
    )


def summarize_detection(flagged: DataFrame, anomaly_label: int = 0) -> DataFrame:
    """Return one row of metrics. A flag is correct if ``is_benign`` equals ``anomaly_label`` (default: attack)."""
    return metrics.accuracy(
        flagged.withColumn(
            "expected", (F.col("is_benign") == anomaly_label).cast("int")
        ),
        "expected",
        "is_anomaly",
        mse=F.avg("error"),
        threshold=F.max("threshold"),
        n_flagged=F.count_if(F.col("is_anomaly") == 1),
    )


def flow_latent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each flow as the 32-dimensional latent vector from the autoencoder's bottleneck."""
    flows, model = load_flows_and_model(spark, data_dir, DETECTOR)
    return inference.encode(flows, "features", model).select(
        "flow_id", "sensor_id", "code"
    )


def flow_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flow and flag reconstruction errors above the exact global 95th percentile."""
    return anomaly.flag_by_percentile(
        _score_flows(spark, data_dir, "flow_id"), q=ANOMALY_QUANTILE
    )


def flow_detector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored detector's mean error, threshold, alert count and accuracy as ``metric``/``value`` rows."""
    flagged = anomaly.flag_by_percentile(
        _score_flows(spark, data_dir, "is_benign"), q=ANOMALY_QUANTILE
    )
    return metrics.build_metrics_report("stored detector", summarize_detection(flagged))


def flow_label_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely mislabeled flows, where the stored classifier and the detector both contradict the label."""
    flows, classifier = load_flows_and_model(spark, data_dir, "flow_logit")
    scored = inference.score_errors(
        flows, "features", _load_compatible_model(spark, data_dir, DETECTOR, classifier)
    )
    scored = predict_logistic(scored, "features", classifier)
    scored = scored.withColumn(
        "looks_normal", (F.col("error") <= ALERT_THRESHOLD).cast("int")
    )
    return (
        metrics.filter_correct(scored, "looks_normal", "prediction")
        .filter(F.col("prediction") != F.col("is_benign"))
        .select(
            "flow_id", "sensor_id", "class_name", "is_benign", "probability", "error"
        )
    )


def flow_sensor_flags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flow and flag reconstruction errors above its sensor's approximate 95th percentile."""
    errors = _score_flows(spark, data_dir, "flow_id", "sensor_id")
    return anomaly.flag_by_approx_group_percentile(
        errors, "sensor_id", "flow_id", q=ANOMALY_QUANTILE
    )


def flow_sensor_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exact 95th error percentile and its alert counts at the sensor and global thresholds."""
    errors = stage(_score_flows(spark, data_dir, "sensor_id"))
    global_threshold = ranking.error_percentile(errors, q=ANOMALY_QUANTILE)
    sensor_thresholds = ranking.percentiles(
        ranking.ranked_values(errors, "error", ["sensor_id"]),
        [ANOMALY_QUANTILE],
        ["sensor_id"],
    )
    sensor_stats = errors.groupBy("sensor_id").agg(
        F.count("*").alias("n_rows"),
        F.avg("error").alias("mean_error"),
        F.count_if(F.col("error") > global_threshold).alias("n_flagged_global"),
    )
    n_flagged = ranking.count_above_threshold("n").alias("n_flagged")
    return sensor_stats.join(sensor_thresholds, "sensor_id").select(
        "sensor_id", "n_rows", "mean_error", "threshold", n_flagged, "n_flagged_global"
    )


def flow_error_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candidate thresholds from the median to the 99.9th percentile in one pass, without a sort."""
    per_milles = [500, 900, 950, 990, 999]
    estimates = F.percentile_approx(
        "error", [per_mille / 1000 for per_mille in per_milles], ranking.SKETCH_ACCURACY
    )
    return (
        repartition_for_sketch(_score_flows(spark, data_dir).select("error"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("error").alias("mean_error"),
            estimates.alias("estimates"),
        )
        .select("*", F.posexplode(F.lit(per_milles)).alias("pos", "per_mille"))
        .select(
            "per_mille",
            "n_rows",
            "mean_error",
            F.col("estimates")[F.col("pos")].alias("threshold"),
        )
    )


def flow_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision, recall and accuracy at each error percentile from 50 to 99, for threshold tuning."""
    errors = _score_flows(spark, data_dir, "is_benign")
    return anomaly.threshold_sweep(
        errors, F.col("is_benign") == 0, [pct / 100 for pct in range(50, 100)]
    ).select(
        F.round(F.col("q") * 100).cast("int").alias("pct"),
        "threshold",
        "n_flagged",
        "n_caught",
        F.col("precision").alias("alert_precision"),
        F.col("recall").alias("attack_recall"),
        "accuracy",
    )


def flow_detection_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's alert rate at the 95th percentile: recall for attacks, false positive rate otherwise."""
    flagged = anomaly.flag_by_percentile(
        _score_flows(spark, data_dir, "class_name"), q=ANOMALY_QUANTILE
    )
    return flagged.groupBy("class_name").agg(
        F.count("*").alias("n_rows"),
        F.sum("is_anomaly").alias("n_flagged"),
        F.avg("is_anomaly").alias("flagged_share"),
        F.avg("error").alias("mean_error"),
        F.max("error").alias("max_error"),
    )


def flow_detector_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of both stored autoencoders and the logistic model in a single scan."""
    flows, classifier = load_flows_and_model(spark, data_dir, "flow_logit")
    autoencoders = {
        name: _load_compatible_model(spark, data_dir, name, classifier)
        for name in (DETECTOR, "flow_tiny")
    }
    scored = predict_logistic(
        inference.score_errors(flows, "features", autoencoders), "features", classifier
    )
    model_names = [*autoencoders, classifier.name]
    scores = (
        scored.withColumn(classifier.name, 1 - F.col("probability"))
        .unpivot("is_benign", model_names, "model_name", "score")
        .withColumn("score", F.round("score", SCORE_DECIMALS))
    )
    auc_df = metrics.area_under_roc(
        scores, "score", F.col("is_benign") == 0, by=["model_name"]
    )
    return (
        create_small_dataframe(spark, zip(model_names), "model_name string")
        .join(
            auc_df.withColumnsRenamed(
                {"n_positive": "n_attacks", "n_negative": "n_benign"}
            ),
            "model_name",
            "left",
        )
        .fillna(0, ["n_attacks", "n_benign"])
    )


def flow_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's ten highest-error flows, with the top three contributing features for each flow."""
    flows, model = load_flows_and_model(spark, data_dir, DETECTOR)
    scored = (
        inference.feature_errors(flows, "features", model, "squares")
        .select(
            "sensor_id",
            "flow_id",
            "squares",
            vectors.vector_sum(F.col("squares")).alias("total"),
        )
        .withColumn(
            "error", F.round(F.col("total") / len(model.features), SCORE_DECIMALS)
        )
    )
    feature_names = vectors.constant_string_array(model.features)
    ranked_features = F.sort_array(
        F.transform(
            "squares", lambda sq_error, pos: F.struct(-sq_error, pos.alias("pos"))
        )
    )
    top_error_sum = vectors.vector_sum(
        F.transform("top", lambda pos: F.col("squares")[pos])
    )
    return (
        anomaly.top_errors_per_group(scored, "sensor_id", "flow_id", n=10)
        .withColumn("top", F.slice(ranked_features, 1, 3)["pos"])
        .select(
            "sensor_id",
            "place",
            "flow_id",
            "error",
            F.transform("top", lambda pos: feature_names[pos]).alias("top_features"),
            F.try_divide(top_error_sum, "total").alias("top_share"),
        )
    )


def flow_feature_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature reconstruction MSE for all, benign and attack flows, to show what drives detection."""
    flows, model = load_flows_and_model(spark, data_dir, DETECTOR)
    by_class = (
        inference.feature_errors(flows, "features", model, "squares")
        .groupBy("is_benign")
        .agg(
            F.count("*").alias("n_rows"),
            vectors.mean_vector(F.col("squares")).alias("means"),
        )
    )
    value = F.col("value")
    is_benign = F.col("is_benign") == 1
    by_feature = (
        by_class.select(
            "is_benign", "n_rows", F.posexplode("means").alias("pos", "value")
        )
        .groupBy("pos")
        .agg(
            (F.sum(value * F.col("n_rows")) / F.sum("n_rows")).alias("mse"),
            F.max(F.when(is_benign, value)).alias("benign_mse"),
            F.max(F.when(~is_benign, value)).alias("attack_mse"),
        )
    )
    return features.reindex_by_feature(by_feature, model.features)
