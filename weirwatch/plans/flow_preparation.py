"""Clean and scale flows, and report how preprocessing affects the data."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions import cells, clock, vectors
from weirwatch.models.network import Bounds
from weirwatch.operators import features
from weirwatch.operators.cleaning import clean_table, unpivot_cells
from weirwatch.operators.metrics import count_rows
from weirwatch.plans.flow_inputs import (
    FLOW_IDENTITY,
    vectorize_flows,
    get_measure_columns,
    read_flows,
    fit_flow_bounds,
)
from weirwatch.runtime import (
    repartition_for_sketch,
    new_staging_path,
    create_small_dataframe,
    stage,
)
from weirwatch.sources.model_store import ModelTables
from weirwatch.sources.snapshots import publish

# Limits the relative rank error to 1/2000.
_QUANTILE_ACCURACY = 2000


def flow_cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned flows in wide format, with one finite numeric column per measure and label 1.0 for benign."""
    return clean_table(read_flows(spark, data_dir), label="label", keep=FLOW_IDENTITY)


def flow_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure, count cells that cleaning silently replaces, by reason, and those beyond the infinity sentinel."""
    flows = read_flows(spark, data_dir)
    measures = get_measure_columns(flows)
    number = F.col("number")
    is_missing = cells.is_missing(F.col("cell"))
    conditions = {
        "n_missing": number.isNull() & is_missing,
        "n_unreadable": number.isNull() & ~is_missing,
        "n_nan": F.isnan(number),
        "n_plus_infinite": number == math.inf,
        "n_minus_infinite": number == -math.inf,
        "n_finite": cells.is_finite(number),
        "n_beyond": cells.is_finite(number)
        & (F.abs(number) > cells.INFINITY_REPLACEMENT),
    }
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    counts = unpivot_cells(flows, measures).groupBy("pos").agg(*count_exprs)
    return features.reindex_by_feature(counts, measures).fillna(0)


def flow_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw labels and their binary classes. ``near_benign`` marks misspellings that count as attacks."""
    flows = read_flows(spark, data_dir)
    class_name = F.col("class_name")
    normalized_name = F.upper(F.regexp_replace(class_name, "[^A-Za-z]", ""))
    return (
        flows.groupBy(cells.class_name(F.col("label")).alias("class_name"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("sensor_id").alias("n_sensors"),
        )
        .select(
            "*",
            (F.col("n_rows") / count_rows(flows).scalar()).alias("share"),
            cells.is_benign(class_name).alias("is_benign"),
            ((class_name != cells.BENIGN) & (normalized_name == cells.BENIGN)).alias(
                "near_benign"
            ),
        )
    )


def save_bounds(flows: DataFrame, path: str) -> DataFrame:
    """Fit the min-max scaler, and store ``pos``, ``feature``, ``lo`` and ``hi`` for ``load_bounds``."""
    measures = get_measure_columns(flows)
    bounds = features.fit_minmax(vectorize_flows(flows), "features", measures)
    ranges = zip(bounds.lo, bounds.hi) if bounds else [(None, None)] * len(measures)
    rows = [(pos, measures[pos], *min_max) for pos, min_max in enumerate(ranges)]
    return publish(
        create_small_dataframe(
            flows.sparkSession, rows, "pos int, feature string, lo double, hi double"
        ),
        path,
    )


def flow_minmax_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned measure's minimum and maximum, read back from the saved scaler."""
    return save_bounds(read_flows(spark, data_dir), new_staging_path(spark, "bounds"))


def flow_minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's measures scaled to [0, 1] using global min-max bounds, with its binary label."""
    flows = read_flows(spark, data_dir)
    scaled = features.apply_minmax(vectorize_flows(flows), fit_flow_bounds(flows))
    return scaled.select("flow_id", "sensor_id", "scaled", "is_benign")


def flow_bounds_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drift per measure against the autoencoder's saved bounds, to show when it needs refitting."""
    bounds = ModelTables(spark, data_dir, "flow_ae").bounds()
    flows = read_flows(spark, data_dir).withColumn(
        "received_day", clock.utc_date(F.col("received_at"))
    )
    value = F.col("value")
    lo, hi = (
        vectors.constant_vector(bound)[F.col("pos")] for bound in (bounds.lo, bounds.hi)
    )
    return (
        unpivot_cells(flows, bounds.features, "received_day")
        .groupBy("received_day", "pos")
        .agg(
            features.feature_name(bounds.features),
            F.count("*").alias("n_rows"),
            F.count_if(value < lo).alias("n_below"),
            F.count_if(value > hi).alias("n_above"),
            features.scaled(F.min(value), lo, hi - lo).alias("min_scaled"),
            features.scaled(F.max(value), lo, hi - lo).alias("max_scaled"),
            features.scaled(F.avg(value), lo, hi - lo).alias("mean_scaled"),
        )
        .drop("pos")
    )


def flow_feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quantiles and the fraction of its range between p01 and p99.

    A small fraction means that outliers compress the remaining values under min-max scaling.
    """
    flows = read_flows(spark, data_dir)
    statistics = (
        repartition_for_sketch(
            unpivot_cells(flows, get_measure_columns(flows)).select("pos", "value")
        )
        .groupBy("pos")
        .agg(
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
            F.percentile_approx("value", [0.01, 0.5, 0.99], _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            "pos",
            "lo",
            "hi",
            *(
                F.col("estimates")[i].alias(name)
                for i, name in enumerate(("p01", "p50", "p99"))
            ),
        )
        .withColumn(
            "used_range",
            F.try_divide(F.col("p99") - F.col("p01"), F.col("hi") - F.col("lo")),
        )
    )
    return features.reindex_by_feature(statistics, get_measure_columns(flows))


def flow_client_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute flows evenly across ten training clients, regardless of skew between sensors."""
    return features.assign_clients(
        read_flows(spark, data_dir).select("flow_id"), "flow_id"
    )


def flow_client_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's skew in row count, labels and scaled measures relative to the whole table.

    Scaling is linear, so it can be applied after computing the means. This way the flows are read only once.
    """
    flows = read_flows(spark, data_dir)
    sensor_stats = stage(
        vectorize_flows(flows)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(1 - F.col("is_benign")).alias("attack_share"),
            vectors.vector_summary(F.col("features"), "min", "max", "mean").alias(
                "own"
            ),
        )
        .withColumn("row_share", F.col("n_rows") / count_rows(flows).scalar())
    )
    global_stats = sensor_stats.groupBy(F.lit("all")).agg(
        Summarizer.min(F.col("own.min")).alias("lo"),
        Summarizer.max(F.col("own.max")).alias("hi"),
        Summarizer.mean(F.col("own.mean"), F.col("row_share")).alias("mean"),
    )
    measures = get_measure_columns(flows)
    stats_row = global_stats.select("lo", "hi", "mean").first()
    lo, hi, mean = (
        [vector.toArray() for vector in stats_row]
        if stats_row
        else np.zeros((3, len(measures)))
    )
    bounds = Bounds(tuple(measures), tuple(lo), tuple(hi))
    mean_shift = vectors.distance(
        F.col("scaled"), vectors.constant_vector(bounds.scale(mean[None])[0])
    )
    return (
        sensor_stats.withColumn("features", F.col("own.mean"))
        .transform(features.to_dense_array, "features")
        .transform(features.apply_minmax, bounds)
        .select(
            "sensor_id",
            "n_rows",
            "row_share",
            "attack_share",
            mean_shift.alias("mean_shift"),
        )
    )
