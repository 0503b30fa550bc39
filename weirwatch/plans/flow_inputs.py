"""Shared inputs for flow jobs: raw flows and their cleaned feature vectors.

Raw flows have ``flow_id``, ``sensor_id``, a string ``label``, two optional timestamps, and any number of
string-typed measure columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions import cells
from weirwatch.models.network import Bounds, Model
from weirwatch.operators.cleaning import clean_features, select_features
from weirwatch.operators.features import fit_minmax
from weirwatch.operators.shards import TrainingDataset
from weirwatch.plans.csv_inputs import read_csv_records
from weirwatch.sources.model_store import load_model
from weirwatch.sources.tables import FLOW_FILE_LABEL, read_table

FLOW_IDENTITY = ("flow_id", "sensor_id", "started_at", "received_at")


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flows")


def read_flow_csv(
    spark: SparkSession, path: str, label_col: str = FLOW_FILE_LABEL
) -> DataFrame:
    """Read raw flows from CSV files with a header. All columns except the label and identifiers are measures."""
    return read_csv_records(spark, path, "flow_id", "sensor_id").withColumnRenamed(
        label_col, "label"
    )


def get_measure_columns(flows: DataFrame) -> list[str]:
    return select_features(flows, exclude=(*FLOW_IDENTITY, "label")).columns


def vectorize_flows(
    flows: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Replace the measures with a cleaned ``features`` vector, and the label with ``class_name`` and ``is_benign``.

    Pass a model's features as ``measures`` to select and order columns by name. A missing column raises an error.
    """
    label = F.col("label") if "label" in flows.columns else F.lit(None).cast("string")
    return clean_features(flows, measures or get_measure_columns(flows)).select(
        *(name for name in FLOW_IDENTITY if name in flows.columns),
        "features",
        cells.class_name(label).alias("class_name"),
        cells.is_benign(label).alias("is_benign"),
    )


def load_flows_and_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[DataFrame, Model]:
    """Return the flows vectorized to match a stored model's input features, along with the model."""
    model = load_model(spark, data_dir, model_name)
    return vectorize_flows(read_flows(spark, data_dir), model.features), model


def fit_flow_bounds(flows: DataFrame, vectors: DataFrame | None = None) -> Bounds:
    """Fit min-max bounds that scale the raw flows to [0, 1]. Pass ``vectors`` to reuse cached feature vectors."""
    measures = get_measure_columns(flows)
    bounds = fit_minmax(
        vectorize_flows(flows) if vectors is None else vectors, "features", measures
    )
    return bounds or Bounds.uniform(measures)


def build_flow_dataset(
    vectors: DataFrame,
    bounds: Bounds,
    dtype: str = "float64",
    label_col: str | None = None,
) -> TrainingDataset:
    """Build a training dataset from flow vectors. ``float32`` trains twice as fast and suffices for [0, 1] values."""
    return TrainingDataset(
        vectors, bounds, key="flow_id", label=label_col, dtype=dtype, unique_key=True
    )
