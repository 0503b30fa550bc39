import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, columns
from weirwatch.operators import cleaning, features, metrics
from weirwatch.plans.flow_inputs import read_flows, fit_flow_bounds
from weirwatch.plans.flow_preparation import save_bounds
from weirwatch.runtime import create_small_dataframe
from weirwatch.sources.model_store import load_bounds

CELLS = {
    "1.5": 1.5,
    " 2 ": 2.0,
    "\t3\t": 3.0,
    None: 0.0,
    "": 0.0,
    "abc": 0.0,
    "1,5": 0.0,
    "0x10": 0.0,
    "NaN": 0.0,
    "nan": 0.0,
    "Infinity": 1e10,
    "+Infinity": 1e10,
    "inf": 1e10,
    "1e400": 1e10,
    "-Infinity": -1e10,
    "-inf": -1e10,
    "2e10": 2e10,
}


def make_indexed_df(spark, values, schema):
    return create_small_dataframe(spark, enumerate(values), f"id int, {schema}")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_clean_table_and_clean_features_parse_all_cell_formats(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    raw_df = make_indexed_df(session, CELLS, "`rate.per/s` string")
    assembled_df = features.assemble_features(
        cleaning.clean_table(raw_df, label=None, keep=["id"]), ["rate.per/s"]
    )
    for cleaned_df in (assembled_df, cleaning.clean_features(raw_df, ["rate.per/s"])):
        assert columns(cleaned_df.select("id", "features"), "id")[
            "features"
        ].ravel().tolist() == list(CELLS.values())


def test_only_exact_benign_label_is_positive(spark):
    raw_df = make_indexed_df(
        spark,
        ["BENIGN", "  BENIGN ", "benign", "BENIGN\t", "ATTACK", "NaN", None],
        "` Label ` string",
    )
    assert columns(cleaning.clean_table(raw_df, keep=["id"]), "id")[
        "Label"
    ].tolist() == [1, 1, 0, 0, 0, 0, 0]


def test_cleaning_steps_accept_custom_parameters(spark):
    labels_df = make_indexed_df(spark, [None, "nan", " x\t "], "Label string")
    filled_df = cleaning.fill_missing_label(
        cleaning.trim_values(labels_df, ["Label"]), fill="none"
    )
    assert columns(filled_df, "id")["Label"].tolist() == ["none", "none", "x\t"]
    numeric_df = make_indexed_df(spark, [None, math.nan, -math.inf, 99.0], "x double")
    finite_df = cleaning.replace_infinite(
        cleaning.fill_missing(numeric_df, ["x"], value=-1), ["x"], magnitude=5
    )
    assert columns(finite_df, "id")["x"].tolist() == [-1, -1, -5, 99]


def test_selects_columns_by_exact_name(spark):
    df = spark.range(1).selectExpr("1 AS `a.b`", "2 AS `c``d`", "3 AS Label")
    assert cleaning.select_columns(df, ["c`d", "a.b"]).first() == (2, 1)
    assert cleaning.select_features(df).columns == ["a.b", "c`d"]
    with pytest.raises(ValueError, match="lacks the columns .'label'"):
        cleaning.select_columns(df, ["label"])
    with pytest.raises(ValueError, match="more than once"):
        cleaning.strip_column_names(df.toDF("a", " a", "b"))


@pytest.mark.parametrize("value", [None, math.nan])
def test_assemble_features_rejects_null_and_nan(spark, value):
    with pytest.raises(PySparkException, match="null or NaN"):
        features.assemble_features(
            make_indexed_df(spark, [value], "x double"), ["x"]
        ).collect()


def test_scaling_does_not_clip_and_centres_constant_features(spark):
    bounds = features.fit_minmax(
        make_indexed_df(spark, [[0, 7], [5, 7], [10, 7]], "features array<double>"),
        "features",
        "ab",
    )
    scaled_df = features.apply_minmax(
        make_indexed_df(spark, [[0, 7], [5, 9], [20, 0]], "features array<double>"),
        bounds,
    )
    assert columns(scaled_df, "id")["scaled"].tolist() == [
        [0, 0.5],
        [0.5, 0.5],
        [2, 0.5],
    ]


def test_minmax_scaling_matches_mllib_and_numpy_implementations(spark):
    x = np.random.default_rng(0).normal(size=(50, 4)) * [1, 1e10, 0, 1e-7] - [
        9,
        0,
        0,
        0,
    ]
    df = make_indexed_df(spark, x, "features array<double>").withColumn(
        "vector", array_to_vector(F.col("features"))
    )
    bounds = features.fit_minmax(df, "features", "abcd")
    scaled_df = features.apply_minmax(df, bounds).select("id", "scaled")
    mllib_df = MinMaxScaler(inputCol="vector", outputCol="scaled").fit(df).transform(df)
    assert_same_rows(
        scaled_df, features.to_dense_array(mllib_df, "scaled").select("id", "scaled")
    )
    assert (columns(scaled_df, "id")["scaled"] == bounds.scale(x)).all()


def test_scaler_save_load_round_trip(spark, odd_dir, tmp_path):
    flows = read_flows(spark, odd_dir)
    save_bounds(flows, str(tmp_path))
    assert load_bounds(spark, str(tmp_path)) == fit_flow_bounds(flows)


def test_converts_sparse_vectors_to_dense_arrays(spark):
    df = spark.createDataFrame([(Vectors.sparse(3, {1: 2.0}),)], ["v"])
    assert features.to_dense_array(df, "v").first()["v"] == [0, 2, 0]


def test_tensor_flatten_reshape_round_trip(spark):
    grid_df = make_indexed_df(
        spark, [[[0, 51, 102], [153, 204, 255]]], "g array<array<int>>"
    )
    flat_df = features.rescale(features.flatten_tensor(grid_df, "g"), "g")
    assert flat_df.first()["g"] == [0, 0.2, 0.4, 0.6, 0.8, 1]
    assert features.reshape_tensor(flat_df, "g", (2, 3)).first()["g"] == [
        [0, 0.2, 0.4],
        [0.6, 0.8, 1],
    ]
    with pytest.raises(PySparkException, match="2 by 2"):
        features.reshape_tensor(flat_df, "g", (2, 2)).collect()


def test_row_error_computes_mse_and_rejects_length_mismatch(spark):
    df = spark.range(1).selectExpr(
        "array(1D, 2D, 3D) AS x", "array(1D, 0D, 0D) AS y", "array(1D) AS short"
    )
    assert metrics.mean_error(features.row_error(df, "x", "y")).first()[
        "mse"
    ] == pytest.approx(13 / 3)
    with pytest.raises(PySparkException, match="3 values with 1"):
        features.row_error(df, "x", "short").collect()


@pytest.mark.parametrize("stride", [1, 2, 10])
def test_client_assignment_is_balanced_and_depends_only_on_key(spark, stride):
    assignments = columns(
        features.assign_clients(spark.range(0, 20_000 * stride, stride), "id"), "id"
    )["client_no"]
    assert (
        np.abs(np.bincount(assignments, minlength=10) - 2000).max()
        <= 5 * math.sqrt(2000) + 1
    )
    subset_df = features.assign_clients(
        spark.range(0, 100 * stride, stride).repartition(3), "id"
    )
    assert (columns(subset_df, "id")["client_no"] == assignments[:100]).all()


def test_null_label_counts_as_incorrect(spark):
    df = create_small_dataframe(
        spark, [(1, 1), (0, 1), (None, 0)], "label int, prediction int"
    )
    assert metrics.filter_correct(df, "label").collect() == [(1, 1)]
    assert metrics.count_rows(df, F.col("prediction") == 1).first() == (2,)
    assert metrics.accuracy(df.limit(0), "label").first() == (0, 0, None)
    report = metrics.build_metrics_report("test", metrics.accuracy(df, "label"))
    assert dict(report.collect()) == {"n_rows": 3, "correct": 1, "accuracy": 1 / 3}


@pytest.mark.parametrize(
    ("part", "whole", "expected"), [(201, 20_000, 1.01), (2, 3, 66.67), (0, 0, None)]
)
def test_percentages_round_half_up(spark, part, whole, expected):
    assert (
        spark.range(1).select(metrics.percent(F.lit(part), F.lit(whole))).first()[0]
        == expected
    )
