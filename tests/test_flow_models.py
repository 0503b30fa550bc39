"""Tests for flow jobs with no SQL equivalent, using reference implementations or model quality checks."""

from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, columns
from weirwatch.models import presets
from weirwatch.models.arithmetic import summed_loss
from weirwatch.models.network import Bounds, Model
from weirwatch.operators import anomaly, features, inference
from weirwatch.operators.shards import TrainingDataset
from weirwatch.operators.training import Recipe, fit_autoencoder, fit_network
from weirwatch.plans.flow_inputs import load_flows_and_model
from weirwatch.runtime import create_small_dataframe


def test_encode_decode_matches_reconstruction_and_fused_error(spark, odd_dir):
    flows_df, model = load_flows_and_model(spark, odd_dir, "flow_ae")
    decoded_df = inference.decode(
        inference.encode(flows_df, "features", model), "code", model
    )
    reconstructed_df = inference.reconstruct(flows_df, "features", model)
    assert_same_rows(
        decoded_df.select("flow_id", "reconstruction"),
        reconstructed_df.select("flow_id", "reconstruction"),
    )
    unfused_df = features.row_error(
        features.apply_minmax(reconstructed_df, model.bounds),
        "scaled",
        "reconstruction",
    )
    fused_df = inference.score_errors(flows_df, "features", model)
    assert_same_rows(
        unfused_df.select("flow_id", "error"), fused_df.select("flow_id", "error")
    )


def test_injected_outliers_have_highest_errors(spark):
    rng = np.random.default_rng(0)
    x = brute_force.sigmoid(rng.normal(size=(2000, 3)) @ rng.normal(0, 0.5, (3, 16)))
    x[:100] = rng.random((100, 16))
    df = create_small_dataframe(
        spark, enumerate(x), "flow_id int, features array<double>"
    )
    model = Model.fresh(
        "m",
        presets.build_autoencoder("deep_sigmoid", 16),
        Bounds.uniform(list(map(str, range(16)))),
    )
    model = fit_autoencoder(
        TrainingDataset(df, model.bounds, key="flow_id"),
        model,
        Recipe(epochs=20, batch_size=64),
    )
    flagged_df = anomaly.flag_by_percentile(
        inference.score_errors(df, "features", model).drop("features")
    )
    assert columns(flagged_df, "flow_id")["is_anomaly"][:100].sum() >= 98


def _load_scaled_flows_by_sensor(data_dir):
    flows = brute_force.flows(data_dir)
    x = brute_force.scale_with_stored_bounds(data_dir, "flow_tiny", flows.x)
    return x, {sensor: x[flows.sensors == sensor] for sensor in set(flows.sensors)}


def _reference_federated_training(data_dir, weighted=False):
    groups = _load_scaled_flows_by_sensor(data_dir)[1].values()
    history = [brute_force.load_stored_tensors(data_dir, "flow_tiny")]
    averaging_weights = [len(sensor_x) if weighted else 1 for sensor_x in groups]
    for _ in range(5):
        trained = [
            brute_force.train_with_adam(
                history[-1], brute_force.split_into_batches(sensor_x, 256)
            )[-1]
            for sensor_x in groups
        ]
        history.append(
            [
                np.average(tensors, axis=0, weights=averaging_weights)
                for tensors in zip(*trained)
            ]
        )
    return history
