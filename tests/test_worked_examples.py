"""Check reports against values computed by hand or with NumPy, independently of their SQL queries."""

from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force, odd_tables
from tests.compare import columns
from tests.odd_tables import TINY_SIZES
from weirwatch.plans import flow_anomalies, flow_preparation, heart_screening, uploads
from weirwatch.sources.tables import FLOW_MEASURES

# Synthetic uploads for one run: id, round, sensor, arrival minute, reported row count, and fill value for all weights.
UPLOAD_ROWS = [
    (1, 1, 1, 5, 10, 9.0),
    (2, 1, 1, 5, 10, 1.0),
    (3, 1, 1, 4, 10, 7.0),
    (4, 1, 1, 9, 0, float("nan")),
    (5, 1, 2, 6, 10, 2.0),
    (5, 1, 2, 6, 10, 2.0),
    (6, 1, 3, 30, 10, 60.0),
    (7, 3, 2, 20, 10, 0.5),
    (8, 3, 2, 21, 10, float("inf")),
    (9, 3, 4, 22, 10, None),
]
SQRT_PARAM_COUNT = np.sqrt(sum(TINY_SIZES))


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory, small_dir):
    """Write ``UPLOAD_ROWS`` and the edge-case flows, split across four sensors and duplicated so every error ties."""
    tables = odd_tables.build_tables(small_dir)
    rows = [
        {
            "upload_id": upload_id,
            "run_id": 1,
            "round_no": round_no,
            "sensor_id": sensor_id,
            "n_rows": n_rows,
        }
        | {"received_at": datetime(2025, 3, 3, 0, minute, tzinfo=timezone.utc)}
        | {
            "tensors": (
                [[1.0]] if value is None else [[value] * size for size in TINY_SIZES]
            )
        }
        for upload_id, round_no, sensor_id, minute, n_rows, value in UPLOAD_ROWS
    ]
    flows = pa.concat_tables([tables["flows"]] * 2)
    ids = np.arange(len(flows))
    flows = flows.set_column(0, "flow_id", [ids[::-1]]).set_column(
        1, "sensor_id", [ids % (len(ids) // 2) % 4 + 1]
    )
    upload_table = pa.Table.from_pylist(rows, tables["weight_uploads"].schema)
    return odd_tables.write(
        tmp_path_factory.mktemp("worked"),
        tables | {"flows": flows, "weight_uploads": upload_table},
    )


@pytest.fixture(scope="module")
def flows(worked_dir):
    return brute_force.flows(worked_dir)


def squared_reconstruction_errors(data_dir, model_name, x, tensors=None, squash=True):
    scaled = brute_force.scale_with_stored_bounds(data_dir, model_name, x)
    tensors = tensors or brute_force.load_stored_tensors(data_dir, model_name)
    return (brute_force.compute_activations(tensors, scaled, squash)[-1] - scaled) ** 2


def test_upload_statuses(spark, worked_dir):
    statuses = columns(uploads.uploads_check(spark, worked_dir), "upload_id")[
        "status"
    ].tolist()
    assert (
        statuses
        == "superseded counted superseded bad_count counted counted counted bad_value bad_shape".split()
    )


def test_round_health(spark, worked_dir):
    health = uploads.uploads_round_health(spark, worked_dir).drop("run_id", "began_at")
    assert sorted(health.collect()) == [(1, 3, 3, 2, 1, 1), (3, 2, 1, 0, 2, 0)]


def test_divergence_uses_latest_prior_round_average(spark, worked_dir):
    initial_weights = np.concatenate(
        brute_force.load_stored_tensors(worked_dir, "flow_tiny"), axis=None
    )
    actual = columns(uploads.uploads_divergence(spark, worked_dir), "upload_id")
    assert actual["upload_id"].tolist() == [2, 5, 6, 7]
    np.testing.assert_allclose(
        actual["distance_to_average"], SQRT_PARAM_COUNT * np.array([20, 19, 39, 0])
    )
    expected_distances = [
        *(np.linalg.norm(value - initial_weights) for value in (1, 2, 60)),
        SQRT_PARAM_COUNT * 20.5,
    ]
    np.testing.assert_allclose(actual["distance_to_start"], expected_distances)


def test_clips_only_updates_above_median_norm(spark, worked_dir):
    initial_weights = np.concatenate(
        brute_force.load_stored_tensors(worked_dir, "flow_tiny"), axis=None
    )
    clip_norm = np.linalg.norm(2 - initial_weights)
    clipped_weights = initial_weights + (
        60 - initial_weights
    ) * clip_norm / np.linalg.norm(60 - initial_weights)
    rows = sorted(
        uploads.uploads_clipped_average(spark, worked_dir)
        .filter("round_no = 1")
        .collect()
    )
    assert rows[0][3:6] == (3, 1, pytest.approx(clip_norm))
    np.testing.assert_allclose(
        np.concatenate([row["weights"] for row in rows]), (1 + 2 + clipped_weights) / 3
    )


def test_flows_are_scored_with_latest_valid_model_per_sensor(spark, worked_dir, flows):
    actual = columns(uploads.flow_own_model_scores(spark, worked_dir), "flow_id")
    shared_errors = squared_reconstruction_errors(worked_dir, "flow_tiny", flows.x)
    np.testing.assert_allclose(actual["shared_error"], shared_errors.mean(axis=1))
    for sensor_id, upload_id, value in [
        (1, 2, 1.0),
        (2, 7, 0.5),
        (3, 6, 60.0),
        (4, None, None),
    ]:
        sensor_mask, stored_tensors = (
            flows.sensors == sensor_id,
            brute_force.load_stored_tensors(worked_dir, "flow_tiny"),
        )
        tensors = value and [np.full_like(tensor, value) for tensor in stored_tensors]
        assert set(actual["upload_id"][sensor_mask]) == {upload_id}
        expected = squared_reconstruction_errors(
            worked_dir, "flow_tiny", flows.x[sensor_mask], tensors
        ).mean(axis=1)
        np.testing.assert_allclose(actual["own_error"][sensor_mask], expected)


def test_top_anomalies_break_ties_by_id(spark, worked_dir, flows):
    sq_errors = squared_reconstruction_errors(
        worked_dir, "flow_ae", flows.x[: len(flows.x) // 2]
    )
    sq_errors = np.vstack([sq_errors, sq_errors])
    order = np.lexsort((flows.ids, -sq_errors.mean(axis=1).round(10)))
    top_rows = np.concatenate(
        [order[flows.sensors[order] == sensor_id][:10] for sensor_id in range(1, 5)]
    )
    top_features = np.argsort(-sq_errors[top_rows], axis=1, kind="stable")[:, :3]
    actual = columns(
        flow_anomalies.flow_top_anomalies(spark, worked_dir), "sensor_id", "place"
    )
    assert actual["flow_id"].tolist() == flows.ids[top_rows].tolist()
    assert (actual["top_features"] == np.array(FLOW_MEASURES)[top_features]).all()
    shares = np.take_along_axis(sq_errors[top_rows], top_features, axis=1).sum(
        axis=1
    ) / sq_errors[top_rows].sum(axis=1)
    np.testing.assert_allclose(actual["top_share"], shares)


def test_bounds_drift(spark, worked_dir, flows):
    days = (
        pq.read_table(f"{worked_dir}/flows.parquet")
        .sort_by("flow_id")["received_at"]
        .to_numpy()
        .astype("M8[D]")
    )
    inputs = pq.read_table(
        f"{worked_dir}/model_inputs.parquet", filters=[("model_name", "=", "flow_ae")]
    ).to_pylist()
    bounds = {row["feature"]: (row["pos"], row["lo"], row["hi"]) for row in inputs}
    scaled = brute_force.scale_with_stored_bounds(worked_dir, "flow_ae", flows.x)
    rows = flow_preparation.flow_bounds_drift(spark, worked_dir).collect()
    assert len(rows) == len(set(days)) * len(bounds)
    for day, feature, *metrics in rows:
        (pos, lo, hi), day_mask = bounds[feature], days == np.datetime64(day)
        x = flows.x[day_mask, pos]
        z = scaled[day_mask, pos]
        assert metrics == pytest.approx(
            [len(x), (x < lo).sum(), (x > hi).sum(), z.min(), z.max(), z.mean()]
        )


def test_client_skew(spark, worked_dir, flows):
    scaled = brute_force.scale(flows.x)
    rows = flow_preparation.flow_client_skew(spark, worked_dir).collect()
    assert len(rows) == 4
    for sensor_id, *metrics in rows:
        sensor_mask = flows.sensors == sensor_id
        shift = np.linalg.norm(scaled[sensor_mask].mean(axis=0) - scaled.mean(axis=0))
        assert metrics == pytest.approx(
            [
                sensor_mask.sum(),
                sensor_mask.mean(),
                1 - flows.benign[sensor_mask].mean(),
                shift,
            ]
        )


def test_suspected_label_errors(spark, worked_dir, flows):
    kernel, bias = brute_force.load_stored_tensors(worked_dir, "flow_logit")
    logit_benign = (
        brute_force.scale_with_stored_bounds(worked_dir, "flow_logit", flows.x) @ kernel
        + bias
    ).ravel() > 0
    autoencoder_benign = (
        squared_reconstruction_errors(worked_dir, "flow_ae", flows.x).mean(axis=1)
        <= 0.02
    )
    expected = flows.ids[
        (logit_benign == autoencoder_benign) & (logit_benign != flows.benign)
    ].tolist()
    actual = columns(flow_anomalies.flow_label_suspects(spark, worked_dir), "flow_id")
    assert actual["flow_id"].tolist() == expected != []


def test_target_leakage(spark, small_dir):
    values = brute_force.exams(small_dir)[1]
    inputs = (
        brute_force.clean(values) * [*[1] * 13, include_target]
        for include_target in (1, 0)
    )
    leaky_mse, masked_mse = (
        squared_reconstruction_errors(small_dir, "heart_ae", x, squash=False).mean(
            axis=1
        )
        for x in inputs
    )
    accuracies = [
        ((errors > 150) == values[:, -1]).mean() for errors in (leaky_mse, masked_mse)
    ]
    expected = (
        len(values),
        *accuracies,
        leaky_mse.mean(),
        masked_mse.mean(),
        ((leaky_mse > 150) != (masked_mse > 150)).sum(),
    )
    assert tuple(
        heart_screening.heart_target_leak(spark, small_dir).first()
    ) == pytest.approx(expected, rel=1e-9)
