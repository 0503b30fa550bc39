"""Tests for heart jobs with no SQL equivalent, using brute-force reference implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows, columns
from weirwatch.operators import training
from weirwatch.plans import heart_classification, heart_screening, heart_training
from weirwatch.plans.heart_inputs import read_exams
from weirwatch.runtime import create_small_dataframe
from weirwatch.sources.model_store import load_checkpoint, load_model
from weirwatch.sources.tables import HEART_FEATURES


def test_logistic_fit_is_robust_to_extreme_finite_value(spark, medium_dir):
    _, x, y = brute_force.load_valid_exams(medium_dir)
    intercept, coefficients = brute_force.fit_logistic_regression(x, y)
    # A positive coefficient fits the synthetic outlier perfectly, so the optimal model is unchanged.
    assert coefficients[HEART_FEATURES.index("chol")] > 0
    exams_df = read_exams(spark, medium_dir)
    outlier = dict(zip(HEART_FEATURES, map(str, x[0].tolist()))) | {
        "chol": "1e10",
        "target": "1",
    }
    outlier_df = exams_df.limit(1).withColumns(
        {name: F.lit(value) for name, value in outlier.items()}
    )
    actual = heart_classification.classify_records(
        exams_df.union(outlier_df)
    ).rows.first()
    expected_loss = (
        brute_force.log_loss(intercept + x @ coefficients, y) * len(y) / (len(y) + 1)
    )
    assert (actual["n_rows"], actual["log_loss"]) == (
        len(y) + 1,
        pytest.approx(expected_loss, abs=0.001),
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_pooled_fit_matches_maximum_likelihood_estimate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, x, y = brute_force.load_valid_exams(data_dir)
    intercept, coefficients = brute_force.fit_logistic_regression(x, y)
    log_odds = intercept + x @ coefficients

    metrics = heart_classification.heart_logistic_job(spark, data_dir).first()
    assert metrics[:3] == (
        len(y),
        len(brute_force.exams(data_dir)[0]) - len(y),
        y.sum(),
    )
    assert metrics["log_loss"] == pytest.approx(
        brute_force.log_loss(log_odds, y), abs=1e-6
    )
    assert metrics["accuracy"] == pytest.approx(((log_odds > 0) == y).mean(), abs=0.003)

    actual = dict(
        heart_classification.heart_logistic_coefficients(spark, data_dir).collect()
    )
    assert actual == pytest.approx(
        {"intercept": intercept, **dict(zip(HEART_FEATURES, coefficients))}, abs=1e-7
    )


def test_classifier_reports_missing_column(spark, odd_dir):
    with pytest.raises(ValueError, match="lacks the columns .'thal'"):
        heart_classification.classify_records(read_exams(spark, odd_dir).drop("thal"))


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "medium_dir"])
def test_per_clinic_fit_minimizes_log_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clinics, all_x, all_y = brute_force.load_valid_exams(data_dir)
    clinic_fits = (
        heart_classification.heart_logistic_per_clinic(spark, data_dir)
        .fillna(-1, ["clinic_id"])
        .collect()
    )
    assert sorted(row["clinic_id"] for row in clinic_fits) == sorted(set(clinics))
    for clinic, n_rows, n_positive, coefficients, loss, accuracy in clinic_fits:
        x = all_x[clinics == clinic]
        y = all_y[clinics == clinic]
        assert (n_rows, n_positive) == (len(y), y.sum())
        if len(set(y)) == 1:
            assert (coefficients, loss, accuracy) == (None, 0, 1)
            continue
        log_odds = coefficients[0] + x @ coefficients[1:]
        assert loss == pytest.approx(brute_force.log_loss(log_odds, y), abs=1e-9)
        assert accuracy == pytest.approx(((log_odds > 0) == y).mean())
        intercept, reference_coefs = brute_force.fit_logistic_regression(x, y)
        assert loss <= brute_force.log_loss(intercept + x @ reference_coefs, y) + 1e-6


def _reference_federated_training(clinics, scaled_x, y):
    """Yield the global coefficients after each of 20 federated averaging rounds."""
    design_matrix, global_coefs = np.column_stack(
        [np.ones(len(y)), scaled_x]
    ), np.zeros(14)
    for _ in range(20):
        local_coefs = {clinic: global_coefs for clinic in set(clinics)}
        for clinic in 5 * list(local_coefs):
            clinic_x = design_matrix[clinics == clinic]
            clinic_y = y[clinics == clinic]
            residual = brute_force.sigmoid(clinic_x @ local_coefs[clinic]) - clinic_y
            local_coefs[clinic] = local_coefs[
                clinic
            ] - 0.5 * clinic_x.T @ residual / len(clinic_x)
        global_coefs = np.mean(list(local_coefs.values()), axis=0)
        yield global_coefs


def test_federated_logistic_matches_sequential_reference(spark, odd_dir):
    clinics, x, y = brute_force.load_valid_exams(odd_dir)
    scaled_x = brute_force.scale(x)
    history = heart_classification.heart_federated_logistic(spark, odd_dir).collect()
    assert [row["round_no"] for row in history] == list(range(1, 21))
    for row, expected in zip(
        history, _reference_federated_training(clinics, scaled_x, y)
    ):
        assert row["n_clients"] == len(set(clinics))
        assert row["log_loss"] == pytest.approx(
            brute_force.log_loss(expected[0] + scaled_x @ expected[1:], y)
        )
        np.testing.assert_allclose(row["coefficients"], expected, atol=1e-12)


def test_strategies_are_evaluated_on_held_out_exams(spark, odd_dir):
    clinics, x, y = brute_force.load_valid_exams(odd_dir, held_out=False)
    *_, global_coefs = _reference_federated_training(clinics, brute_force.scale(x), y)
    test_clinics, test_x, test_y = brute_force.load_valid_exams(odd_dir, held_out=True)
    test_mask = test_clinics == 1
    log_odds = {
        "federated": global_coefs[0]
        + brute_force.scale(test_x[test_mask], x.min(0), x.max(0)) @ global_coefs[1:]
    }
    for strategy, train_index in (("pooled", slice(None)), ("own", clinics == 1)):
        intercept, coefficients = brute_force.fit_logistic_regression(
            x[train_index], y[train_index]
        )
        log_odds[strategy] = intercept + test_x[test_mask] @ coefficients

    rows = heart_classification.heart_strategies_compared(spark, odd_dir).collect()
    assert sum(row["n_rows"] for row in rows if row["strategy"] == "pooled") == len(
        test_y
    )
    actual = {
        row["strategy"]: (row["accuracy"], row["log_loss"])
        for row in rows
        if row["clinic_id"] == 1
    }
    for strategy, z in log_odds.items():
        expected = ((z > 0) == test_y[test_mask]).mean(), brute_force.log_loss(
            z, test_y[test_mask]
        )
        assert actual[strategy] == pytest.approx(expected, abs=1e-4)


def test_federated_autoencoder_reduces_mse_and_overwrites_saved_model(
    spark, odd_dir, small_dir, tmp_path
):
    heart_training.train_federated(read_exams(spark, small_dir), str(tmp_path))
    rows = heart_training.train_federated(
        read_exams(spark, odd_dir), str(tmp_path)
    ).rows.collect()
    assert [row[:2] for row in rows] == [
        (layer, kind) for layer in range(1, 7) for kind in ("kernel", "bias")
    ]
    clinics, values = brute_force.exams(odd_dir)
    x = brute_force.clean(values)
    initial_model = load_model(spark, f"{tmp_path}/initial_model")
    initial_mse = brute_force.mse(
        list(initial_model.architecture.tensors(initial_model.weights).values()),
        x,
        squash=False,
    )
    mse = brute_force.mse(
        brute_force.reshape_tensors([row["weights"] for row in rows]), x, squash=False
    )
    assert mse < initial_mse
    assert rows[0][4:] == (
        len(set(clinics)),
        len(x),
        pytest.approx(initial_mse),
        pytest.approx(mse),
    )
    assert (
        load_model(spark, f"{tmp_path}/model").weights
        == np.concatenate([row["weights"] for row in rows])
    ).all()


def test_training_stops_at_first_round_below_baseline(spark, odd_dir, tmp_path):
    x = brute_force.clean(brute_force.exams(odd_dir)[1])
    result = columns(heart_training.heart_train_then_screen_job(spark, odd_dir))
    (baseline,), (n_rounds,) = set(result["baseline_mse"]), set(
        result["n_rounds"].tolist()
    )
    assert baseline == pytest.approx(x.var(axis=0).mean())
    assert (len(set(result["exam_id"])), result["n_copies"].sum()) == (
        len(result["exam_id"]),
        len(x),
    )
    assert (result["flagged"] == (result["error"] > 150)).all()
    assert np.average(result["error"], weights=result["n_copies"]) < baseline

    heart_training.train_until_below_baseline(
        read_exams(spark, odd_dir), str(tmp_path), max_rounds=n_rounds - 1
    )
    assert (
        heart_screening.evaluate_saved(
            read_exams(spark, odd_dir), str(tmp_path)
        ).rows.first()["mse"]
        >= baseline
    )


def test_resumed_training_matches_full_batch_adam_after_crash(
    spark, odd_dir, tmp_path, monkeypatch
):
    x = brute_force.clean(brute_force.exams(odd_dir)[1])
    history = brute_force.train_with_adam(
        brute_force.load_stored_tensors(odd_dir, "heart_ae"), [x] * 20, squash=False
    )
    uninterrupted_df = heart_training.heart_resume_training(spark, odd_dir)
    expected = [
        (step, len(x), pytest.approx(brute_force.mse(t, x, squash=False)))
        for step, t in enumerate(history)
    ]
    assert uninterrupted_df.collect() == expected

    calls = []

    def flaky_gradient(*args, gradient_fn=training.table_gradient):
        calls.append(None)
        if len(calls) == 13:
            raise KeyboardInterrupt
        return gradient_fn(*args)

    monkeypatch.setattr(training, "table_gradient", flaky_gradient)
    exams_df = read_exams(spark, odd_dir)
    initial_model = load_model(spark, odd_dir, "heart_ae")
    with pytest.raises(KeyboardInterrupt):
        heart_training.resume_training(exams_df, initial_model, str(tmp_path))
    assert load_checkpoint(spark, str(tmp_path)).optimizer_state[-1] == 10
    assert_same_rows(
        heart_training.resume_training(exams_df, initial_model, str(tmp_path)),
        uninterrupted_df,
    )
    assert len(calls) == 13 + 10
    saved_model = load_model(spark, str(tmp_path))
    np.testing.assert_allclose(
        saved_model.weights, np.concatenate(history[-1], axis=None), atol=1e-8
    )


def test_model_trained_without_target_screens_unlabelled_exams(
    spark, odd_dir, tmp_path
):
    exams_df = read_exams(spark, odd_dir).drop("target")
    heart_training.train_until_below_baseline(
        exams_df, str(tmp_path), max_rounds=1, columns=HEART_FEATURES
    )
    assert (
        heart_screening.screen_exams(exams_df, str(tmp_path)).rows.count()
        == exams_df.distinct().count()
    )


def test_screening_rejects_exams_missing_model_columns(spark, odd_dir):
    with pytest.raises(ValueError, match="lacks the columns .'chol'"):
        heart_screening.evaluate_saved(
            read_exams(spark, odd_dir).drop("chol"), odd_dir, "heart_ae"
        )
