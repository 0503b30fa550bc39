import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import columns, run_sql
from weirwatch.operators import anomaly, metrics, ranking
from weirwatch.plans import flow_anomalies, flow_anomalies_sql, flow_preparation
from weirwatch.runtime import create_small_dataframe


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE partition coalescing disabled, so even small groups span many range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def sample():
    """Generate skewed data with one dominant group, a null group (encoded as -1) and a third of the values tied."""
    rng = np.random.default_rng(0)
    error = np.where(
        rng.random(30_000) < 1 / 3, 0.5, rng.exponential(size=30_000).round(4)
    )
    group = rng.choice([1, 2, 3, -1], 30_000, p=[0.7, 0.2, 0.099, 0.001])
    return {"group": group, "error": error, "attack": rng.random(30_000) < error / 4}


@pytest.fixture(scope="module")
def table(session, sample):
    return session.createDataFrame(pa.table(sample)).withColumn(
        "group", F.nullif("group", F.lit(-1))
    )


def test_running_totals_carry_across_range_partitions(session):
    df = session.range(1000).selectExpr(
        "id", "IF(id < 900, NULL, id % 2) AS g", "id AS amount"
    )
    totals = columns(ranking.running_totals(df, "id", ["amount"], by=["g"]), "id")
    for row_ids in (np.arange(900), np.arange(900, 1000, 2), np.arange(901, 1000, 2)):
        assert (totals["amount_before"][row_ids] == row_ids.cumsum() - row_ids).all()
        assert (totals["amount_total"][row_ids] == row_ids.sum()).all()


def test_group_percentiles_match_numpy(table, sample):
    ranked_df = ranking.ranked_values(table, "error", ["group"])
    actual = ranking.percentiles(ranked_df, [0, 0.4, 0.95, 1], ["group"]).collect()
    assert len(actual) == 16
    for row in actual:
        values = sample["error"][sample["group"] == (row["group"] or -1)]
        assert row["threshold"] == pytest.approx(
            np.quantile(values, row["q"]), abs=1e-12
        )


@pytest.mark.parametrize("q", [0, 0.4, 0.95, 0.9999, 1])
def test_percentile_is_exact_with_sketch_prefilter(table, sample, q):
    assert ranking.error_percentile(table, q=q) == pytest.approx(
        np.quantile(sample["error"], q), abs=1e-10
    )


def test_integer_rank_is_robust_to_floating_point_error(session):
    assert 0.58 * 50 < 29
    errors_df = session.range(51).selectExpr("double(id) AS error")
    (row,) = anomaly.threshold_sweep(errors_df, F.col("error") > 40, [0.58]).collect()
    assert (row["threshold"], row["n_flagged"], row["n_caught"]) == (29, 21, 10)


@pytest.mark.parametrize(
    ("errors", "threshold", "n_flagged"),
    [
        (range(1, 21), 19.05, 1),
        ([3] * 9, 3, 0),
        ([7], 7, 0),
        ([1, math.inf, math.inf], math.inf, 0),
    ],
)
def test_flags_errors_strictly_above_percentile(session, errors, threshold, n_flagged):
    flagged = columns(
        anomaly.flag_by_percentile(
            create_small_dataframe(session, zip(errors), "error double")
        )
    )
    assert flagged["threshold"] == pytest.approx(threshold)
    assert flagged["is_anomaly"].sum() == n_flagged


def test_flags_errors_strictly_above_fixed_threshold(session):
    flagged_df = anomaly.flag_by_threshold(
        create_small_dataframe(session, zip([149, 150, 151]), "error double")
    )
    assert columns(flagged_df, "error")["is_anomaly"].tolist() == [0, 0, 1]


def test_area_under_roc_matches_pairwise_reference(table, sample):
    for row in metrics.area_under_roc(
        table, "error", F.col("attack"), ["group"]
    ).collect():
        group_mask = sample["group"] == (row["group"] or -1)
        positives, negatives = (
            sample["error"][group_mask & sample["attack"]],
            sample["error"][group_mask & ~sample["attack"]],
        )
        u_statistic = sum(
            (score > negatives).sum() + (score == negatives).sum() / 2
            for score in positives
        )
        assert row["auc"] == pytest.approx(
            u_statistic / len(positives) / len(negatives), abs=1e-12
        )


def test_integer_threshold_scores_match_brute_force(session):
    errors = [0, 0.2, 1, 1.5, 2.5, 3.5, 3.5, 1e25, 9, 2]
    labels = [0, 1, 0, 0, None, 1, 2, 1, 0, 1]
    df = create_small_dataframe(
        session, zip(errors, labels), "error double, label double"
    )
    scores = anomaly.evaluate_integer_thresholds(df, "label", also=[6]).collect()
    assert sorted(row["threshold"] for row in scores) == [0, 1, 2, 3, 4, 6, 9, 1e25]
    for threshold, n_rows, n_correct in scores:
        assert (n_rows, n_correct) == (
            10,
            sum(label == (error > threshold) for error, label in zip(errors, labels)),
        )


def assert_close_in_rank(
    values: np.ndarray, estimate: float, q: float, tolerance: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (q + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (q - tolerance) * len(values) - 1


def test_approx_error_percentiles_are_within_rank_tolerance(spark, medium_dir):
    errors = run_sql(medium_dir, flow_anomalies_sql.FLOW_ANOMALY_FLAGS)[
        "error"
    ].to_numpy()
    rows = flow_anomalies.flow_error_percentiles_approx(spark, medium_dir).collect()
    assert [row["per_mille"] for row in rows] == [500, 900, 950, 990, 999]
    for per_mille, n_rows, mean_error, threshold in rows:
        assert (n_rows, mean_error) == (len(errors), pytest.approx(errors.mean()))
        assert_close_in_rank(errors, threshold, per_mille / 1000, 0.0005)


def test_approx_sensor_thresholds_are_within_rank_tolerance(spark, odd_dir):
    flags = columns(flow_anomalies.flow_sensor_flags_approx(spark, odd_dir), "flow_id")
    expected = run_sql(odd_dir, flow_anomalies_sql.FLOW_ANOMALY_FLAGS).sort_by(
        "flow_id"
    )
    np.testing.assert_allclose(flags["error"], expected["error"])
    assert (flags["is_anomaly"] == (flags["error"] > flags["threshold"])).all()
    for sensor in set(flags["sensor_id"]):
        (threshold,) = set(flags["threshold"][flags["sensor_id"] == sensor])
        assert_close_in_rank(
            flags["error"][flags["sensor_id"] == sensor], threshold, 0.95, 0.001
        )


def test_approx_feature_quantiles_are_within_rank_tolerance(spark, medium_dir):
    rows = (
        flow_preparation.flow_feature_quantiles_approx(spark, medium_dir)
        .orderBy("pos")
        .collect()
    )
    for row, values in zip(rows, brute_force.flows(medium_dir).x.T, strict=True):
        assert (row["lo"], row["hi"]) == (values.min(), values.max())
        assert row["used_range"] == (
            (row["p99"] - row["p01"]) / np.ptp(values) if np.ptp(values) else None
        )
        for name, q in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            assert_close_in_rank(values, row[name], q, 0.001)
