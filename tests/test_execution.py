"""Tests for query execution: scans, shuffles, Python stages and fault tolerance."""

import re

import pytest

from weirwatch import runtime
from weirwatch.operators import federation
from weirwatch.operators.training import Recipe
from weirwatch.plans import flow_anomalies, flow_preparation, images, uploads
from weirwatch.plans.flow_inputs import build_flow_dataset, load_flows_and_model


def physical_plan(df, capsys) -> tuple[list[str], str]:
    """Return the physical plan's operator names and the full explain output."""
    df.explain("formatted")
    plan_text = capsys.readouterr().out
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE), plan_text


@pytest.mark.parametrize(
    ("query", "python_stages"),
    [
        (flow_preparation.flow_minmax_scaled, 0),
        (images.image_vectors, 0),
        (flow_anomalies.flow_latent_codes, 1),
        (flow_anomalies.flow_label_suspects, 1),
        (uploads.flow_own_model_scores, 1),
    ],
)
def test_scoring_uses_single_scan_without_shuffle(
    spark, small_dir, capsys, query, python_stages
):
    operators, _ = physical_plan(query(spark, small_dir), capsys)
    assert operators.count("Scan") == 1
    assert "Exchange" not in operators
    assert (
        sum("Arrow" in name or "Python" in name for name in operators) == python_stages
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    operators, plan_text = physical_plan(
        images.image_sample_reconstruction(spark, small_dir), capsys
    )
    assert "EqualTo(split,test)" in plan_text
    assert operators.index("TakeOrderedAndProject") < operators.index("ArrowEvalPython")
    _, plan_text = physical_plan(
        flow_preparation.flow_label_audit(spark, small_dir), capsys
    )
    assert "ReadSchema: struct<sensor_id:bigint,label:string>" in plan_text


def test_top_anomalies_are_limited_before_shuffle(spark, small_dir, capsys):
    operators, _ = physical_plan(
        flow_anomalies.flow_top_anomalies(spark, small_dir), capsys
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "query",
    [
        flow_anomalies.flow_error_percentiles_approx,
        flow_preparation.flow_feature_quantiles_approx,
    ],
)
def test_parallelism_is_reduced_only_for_sketch_stage(
    spark, mixed_dir, capsys, monkeypatch, query
):
    default_ops, _ = physical_plan(query(spark, mixed_dir), capsys)
    monkeypatch.setattr(runtime, "SKETCH_TASKS", 1)
    limited_ops, _ = physical_plan(query(spark, mixed_dir), capsys)
    assert "Coalesce" not in default_ops + limited_ops
    assert (
        limited_ops[: limited_ops.index("ObjectHashAggregate")].count("Exchange") == 1
    )


def simulate_executor_loss(spark) -> None:
    """Drop all cached blocks and shuffle output, as happens when the only executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    cached_rdd_ids = list(spark.sparkContext._jsc.getPersistentRDDs())
    assert cached_rdd_ids
    for rdd_id in cached_rdd_ids:
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("shuffle", [True, False])
def test_federated_round_is_deterministic_after_executor_loss(spark, odd_dir, shuffle):
    flows_df, model = load_flows_and_model(spark, odd_dir, "flow_tiny")
    dataset = build_flow_dataset(flows_df, model.bounds)
    config = Recipe(shuffle=shuffle, window_batches=2)
    with dataset.by_client("sensor_id", 512, config.order).cached() as sensor_shards:
        loss, original_model = federation.run_federated_round(
            sensor_shards, model, config
        )
        simulate_executor_loss(spark)
        recomputed_loss, recomputed_model = federation.run_federated_round(
            sensor_shards, model, config
        )
    assert loss == recomputed_loss
    assert (original_model.weights == recomputed_model.weights).all()
