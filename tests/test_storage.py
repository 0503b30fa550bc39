"""Tests for model persistence, snapshot tables and the shared staging directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import TINY_SIZES
from weirwatch import runtime
from weirwatch.operators.averaging import average_weights
from weirwatch.plans import uploads, uploads_sql
from weirwatch.sources.folders import CommitLog, Folder
from weirwatch.sources.model_store import load_checkpoint, load_model, save_model
from weirwatch.sources.tables import read_table


@pytest.mark.parametrize("name", ["flow_cnn", "flow_logit", "image_ae"])
def test_model_save_load_round_trip(spark, small_dir, tmp_path, name):
    model = load_model(spark, small_dir, name)
    model = model.with_weights(model.weights / 3)
    assert load_checkpoint(spark, str(tmp_path)) is None
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.name, loaded.bounds, vars(loaded.architecture)) == (
        name,
        model.bounds,
        vars(model.architecture),
    )
    assert (loaded.weights == model.weights).all()


@pytest.mark.parametrize(
    ("name", "message"), [("absent", "the model absent"), (None, "exactly one model")]
)
def test_load_model_rejects_unknown_or_ambiguous_model(spark, small_dir, name, message):
    with pytest.raises(ValueError, match=message):
        load_model(spark, small_dir, name)


def test_interrupted_save_preserves_previous_model_and_unrelated_files(
    spark, small_dir, tmp_path, monkeypatch
):
    (tmp_path / "notes.txt").write_text("kept")
    save_model(spark, load_model(spark, small_dir, "flow_tiny"), str(tmp_path))
    new_model = load_model(spark, small_dir, "flow_logit")
    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "commit", lambda *_: None)
        save_model(spark, new_model, str(tmp_path))
    assert load_model(spark, str(tmp_path)).name == "flow_tiny"
    save_model(spark, new_model, str(tmp_path))
    assert load_model(spark, str(tmp_path)).name == "flow_logit"
    assert (tmp_path / "notes.txt").exists()


def _merge_counts(spark, table, rows, batch_id=None):
    updates_df = runtime.create_small_dataframe(spark, rows, "key int, n bigint")
    table.merge(
        updates_df,
        lambda combined_df: combined_df.groupBy("key").agg(F.sum("n").alias("n")),
        batch_id,
    )


def test_upserts_are_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    uploads_df = read_table(spark, odd_dir, "weight_uploads")
    for remainder, n_buckets in ((2, 3), (0, 5), (1, None), (2, None)):
        batch_df = uploads_df.filter(F.col("upload_id") % 3 == remainder)
        snapshot_df = uploads.upsert_sensor_models(
            batch_df, TINY_SIZES, str(tmp_path), n_buckets
        )
    assert_same_rows(snapshot_df, run_sql(odd_dir, uploads_sql.SENSOR_MODELS_UPSERT))


@pytest.mark.parametrize(("weighted", "expected"), [(False, [2, 4]), (True, [2.5, 5])])
def test_average_weights_matches_known_values(spark, weighted, expected):
    clients_df = runtime.create_small_dataframe(
        spark, [([1, 2], 1), ([3, 6], 3)], "weights array<double>, n_rows bigint"
    )
    assert average_weights(clients_df, weighted=weighted).first() == (2, 4, expected)


def test_staging_scope_cleans_up_only_its_own_tables(spark):
    outer_df = runtime.stage(spark.range(3))
    with runtime.staging_scope():
        scoped_df = runtime.stage(outer_df)
        staging_dir = Folder(spark, scoped_df.inputFiles()[0].rpartition("/")[0])
        assert scoped_df.count() == 3
    assert (staging_dir.names(), outer_df.count()) == ([], 3)


def test_cluster_requires_configured_shared_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert runtime.new_staging_path(mock_spark, "test").startswith("hdfs:///work/test-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
