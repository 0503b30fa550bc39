"""Smoke tests checking that CLI commands not covered elsewhere dispatch to their jobs."""

import pytest

from weirwatch import cli

COMMANDS = [
    ("train-then-screen", "heart_exams", "--format parquet", "metric"),
    (
        "resume-training",
        "heart_exams",
        "--format parquet --steps 2 --model-name heart_ae",
        "step_no",
    ),
    (
        "screen-exams",
        "heart_exams",
        "--format parquet --threshold 20 --model-name heart_ae",
        "metric",
    ),
    ("fit-scaler", "flows", "--format parquet", "hi"),
    ("validate-classifier", "flows", "--format parquet", "metric"),
    (
        "predict-classes",
        "flows",
        "--format parquet --model-name flow_cnn",
        "predicted_name",
    ),
    (
        "train-traffic-classifier",
        "flows",
        "--format parquet --batch-size 8 --classes BENIGN SYN_FLOOD",
        "probability",
    ),
    ("train-sensor-models", "flows", "--format parquet --epochs 2 --seed 1", "tensors"),
    ("train-shared-model", "flows", "--format parquet", "metric"),
    (
        "federate-sensors",
        "flows",
        "--format parquet --model-name flow_tiny",
        "round_no",
    ),
    ("compress-images", "digit_images", "", "val_loss"),
    ("check-flow-files", "flow_files", "--format parquet", "status"),
    ("ingest-flow-files", "flow_files", "--format parquet", "reason"),
    ("load-heart-files", "heart_files", "--format parquet", "reason"),
    (
        "publish-model",
        "weight_uploads",
        "--flows {data}/flows.parquet --model-name flow_tiny",
        "start_mse",
    ),
    ("upsert-models", "weight_uploads", "--model-name flow_tiny", "upload_id"),
    ("watch-alerts", "flows", "--model-name flow_ae", "error"),
    ("watch-episodes", "flows", "--model-name flow_ae", "n_alerts"),
    ("watch-metrics", "flows", "--model-name flow_ae", "hour_start"),
    ("watch-bounds", "flows", "", "lo_since"),
    ("watch-files", "flow_files", "--format parquet --model-name flow_ae", "accepted"),
    ("watch-uploads", "weight_uploads", "--model-name flow_tiny", "last_received_at"),
    ("learn-online", "flows", "--model-name flow_tiny", "starting_error"),
]


@pytest.mark.parametrize(
    ("command", "table", "options", "column"),
    COMMANDS,
    ids=[entry[0] for entry in COMMANDS],
)
def test_command_returns_expected_column(
    spark, mixed_dir, tmp_path, command, table, options, column
):
    argv = [
        command,
        f"{mixed_dir}/{table}.parquet",
        *options.format(data=mixed_dir).split(),
    ]
    argv += ["--model", mixed_dir] if "--model-name" in options else []
    argv += ["--output", str(tmp_path)] if command != "check-flow-files" else []
    assert cli.run(lambda: spark, argv).first()[column] is not None


def test_archived_images_can_be_restored(spark, mixed_dir, tmp_path):
    options = [
        "--output",
        str(tmp_path),
        "--model",
        mixed_dir,
        "--model-name",
        "image_ae",
    ]
    encoded_df = cli.run(
        lambda: spark, ["archive-images", f"{mixed_dir}/digit_images.parquet", *options]
    )
    assert (
        cli.run(
            lambda: spark, ["restore-images", f"{tmp_path}/codes", *options]
        ).count()
        == encoded_df.count()
        > 0
    )


def test_resolves_queries_by_name(spark, mixed_dir, tmp_path):
    path_args = [mixed_dir, "--output", str(tmp_path)]
    assert (
        "near_benign"
        in cli.run(lambda: spark, ["query", "flow_label_audit", *path_args]).columns
    )
    with pytest.raises(
        SystemExit,
        match="choose from: files_federated_any_width_job, flow_anomaly_flags",
    ):
        cli.run(lambda: spark, ["query", "read_flows", *path_args])
