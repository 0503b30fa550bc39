"""Command-line interface. Set the master, memory and shared directory via ``spark-submit`` or the Spark config."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

import weirwatch
from weirwatch import plans, streaming
from weirwatch.models import presets
from weirwatch.models.network import Model
from weirwatch.operators import deliveries
from weirwatch.operators.cleaning import select_features
from weirwatch.operators.training import Recipe
from weirwatch.plans import (
    file_loads,
    flow_anomalies,
    flow_classification,
    flow_deployment,
    flow_preparation,
    flow_training,
    flow_tuning,
    heart_classification,
    heart_screening,
    heart_training,
    images,
    table_federation,
    uploads,
)
from weirwatch.plans.flow_inputs import read_flow_csv, fit_flow_bounds
from weirwatch.plans.heart_inputs import read_exam_csv
from weirwatch.plans.results import JobResult
from weirwatch.sources import csv_files
from weirwatch.sources.model_store import load_model, save_model
from weirwatch.sources.snapshots import publish
from weirwatch.sources.tables import (
    FLOW_FILE_COLUMNS,
    FLOW_FILE_LABEL,
    HEART_TARGET,
    read_images,
    stream_folder,
)
from weirwatch.streaming import (
    federation_server,
    file_scoring,
    flow_monitoring,
    online_learning,
)

Command = Callable[[SparkSession, Namespace], DataFrame]

_ARGUMENTS = {
    "input": {"help": "a file or folder"},
    "name": {"help": "the query to run"},
    "--format": {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "help": "of the input; CSV files have a header",
    },
    "--output": {
        "required": True,
        "help": "the folder for the job's tables and models",
    },
    "--model": {
        "required": True,
        "help": "a saved model, or a folder with the three model tables",
    },
    "--model-name": {"help": "which model to take if there are several"},
    "--flows": {"required": True, "help": "the Parquet table of flows to evaluate on"},
    "--quantile": {
        "type": float,
        "default": flow_anomalies.ANOMALY_QUANTILE,
        "help": "flag errors above this",
    },
    "--threshold": {
        "type": float,
        "default": heart_screening.DISEASE_THRESHOLD,
        "help": "flag errors above this",
    },
    "--rounds": {"type": int, "default": 1, "help": "of federated averaging"},
    "--steps": {"type": int, "default": 20, "help": "on the whole table"},
    "--epochs": {"type": int, "help": "instead of the job's default"},
    "--batch-size": {"type": int, "help": "instead of the job's default"},
    "--seed": {"type": int, "help": "for fresh weights and for shuffling"},
    "--classes": {"required": True, "nargs": "+", "help": "the labels to tell apart"},
    "--exclude": {
        "nargs": "*",
        "default": [HEART_TARGET, FLOW_FILE_LABEL],
        "help": "columns that are not inputs",
    },
    "--client": {
        "default": "clinic_id",
        "help": "the column, or the name in folders like clinic_id=7, of the sender",
    },
    "--every": {
        "help": "keep running, with a batch at intervals such as '1 minute'; by default stop when caught up"
    },
}
_MODEL_OPTIONS = ("--model", "--model-name")
_RECIPE_OPTIONS = ("--epochs", "--batch-size", "--seed")
_COMMANDS: dict[Command, tuple[str, ...]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    def register(function: Command) -> Command:
        _COMMANDS[function] = arguments
        return function

    return register


def _read_flows(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_flow_csv(spark, args.input)
        if args.format == "csv"
        else spark.read.parquet(args.input)
    )


def _read_exams(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_exam_csv(spark, args.input)
        if args.format == "csv"
        else spark.read.parquet(args.input)
    )


def _read_chunks(spark: SparkSession, args: Namespace, client_col: str) -> DataFrame:
    if args.format == "csv":
        return csv_files.folder_chunks(spark, args.input, client_col)
    return csv_files.delivered_chunks(spark.read.parquet(args.input))


def _load_model_from_args(spark: SparkSession, args: Namespace) -> Model:
    return load_model(spark, args.model, args.model_name)


def _override_recipe(default_config: Recipe, args: Namespace) -> Recipe:
    overrides = {
        "epochs": args.epochs,
        "batch_size": args.batch_size,
        "seed": args.seed,
    }
    return replace(
        default_config,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _save_training_result(result: JobResult, args: Namespace) -> DataFrame:
    publish(result.rows, f"{args.output}/rows")
    if result.model is not None:
        save_model(result.rows.sparkSession, result.model, f"{args.output}/model")
    return result.metrics


@_register_command("input", "--format", "--output")
def classify_exams(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a logistic regression to heart exams and report its accuracy."""
    return _save_training_result(
        heart_classification.classify_records(_read_exams(spark, args)), args
    )


@_register_command(
    "input", "--format", "--output", "--rounds", "--exclude", *_RECIPE_OPTIONS
)
def federate_clinics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train an autoencoder by federated averaging across clinics, using all non-excluded columns."""
    exams = _read_exams(spark, args)
    config = _override_recipe(table_federation.DEFAULT_TRAINING_CONFIG, args)
    feature_cols = select_features(
        exams, exclude=("exam_id", "clinic_id", *args.exclude)
    ).columns
    return heart_training.train_federated(
        exams, args.output, config, args.rounds, feature_cols
    ).metrics


@_register_command(
    "input",
    "--format",
    "--output",
    "--rounds",
    "--exclude",
    "--client",
    *_RECIPE_OPTIONS,
)
def federate_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train an autoencoder by federated averaging across clients whose files may have different headers."""
    chunks = _read_chunks(spark, args, args.client)
    config = _override_recipe(table_federation.DEFAULT_TRAINING_CONFIG, args)
    return table_federation.train_federated_on_files(
        chunks, args.client, args.output, args.exclude, config, args.rounds
    ).metrics


@_register_command("input", "--format", "--output")
def train_then_screen(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a federated heart autoencoder until it beats the mean baseline, then screen exams with the saved model."""
    exams = _read_exams(spark, args)
    model_path = f"{args.output}/model"
    heart_training.train_until_below_baseline(exams, model_path)
    return _save_training_result(heart_screening.screen_exams(exams, model_path), args)


@_register_command("input", "--format", "--output", *_MODEL_OPTIONS, "--steps")
def resume_training(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resume training a saved heart autoencoder from the latest checkpoint in the output directory."""
    return heart_training.resume_training(
        _read_exams(spark, args),
        _load_model_from_args(spark, args),
        f"{args.output}/model",
        args.steps,
    )


@_register_command("input", "--format", *_MODEL_OPTIONS, "--threshold")
def evaluate_saved(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a saved autoencoder's screening accuracy on heart exams."""
    return heart_screening.evaluate_saved(
        _read_exams(spark, args), args.model, args.model_name, args.threshold
    ).metrics


@_register_command("input", "--format", "--output", *_MODEL_OPTIONS, "--threshold")
def screen_exams(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flag heart exams with a saved autoencoder."""
    return _save_training_result(
        heart_screening.screen_exams(
            _read_exams(spark, args), args.model, args.model_name, args.threshold
        ),
        args,
    )


@_register_command("input", "--format", "--output")
def fit_scaler(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save a min-max scaler for the flow features."""
    return flow_preparation.save_bounds(
        _read_flows(spark, args), f"{args.output}/bounds"
    )


@_register_command("input", "--format", "--output")
def classify_flows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a logistic regression to classify flows as benign or attack, and report its accuracy."""
    return _save_training_result(
        flow_classification.classify_flows(_read_flows(spark, args)), args
    )


@_register_command("input", "--format", "--output")
def validate_classifier(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the flow logistic regression with an 80/20 split and report training and holdout accuracy."""
    return _save_training_result(
        flow_classification.classify_with_holdout(_read_flows(spark, args)), args
    )


@_register_command("input", "--format", "--output")
def tune_classifier(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune the logistic regression's regularization by cross-validation grouped by sensor, then refit on all flows."""
    return _save_training_result(
        flow_tuning.tune_classifier(_read_flows(spark, args)), args
    )


@_register_command("input", "--format", "--output", *_MODEL_OPTIONS)
def classify_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify labelled or unlabelled records in new flow files with a saved logistic regression."""
    return flow_deployment.classify_files(
        _read_chunks(spark, args, "sensor_id"),
        _load_model_from_args(spark, args),
        args.output,
    ).metrics


@_register_command("input", "--format", "--output", *_MODEL_OPTIONS)
def flag_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flag anomalous records in new flow files using a saved autoencoder and its stored threshold."""
    return flow_deployment.flag_files(
        _read_chunks(spark, args, "sensor_id"),
        _load_model_from_args(spark, args),
        args.output,
    ).metrics


@_register_command("input", "--format", "--output", "--classes", *_RECIPE_OPTIONS)
def train_traffic_classifier(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a CNN on flows labelled with one of the given classes, then score all flows."""
    flows = _read_flows(spark, args)
    config = _override_recipe(flow_classification.CLASSIFIER_RECIPE, args)
    bounds = fit_flow_bounds(flows)
    architecture = presets.build_multi_kernel_cnn(len(bounds.features), args.classes)
    model = flow_classification.train_traffic_classifier(
        flows, architecture, bounds, config
    )
    save_model(spark, model, f"{args.output}/model")
    return publish(
        flow_classification.predict_traffic_classes(flows, model), f"{args.output}/rows"
    )


@_register_command("input", "--format", "--output", *_MODEL_OPTIONS)
def predict_classes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict each flow's traffic class with a saved CNN."""
    predictions = flow_classification.predict_traffic_classes(
        _read_flows(spark, args), _load_model_from_args(spark, args)
    )
    return publish(predictions, f"{args.output}/rows")


@_register_command("input", "--format", "--output", "--quantile", *_RECIPE_OPTIONS)
def detect_anomalies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train an autoencoder on flows and flag those with the highest reconstruction error."""
    config = _override_recipe(flow_training.DETECTOR_RECIPE, args)
    return _save_training_result(
        flow_training.detect_anomalies(_read_flows(spark, args), args.quantile, config),
        args,
    )


@_register_command("input", "--format", "--output", *_RECIPE_OPTIONS)
def train_sensor_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train an independent small autoencoder for every sensor."""
    models = flow_training.train_sensor_autoencoders(
        _read_flows(spark, args), _override_recipe(flow_training.TEN_EPOCHS, args)
    )
    return publish(models, f"{args.output}/rows")


@_register_command("input", "--format", "--output", *_RECIPE_OPTIONS)
def train_shared_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a shared autoencoder on unscaled flows, synchronizing worker updates every epoch."""
    config = _override_recipe(flow_training.TEN_EPOCHS, args)
    return _save_training_result(
        flow_training.train_shared_autoencoder(_read_flows(spark, args), config), args
    )


@_register_command("input", "--format", "--output", *_MODEL_OPTIONS, "--rounds")
def federate_sensors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fine-tune a saved autoencoder by federated averaging across sensors, resuming from the output's latest round."""
    return flow_training.federate_sensors(
        _read_flows(spark, args),
        _load_model_from_args(spark, args),
        f"{args.output}/model",
        args.rounds,
    )


@_register_command("input", "--output", *_RECIPE_OPTIONS)
def compress_images(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train an autoencoder on the training split of an image table and encode the test split."""
    train_df, test_df = (
        read_images(spark, args.input, split) for split in ("train", "test")
    )
    result = images.compress_images(
        train_df, test_df, _override_recipe(images.IMAGE_TRAINING_CONFIG, args)
    )
    save_model(spark, result.model, f"{args.output}/model")
    publish(result.codes, f"{args.output}/codes")
    publish(result.sample, f"{args.output}/sample")
    return result.history


@_register_command("input", "--output", *_MODEL_OPTIONS)
def archive_images(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode all valid images in a table and write their latent codes."""
    return images.archive_images(
        read_images(spark, args.input),
        _load_model_from_args(spark, args),
        f"{args.output}/codes",
    )


@_register_command("input", "--output", *_MODEL_OPTIONS)
def restore_images(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconstruct images from a table of latent codes."""
    return publish(
        images.restore_images(spark, args.input, _load_model_from_args(spark, args)),
        f"{args.output}/rows",
    )


@_register_command("input", "--format")
def check_flow_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate flow files from a CSV directory or a Parquet table of raw files, and report counts by status."""
    file_statuses = deliveries.check_files(
        _read_chunks(spark, args, "sensor_id"), FLOW_FILE_COLUMNS
    )
    return file_statuses.groupBy("status").agg(
        {"*": "count", "n_records": "sum", "n_short": "sum", "n_long": "sum"}
    )


@_register_command("input", "--format", "--output")
def ingest_flow_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new flow files into the cleaned table and list quarantined files."""
    return file_loads.ingest_flow_files(
        _read_chunks(spark, args, "sensor_id"), args.output
    ).refused_files


@_register_command("input", "--format")
def infer_types(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer a merged schema for CSV files with different headers."""
    return deliveries.infer_column_types(_read_chunks(spark, args, "clinic_id"))


@_register_command("input", "--format", "--output")
def load_heart_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new heart files into the typed table and list quarantined files."""
    return file_loads.load_heart_files(
        _read_chunks(spark, args, "clinic_id"), args.output
    ).refused_files


@_register_command("input", "--output", *_MODEL_OPTIONS, "--flows")
def publish_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the latest averaged model from a table of weight uploads and compare it with the initial model."""
    weight_uploads = spark.read.parquet(args.input)
    flows = spark.read.parquet(args.flows)
    return uploads.publish_model(
        weight_uploads,
        flows,
        _load_model_from_args(spark, args),
        f"{args.output}/model",
    )


@_register_command("input", "--output", *_MODEL_OPTIONS)
def upsert_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert weight uploads into the table holding each sensor's current model."""
    tensor_sizes = _load_model_from_args(spark, args).architecture.tensor_sizes
    return uploads.upsert_sensor_models(
        spark.read.parquet(args.input), tensor_sizes, f"{args.output}/sensor_models"
    )


@_register_command("input", "--output", *_MODEL_OPTIONS, "--every")
def watch_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream Parquet files from a directory and append an alert for each anomalous flow."""
    flows = stream_folder(spark, args.input, "flows")
    flow_monitoring.start_alerts(
        flows, _load_model_from_args(spark, args), args.output, args.every
    ).awaitTermination()
    return flow_monitoring.read_alerts(spark, args.output)


@_register_command("input", "--output", *_MODEL_OPTIONS, "--every")
def watch_episodes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sessionize alerts from the flow stream into episodes."""
    flows = stream_folder(spark, args.input, "flows")
    flow_monitoring.start_episodes(
        flows, _load_model_from_args(spark, args), args.output, args.every
    ).awaitTermination()
    return flow_monitoring.episode_table(spark, args.output).read()


@_register_command("input", "--output", *_MODEL_OPTIONS, "--every")
def watch_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain hourly detector metrics per sensor from the flow stream."""
    flows = stream_folder(spark, args.input, "flows")
    flow_monitoring.start_hourly_metrics(
        flows, _load_model_from_args(spark, args), args.output, args.every
    ).awaitTermination()
    return flow_monitoring.read_hourly_metrics(spark, args.output)


@_register_command("input", "--output", "--every")
def watch_bounds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the min-max scaler from the flow stream."""
    flow_monitoring.start_bounds(
        stream_folder(spark, args.input, "flows"), args.output, args.every
    ).awaitTermination()
    return flow_monitoring.bounds_table(spark, args.output).read()


@_register_command("input", "--output", *_MODEL_OPTIONS, "--every")
def learn_online(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score each micro-batch of flows, then train the detector on it."""
    flows = stream_folder(spark, args.input, "flows")
    online_learning.start_online_autoencoder(
        flows, _load_model_from_args(spark, args), args.output, args.every
    ).awaitTermination()
    return online_learning.score_table(spark, args.output).read()


@_register_command("input", "--format", "--output", *_MODEL_OPTIONS, "--every")
def watch_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a scoring result for each incoming flow file, read from a CSV file or a Parquet row."""
    if args.format == "csv":
        scoring_query = file_scoring.start_folder_scoring(
            spark,
            args.input,
            _load_model_from_args(spark, args),
            args.output,
            args.every,
        )
    else:
        files = stream_folder(spark, args.input, "flow_files")
        scoring_query = file_scoring.start_file_scoring(
            files, _load_model_from_args(spark, args), args.output, args.every
        )
    scoring_query.awaitTermination()
    return file_scoring.file_result_table(spark, args.output).read()


@_register_command("input", "--output", *_MODEL_OPTIONS, "--every")
def watch_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update each round's averaged model from the stream of weight uploads."""
    weight_uploads = stream_folder(spark, args.input, "weight_uploads")
    tensor_sizes = _load_model_from_args(spark, args).architecture.tensor_sizes
    federation_server.start_round_averages(
        weight_uploads, tensor_sizes, args.output, args.every
    ).awaitTermination()
    return federation_server.read_global_models(spark, args.output)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the documented public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name[0] != "_"
        and function.__doc__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


@_register_command("name", "input", "--output")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a directory containing the standard tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(
            f"there is no query {args.name}; choose from: {', '.join(sorted(queries))}"
        )
    return publish(queries[args.name](spark, args.input), f"{args.output}/{args.name}")


def run(
    session_factory: Callable[[], SparkSession], argv: Sequence[str] | None = None
) -> DataFrame:
    """Run the selected command and return its result. The SparkSession is requested only after argument parsing."""
    parser = argparse.ArgumentParser(prog="weirwatch", description=weirwatch.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=function.__doc__
        )
        subparser.set_defaults(function=function)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    return args.function(session_factory(), args)


def main() -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("weirwatch").setLevel(logging.INFO)
    run(SparkSession.builder.appName("weirwatch").getOrCreate).show(100, truncate=60)
