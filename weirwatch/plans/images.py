"""Autoencoder compression and reconstruction of 28x28 greyscale images using 32-dimensional latent codes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions import vectors
from weirwatch.models import presets
from weirwatch.models.network import Bounds, Model
from weirwatch.operators import anomaly, features, inference, metrics, training
from weirwatch.operators.shards import TrainingDataset
from weirwatch.operators.training import Recipe
from weirwatch.runtime import new_staging_path
from weirwatch.sources.model_store import load_model
from weirwatch.sources.snapshots import SnapshotTable, publish
from weirwatch.sources.tables import read_images, table_path

IMAGE_MODEL = "image_ae"
IMAGE_SHAPE = (28, 28)
MAX_PIXEL_VALUE = 255
IMAGE_TRAINING_CONFIG = Recipe(epochs=5, batch_size=1028)


class CompressionResult(NamedTuple):
    """The test images' latent codes and errors, the per-epoch loss, a sample reconstruction and the trained model."""

    codes: DataFrame
    history: DataFrame
    sample: DataFrame
    model: Model


def _read_digit_images(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    return read_images(spark, table_path(data_dir, "digit_images"), split)


def image_rejection_reason() -> Column:
    """Return the first failed check (``no_pixels``, ``wrong_height``, ``wrong_width``, ``bad_value``), or null."""
    pixels, (height, width) = F.col("pixels"), IMAGE_SHAPE
    return (
        F.when(pixels.isNull(), "no_pixels")
        .when(F.size(pixels) != height, "wrong_height")
        .when(
            F.exists(pixels, lambda row: ~F.array_size(row).eqNullSafe(width)),
            "wrong_width",
        )
        .when(
            ~vectors.all_between(F.flatten(pixels), -1, MAX_PIXEL_VALUE + 1),
            "bad_value",
        )
    )


def invalid_images(images: DataFrame) -> DataFrame:
    """Return the images that ``vectorize_valid_images`` drops, with the rejection ``reason``."""
    return images.withColumn("reason", image_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def vectorize_valid_images(images: DataFrame) -> DataFrame:
    """Return the valid images with their pixels flattened into ``vector`` in row-major order."""
    return features.flatten_tensor(
        images.filter(image_rejection_reason().isNull()), "pixels", "vector"
    ).drop("pixels")


def prepare_images(images: DataFrame, quarantine_path: str) -> DataFrame:
    """Return valid images as vectors scaled to [0, 1], and write invalid images to ``quarantine_path``."""
    publish(invalid_images(images), quarantine_path)
    return features.rescale(vectorize_valid_images(images), "vector", MAX_PIXEL_VALUE)


def image_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid training and test images as flat vectors scaled to [0, 1]."""
    images = _read_digit_images(spark, data_dir).filter(
        F.col("split").isin("train", "test")
    )
    return prepare_images(images, new_staging_path(spark, "invalid-images")).select(
        "image_id", "split", "vector"
    )


def train_image_autoencoder(
    train_images: DataFrame,
    test_images: DataFrame,
    config: Recipe = IMAGE_TRAINING_CONFIG,
) -> tuple[Model, DataFrame]:
    """Train a new autoencoder on the valid training images, and evaluate it on both splits after each epoch.

    The history's ``baseline_loss`` is the test MSE of always predicting the mean training image.
    """
    height, width = IMAGE_SHAPE
    bounds = Bounds.uniform(
        [f"pixel_{row}_{col}" for row in range(height) for col in range(width)],
        hi=float(MAX_PIXEL_VALUE),
    )
    model = Model.fresh(
        "image_codec",
        presets.build_autoencoder("image", height * width),
        bounds,
        config.seed,
    )

    def build_dataset(images: DataFrame) -> TrainingDataset:
        return TrainingDataset(
            vectorize_valid_images(images),
            bounds,
            key="image_id",
            col="vector",
            dtype="float32",
            unique_key=True,
        )

    with build_dataset(train_images).evenly(
        config.shard_rows
    ).cached() as train_shards, build_dataset(
        test_images
    ).in_place().cached() as test_shards:
        checkpoints = training.fit_distributed(train_shards, model, config)
        history = training.compute_loss_history(train_shards, test_shards, checkpoints)
        baseline_mse = training.compute_baseline_mse(
            test_shards, training.compute_mean_vector(train_shards)
        )
    return checkpoints[-1], history.withColumn(
        "baseline_loss", F.lit(baseline_mse).cast("double")
    )


def image_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image autoencoder's training and test loss at initialization and after each of five epochs."""
    return train_image_autoencoder(
        _read_digit_images(spark, data_dir, "train"),
        _read_digit_images(spark, data_dir, "test"),
    )[1]


def compress_images(
    train_images: DataFrame,
    test_images: DataFrame,
    config: Recipe = IMAGE_TRAINING_CONFIG,
) -> CompressionResult:
    """Train an autoencoder on ``train_images`` and use it to encode ``test_images``."""
    model, history = train_image_autoencoder(train_images, test_images, config)
    for epoch_metrics in history.collect()[1:]:
        metrics.log_metrics("image autoencoder", epoch_metrics.asDict())
    encoded = inference.encode(
        vectorize_valid_images(test_images), "vector", model, with_error=True
    )
    return CompressionResult(
        encoded.select("image_id", "code", "error"),
        history,
        sample_images(test_images, model),
        model,
    )


def image_compression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new autoencoder on the training split and return each test image's latent code and error."""
    return compress_images(
        _read_digit_images(spark, data_dir, "train"),
        _read_digit_images(spark, data_dir, "test"),
    ).codes


def sample_images(
    images: DataFrame, model: Model, n: int = 1, seed: int = 42
) -> DataFrame:
    """Return ``original``, ``code`` and ``reconstruction`` for a reproducible random sample of ``n`` valid images."""
    return (
        inference.sample_reconstructions(
            vectorize_valid_images(images), "vector", model, "image_id", n, seed
        )
        .select("image_id", F.col("vector").alias("original"), "code", "reconstruction")
        .transform(features.rescale, "original", MAX_PIXEL_VALUE)
        .transform(features.reshape_tensor, "original", IMAGE_SHAPE)
        .transform(features.reshape_tensor, "reconstruction", IMAGE_SHAPE)
    )


def image_sample_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one random test image with its latent code and reconstruction from the stored model."""
    return sample_images(
        _read_digit_images(spark, data_dir, "test"),
        load_model(spark, data_dir, IMAGE_MODEL),
    )


def image_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid images with the stored model and flag the top 1% by error, which archiving would degrade most."""
    model = load_model(spark, data_dir, IMAGE_MODEL)
    scored = inference.score_errors(
        vectorize_valid_images(_read_digit_images(spark, data_dir)), "vector", model
    )
    return anomaly.flag_by_percentile(
        scored.select("image_id", "split", F.round("error", 10).alias("error")), q=0.99
    )


def archive_images(images: DataFrame, model: Model, path: str) -> DataFrame:
    """Write each valid image's ``code`` and its reconstruction ``error``, computed while the pixels are available."""
    encoded = inference.encode(
        vectorize_valid_images(images), "vector", model, with_error=True
    )
    return publish(encoded.select("image_id", "code", "error"), path)


def restore_images(spark: SparkSession, path: str, model: Model) -> DataFrame:
    """Decode each archived code into a ``restored`` image with values in [0, 1], without the original pixels."""
    restored = inference.decode(
        SnapshotTable(spark, path).read(), "code", model, "restored"
    )
    return features.reshape_tensor(restored, "restored", IMAGE_SHAPE).select(
        "image_id", "code", "restored", "error"
    )


def image_archive_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all valid images as latent codes using the stored model, then restore them from that archive."""
    model = load_model(spark, data_dir, IMAGE_MODEL)
    path = new_staging_path(spark, "image-archive")
    archive_images(_read_digit_images(spark, data_dir), model, path)
    return restore_images(spark, path, model)
