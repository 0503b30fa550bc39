import numpy as np
import pytest

from tests import brute_force
from tests.compare import columns, run_sql
from weirwatch.operators.training import Recipe
from weirwatch.plans import images, images_sql
from weirwatch.sources.tables import read_images


def _load_train_test_split(data_dir):
    table = run_sql(data_dir, images_sql.IMAGE_VECTORS).sort_by("image_id")
    x = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, 784)
    is_test = np.array(table["split"].to_pylist()) == "test"
    return x[~is_test], x[is_test]


def test_codes_history_and_sample_match_trained_model(spark, odd_dir):
    train_df, test_df = (
        read_images(spark, f"{odd_dir}/digit_images.parquet", split)
        for split in ("train", "test")
    )
    codes, history_df, sample_df, model = images.compress_images(train_df, test_df)
    train_x, test_x = _load_train_test_split(odd_dir)
    tensors = list(model.architecture.tensors(model.weights).values())
    activations = brute_force.compute_activations(tensors, test_x, squash=True)

    codes = columns(codes, "image_id")
    np.testing.assert_allclose(codes["code"], activations[2], atol=1e-12)
    np.testing.assert_allclose(
        codes["error"], ((activations[-1] - test_x) ** 2).mean(axis=1)
    )
    assert codes["error"].mean() < ((test_x - 0.5) ** 2).mean()

    baseline = ((test_x - train_x.mean(axis=0)) ** 2).mean()
    expected = (
        5,
        len(train_x),
        len(test_x),
        brute_force.mse(tensors, train_x),
        codes["error"].mean(),
        baseline,
    )
    assert tuple(history_df.collect()[-1]) == pytest.approx(expected, rel=1e-5)

    (sample_row,) = sample_df.collect()
    sample_index = codes["image_id"].tolist().index(sample_row["image_id"])
    np.testing.assert_allclose(
        sample_row["original"], test_x[sample_index].reshape(28, 28)
    )
    np.testing.assert_allclose(
        sample_row["reconstruction"], activations[-1][sample_index].reshape(28, 28)
    )

    train_only_model, _ = images.train_image_autoencoder(train_df, test_df.limit(0))
    assert (train_only_model.weights == model.weights).all()


def test_multi_shard_training_reduces_validation_loss(spark, medium_dir):
    train_df, test_df = (
        read_images(spark, f"{medium_dir}/digit_images.parquet", split)
        for split in ("train", "test")
    )
    _, history_df = images.train_image_autoencoder(
        train_df, test_df, Recipe(epochs=5, batch_size=20, shard_rows=160)
    )
    first_epoch, *_, last_epoch = history_df.collect()
    assert first_epoch["n_train"] > 3 * 160
    assert last_epoch["val_loss"] < min(
        first_epoch["val_loss"], 1.5 * last_epoch["baseline_loss"]
    )


def test_loss_approaches_mean_image_baseline_after_five_epochs(spark, large_dir):
    first_epoch, *_, last_epoch = images.image_loss_history(spark, large_dir).collect()
    assert last_epoch["loss"] < first_epoch["loss"]
    assert last_epoch["val_loss"] < min(
        first_epoch["val_loss"], 1.5 * last_epoch["baseline_loss"]
    )
