"""Tests for large-input code paths, triggered by lowering the size limits. Results must be unchanged."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows, columns, run_sql
from weirwatch import runtime
from weirwatch.models import presets
from weirwatch.models.network import Bounds, Model
from weirwatch.operators import (
    client_logistic,
    client_models,
    federation,
    shards,
    skew,
    sums,
    training,
)
from weirwatch.operators.shards import TrainingDataset
from weirwatch.operators.training import Recipe
from weirwatch.plans import uploads, uploads_sql
from weirwatch.sources.folders import Folder

BOUNDS = Bounds.uniform("abcde")
MODEL = Model.fresh("small", presets.build_autoencoder("tiny", 5), BOUNDS)
RNG = np.random.default_rng(5)
X = RNG.random((400, 5))
Y = (RNG.random(400) < X[:, 0]).astype(int)
CLIENTS = RNG.choice(
    np.array(["hot", None, "small", "tiny"]), 400, p=[0.55, 0.33, 0.1, 0.02]
)


@pytest.fixture(scope="module")
def table(spark):
    rows = zip(range(400), CLIENTS, X, Y)
    return runtime.create_small_dataframe(
        spark, rows, "id int, site string, features array<double>, y int"
    ).repartition(5)


@pytest.fixture(scope="module")
def unlabelled(table):
    return TrainingDataset(table, BOUNDS, key="id", unique_key=True)


def weights_to_tensors(weights):
    return list(MODEL.architecture.tensors(np.array(weights)).values())


def test_duplicate_rows_are_preserved_and_spread_across_shards(table):
    duplicates_df = (
        table.filter("id = 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(1003))))
        .drop("copy")
    )
    client_shards = TrainingDataset(
        table.union(duplicates_df), BOUNDS, key="id"
    ).by_client("site", max_rows=100)
    actual = columns(client_shards.map(lambda shard: shard.rows.sum(axis=0)))
    assert actual["shard_rows"].sum() == client_shards.n_rows == 1403
    assert actual["shard_rows"].max() < 130
    np.testing.assert_allclose(
        actual["result"].sum(axis=0), X.sum(axis=0) + 1003 * X[0]
    )


def test_tree_aggregation_matches_numpy_mean(unlabelled, monkeypatch):
    monkeypatch.setattr(shards, "TASKS_PER_CORE", 1)
    monkeypatch.setattr(sums, "MAX_FAN", 2)
    monkeypatch.setattr(sums, "SLICE_VALUES", 4)
    balanced_shards = unlabelled.evenly(shard_rows=40)
    assert balanced_shards.depth >= 10
    np.testing.assert_allclose(
        training.compute_mean_vector(balanced_shards), X.mean(axis=0)
    )


@pytest.mark.parametrize("max_rows", [None, 100])
def test_sequential_shard_training_matches_unsharded_reference(unlabelled, max_rows):
    config = Recipe(epochs=2, batch_size=16, shuffle=False)
    updates = federation.local_update(
        unlabelled.by_client("site", max_rows, config.order), MODEL, config
    ).collect()
    assert len(updates) == 4
    for update in updates:
        client_x = X[CLIENTS == update["client"]]
        history = brute_force.train_with_adam(
            weights_to_tensors(MODEL.weights),
            2 * brute_force.split_into_batches(client_x, 16),
        )
        assert update["n_rows"] == len(client_x)
        assert update["initial_loss"] == pytest.approx(
            brute_force.mse(history[0], client_x)
        )
        assert update["loss"] == pytest.approx(brute_force.mse(history[-1], client_x))
        np.testing.assert_allclose(
            update["weights"], np.concatenate(history[-1], axis=None), atol=1e-12
        )


@pytest.mark.parametrize("weighted", [False, True])
def test_sharded_rounds_match_reference_federated_averaging(unlabelled, weighted):
    weights, groups = MODEL.weights, [X[CLIENTS == client] for client in set(CLIENTS)]
    for _ in range(2):
        trained = [
            brute_force.train_with_adam(
                weights_to_tensors(weights),
                brute_force.split_into_batches(client_x, 16),
            )[-1]
            for client_x in groups
        ]
        flat_weights = [np.concatenate(tensors, axis=None) for tensors in trained]
        weights = np.average(
            flat_weights,
            axis=0,
            weights=[len(client_x) if weighted else 1 for client_x in groups],
        )
    config = Recipe(batch_size=16, shuffle=False)
    with unlabelled.by_client("site", 100, config.order).cached() as client_shards:
        model, losses = federation.fit_federated(
            client_shards, MODEL, config, 2, weighted
        )
    np.testing.assert_allclose(model.weights, weights, atol=1e-12)
    assert losses[-1] == pytest.approx(brute_force.mse(weights_to_tensors(weights), X))


def test_sharded_client_counts_once_in_shuffled_round(unlabelled):
    config = Recipe(batch_size=16, window_batches=3)
    with unlabelled.by_client("site", 100, config.order).cached() as client_shards:
        local_weights = [
            row["weights"]
            for row in federation.local_update(client_shards, MODEL, config).collect()
        ]
        model, _ = federation.fit_federated(client_shards, MODEL, config)
    np.testing.assert_allclose(
        model.weights, np.mean(local_weights, axis=0), atol=1e-12
    )


@pytest.mark.parametrize("repeated_keys", [False, True])
def test_shuffled_training_is_independent_of_shard_size(table, repeated_keys):
    if repeated_keys:
        duplicates_df = (
            table.filter("id = 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(130))))
            .drop("copy")
        )
        table = table.union(duplicates_df).union(table.filter("id < 40"))
    dataset = TrainingDataset(table, BOUNDS, key="id", unique_key=not repeated_keys)
    config = Recipe(epochs=2, batch_size=16, window_batches=3)

    def run_training(max_rows):
        with dataset.by_client(
            "site", max_rows, config.order
        ).cached() as client_shards:
            client_fits = federation.fit_per_client(
                client_shards, MODEL.architecture, config
            ).toArrow()
            round_results = federation.run_multi_model_round(
                client_shards, [MODEL] * 2, replace(config, epochs=1), 2, [False, True]
            )
        return (
            client_shards.depth,
            client_fits,
            [[loss, *model.weights] for loss, model in round_results],
        )

    (depth, client_fits, global_fits), (
        unsharded_depth,
        unsharded_client_fits,
        unsharded_global_fits,
    ) = run_training(100), run_training(10**9)
    assert depth >= 3 and unsharded_depth == 1 and global_fits[0] != global_fits[1]
    assert_same_rows(client_fits, unsharded_client_fits, tolerance=1e-12)
    np.testing.assert_allclose(global_fits, unsharded_global_fits, atol=1e-12)


def test_sharded_clients_train_separate_models(unlabelled):
    config = Recipe(epochs=3, batch_size=8, window_batches=5)
    client_shards = unlabelled.by_client("site", 120, config.order)
    client_fits = federation.fit_per_client(
        client_shards, MODEL.architecture, config
    ).collect()
    assert len({row["weights"][0] for row in client_fits}) == 4
    for row in client_fits:
        client_x = X[CLIENTS == row["client"]]
        assert row["n_rows"] == len(client_x)
        assert (
            row["initial_loss"]
            > row["loss"]
            == pytest.approx(
                brute_force.mse(weights_to_tensors(row["weights"]), client_x)
            )
        )


def test_logistic_fits_are_independent_of_sharding(table, monkeypatch):
    monkeypatch.setattr(shards, "MAX_COPIES", 2)
    dataset = TrainingDataset(table, BOUNDS, key="id", label="y")
    unsharded, sharded = (
        client_logistic.fit_logistic_per_client(dataset.by_client("site", size))
        for size in (None, 100)
    )
    assert_same_rows(sharded, unsharded, tolerance=1e-7)


def test_federated_logistic_rounds_are_independent_of_sharding(table):
    def run_rounds(max_rows):
        with TrainingDataset(table, BOUNDS, key="id", label="y").by_client(
            "site", max_rows
        ).cached() as client_shards:
            return [
                np.hstack(entry)
                for entry in client_logistic.federated_logistic_rounds(
                    client_shards, 2, 3, 0.5
                )
            ]

    np.testing.assert_allclose(run_rounds(100), run_rounds(None), atol=1e-12)


def test_distributed_training_is_independent_of_input_partitioning(table):
    def fit_weights(df):
        dataset = TrainingDataset(df, BOUNDS, key="id", unique_key=True)
        return training.fit_network(
            dataset, MODEL, Recipe(epochs=2, batch_size=16, shard_rows=100)
        ).weights

    assert (
        fit_weights(table) == fit_weights(table.orderBy(F.desc("id")).coalesce(1))
    ).all()


def test_distributed_training_is_independent_of_core_count(
    spark, unlabelled, monkeypatch
):
    def fit_weights(n_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        return training.fit_network(
            unlabelled, MODEL, Recipe(epochs=3, batch_size=4, shard_rows=20)
        ).weights

    np.testing.assert_allclose(fit_weights(2), fit_weights(64), atol=1e-12)


def test_every_epoch_reads_each_row_once(spark, unlabelled, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_unpack = shards._unpack

    def unpack_spy(*args):
        for shard in original_unpack(*args):
            rows_read.add(len(shard.rows))
            yield shard

    monkeypatch.setattr(shards, "_unpack", unpack_spy)
    training.fit_network(
        unlabelled, MODEL, Recipe(epochs=3, batch_size=1, shard_rows=300)
    )
    assert rows_read.value == 3 * len(X)


def test_sequential_shard_training_cleans_up_staging_tables(spark, unlabelled):
    config = Recipe(batch_size=16, shuffle=False)
    shared_dir = Folder(spark, runtime.get_shared_dir(spark))
    client_shards = unlabelled.by_client("site", 100, config.order)
    entries_before = shared_dir.names()
    federation.run_federated_round(client_shards, MODEL, config)
    assert shared_dir.names() == entries_before


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, table, monkeypatch, how):
    lookup_df = runtime.create_small_dataframe(
        spark, [("hot", 1), (None, 2), ("absent", 3)], "site string, number int"
    )
    broadcast_join_df = skew.join_lookup(table, lookup_df, ["site"], "id", how)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    assert_same_rows(
        skew.join_lookup(table, lookup_df, ["site"], "id", how), broadcast_join_df
    )


def test_scores_are_unchanged_when_models_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(client_models, "GROUP_ROWS", 100)
    assert_same_rows(
        uploads.flow_own_model_scores(spark, odd_dir),
        run_sql(odd_dir, uploads_sql.FLOW_OWN_MODEL_SCORES),
    )
    assert_same_rows(
        uploads.uploads_divergence(spark, odd_dir),
        run_sql(odd_dir, uploads_sql.UPLOADS_DIVERGENCE),
    )


def test_oversized_broadcast_is_rejected(spark):
    with pytest.raises(ValueError, match="too many to broadcast"):
        runtime.share(spark, np.zeros(runtime.BROADCAST_BYTES + 1, np.int8))


def test_vectors_are_computed_once_and_stages_are_sized_by_sharded_clients(
    spark, table
):
    udf_calls = spark.sparkContext.accumulator(0)
    config = Recipe(batch_size=16, shuffle=False)

    def count_calls(vector):
        udf_calls.add(1)
        return vector

    df = runtime.stage(table).withColumn(
        "features", F.udf(count_calls, "array<double>")("features")
    )
    with TrainingDataset(df, BOUNDS, key="id", unique_key=True).by_client(
        "site", 176, config.order
    ).cached() as client_shards:
        np.testing.assert_allclose(
            training.compute_mean_vector(client_shards), X.mean(axis=0)
        )
        assert [
            stage.blocks.rdd.getNumPartitions() for stage in client_shards.legs
        ] == [2, 2]
    assert udf_calls.value == len(X)


@pytest.mark.parametrize("dtype", ["float32", "float64"])
def test_more_clients_increase_partition_count_not_size(
    spark, unlabelled, monkeypatch, dtype
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(shards, "SORT_BYTES", X.nbytes // 16)
    sizes = (
        replace(unlabelled, dtype=dtype)
        .by_client("id")
        .blocks.groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in sizes) == len(X)
        and len(sizes) == 16
        and max(n for _, n in sizes) < 2 * len(X) / 16
    )


def test_single_epoch_training_skips_caching(unlabelled, monkeypatch):
    config = Recipe(batch_size=16, shard_rows=100)
    with unlabelled.evenly(config.shard_rows).cached() as cached_shards:
        expected = training.fit_distributed(cached_shards, MODEL, config)[-1]
    monkeypatch.setattr(
        shards, "kept", lambda df: pytest.fail("rows that are read once were cached")
    )
    assert (
        training.fit_network(unlabelled, MODEL, config).weights == expected.weights
    ).all()


def test_small_training_state_is_not_materialized_per_stage(unlabelled, monkeypatch):
    config = Recipe(epochs=3, batch_size=16, window_batches=3)
    staged_dfs = []
    monkeypatch.setattr(
        federation, "stage", lambda df: staged_dfs.append(df) or runtime.stage(df)
    )
    assert (
        federation.local_update(
            unlabelled.by_client("site", 100, config.order), MODEL, config
        ).count()
        == 4
    )
    assert len(staged_dfs) == 2


def test_chunked_training_matches_whole_shard_training_via_staging_tables(
    unlabelled, monkeypatch
):
    monkeypatch.setattr(shards, "_BLOCK_BYTES", X[:7].nbytes)
    config = Recipe(epochs=2, batch_size=8, window_batches=3)
    with unlabelled.by_client("site", 100, config.order).cached() as client_shards:
        chunk_sizes = client_shards.legs[0].fold(
            lambda chunk: np.empty(0),
            lambda chunk, acc: np.append(acc, len(chunk.rows)),
        )
        chunked_fits = (
            federation.fit_per_client(client_shards, MODEL.architecture, config)
            .orderBy("client")
            .collect()
        )
        monkeypatch.setattr(federation, "RELAY_BROADCAST_BYTES", 0)
        whole_shard_fits = (
            federation.fit_per_client(client_shards, MODEL.architecture, config)
            .orderBy("client")
            .collect()
        )
    assert chunk_sizes["state"].to_pylist() == [[24] * 4] * 2
    assert [row["weights"] for row in chunked_fits] == [
        row["weights"] for row in whole_shard_fits
    ]


def test_epoch_uses_one_task_per_core_until_size_limit_is_exceeded(
    spark, unlabelled, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    config = Recipe(batch_size=4, shard_rows=10)
    n_tasks = []
    weights = []
    for max_bytes in (X.nbytes, X.nbytes // 5, 1):
        monkeypatch.setattr(shards, "SHARD_BYTES", max_bytes)
        balanced_shards = unlabelled.evenly(config.shard_rows)
        n_tasks.append(balanced_shards.blocks.rdd.getNumPartitions())
        weights.append(
            training.fit_distributed(balanced_shards, MODEL, config)[-1].weights
        )
    assert n_tasks == [2, 6, 16]
    np.testing.assert_allclose(weights[:-1], weights[1:], rtol=0, atol=1e-12)
