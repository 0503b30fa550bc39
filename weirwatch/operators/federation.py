"""Client-side training: local updates, independent models, and federated averaging (McMahan et al., 2017).

A single-shard client trains in one task. A multi-shard client is never collected in one place. Each step depends on
the previous one, so its shards are trained sequentially, passing the optimizer state from one to the next.
The result equals one sequential pass regardless of shard size, and a failure reruns only one shard index.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.models.arithmetic import Adam, summed_loss
from weirwatch.models.network import Architecture, Model
from weirwatch.operators.averaging import average_weights
from weirwatch.operators.shards import Shard, Shards, mean_by_client, with_client_states
from weirwatch.operators.training import (
    Recipe,
    compute_mean_losses,
    require_compatible_shards,
)
from weirwatch.runtime import release, share, shared_for_now, stage

WeightInitializer = Callable[[Shard], np.ndarray]
# Trains on one shard for one epoch: takes the shard and the current state, and returns the updated state.
EpochFunction = Callable[[Shard, np.ndarray], np.ndarray]

# Maximum combined size at which the multi-shard clients' states are passed between shards by broadcast.
RELAY_BROADCAST_BYTES = 16 << 20


def local_update(clients: Shards, model: Model, config: Recipe) -> DataFrame:
    """Train a copy of ``model`` for each client with a fresh optimizer.

    Returns one row per ``client``: ``n_rows``, ``initial_loss`` and ``loss`` on its own rows, and its flat ``weights``.
    """
    require_compatible_shards(clients, model)
    weights = share(clients.spark, model.weights)
    return _train_clients(
        clients, model.architecture, lambda shard: weights.value, config
    )


def fit_per_client(
    clients: Shards, architecture: Architecture, config: Recipe
) -> DataFrame:
    """Train as in ``local_update``, but initialize each client with its own random weights.

    Hidden units are not aligned across these models, so their weights must not be averaged.
    """
    return _train_clients(
        clients,
        architecture,
        lambda shard: architecture.initial_weights(config.rng(shard)),
        config,
    )


def _require_order(clients: Shards, config: Recipe) -> None:
    if clients.order != config.order:
        raise ValueError(
            f"this recipe needs clients that were cut in {config.order}, not in {clients.order}"
        )


def _train_clients(
    clients: Shards,
    architecture: Architecture,
    start: WeightInitializer,
    config: Recipe,
) -> DataFrame:
    _require_order(clients, config)
    n_weights = architecture.n_weights
    epochs = range(config.epochs)

    def compute_losses(shard: Shard, state: np.ndarray) -> np.ndarray:
        sums = [
            summed_loss(architecture, weights, shard.rows)
            for weights in (start(shard), state[:n_weights])
        ]
        return np.array(sums) / len(shard.rows)

    def train_unsplit_client(shard: Shard) -> np.ndarray:
        weights = config.train(
            architecture, Adam.fresh_state(start(shard)), shard, epochs
        ).weights
        return np.concatenate([compute_losses(shard, weights), weights])

    if clients.depth == 1:
        results = clients.map(train_unsplit_client)
    else:
        with clients.cached(legs_only=True) as cached:
            states = _train_shards_sequentially(
                cached.legs,
                architecture,
                lambda shard: start(shard)[None],
                config,
                epochs,
            )
            shard_losses = (
                shards.map_with(_states_for_shard(states, shard_no), compute_losses)
                for shard_no, shards in enumerate(cached.legs)
            )
            split_df = with_client_states(
                mean_by_client(reduce(DataFrame.union, shard_losses)), states
            )
            unsplit_df = (
                cached.whole_clients()
                .map(train_unsplit_client)
                .select("client", "client_rows", "result")
            )
            results = stage(
                unsplit_df.union(
                    split_df.select(
                        "client", "client_rows", F.concat("result", "state")
                    )
                )
            )
            release(states)
    result = F.col("result")
    return results.select(
        "client",
        F.col("client_rows").alias("n_rows"),
        result[0].alias("initial_loss"),
        result[1].alias("loss"),
        F.slice(result, 3, n_weights).alias("weights"),
    )


def _states_for_shard(states: DataFrame, number: int) -> DataFrame:
    return states.filter(F.col("n_shards") > number).withColumn("shard", F.lit(number))


def _train_shards_sequentially(
    legs: Sequence[Shards],
    architecture: Architecture,
    init_weights: WeightInitializer,
    config: Recipe,
    epochs: range,
    n_models: int = 1,
) -> DataFrame:
    """Train each multi-shard client on its shards in order and return its final ``state``.

    ``legs`` groups the shards by shard index. ``init_weights`` returns one row of weights for each of the ``n_models``
    models, and the state is the concatenation of their Adam states.
    """

    def init_state(shard: Shard) -> np.ndarray:
        return np.concatenate(
            [Adam.fresh_state(weights) for weights in init_weights(shard)]
        )

    def train_epoch(shard: Shard, state: np.ndarray, epoch: int) -> np.ndarray:
        model_states = state.reshape(n_models, -1)
        return np.concatenate(
            [
                config.train(architecture, model_state, shard, [epoch]).state
                for model_state in model_states
            ]
        )

    state_bytes = 8 * legs[0].n_split * n_models * (3 * architecture.n_weights + 1)
    train_fn = (
        _train_with_broadcast_state
        if state_bytes <= RELAY_BROADCAST_BYTES
        else _train_with_staged_state
    )
    return train_fn(
        legs, init_state, [partial(train_epoch, epoch=epoch) for epoch in epochs]
    )


def _train_with_broadcast_state(
    legs: Sequence[Shards], fresh: WeightInitializer, laps: Sequence[EpochFunction]
) -> DataFrame:
    """Train shards in order, broadcasting the states between them. Suited to a few small states.

    In each epoch, every shard index runs as one job that streams its rows and writes no intermediate output.
    """
    spark, states = legs[0].spark, None
    for epoch_fn, (shard_no, shards) in product(laps, enumerate(legs)):
        if states is None:
            states = shards.fold(fresh, epoch_fn)
            continue
        is_active = states["n_shards"].to_numpy() > shard_no
        with shared_for_now(spark, states.filter(is_active)) as broadcast_states:
            states = pa.concat_tables(
                [
                    shards.fold(partial(_get_client_state, broadcast_states), epoch_fn),
                    states.filter(~is_active),
                ]
            )
    return stage(spark.createDataFrame(states))


def _get_client_state(states: Broadcast, shard: Shard) -> np.ndarray:
    return np.array(
        states.value["state"][
            states.value["client"].to_pylist().index(shard.client)
        ].values
    )


def _train_with_staged_state(
    legs: Sequence[Shards], fresh: WeightInitializer, laps: Sequence[EpochFunction]
) -> DataFrame:
    """Train shards in order, staging the states in shared storage and shuffling them to their shards.

    Supports any number and size of states.
    """
    states = None
    for epoch_fn in laps:
        for shard_no, shards in enumerate(legs):
            if states is None:
                updated = shards.map(lambda shard: laps[0](shard, fresh(shard)))
            else:
                updated = shards.map_with(_states_for_shard(states, shard_no), epoch_fn)
            updated = updated.select(
                "client", "n_shards", "client_rows", F.col("result").alias("state")
            )
            if states is None:
                states = stage(updated)
            else:
                previous_states = states
                states = stage(
                    updated.unionByName(states.filter(F.col("n_shards") <= shard_no))
                )
                release(previous_states)
    return states


def compute_client_losses(clients: Shards, models: Mapping[str, Model]) -> DataFrame:
    """Return one row per ``client`` with ``n_rows`` and a mean loss column for each model, named by its key."""
    for model in models.values():
        require_compatible_shards(clients, model)
    broadcast_models = [
        (model.architecture, share(clients.spark, model.weights))
        for model in models.values()
    ]

    def compute_losses(shard: Shard) -> np.ndarray:
        sums = [
            summed_loss(architecture, weights.value, shard.rows)
            for architecture, weights in broadcast_models
        ]
        return np.array(sums) / len(shard.rows)

    loss_cols = [
        F.col("result")[position].alias(name) for position, name in enumerate(models)
    ]
    return mean_by_client(clients.map(compute_losses)).select(
        "client", F.col("client_rows").alias("n_rows"), *loss_cols
    )


def run_federated_round(
    clients: Shards,
    model: Model,
    config: Recipe,
    round_no: int = 1,
    weighted: bool = False,
) -> tuple[float | None, Model]:
    """Train ``model`` on each client with a fresh optimizer, and average the resulting weights.

    Clients are weighted equally, or by row count if ``weighted``. ``round_no`` varies the shuffle order. Returns the
    mean loss of the input model, computed in the same pass, and the updated model.
    """
    return run_multi_model_round(clients, [model], config, round_no, [weighted])[0]


def run_multi_model_round(
    clients: Shards,
    models: Sequence[Model],
    config: Recipe,
    round_no: int,
    weighted: Sequence[bool],
) -> list[tuple[float | None, Model]]:
    """Run one round, as in ``run_federated_round``, for several models with the same architecture.

    The models share one pass over the data and one sequential training run for the multi-shard clients.
    """
    for model in models:
        require_compatible_shards(clients, model)
    _require_order(clients, config)
    if not clients.n_rows:
        return [(None, model) for model in models]
    architecture = models[0].architecture
    n_weights = models[0].architecture.n_weights
    epochs = range((round_no - 1) * config.epochs, round_no * config.epochs)
    weights = np.array([model.weights for model in models])
    with clients.cached() as cached, shared_for_now(
        clients.spark, weights
    ) as broadcast_weights:

        def compute_losses_and_updates(shard: Shard) -> np.ndarray:
            vectors = np.zeros((len(weighted), 1 + n_weights))
            for vector, initial_weights, is_weighted in zip(
                vectors, broadcast_weights.value, weighted, strict=True
            ):
                vector[0] = summed_loss(architecture, initial_weights, shard.rows)
                if shard.n_shards == 1:
                    vector[1:] = config.train(
                        architecture, Adam.fresh_state(initial_weights), shard, epochs
                    ).weights
                    vector[1:] *= len(shard.rows) if is_weighted else 1
            return vectors.ravel()

        sums = cached.total(
            compute_losses_and_updates, len(models) * (1 + n_weights)
        ).reshape(len(models), -1)
        if cached.legs:
            states = _train_shards_sequentially(
                cached.legs,
                architecture,
                lambda shard: broadcast_weights.value,
                config,
                epochs,
                len(models),
            )
            for model_no, is_weighted in enumerate(weighted):
                weights_col = F.slice(
                    "state", model_no * (3 * n_weights + 1) + 1, n_weights
                ).alias("weights")
                client_weights = states.select(
                    weights_col, F.col("client_rows").alias("n_rows")
                )
                mean = average_weights(client_weights, weighted=is_weighted).first()
                sums[model_no, 1:] += (
                    np.array(mean["weights"])
                    * mean["n_rows" if is_weighted else "n_clients"]
                )
            release(states)
    sums[:, 0] /= clients.n_rows
    sums[:, 1:] /= np.where(weighted, clients.n_rows, clients.n_clients)[:, None]
    return [
        (float(result[0]), model.with_weights(result[1:]))
        for result, model in zip(sums, models, strict=True)
    ]


def fit_federated(
    clients: Shards,
    model: Model,
    config: Recipe,
    rounds: int = 1,
    weighted: bool = False,
    stop_below: float = -math.inf,
) -> tuple[Model, list[float | None]]:
    """Run federated averaging for the given number of ``rounds`` and return the global model and loss history.

    The history holds the initial loss and the loss after each round. Training stops early at the first round that
    brings the loss below ``stop_below``.
    """
    losses: list[float | None] = []
    for round_no in range(1, rounds + 1):
        loss, next_model = run_federated_round(
            clients, model, config, round_no, weighted
        )
        losses.append(loss)
        if round_no > 1 and loss is not None and loss < stop_below:
            return model, losses
        model = next_model
    return model, losses + compute_mean_losses(clients, [model])[1]
