"""Per-client and federated logistic regression on labelled ``Examples.by_client``.

Every step depends on a client's rows only through sums. A single-shard client iterates within one task. For a
multi-shard client, each step aggregates across its shards, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.vectors import mean_vector
from weirwatch.models.arithmetic import sigmoid
from weirwatch.models.newton import NewtonFit
from weirwatch.operators.shards import Shard, Shards, mean_by_client, with_client_states
from weirwatch.runtime import release, stage


def fit_logistic_per_client(
    clients: Shards, max_iter: int = 100, tolerance: float = 1e-9
) -> DataFrame:
    """Fit an independent maximum-likelihood logistic regression for each ``client``.

    Returns ``n_rows``, ``n_positive``, ``coefficients`` (intercept first), and the training ``log_loss`` and
    ``accuracy``. A client with only one class gets null coefficients, a loss of 0 and an accuracy of 1.
    """

    def fit_unsplit_client(shard: Shard) -> np.ndarray:
        fit = NewtonFit(_initial_state(shard))
        for _ in range(max_iter):
            fit.advance(fit.statistics(shard.rows), tolerance)
            if fit.done:
                break
        return fit.state

    states = (
        clients.whole_clients()
        .map(fit_unsplit_client)
        .select("client", "client_rows", F.col("result").alias("state"))
    )
    if clients.depth > 1:
        with clients.split_clients().cached() as split_clients:
            states = states.unionByName(
                _fit_split_clients(split_clients, max_iter, tolerance).drop("n_shards")
            )

    state = F.col("state")
    n_rows = F.col("client_rows")
    n_positive = F.round(state[NewtonFit.POSITIVE_SHARE] * n_rows).cast("bigint")
    has_both_classes = n_positive.between(1, n_rows - 1)
    return states.select(
        "client",
        n_rows.alias("n_rows"),
        n_positive.alias("n_positive"),
        F.when(
            has_both_classes, F.slice(state, NewtonFit.COEFFICIENTS + 1, clients.width)
        ).alias("coefficients"),
        F.when(has_both_classes, state[NewtonFit.LOSS])
        .otherwise(0.0)
        .alias("log_loss"),
        F.when(has_both_classes, state[NewtonFit.ACCURACY])
        .otherwise(1.0)
        .alias("accuracy"),
    )


def _initial_state(shard: Shard) -> np.ndarray:
    return NewtonFit.start(np.median(shard.rows, axis=0)).state


def _fit_split_clients(clients: Shards, max_iter: int, tolerance: float) -> DataFrame:
    """Run Newton iterations for all multi-shard clients together, keeping their solver states in a DataFrame."""

    def compute_mean_statistics(shard: Shard, state: np.ndarray) -> np.ndarray:
        return NewtonFit(state).statistics(shard.rows) / len(shard.rows)

    @F.arrow_udf("array<double>")
    def apply_newton_step(states: pa.Array, statistics: pa.Array) -> pa.Array:
        fits = [NewtonFit(np.array(state.values)) for state in states]
        for fit, client_stats in zip(fits, statistics):
            fit.advance(np.array(client_stats.values), tolerance)
        return pa.array([fit.state for fit in fits], pa.list_(pa.float64()))

    initial_states = clients.map(_initial_state).filter(F.col("shard") == 0)
    states = stage(
        initial_states.select(
            "client", "client_rows", "n_shards", F.col("result").alias("state")
        )
    )
    is_done = F.col("state")[NewtonFit.DONE] == 1
    for _ in range(max_iter):
        active = states.filter(~is_done)
        if active.isEmpty():
            break
        stats = mean_by_client(
            clients.map_with(clients.to_every_shard(active), compute_mean_statistics)
        )
        updated = (
            with_client_states(stats, active)
            .withColumn("state", apply_newton_step("state", "result"))
            .drop("result")
        )
        previous_states, states = states, stage(
            updated.unionByName(states.filter(is_done))
        )
        release(previous_states)
    return states


def federated_logistic_rounds(
    clients: Shards, rounds: int, local_steps: int, learning_rate: float
) -> Iterator[tuple[int, np.ndarray, float]]:
    """Run federated averaging, yielding each round's number, global coefficients and mean log-loss.

    Coefficients start at zero. In each round, every client takes ``local_steps`` full-batch gradient steps, and the
    unweighted mean of the results becomes the global model. Coefficients apply to the scaled features, intercept first.
    """
    if not clients.n_rows:
        return
    with (
        clients.split_clients().cached() if clients.depth > 1 else nullcontext()
    ) as split_clients:
        coefficients = np.zeros(clients.width)
        for round_no in range(rounds + 1):
            steps = local_steps if round_no < rounds else 0
            loss, total = _evaluate_and_train_unsplit_clients(
                clients, coefficients, steps, learning_rate
            )
            if round_no:
                yield round_no, coefficients, loss
            if steps and split_clients is not None:
                total += _sum_split_client_updates(
                    split_clients, coefficients, steps, learning_rate
                )
            coefficients = total / clients.n_clients


def _gradient_step(
    shard: Shard, coefficients: np.ndarray, learning_rate: float
) -> np.ndarray:
    features = shard.rows[:, :-1]
    labels = shard.rows[:, -1]
    residual = sigmoid(coefficients[0] + features @ coefficients[1:]) - labels
    return coefficients - learning_rate / len(labels) * np.append(
        residual.sum(), residual @ features
    )


def _evaluate_and_train_unsplit_clients(
    clients: Shards, global_coefficients: np.ndarray, steps: int, learning_rate: float
) -> tuple[float, np.ndarray]:
    """Evaluate the global model and train the single-shard clients in one pass.

    Returns the mean loss of ``global_coefficients`` over all rows and the sum of the locally trained coefficients.
    """

    def compute_loss_and_update(shard: Shard) -> np.ndarray:
        log_odds = global_coefficients[0] + shard.rows[:, :-1] @ global_coefficients[1:]
        loss = (np.logaddexp(0, log_odds) - shard.rows[:, -1] * log_odds).sum()
        if shard.n_shards > 1:
            return np.append(loss, np.zeros_like(global_coefficients))
        coefficients = global_coefficients
        for _ in range(steps):
            coefficients = _gradient_step(shard, coefficients, learning_rate)
        return np.append(loss, coefficients)

    sums = clients.total(compute_loss_and_update, 1 + len(global_coefficients))
    return float(sums[0] / clients.n_rows), sums[1:]


def _sum_split_client_updates(
    clients: Shards, global_coefficients: np.ndarray, steps: int, learning_rate: float
) -> np.ndarray:
    """Train the multi-shard clients and return the sum of their coefficients.

    A full-batch gradient step equals the row-weighted mean of the per-shard steps.
    """
    states = mean_by_client(
        clients.map(
            lambda shard: _gradient_step(shard, global_coefficients, learning_rate)
        ),
        "state",
    )
    for _ in range(steps - 1):
        updates = clients.map_with(
            clients.to_every_shard(states),
            lambda shard, state: _gradient_step(shard, state, learning_rate),
        )
        states = mean_by_client(updates, "state")
    count, mean = states.agg(F.count("*"), mean_vector(F.col("state"))).first()
    return count * np.array(mean)
