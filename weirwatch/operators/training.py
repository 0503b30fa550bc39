"""Data-parallel training of a single model on an entire table.

A Spark job per mini-batch would be dominated by scheduling overhead. Instead, each shard trains a model replica for one
epoch, and the replicas are then averaged, including Adam's moments (Zinkevich et al., 2010; Stich, 2019). Each epoch is
therefore one job that reads every row once and transfers only weights.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from weirwatch.models.arithmetic import (
    Adam,
    allocate_aligned,
    backpropagate,
    summed_loss,
)
from weirwatch.models.network import Architecture, Model
from weirwatch.operators.shards import TrainingDataset, RowOrder, Shard, Shards
from weirwatch.runtime import share, shared_for_now, create_small_dataframe

_GRADIENT_ROWS = 512


@dataclass(frozen=True)
class Recipe:
    """Hyperparameters for training with Adam. The same data and config produce the same model on any cluster.

    Without ``shuffle``, batches follow key order. With it, rows are stored in random order, and each window of
    ``window_batches`` batches is reshuffled every epoch. Gradients are clipped to ``max_gradient_norm``.

    For a shared model, ``shard_rows`` is roughly how many rows a replica trains on between averaging steps. Larger
    shards give more optimizer steps per epoch; smaller shards give more parallelism.
    """

    epochs: int = 1
    batch_size: int = 256
    rate: float = 0.001
    shuffle: bool = True
    seed: int = 42
    window_batches: int = 64
    max_gradient_norm: float | None = None
    shard_rows: int = 8192

    @property
    def order(self) -> RowOrder:
        """The row order for splitting clients so that optimizer steps are independent of shard size."""
        return (
            RowOrder(self.batch_size * self.window_batches, self.seed)
            if self.shuffle
            else RowOrder(self.batch_size)
        )

    def rng(self, shard: Shard, *extra_seeds: int) -> np.random.Generator:
        """Return a generator seeded only by ``seed``, the client and ``extra_seeds``, so retries are deterministic."""
        return np.random.default_rng(
            [self.seed, zlib.crc32(str(shard.client).encode()), *extra_seeds]
        )

    def batches(self, shard: Shard, epoch: int) -> Iterator[np.ndarray]:
        """Yield the row indices of each mini-batch in an epoch."""
        window_rows = self.batch_size * self.window_batches
        for start in range(0, len(shard.rows), window_rows):
            indices = np.arange(start, min(start + window_rows, len(shard.rows)))
            if self.shuffle:
                self.rng(shard, shard.first_row + start + 1, epoch).shuffle(indices)
            yield from np.split(
                indices, range(self.batch_size, len(indices), self.batch_size)
            )

    def train(
        self,
        architecture: Architecture,
        state: np.ndarray,
        shard: Shard,
        epochs: Iterable[int],
    ) -> Adam:
        """Train on the shard for the given epochs, resuming from an Adam ``state`` without mutating it."""
        optimizer = Adam(
            allocate_aligned(len(state), shard.rows.dtype, state), self.rate
        )
        batches = (batch for epoch in epochs for batch in self.batches(shard, epoch))
        optimizer.run(architecture, shard.rows, batches, self.max_gradient_norm)
        return optimizer


def require_compatible_shards(shards: Shards, model: Model) -> None:
    """Raise ``ValueError`` unless the shards were scaled and labelled for this model."""
    if shards.bounds != model.bounds:
        raise ValueError(
            f"the rows were not scaled by the features and bounds of model {model.name}"
        )
    if shards.width != model.architecture.n_inputs + bool(
        model.architecture.class_names
    ):
        raise ValueError(
            "a classifier needs labelled rows, and an autoencoder unlabelled ones"
        )


def _iter_epoch_models(shards: Shards, model: Model, config: Recipe) -> Iterator[Model]:
    """Yield the initial model, then the averaged model after each epoch."""
    require_compatible_shards(shards, model)
    state = Adam.fresh_state(model.weights)
    yield model
    for epoch in range(config.epochs):
        if shards.n_rows:
            state = _train_and_average(shards, model.architecture, config, state, epoch)
        yield model.with_weights(state[: len(model.weights)])


def _train_and_average(
    shards: Shards,
    architecture: Architecture,
    config: Recipe,
    state: np.ndarray,
    epoch: int,
) -> np.ndarray:
    n_rows = shards.n_rows
    with shared_for_now(shards.spark, state.astype(shards.dtype)) as state_bc:

        def compute_weighted_state(shard: Shard) -> np.ndarray:
            return config.train(
                architecture, state_bc.value, shard, [epoch]
            ).state * np.float64(len(shard.rows) / n_rows)

        return shards.total(compute_weighted_state, len(state))


def fit_network(dataset: TrainingDataset, model: Model, config: Recipe) -> Model:
    """Train ``model`` on the full dataset: a classifier on rows labelled with class indices, or else an autoencoder."""
    even_shards = dataset.evenly(config.shard_rows)
    with (
        even_shards.cached() if config.epochs > 1 else nullcontext(even_shards)
    ) as shards:
        return deque(_iter_epoch_models(shards, model, config), maxlen=1).pop()


def fit_autoencoder(dataset: TrainingDataset, model: Model, config: Recipe) -> Model:
    """Train one autoencoder on the full dataset, starting from ``model``. Any labels are ignored."""
    return fit_network(replace(dataset, label=None), model, config)


def fit_distributed(shards: Shards, model: Model, config: Recipe) -> list[Model]:
    """Train on shards from ``TrainingDataset.evenly``, and return the initial model plus a checkpoint per epoch."""
    return list(_iter_epoch_models(shards, model, config))


def compute_mean_losses(
    shards: Shards, models: Sequence[Model]
) -> tuple[int, list[float | None]]:
    """Compute the row count and each model's mean loss in a single pass."""
    for model in models:
        require_compatible_shards(shards, model)
    broadcast_models = [
        (model.architecture, share(shards.spark, model.weights)) for model in models
    ]

    def sum_losses(shard: Shard) -> np.ndarray:
        sums = [
            summed_loss(architecture, weights_bc.value, shard.rows)
            for architecture, weights_bc in broadcast_models
        ]
        return np.array([len(shard.rows), *sums])

    n_rows, *sums = shards.total(sum_losses, 1 + len(models)).tolist()
    for _, weights_bc in broadcast_models:
        weights_bc.destroy()
    return int(n_rows), [total / n_rows if n_rows else None for total in sums]


def compute_loss_history(
    train: Shards, validation: Shards, checkpoints: Sequence[Model]
) -> DataFrame:
    """Return ``n_train``, ``n_test``, ``loss`` and ``val_loss`` per checkpoint, indexed by zero-based ``epoch``."""
    n_train, train_losses = compute_mean_losses(train, checkpoints)
    n_test, val_losses = compute_mean_losses(validation, checkpoints)
    rows = [
        (epoch, n_train, n_test, *losses)
        for epoch, losses in enumerate(zip(train_losses, val_losses))
    ]
    return create_small_dataframe(
        train.spark,
        rows,
        "epoch int, n_train bigint, n_test bigint, loss double, val_loss double",
    )


def compute_mean_vector(shards: Shards) -> np.ndarray | None:
    """Return the mean of the scaled rows, or ``None`` for empty input."""
    sums = shards.total(
        lambda shard: np.append(shard.rows.sum(axis=0, dtype=float), len(shard.rows)),
        shards.width + 1,
    )
    return sums[:-1] / sums[-1] if sums[-1] else None


def compute_baseline_mse(shards: Shards, prediction: np.ndarray | None) -> float | None:
    """Return the mean squared error of a constant ``prediction``, the baseline that an autoencoder has to beat."""
    if prediction is None:
        return None
    sse, count = shards.total(
        lambda shard: np.array(
            [np.square(shard.rows - prediction).sum(), shard.rows.size]
        ),
        2,
    )
    return float(sse / count) if count else None


def table_gradient(
    shards: Shards, model: Model
) -> tuple[int, float | None, np.ndarray]:
    """Return the row count, the mean loss, and its exact full-batch gradient."""
    require_compatible_shards(shards, model)
    architecture = model.architecture
    with shared_for_now(shards.spark, model.weights) as weights_bc:

        def sum_gradients(shard: Shard) -> np.ndarray:
            total, batch_stats = np.zeros((2, architecture.n_weights + 2))
            tensors = architecture.tensors(weights_bc.value)
            gradients = architecture.tensors(batch_stats[2:])
            for start in range(0, len(shard.rows), _GRADIENT_ROWS):
                rows = shard.rows[start : start + _GRADIENT_ROWS]
                batch_stats[:2] = 1, backpropagate(
                    architecture, tensors, rows, gradients
                )
                total += len(rows) * batch_stats
            return total

        sums = shards.total(sum_gradients, architecture.n_weights + 2)
    n_rows = int(sums[0])
    return (
        n_rows,
        float(sums[1] / n_rows) if n_rows else None,
        sums[2:] / max(n_rows, 1),
    )
