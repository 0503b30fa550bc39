"""Row scoring with per-client models."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from weirwatch import runtime
from weirwatch.models.network import Architecture, Bounds, Model
from weirwatch.operators.batches import find_run_starts, to_matrix
from weirwatch.operators.inference import apply_in_slices, mean_squared_error
from weirwatch.operators.skew import join_lookup, assign_shards, join_on

GROUP_ROWS = 65_536


def score_with_client_models(
    df: DataFrame,
    col: str,
    client: str,
    key: str,
    client_models: DataFrame,
    shared_model: Model,
) -> DataFrame:
    """Score each row, replacing ``col`` with ``model_id``, ``own_error`` and ``shared_error``.

    ``client_models`` has at most one row per client, with a ``model_id`` and flat ``weights`` that override those of
    ``shared_model``. Clients without a model get a null ``model_id`` and the shared model's error in both columns.

    Joining the weights to each row would inflate the data. If all the weights are small enough to broadcast, rows are
    scored without a shuffle. Otherwise, rows and weights are cogrouped in shards of bounded size.
    """
    client_models = runtime.stage(client_models.select(client, "model_id", "weights"))
    architecture = shared_model.architecture
    bounds = shared_model.bounds
    shared_weights = runtime.share(df.sparkSession, shared_model.weights)
    schema = StructType(df.drop(col).schema.fields[:]).add("model_id", LongType())
    schema = schema.add("own_error", DoubleType()).add("shared_error", DoubleType())

    def score(rows: pa.Table, models: pa.Table) -> pa.Table:
        return _score(
            rows, col, client, models, architecture, bounds, shared_weights.value
        ).select(schema.names)

    if (
        client_models.count() * (shared_model.weights.nbytes + 256)
        <= runtime.BROADCAST_BYTES
    ):
        broadcast_models = runtime.share(
            df.sparkSession, client_models.toArrow().combine_chunks()
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from score(pa.table(batch), broadcast_models.value).to_batches()

        return df.mapInArrow(score_batches, schema)

    shard_counts = df.groupBy(client).agg(
        F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("n_shards")
    )
    rows = assign_shards(join_lookup(df, shard_counts, [client], spread_by=key), key)
    shard_models = join_on(
        rows.select(client, "shard").distinct(), client_models, [client]
    ).toDF(client, "shard", *client_models.columns[1:])
    return (
        rows.groupBy(client, "shard")
        .cogroup(shard_models.groupBy(client, "shard"))
        .applyInArrow(score, schema)
    )


def _score(
    rows: pa.Table,
    col: str,
    client: str,
    models: pa.Table,
    architecture: Architecture,
    bounds: Bounds,
    shared_weights: np.ndarray,
) -> pa.Table:
    rows = rows.sort_by(client)
    model_indices = pc.index_in(
        rows[client].combine_chunks(), models[client].combine_chunks()
    )
    x = bounds.scale(to_matrix(rows[col], architecture.n_inputs))
    shared_errors = apply_in_slices(mean_squared_error, architecture, shared_weights, x)
    client_errors = shared_errors.copy()
    for start, end in pairwise([*find_run_starts(model_indices), len(rows)]):
        if model_indices[start].is_valid:
            weights = np.float64(models["weights"][model_indices[start].as_py()].values)
            client_errors[start:end] = mean_squared_error(
                architecture, architecture.tensors(weights), x[start:end]
            )
    return (
        rows.append_column("model_id", models["model_id"].take(model_indices))
        .append_column("own_error", pa.array(client_errors))
        .append_column("shared_error", pa.array(shared_errors))
    )
