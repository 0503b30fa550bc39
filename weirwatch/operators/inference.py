"""Neural network inference on batch and streaming DataFrames. Weights are broadcast, so rows are not shuffled.

Input vectors are unscaled; each model scales them using its bounds. Latent codes and reconstructions are in the
model's scaled units.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions import keys, vectors
from weirwatch.models.arithmetic import (
    Tensors,
    final_output,
    forward,
    squared_differences,
)
from weirwatch.models.network import Architecture, Model
from weirwatch.operators.batches import to_matrix, to_vectors
from weirwatch.runtime import share

BatchFunction = Callable[[Architecture, Tensors, np.ndarray], np.ndarray]

# Rows per matrix multiplication, kept small so that the activations fit in the CPU cache.
_SLICE_ROWS = 192


def apply_in_slices(
    batch_fn: BatchFunction,
    architecture: Architecture,
    weights: np.ndarray,
    x: np.ndarray,
) -> np.ndarray:
    """Apply ``batch_fn`` to fixed-size slices of ``x``.

    The last slice is padded. BLAS selects its routine by matrix size, so results for identical rows could otherwise
    differ in the last bit depending on their position in the batch.
    """
    tensors = architecture.tensors(weights)
    padded = np.zeros((max(-(-len(x) // _SLICE_ROWS), 1), _SLICE_ROWS, x.shape[1]))
    padded.reshape(-1, x.shape[1])[: len(x)] = x
    return np.concatenate([batch_fn(architecture, tensors, rows) for rows in padded])[
        : len(x)
    ]


def mean_squared_error(
    architecture: Architecture, tensors: Tensors, x: np.ndarray
) -> np.ndarray:
    return squared_differences(architecture, tensors, x).mean(axis=1)


def _inference_column(
    df: DataFrame,
    col: str,
    model: Model,
    batch_fn: BatchFunction,
    return_type: str = "array<double>",
    layer: int = 0,
) -> Column:
    """Build a UDF column applying ``batch_fn`` to ``col``, which holds raw inputs or a later ``layer``'s output."""
    architecture = model.architecture
    bounds = model.bounds
    weights = share(df.sparkSession, model.weights)

    def run_model(batch: pa.Array) -> pa.Array:
        x = to_matrix(batch, architecture.layers[layer].units)
        result = apply_in_slices(
            batch_fn, architecture, weights.value, bounds.scale(x) if layer == 0 else x
        )
        return pa.array(result) if result.ndim == 1 else to_vectors(result)

    # Mark the UDF nondeterministic, or Catalyst inlines it into every filter on its result and scores rows twice.
    return F.arrow_udf(run_model, return_type).asNondeterministic()(col)


def encode(
    df: DataFrame,
    col: str,
    model: Model,
    output: str = "code",
    with_error: bool = False,
) -> DataFrame:
    """Add the output of the bottleneck layer, plus the reconstruction ``error`` if ``with_error`` is set."""
    bottleneck = model.architecture.bottleneck

    def encode_batch(
        architecture: Architecture, tensors: Tensors, x: np.ndarray
    ) -> np.ndarray:
        return forward(architecture, tensors, x, last=bottleneck)[bottleneck]

    def encode_batch_with_error(
        architecture: Architecture, tensors: Tensors, x: np.ndarray
    ) -> np.ndarray:
        outputs = forward(architecture, tensors, x)
        return np.column_stack(
            [
                np.square(outputs[architecture.output] - x).mean(axis=1),
                outputs[bottleneck],
            ]
        )

    if not with_error:
        return df.withColumn(output, _inference_column(df, col, model, encode_batch))
    encoded_df = df.withColumn(
        output, _inference_column(df, col, model, encode_batch_with_error)
    )
    width = F.array_size(output) - 1
    return encoded_df.withColumns(
        {"error": F.col(output)[0], output: F.slice(output, 2, width)}
    )


def decode(
    df: DataFrame, col: str, model: Model, output: str = "reconstruction"
) -> DataFrame:
    """Add the reconstruction of a latent code by running the layers after the bottleneck."""
    bottleneck = model.architecture.bottleneck

    def decode_batch(
        architecture: Architecture, tensors: Tensors, codes: np.ndarray
    ) -> np.ndarray:
        return forward(architecture, tensors, codes, first=bottleneck)[
            architecture.output
        ]

    return df.withColumn(
        output, _inference_column(df, col, model, decode_batch, layer=bottleneck)
    )


def reconstruct(
    df: DataFrame, col: str, model: Model, output: str = "reconstruction"
) -> DataFrame:
    """Add the model's output, which for an autoencoder equals encoding and then decoding."""
    return df.withColumn(output, _inference_column(df, col, model, final_output))


def score_errors(
    df: DataFrame, col: str, models: Model | Mapping[str, Model]
) -> DataFrame:
    """Add the reconstruction ``error``, or one error column per named model, all in one Python stage.

    Equivalent to ``reconstruct`` followed by ``row_error``, but returns only one number per row to the JVM.
    """
    named_models = {"error": models} if isinstance(models, Model) else models
    errors = {
        name: _inference_column(df, col, model, mean_squared_error, "double")
        for name, model in named_models.items()
    }
    return df.withColumns(errors)


def feature_errors(
    df: DataFrame, col: str, model: Model, output: str = "feature_errors"
) -> DataFrame:
    """Add the squared difference between scaled input and reconstruction for every feature."""
    return df.withColumn(output, _inference_column(df, col, model, squared_differences))


def score_sequences(df: DataFrame, col: str, model: Model) -> DataFrame:
    """Add the class ``probabilities`` and the top class's ``predicted_no``, ``predicted_name`` and ``probability``."""
    probabilities = F.col("probabilities")
    return (
        reconstruct(df, col, model, "probabilities")
        .withColumns(
            {
                "predicted_no": vectors.arg_max(probabilities),
                "probability": F.array_max(probabilities),
            }
        )
        .withColumn(
            "predicted_name",
            vectors.constant_string_array(model.architecture.class_names)[
                F.col("predicted_no")
            ],
        )
    )


def sample_reconstructions(
    df: DataFrame, col: str, model: Model, key: str, n: int = 1, seed: int = 42
) -> DataFrame:
    """Take a reproducible random sample of ``n`` rows and add their ``code`` and ``reconstruction``."""
    sample_df = df.orderBy(keys.draw(F.col(key), seed), key).limit(n)
    return decode(encode(sample_df, col, model), "code", model)
