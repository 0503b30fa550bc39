"""Model persistence in three Parquet tables: ``model_inputs``, ``model_layers`` and ``model_tensors``.

A model path either contains those tables directly, for any number of models, or was written by ``save_model``.
"""

from __future__ import annotations

import math
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirwatch.models.network import Architecture, Bounds, Layer, Model
from weirwatch.runtime import BROADCAST_BYTES
from weirwatch.sources.folders import CommitLog, Folder
from weirwatch.sources.snapshots import SnapshotTable
from weirwatch.sources.tables import table_path

MAX_WEIGHTS = BROADCAST_BYTES // 8
_MAX_ROWS = 100_000

_SCHEMAS = {
    "model_inputs": "model_name string, pos int, feature string, lo double, hi double",
    "model_layers": "model_name string, layer int, op string, inputs array<int>, units int, kernel_size int, "
    "activation string, is_bottleneck boolean, class_names array<string>",
    "model_tensors": "model_name string, tensor_no int, layer int, kind string, dims array<int>, weights array<double>",
    "model_optimizer": "model_name string, state array<double>",
    "model_thresholds": "model_name string, threshold double",
}


class Checkpoint(NamedTuple):
    """A saved model and the state needed to resume training."""

    model: Model
    progress: dict[str, Any]
    optimizer_state: np.ndarray | None


def save_model(
    spark: SparkSession,
    model: Model,
    path: str,
    progress: dict[str, Any] | None = None,
    optimizer_state: np.ndarray | None = None,
) -> None:
    """Save ``model`` as the current version at ``path``.

    The previous model stays loadable until the new one is committed. ``progress`` (any JSON object) and
    ``optimizer_state`` are stored in the same commit for ``load_checkpoint``.
    """
    architecture = model.architecture
    bounds = model.bounds
    tables = {
        "model_inputs": [
            (pos, *entry)
            for pos, entry in enumerate(zip(bounds.features, bounds.lo, bounds.hi))
        ],
        "model_layers": [
            (
                layer_no,
                layer.op,
                layer.inputs,
                layer.units,
                layer.kernel_size,
                layer.activation,
                layer.is_bottleneck,
            )
            + (architecture.class_names if layer_no == architecture.output else (),)
            for layer_no, layer in enumerate(architecture.layers)
        ],
        "model_tensors": [
            (
                tensor_no,
                slot.layer,
                slot.kind,
                slot.dims,
                model.weights[slot.offset : slot.offset + slot.size],
            )
            for tensor_no, slot in enumerate(architecture.slots)
        ],
    }
    if optimizer_state is not None:
        tables["model_optimizer"] = [(optimizer_state,)]
    if model.threshold is not None:
        tables["model_thresholds"] = [(model.threshold,)]

    log = CommitLog(spark, path)
    data_folder = log.new_data_folder()
    folder = Folder(spark, f"{log.path}/{data_folder}")
    for table, rows in tables.items():
        folder.create(
            f"{table}.parquet",
            _parquet_bytes(table, [(model.name, *row) for row in rows]),
        )
    log.commit(
        {"folder": data_folder, "tables": list(tables), "progress": progress or {}}
    )


def _parquet_bytes(table: str, rows: list[tuple]) -> bytes:
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMAS[table]))
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        sink,
    )
    return sink.getvalue().to_pybytes()


def load_model(spark: SparkSession, path: str, name: str | None = None) -> Model:
    """Load a model. Use ``name`` to select one if the path contains several."""
    return ModelTables(spark, path, name).model()


def load_checkpoint(spark: SparkSession, path: str) -> Checkpoint | None:
    """Load the latest committed checkpoint at ``path``, or return ``None`` if there is none."""
    log = CommitLog(spark, path)
    if not log.current:
        return None
    tables = ModelTables(spark, path)
    state = (
        tables.optimizer_state() if "model_optimizer" in log.current["tables"] else None
    )
    return Checkpoint(tables.model(), log.current["progress"], state)


class ModelTables:
    """Reader for the individual components of a stored model, for jobs that need only some of them."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        log = CommitLog(spark, path)
        self._spark = spark
        self._folder = (
            f"{log.path}/{log.current['folder']}" if log.current else log.path
        )
        self._has_threshold = "model_thresholds" in log.current.get("tables", ())
        self._name = name

    def _read(self, table: str, *columns: str) -> pa.Table:
        df = self._spark.read.schema(_SCHEMAS[table]).parquet(
            table_path(self._folder, table)
        )
        if self._name is not None:
            df = df.where(F.col("model_name") == self._name)
        result = df.select("model_name", *columns).limit(_MAX_ROWS + 1).toArrow()
        names = result["model_name"].unique().to_pylist()
        if len(names) != 1 or len(result) > _MAX_ROWS:
            expected = (
                "exactly one model" if self._name is None else f"the model {self._name}"
            )
            raise ValueError(
                f"{table} in {self._folder} should hold {expected}, but has {len(result)} rows of {names}"
            )
        self._name = names[0]
        return result

    def bounds(self) -> Bounds:
        inputs = (
            self._read("model_inputs", "pos", "feature", "lo", "hi")
            .sort_by("pos")
            .to_pydict()
        )
        return Bounds(
            tuple(inputs["feature"]), tuple(inputs["lo"]), tuple(inputs["hi"])
        )

    def architecture(self) -> Architecture:
        fields = ("op", "units", "activation", "kernel_size", "is_bottleneck")
        rows = (
            self._read("model_layers", "layer", "inputs", "class_names", *fields)
            .sort_by("layer")
            .to_pylist()
        )
        layers = [
            Layer(
                inputs=tuple(row["inputs"]), **{field: row[field] for field in fields}
            )
            for row in rows
        ]
        return Architecture(layers, rows[-1]["class_names"])

    def tensor_sizes(self) -> list[int]:
        """Return the number of elements in each tensor without reading the weights."""
        shapes = (
            self._read("model_tensors", "tensor_no", "dims")
            .sort_by("tensor_no")["dims"]
            .to_pylist()
        )
        return [math.prod(dims) for dims in shapes]

    def weights(self, sizes: list[int]) -> np.ndarray:
        """Return all tensors concatenated into a flat array, validating their lengths against ``sizes``."""
        if sum(sizes) > MAX_WEIGHTS:
            raise ValueError(
                f"model {self._name} has {sum(sizes)} weights; the limit is {MAX_WEIGHTS}"
            )
        tensors = (
            self._read("model_tensors", "tensor_no", "weights")
            .sort_by("tensor_no")["weights"]
            .combine_chunks()
        )
        if tensors.value_lengths().to_pylist() != sizes:
            raise ValueError(
                f"the tensors of model {self._name} do not have the sizes {sizes}"
            )
        return tensors.flatten().to_numpy(zero_copy_only=False)

    def optimizer_state(self) -> np.ndarray:
        return (
            self._read("model_optimizer", "state")["state"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )

    def threshold(self) -> float | None:
        return (
            self._read("model_thresholds", "threshold")["threshold"][0].as_py()
            if self._has_threshold
            else None
        )

    def model(self) -> Model:
        architecture = self.architecture()
        return Model(
            self._name,
            architecture,
            self.bounds(),
            self.weights(architecture.tensor_sizes),
            self.threshold(),
        )


def load_bounds(spark: SparkSession, path: str) -> Bounds:
    """Load scaler bounds from a standalone table with columns ``pos``, ``feature``, ``lo`` and ``hi``."""
    rows = (
        SnapshotTable(spark, path)
        .read()
        .orderBy("pos")
        .select("feature", "lo", "hi")
        .take(_MAX_ROWS + 1)
    )
    if not 0 < len(rows) <= _MAX_ROWS or any(row["lo"] is None for row in rows):
        raise ValueError(f"{path} does not hold a fitted scaler")
    return Bounds(*zip(*rows))
