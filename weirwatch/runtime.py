"""Cluster utilities for operators: a shared staging directory, size-checked broadcasts and repartitioning."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirwatch.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES = 64 << 20
SKETCH_TASKS = 4096
_PARTITION_COLUMN = "staged_part"

_staged_in_scope: ContextVar[list[Folder]] = ContextVar("staged_in_scope")
_staged_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local.

    A local session falls back to a temporary directory, which is deleted when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="weirwatch-")
    sc.setCheckpointDir(temp_dir)
    Folder(spark, temp_dir).remove_at_exit()
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for jobs run inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def stage(df: DataFrame, partition_by: Sequence[str] = (), **options: str) -> DataFrame:
    """Materialize ``df`` in the shared directory with the given Parquet writer ``options``, and read it back.

    This truncates the lineage and tolerates executor loss. The staged table is deleted when the application exits,
    when the enclosing ``staging_scope`` ends, or by ``release``.
    """
    spark = df.sparkSession
    path = new_staging_path(spark, "staged")
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    folder = _register_for_cleanup(spark, path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _staged_folders[staged_df] = folder
    return staged_df


def stage_parts(
    df: DataFrame, part: Column, n_parts: int, **options: str
) -> list[DataFrame]:
    """Stage one table per ``part`` value from 0 to ``n_parts - 1`` in one pass. Each can be released separately."""
    spark = df.sparkSession
    path = new_staging_path(spark, "staged")
    keyed_df = df.withColumn(_PARTITION_COLUMN, part.cast("int"))
    keyed_df.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(path)
    _register_for_cleanup(spark, path)
    staged_df = spark.read.schema(keyed_df.schema).parquet(path)
    partitions = [
        staged_df.where(staged_df[_PARTITION_COLUMN] == i).drop(_PARTITION_COLUMN)
        for i in range(n_parts)
    ]
    for i, partition_df in enumerate(partitions):
        _staged_folders[partition_df] = _register_for_cleanup(
            spark, f"{path}/{_PARTITION_COLUMN}={i}"
        )
    return partitions


def _register_for_cleanup(spark: SparkSession, path: str) -> Folder:
    """Register a newly staged directory for deletion."""
    folder = Folder(spark, path)
    folder.remove_at_exit()
    _staged_in_scope.get([]).append(folder)
    return folder


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``stage``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _staged_folders:
            _staged_folders.pop(table).remove_early()


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete tables staged inside the block on exit, so they do not accumulate in a long-running stream."""
    folders: list[Folder] = []
    token = _staged_in_scope.set(folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in folders:
            folder.remove_early()


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lineage is preserved, so lost partitions can be recomputed.

    A DataFrame that was already cached stays cached on exit.
    """
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def share(spark: SparkSession, values: np.ndarray | pa.Table) -> Broadcast:
    """Broadcast an array, such as the weights of one model, after checking its size."""
    if values.nbytes > BROADCAST_BYTES:
        raise ValueError(
            f"{values.nbytes} bytes are too many to broadcast; the limit is {BROADCAST_BYTES}"
        )
    return spark.sparkContext.broadcast(values)


@contextmanager
def shared_for_now(
    spark: SparkSession, values: np.ndarray | pa.Table
) -> Iterator[Broadcast]:
    """Broadcast ``values`` for the duration of the block. Lazy plans that use it must be evaluated before exit."""
    broadcast = share(spark, values)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def spread(df: DataFrame, below: float = 1.0) -> DataFrame:
    """Repartition ``df`` across all cores before expensive work if it has fewer than ``below`` partitions per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= below * parallelism:
        return df
    return df.repartition(parallelism)


def repartition_for_sketch(df: DataFrame) -> DataFrame:
    """Limit a sketch's input to ``SKETCH_TASKS`` partitions. Select only the required columns first.

    Each task emits its own sketch and a single task merges them, so the task count must not grow with the table.
    Shuffling preserves the parallelism of the upstream scan and any scoring.
    """
    return (
        df.repartition(SKETCH_TASKS) if df.rdd.getNumPartitions() > SKETCH_TASKS else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Using Arrow avoids a Python stage in downstream jobs."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Eagerly evaluate a one-row summary, so logging and returning it do not scan the table twice."""
    return create_small_dataframe(
        summary.sparkSession, summary.take(1), summary.schema.toDDL()
    )
