"""Tree aggregation of model-sized vectors across any number of tasks, with bounded driver and executor memory."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum partial sums merged per task (fan-in), and maximum bytes collected to the driver (a single sum may exceed it).
MAX_FAN = 64
MAX_COLLECT_BYTES = 48 << 20
SLICE_VALUES = 1 << 17


def sum_vectors(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
    n_partitions: int,
) -> np.ndarray:
    """Sum all vectors of length ``size`` that ``func`` yields for the partitions of ``df``.

    Each task emits its partial sum in slices. Partial sums are tree-reduced slice by slice until few enough remain to
    collect. The order of additions is fixed, so the result does not depend on task completion order.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, output_size = np.zeros(size), 0
        for vector in func(batches):
            total += vector
            output_size = size
        for start in range(0, output_size, SLICE_VALUES):
            yield pa.record_batch(
                {
                    "start": [start],
                    "values": [total[start : start + SLICE_VALUES].tobytes()],
                }
            )

    def sum_branch(slices: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(values.as_buffer())
            for values in slices.sort_by("task")["values"]
        )
        return pa.table(
            {
                "start": slices["start"][:1],
                "values": [total.tobytes()],
                "task": slices["branch"][:1],
            }
        )

    sums_df = df.mapInArrow(sum_partition, "start bigint, values binary").withColumn(
        "task", F.spark_partition_id()
    )
    n_sums = n_partitions
    while n_sums > max(min(MAX_FAN, MAX_COLLECT_BYTES // (8 * size)), 1):
        n_sums = math.ceil(n_sums / MAX_FAN)
        branches = sums_df.withColumn("branch", F.col("task") % n_sums).groupBy(
            "branch", "start"
        )
        sums_df = branches.applyInArrow(
            sum_branch, "start bigint, values binary, task int"
        )

    result, slices = np.zeros(size), sums_df.toArrow()
    for row_index in np.argsort(slices["task"].to_numpy()):
        start = slices["start"][row_index].as_py()
        result[start : start + SLICE_VALUES] += np.frombuffer(
            slices["values"][row_index].as_buffer()
        )
    return result
