"""DataFrame and column helpers shared by the text operators."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.runtime import setting, stage

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# For megabyte-sized rows. Readers load a whole row group, and by default its size is checked only every 100 rows.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}
# For high-cardinality columns (hashes, texts), where the writer would try dictionary encoding and then fall back.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files as each job finishes instead of waiting for garbage collection."""
    return setting(spark, _SHUFFLE_CLEANUP, "true")


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Materialise ``df`` with ``stage`` and delete the shuffle files used to compute it."""
    with eager_shuffle_cleanup(df.sparkSession):
        return stage(df, **options)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    tmp_col = unique_column_name(df, "fields")
    df = df.withColumn(tmp_col, struct)
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def document_key(id_col: str, text_col: str) -> Column:
    """Return a non-null composite key that sorts by id and distinguishes different texts with the same id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def coalesce_small_partitions(df: DataFrame, task_bytes: int = 128 << 20) -> DataFrame:
    """Coalesce small partitions without a shuffle, for operations that are more efficient on larger partitions."""
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.coalesce(min(task_count(df, n_bytes, task_bytes), 2**30))


def task_count(df: DataFrame, n_rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed to use every core and limit each task to about ``rows_per_task`` rows."""
    return max(
        math.ceil(n_rows / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
