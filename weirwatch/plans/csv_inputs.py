"""Read CSV files as raw input for training and scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.operators.cleaning import strip_column_names
from weirwatch.operators.deliveries import as_text_table
from weirwatch.operators.features import assign_clients
from weirwatch.runtime import stage
from weirwatch.sources.csv_files import folder_chunks, read_csv_raw


def read_csv_records(
    spark: SparkSession, path: str, key_col: str, client_col: str, n_clients: int = 10
) -> DataFrame:
    """Read CSV files as string columns with trimmed names, including the key and client columns needed for training.

    Each file is parsed with its own header. If ``key_col`` is missing, a surrogate key is generated. If ``client_col``
    is missing, it comes from the partition directory (e.g. ``sensor_id=7``), falling back to the file name. For a
    single file, rows are instead distributed across ``n_clients`` clients.
    """
    raw = read_csv_raw(spark, path)
    if len(raw.inputFiles()) == 1:
        records = _add_surrogate_key(strip_column_names(raw), key_col)
        return (
            records
            if client_col in records.columns
            else assign_clients(records, key_col, n_clients, output=client_col)
        )
    chunks = folder_chunks(spark, path, client_col)
    chunks = chunks.withColumn(
        client_col, F.coalesce(F.col(client_col).cast("string"), "file_name")
    )
    return _add_surrogate_key(
        as_text_table(chunks).drop("file_id", "file_name", "file_version", "record_no"),
        key_col,
    )


def _add_surrogate_key(records: DataFrame, key_col: str) -> DataFrame:
    """Add ``key_col`` if missing, then stage the result to keep the IDs stable and avoid reparsing the CSV."""
    return stage(
        records
        if key_col in records.columns
        else records.withColumn(key_col, F.monotonically_increasing_id())
    )
