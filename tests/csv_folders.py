"""Helpers for writing test data as CSV files."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F


def write_csv_folder(
    data_dir: str, table: str, partition_col: str, folder: Path
) -> str:
    """Write each row's content to ``<file_id>.csv``, partitioned by ``partition_col``."""
    for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
        path = (
            folder
            / "in box"
            / f"{partition_col}={row[partition_col]}"
            / f"{row['file_id']}.csv"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((row["content"] or "").encode())
    return str(folder / "in box")


def with_original_ids(files_df):
    return files_df.withColumn(
        "file_id", F.regexp_extract("file_name", r"(\d+)\.csv", 1).cast("bigint")
    )


def write_csv(path: Path, header, rows) -> str:
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)
