"""Ingest the CSV files delivered by sensors and clinics.

The jobs take chunks from ``delivered_chunks`` (a table with one file per row) or ``folder_chunks`` (a directory).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions import cells
from weirwatch.operators import deliveries
from weirwatch.runtime import new_staging_path, stage
from weirwatch.sources.csv_files import delivered_chunks, repeated_chunks
from weirwatch.sources.snapshots import SnapshotTable
from weirwatch.sources.tables import (
    FLOW_FILE_COLUMNS,
    FLOW_MEASURES,
    HEART_COLUMNS,
    read_table,
)


class LoadTables(NamedTuple):
    """Output tables of a load: the loaded records and the quarantined files and records."""

    records: DataFrame
    refused_files: DataFrame
    unusable_records: DataFrame | None = None


def flow_records(chunks: DataFrame) -> DataFrame:
    """Parse the records of flow files with valid headers into cleaned ``features`` and ``is_benign``."""
    features = deliveries.cleaned_cells(len(FLOW_MEASURES))
    is_benign = cells.is_benign(F.element_at("cells", -1))
    cleaned_columns = {"features": features, "is_benign": is_benign}
    return (
        deliveries.accepted_records(chunks, FLOW_FILE_COLUMNS)
        .withColumns(cleaned_columns)
        .drop("cells")
    )


def ingest_flow_files(chunks: DataFrame, output_dir: str) -> LoadTables:
    """Append cleaned flows to ``records`` and quarantine files with invalid headers in ``refused_files``.

    Files already in a table are skipped, so the job is idempotent and can run incrementally. For directory input, a
    file replaced after it was accepted is rejected as ``changed``, and its original records are retained.
    """
    chunks, rejected_files = _quarantine_changed_files(
        chunks, FLOW_FILE_COLUMNS, output_dir
    )
    record_no = F.col("record_no").cast("int")
    records = flow_records(chunks).select(
        "file_id", record_no, "sensor_id", "features", "is_benign"
    )
    return LoadTables(
        _append_new_files(records, f"{output_dir}/records", spread_by="record_no"),
        rejected_files,
    )


def load_heart_files(chunks: DataFrame, output_dir: str) -> LoadTables:
    """Append heart files to the typed table ``records``, and quarantine ``refused_files`` and ``unusable_records``.

    No values are imputed: a cell that is not a finite number becomes null and makes its record unusable for training.
    As in ``ingest_flow_files``, already loaded files are skipped and replaced files are rejected.
    """
    chunks, rejected_files = _quarantine_changed_files(
        chunks, HEART_COLUMNS, output_dir
    )

    def finite_or_null(number: Column) -> Column:
        return F.when(cells.is_finite(number), number)

    values = F.col("values")
    records = stage(
        deliveries.accepted_records(chunks, HEART_COLUMNS)
        .withColumn(
            "values", F.transform(F.transform("cells", cells.as_number), finite_or_null)
        )
        .select(
            "file_id",
            F.col("record_no").cast("int"),
            "clinic_id",
            *(values[pos].alias(name) for pos, name in enumerate(HEART_COLUMNS)),
            (F.forall(values, F.isnotnull) & F.element_at(values, -1).isin(0, 1)).alias(
                "usable"
            ),
        )
    )
    return LoadTables(
        _append_new_files(
            records.filter("usable"), f"{output_dir}/records", spread_by="record_no"
        ),
        rejected_files,
        _append_new_files(
            records.filter("NOT usable"),
            f"{output_dir}/unusable_records",
            spread_by="record_no",
        ),
    )


def _quarantine_changed_files(
    chunks: DataFrame, expected_columns: Sequence[str], output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks excluding changed files, and the updated table of rejected files."""
    headers = stage(
        deliveries.check_headers(chunks, expected_columns).withColumnRenamed(
            "status", "reason"
        )
    )
    if "file_version" in chunks.columns:
        versions = headers.filter(F.col("reason") == "ok").selectExpr(
            "file_id", "file_version AS accepted_version"
        )
        accepted_files = _append_new_files(versions, f"{output_dir}/accepted_files")
        reason = F.when(
            F.col("accepted_version") != F.col("file_version"), "changed"
        ).otherwise(F.col("reason"))
        headers = (
            headers.join(accepted_files, "file_id", "left")
            .withColumn("reason", reason)
            .drop("accepted_version")
        )
        changed_files = headers.filter(F.col("reason") == "changed").select("file_id")
        chunks = deliveries.unseen(chunks, changed_files, "records_before")
    return chunks, _append_new_files(
        headers.filter(F.col("reason") != "ok"), f"{output_dir}/refused_files"
    )


def _append_new_files(
    df: DataFrame, path: str, spread_by: str = "file_id"
) -> DataFrame:
    """Append rows from files not yet in the table. Each table tracks its own files, so retrying a load is safe."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.write(deliveries.unseen(df, table.read(), spread_by) if table.parts else df)
    return table.read()


def flow_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered flow file's header status and counts of short and long records, without loading it."""
    return deliveries.check_files(
        repeated_chunks(read_table(spark, data_dir, "flow_files")), FLOW_FILE_COLUMNS
    )


def flow_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered flow files and return the cleaned feature table."""
    chunks = delivered_chunks(read_table(spark, data_dir, "flow_files"))
    return ingest_flow_files(chunks, new_staging_path(spark, "flow-ingest")).records


def heart_files_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one schema for all delivered heart files, with the cell counts that determine each column's type."""
    return deliveries.infer_column_types(
        delivered_chunks(read_table(spark, data_dir, "heart_files"))
    )


def heart_files_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load heart files with valid headers and return all typed records, including quarantined ones."""
    chunks = delivered_chunks(read_table(spark, data_dir, "heart_files"))
    tables = load_heart_files(chunks, new_staging_path(spark, "heart-load"))
    return tables.records.unionByName(tables.unusable_records)
