"""Schemas and batch and streaming readers for the standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 64 measures of a network flow, in column order.
FLOW_MEASURES = (
    *(
        "dst_port",
        "ip_proto",
        "duration_us",
        "fwd_packets",
        "bwd_packets",
        "fwd_bytes",
        "bwd_bytes",
    ),
    *(
        f"{metric}_{statistic}"
        for metric in (
            "fwd_len",
            "bwd_len",
            "pkt_len",
            "gap",
            "fwd_gap",
            "bwd_gap",
            "active",
            "idle",
        )
        for statistic in ("min", "max", "mean", "std")
    ),
    *(
        "bytes_per_s",
        "packets_per_s",
        "fwd_packets_per_s",
        "bwd_packets_per_s",
        "down_up_ratio",
    ),
    *(
        f"{flag}_flag"
        for flag in ("fin", "syn", "rst", "psh", "ack", "urg", "ece", "cwr")
    ),
    *(
        f"{direction}_{metric}"
        for metric in (
            "header_bytes",
            "init_window",
            "ttl",
            "retransmits",
            "data_packets",
            "bulk_bytes",
        )
        for direction in ("fwd", "bwd")
    ),
)
# Name of the label column in flow CSV files.
FLOW_FILE_LABEL = "Label"
FLOW_FILE_COLUMNS = (*FLOW_MEASURES, FLOW_FILE_LABEL)

# Heart exam features in column order, and the target: 1 for disease, 0 for no disease.
HEART_FEATURES = tuple(
    "age sex cp trestbps chol fbs restecg thalach exang oldpeak slope ca thal".split()
)
HEART_TARGET = "target"
HEART_COLUMNS = (*HEART_FEATURES, HEART_TARGET)

STREAM_SCHEMAS = {
    "flows": "flow_id bigint, sensor_id bigint, started_at timestamp, received_at timestamp, "
    + ", ".join(f"{name} string" for name in (*FLOW_MEASURES, "label")),
    "flow_files": "file_id bigint, sensor_id bigint, file_name string, received_at timestamp, content string",
    "weight_uploads": "upload_id bigint, run_id bigint, round_no int, sensor_id bigint, received_at timestamp, "
    "n_rows bigint, tensors array<array<float>>",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_images(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Read a table of ``image_id``, ``split`` and ``pixels``. The optional split filter is pushed down to the scan."""
    images = spark.read.parquet(path)
    return images if split is None else images.filter(F.col("split") == split)


def stream_folder(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table``."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a standard table, limiting each micro-batch to a few files per core."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{table}}}")
    return stream_folder(
        spark, pattern, table, 8 * spark.sparkContext.defaultParallelism
    )
