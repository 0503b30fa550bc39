"""Bit-packed storage for a tokenised corpus, using only as many bits per token id as the vocabulary requires.

A store is a folder with ``ids/*.bin`` and a Parquet table ``index``. A file is a series of blocks of whole documents.
Within a block, id ``i`` starts at bit ``i * bits``, least significant bit first, and the block is padded to a byte
boundary. The index has one row per block: its ``file``, ``byte_offset``, ``bits``, corpus-wide token offset ``start``,
token count ``n_ids``, and the ``doc_ids`` and ``lengths`` of its documents. The index is written last and lists only
files from successful tasks, so readers never see orphaned files from a lost executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.llm.arrays import lengths_to_offsets, to_binary_array, to_list_array
from weirwatch.llm.frames import materialize
from weirwatch.llm.texts import slice_by_bytes, sanitize_text
from weirwatch.llm.tokenization import encoder_factory, vocabulary_size
from weirwatch.operators.ranking import running_totals
from weirwatch.runtime import staging_scope
from weirwatch.sources.folders import Folder

BLOCK_TEXT_BYTES = 2 << 20
BLOCKS_PER_TASK = 32


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids using ``bits`` bits each.

    A group of eight ids fills exactly ``bits`` bytes, so each of its eight slots needs one shift and one strided write.
    """
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit into {bits} bits")
    packed = np.zeros((-(-len(ids) // 8), bits + 8), np.uint8)
    for slot in range(8):
        byte, shift = divmod(slot * bits, 8)
        values = ids[slot::8].astype(np.uint64) << np.uint64(shift)
        packed[: len(values), byte : byte + 8].view("<u8")[:, 0] |= values
    return packed[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack_bits(data: bytes, bits: int, count: int, first_bit: int = 0) -> np.ndarray:
    """Unpack ``count`` token ids from ``data``, starting at bit offset ``first_bit``."""
    padded = data + bytes(8)
    ids = np.empty(count, "<u4")
    for slot in range(min(count, 8)):
        byte, shift = divmod(first_bit + slot * bits, 8)
        words = np.ndarray(len(ids[slot::8]), "<u8", padded, byte, bits)
        ids[slot::8] = words >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return ids


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenise documents and write them to a new store in ascending id order. All executors need access to ``path``.

    Null text is treated as empty and null ids sort first. Rows with duplicate ids are all written, ordered by text
    hash. Other columns are not read. Each block holds the tokens for about ``block_text_bytes`` of text, or for one
    longer document. Texts are shuffled once, and their token ids are written directly to the files.
    """
    folder = Folder(docs.sparkSession, path)
    if "index" in folder.names():
        raise FileExistsError(f"{path} already holds a store")
    root = folder.uri()
    bits = max(vocabulary_size(tokenizer_path) - 1, end_id or 0, 1).bit_length()
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    sort_keys = ["id", F.xxhash64("text")]
    create_encoder = encoder_factory(docs.sparkSession, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], block_text_bytes)
        )
        if (first_block := next(blocks, None)) is None:
            return
        file_name = f"ids/{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.bin"
        (fs, base_path), encoder = _file_system(root), create_encoder()
        fs.create_dir(f"{base_path}/ids")
        with fs.open_output_stream(f"{base_path}/{file_name}") as file:
            for block in chain([first_block], blocks):
                ids, offsets = encoder.ids(block["text"])
                list_offsets = np.array([0, len(block)])
                index_entry = {
                    "file": [file_name],
                    "byte_offset": [file.tell()],
                    "n_ids": [len(ids)],
                }
                file.write(pack_bits(ids, bits))
                doc_ids, lengths = to_list_array(
                    block["id"], list_offsets
                ), to_list_array(np.diff(offsets), list_offsets)
                yield pa.record_batch(
                    index_entry | {"doc_ids": doc_ids, "lengths": lengths}
                )

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"file string, byte_offset bigint, n_ids bigint, doc_ids array<{id_type}>, lengths array<bigint>"
    with staging_scope():
        blocks = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, schema)
        )
        blocks = running_totals(
            materialize(blocks.withColumn("block", F.monotonically_increasing_id())),
            "block",
            ["n_ids"],
        )
        index = blocks.withColumns(
            {"bits": F.lit(bits), "start": F.col("n_ids_before")}
        )
        index = index.select(
            "file", "byte_offset", "bits", "start", "n_ids", "doc_ids", "lengths"
        )
        index.write.parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, id_col: str = "doc_id"
) -> DataFrame:
    """Read each stored document's id, corpus-wide token offset ``start``, and ``ids`` in the ``tokenize`` format."""
    root = Folder(spark, path).uri()
    index = spark.read.parquet(f"{path}/index")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(
                batch.drop_columns(["doc_ids", "lengths"]).to_pylist()
            ):
                offsets = lengths_to_offsets(batch["lengths"][row].values.to_numpy())
                ids = to_binary_array(
                    _read_ids(root, block, 0, block["n_ids"]), offsets
                )
                columns = [
                    batch["doc_ids"][row].values,
                    block["start"] + offsets[:-1],
                    ids,
                ]
                yield pa.record_batch(columns, ["id", "start", "ids"])

    n_tasks = max(
        index.count() // BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    schema = f"id {index.schema['doc_ids'].dataType.elementType.simpleString()}, start bigint, ids binary"
    return (
        index.repartition(n_tasks)
        .mapInArrow(read_partition, schema)
        .withColumnRenamed("id", id_col)
    )


def read_id_range(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """Return up to ``count`` token ids from offset ``start``, reading only the required byte ranges."""
    root = Folder(spark, path).uri()
    end = start + count
    index = spark.read.parquet(f"{path}/index").drop("doc_ids", "lengths")
    blocks = index.filter(
        (F.col("start") < end) & (F.col("start") + F.col("n_ids") > start)
    ).collect()
    parts = [
        _read_ids(
            root,
            block.asDict(),
            max(start - block["start"], 0),
            min(end - block["start"], block["n_ids"]),
        )
        for block in sorted(blocks, key=lambda block: block["start"])
    ]
    return np.concatenate([np.empty(0, "<u4"), *parts])


def _read_ids(root: str, block: dict, start: int, end: int) -> np.ndarray:
    (fs, base_path), bits = _file_system(root), block["bits"]
    first_byte, first_bit = divmod(start * bits, 8)
    with fs.open_input_file(f"{base_path}/{block['file']}") as file:
        data = file.read_at(
            -(-end * bits // 8) - first_byte, block["byte_offset"] + first_byte
        )
    return unpack_bits(data, bits, end - start, first_bit)


def _file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
