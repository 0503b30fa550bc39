"""Tokenisation with a ``tokenizers`` vocabulary file, storing ids as little-endian uint32 values in a binary column.

Spark can shuffle, slice and hash this column without processing individual ids, and NumPy reads it with ``frombuffer``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from weirwatch.llm.arrays import lengths_to_offsets, to_binary_array
from weirwatch.llm.chunks import MEMORY_BYTES, ChunkTokenCache, ChunkIndexer
from weirwatch.llm.frames import coalesce_small_partitions
from weirwatch.llm.texts import slice_by_bytes, sanitize_text
from weirwatch.runtime import share

ID_BYTES = 4

# Normaliser and pre-tokenizer configurations that are known to split text at every chunk boundary.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_CHUNKWISE_SPLITTERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
)
_CHUNKWISE_NORMALISERS = (
    [None],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(path: str) -> int:
    """Return the largest token id plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def id_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("bigint")


def tokenize(
    docs: DataFrame,
    path: str,
    text_col: str = "text",
    end_id: int | None = None,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Add an ``ids`` column with the full text's token ids, followed by ``end_id`` if given. Does not shuffle.

    No special tokens are added, and any that appear in the input are encoded as ordinary text. Null text is treated as
    empty. An existing ``ids`` column is overwritten; all other columns pass through.
    """
    create_encoder = encoder_factory(docs.sparkSession, path, end_id, memory_bytes)

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = create_encoder()
        for column in columns:
            yield pa.concat_arrays(
                [
                    to_binary_array(*encoder.ids(column[rows]))
                    for rows in slice_by_bytes(column)
                ]
            )

    return coalesce_small_partitions(docs).withColumn(
        "ids", F.arrow_udf(encode, "binary")(sanitize_text(text_col))
    )


def encoder_factory(
    spark: SparkSession,
    path: str,
    end_id: int | None = None,
    memory_bytes: int = MEMORY_BYTES,
) -> Callable[[], Encoder]:
    """Distribute a vocabulary file to the executors and return a factory that creates a per-task ``Encoder``."""
    tokenizer_json = Path(path).read_bytes()
    chunkwise = _is_chunkwise(json.loads(tokenizer_json))
    shared_json = share(spark, np.frombuffer(tokenizer_json, np.uint8))
    return lambda: Encoder(
        shared_json.value.tobytes(), end_id, memory_bytes if chunkwise else None
    )


class Encoder:
    """Encodes each distinct word once using a cache of ``memory_bytes``, or whole texts if ``memory_bytes`` is None."""

    def __init__(
        self, tokenizer_json: bytes, end_id: int | None, memory_bytes: int | None
    ):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, BPE):
            # Disable the library's word cache: it outlives the tokenizer, so reused workers would leak memory per task.
            self._tokenizer.model._resize_cache(0)
        self._numbers = None if memory_bytes is None else ChunkIndexer(memory_bytes)
        self._known = ChunkTokenCache()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._numbers is None:
            ids, offsets = _encode_each(self._tokenizer, texts.to_pylist())
        else:
            chunked = self._numbers.add(texts)
            self._known.extend(
                chunked.n_known, *_encode_each(self._tokenizer, chunked.new)
            )
            ids, offsets = self._known.spell(chunked.numbers, chunked.offsets)
        if self._end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def _encode_each(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    batch_size = 256
    rows = [
        encoding.ids
        for start in range(0, len(texts), batch_size)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + batch_size], add_special_tokens=False
        )
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
    return np.fromiter(chain.from_iterable(rows), "<u4", offsets[-1]), offsets


def _is_chunkwise(config: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list:
        return (config.get(stage) or {}).get(steps_key, [config.get(stage)])

    pipeline = get_steps("normalizer", "normalizers"), get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    return (
        pipeline in zip(_CHUNKWISE_NORMALISERS, _CHUNKWISE_SPLITTERS, strict=True)
        and all(token["special"] for token in config.get("added_tokens", []))
        and not config["model"].get("dropout")
    )
