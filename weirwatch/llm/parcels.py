"""Serialize NumPy columns into one compressed binary payload, so that a shuffle moves millions of values in a few rows."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

# Per-column header: encoding, bytes per value, value count and compressed size.
_HEADER = "<BBII"
_PLAIN, _ASCENDING, _FLOAT = range(3)


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialize and compress columns of doubles or non-negative integers. Columns may differ in length.

    Sorted integers are delta-encoded. Values are byte-shuffled (all lowest bytes first, then all second bytes, and so
    on) so that the compressor can exploit how little the high bytes vary.
    """
    parts, codec = [], pa.Codec("zstd", 1)
    for column in columns:
        if column.dtype == np.float64:
            encoding, values = _FLOAT, column.view(np.uint64)
        elif (column[1:] >= column[:-1]).all():
            encoding = _ASCENDING
            values = np.diff(column, prepend=0)
        else:
            encoding, values = _PLAIN, column
        width = -(-int(values.max(initial=0)).bit_length() // 8)
        byte_planes = (
            np.ascontiguousarray(values, "<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :width]
            .T
        )
        compressed = codec.compress(
            np.ascontiguousarray(byte_planes).ravel(), asbytes=True
        )
        parts += [
            struct.pack(_HEADER, encoding, width, len(values), len(compressed)),
            compressed,
        ]
    return b"".join(parts)


def unpack(parcel: bytes, wanted: slice = slice(None)) -> list[np.ndarray]:
    """Deserialize the columns selected by ``wanted``, without decompressing the others."""
    encoded_columns = []
    position = 0
    codec = pa.Codec("zstd")
    while position < len(parcel):
        *header, size = struct.unpack_from(_HEADER, parcel, position)
        position += struct.calcsize(_HEADER) + size
        encoded_columns.append(
            (*header, memoryview(parcel)[position - size : position])
        )
    columns = []
    for encoding, width, count, compressed in encoded_columns[wanted]:
        byte_planes = np.frombuffer(
            codec.decompress(compressed, width * count), np.uint8
        )
        values = np.zeros(count, "<f8" if encoding == _FLOAT else "<i8")
        for byte_index, plane in enumerate(byte_planes.reshape(width, count)):
            values.view(np.uint8)[byte_index::8] = plane
        columns.append(
            np.cumsum(values, out=values) if encoding == _ASCENDING else values
        )
    return columns
