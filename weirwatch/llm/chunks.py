"""Deduplicate text chunks so that each distinct chunk is tokenised only once.

BPE tokenizers pre-tokenise text with a pattern and never merge across the splits. This module splits texts only where
such a pattern is guaranteed to split too, so a text's token ids are the concatenation of its chunks' token ids.
"""

from __future__ import annotations

import string
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirwatch.llm.arrays import lengths_to_offsets, concat_ranges, to_binary_array
from weirwatch.llm.texts import TextBatch

MEMORY_BYTES = 24 << 20

_BLANK, _BREAK, _VISIBLE, _LETTER, _MARK = (1 << bit for bit in range(5))
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_BYTE_FLAGS = bytes(
    _BLANK * (byte in b" \t\n\r")
    | _BREAK * (byte in b"\t\n\r")
    | _VISIBLE * (byte > 0x20 and byte not in _WIDE_SPACE_LEADS)
    | _LETTER * (chr(byte) in string.ascii_letters)
    | _MARK * (chr(byte) in string.punctuation)
    for byte in range(256)
)


@dataclass(frozen=True)
class ChunkedBatch:
    """A batch of texts encoded as chunk ids (``numbers``) with per-text ``offsets``.

    ``new`` holds the previously unseen chunks, whose ids start at ``n_known``.
    """

    numbers: np.ndarray
    offsets: np.ndarray
    n_known: int
    new: list[str]


class ChunkIndexer:
    """Assigns an id to each distinct chunk in a task, resetting once the stored chunks exceed ``memory_bytes``."""

    def __init__(self, memory_bytes: int = MEMORY_BYTES):
        self._memory_bytes = memory_bytes
        self._known = pa.chunked_array([], pa.binary())

    def add(self, column: pa.Array) -> ChunkedBatch:
        if self._known.nbytes > self._memory_bytes:
            self._known = pa.chunked_array([], pa.binary())
        texts = TextBatch.of(column)
        boundaries = _find_chunk_boundaries(texts)
        chunks = to_binary_array(texts.data, boundaries).dictionary_encode()
        # Build the hash table on the batch's chunks, which are the smaller side.
        batch_indices = (
            pc.index_in(self._known, chunks.dictionary).fill_null(-1).to_numpy()
        )
        chunk_ids = np.full(len(chunks.dictionary), -1, np.int32)
        chunk_ids[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        n_known = len(self._known)
        new = chunks.dictionary.filter(chunk_ids < 0)
        chunk_ids[chunk_ids < 0] = n_known + np.arange(len(new))
        self._known = pa.chunked_array([*self._known.chunks, new])
        offsets = np.searchsorted(boundaries, texts.offsets)
        return ChunkedBatch(
            chunk_ids[chunks.indices.to_numpy()],
            offsets,
            n_known,
            new.view(pa.string()).to_pylist(),
        )


class ChunkTokenCache:
    """Caches the token ids of the chunks indexed by a ``ChunkIndexer``."""

    def __init__(self):
        # Unlike NumPy's arrays, these grow in place.
        self._ids = array("I")
        self._offsets = array("q", [0])

    def extend(self, n_known: int, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Truncate the cache to its first ``n_known`` chunks, then append the new ones."""
        end = self._offsets[n_known]
        del self._ids[end:], self._offsets[n_known:]
        self._ids.frombytes(ids.astype(np.uint32).tobytes())
        self._offsets.frombytes((end + offsets).tobytes())

    def spell(
        self, chunk_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand chunk ids into token ids, returning the token ids and their per-text offsets."""
        ids = np.frombuffer(self._ids, np.uint32)
        chunk_offsets = np.frombuffer(self._offsets, np.int64)
        starts = chunk_offsets[chunk_ids]
        lengths = chunk_offsets[1:][chunk_ids] - starts
        return (
            ids[concat_ranges(starts, lengths)].astype("<u4", copy=False),
            lengths_to_offsets(lengths)[offsets],
        )


def _find_chunk_boundaries(texts: TextBatch) -> np.ndarray:
    """Return the byte offsets at which to split texts into chunks.

    Whitespace followed by a visible character gets a boundary before it, and also after it unless it is a space.
    There is also a boundary between a letter and following punctuation.
    """
    flags = texts.translated(_BYTE_FLAGS)
    current, following = flags[:-1], flags[1:]
    before_visible = following & _VISIBLE > 0
    is_boundary = np.zeros(len(flags) + 1, bool)
    is_boundary[1:-1] = (current & _BREAK > 0) & before_visible | (
        current & _LETTER > 0
    ) & (following & _MARK > 0)
    is_boundary[:-2] |= (
        (current & _BLANK > 0) & before_visible & ~_text_boundary_mask(texts)
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _text_boundary_mask(texts: TextBatch) -> np.ndarray:
    """Return a mask over all but the last byte that is true where the next byte starts a new text."""
    is_text_start = np.zeros(len(texts.data) + 1, bool)
    is_text_start[texts.offsets] = True
    return is_text_start[1:-1]
