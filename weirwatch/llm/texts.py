"""Vectorised word splitting on the UTF-8 bytes of text batches, without allocating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from weirwatch.llm.arrays import from_binary_array, lengths_to_offsets, to_binary_array

BATCH_BYTES = 2 << 20


class CharKind(IntEnum):
    """Character classes. Values up to and including ``DIGIT`` are word characters."""

    (
        LETTER,
        CAPITAL,
        DIGIT,
        SPACE,
        NEWLINE,
        STOP,
        COMMA,
        PUNCTUATION,
        SYMBOL,
        CONTROL,
    ) = range(10)


def _classify_character(character: str) -> CharKind:
    if character.isspace():
        return CharKind.NEWLINE if character == "\n" else CharKind.SPACE
    if character in ".,":
        return CharKind.STOP if character == "." else CharKind.COMMA
    category = unicodedata.category(character)
    kinds = {
        "L": CharKind.LETTER,
        "M": CharKind.LETTER,
        "N": CharKind.DIGIT,
        "P": CharKind.PUNCTUATION,
        "S": CharKind.SYMBOL,
    }
    return (
        CharKind.CAPITAL
        if category == "Lu"
        else kinds.get(category[0], CharKind.CONTROL)
    )


_ASCII_KINDS = bytes(_classify_character(chr(code)) for code in range(128)).ljust(
    256, b"\0"
)


@dataclass(frozen=True)
class TextBatch:
    """Texts stored in one byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        return cls(*from_binary_array(column))

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(bytearray(self.data).translate(table), np.uint8)

    def kinds(self) -> np.ndarray:
        """Return, for each byte, the ``CharKind`` of the character it belongs to."""
        kinds = self.translated(_ASCII_KINDS)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct, inverse = np.unique(code_points, return_inverse=True)
        distinct_kinds = np.array(
            [_classify_character(chr(code_point)) for code_point in distinct], np.uint8
        )
        kinds[non_ascii] = np.repeat(
            distinct_kinds[inverse],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return kinds

    def between_spaces(self) -> WordSpans:
        """Split the texts into words on ASCII whitespace."""
        return self._runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def letters_and_digits(self) -> WordSpans:
        """Return the spans of consecutive letters and digits, in any script."""
        return self._runs(self.kinds() <= CharKind.DIGIT.value)

    def _runs(self, word_mask: np.ndarray) -> WordSpans:
        before = np.append(False, word_mask)
        after = np.append(word_mask, False)
        is_boundary = before != after
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & after)
        return WordSpans(
            self.data,
            word_mask,
            starts,
            np.flatnonzero(is_boundary & before),
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words. Word ``j`` is ``data[starts[j]:ends[j]]``, and ``offsets`` delimits each text's words."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning an index per word and the dictionary of distinct words."""
        encoded = to_binary_array(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.view(pa.string())

    def joined(self) -> tuple[TextBatch, np.ndarray]:
        """Join each text's words with single spaces, returning the new texts and each word's new start offset."""
        has_next = np.ones(len(self.starts) + 1, bool)
        has_next[self.offsets] = False
        has_next = has_next[1:]
        data = self.data.copy()
        keep_mask = self.inside.copy()
        separator_positions = self.ends[has_next]
        data[separator_positions], keep_mask[separator_positions] = 0x20, True
        starts = lengths_to_offsets(self.ends - self.starts + has_next)
        return TextBatch(data[keep_mask], starts[self.offsets]), starts[:-1]


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, limit: int = BATCH_BYTES
) -> list[slice]:
    """Split a column into row slices of similar byte size, each at most ``limit`` bytes plus one text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    if len(ends) == 0:
        return []
    split_points = np.linspace(0, ends[-1], -(-ends[-1] // limit) + 1)
    return [
        slice(*pair)
        for pair in pairwise(
            np.unique(np.searchsorted(ends, split_points, "right")).tolist()
        )
    ]


def sanitize_text(col: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(col).cast("string"), F.lit("")))


def map_texts(
    col: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF in batches of about ``limit`` bytes, giving one ``return_type`` value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_bytes(texts, limit)]
        )

    return F.arrow_udf(apply, return_type)(sanitize_text(col))
