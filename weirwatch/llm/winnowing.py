"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken), using only built-in Spark functions.

A rolling hash is computed for every k-gram, and the minimum of every ``window`` consecutive hashes is selected. Two
texts that share ``k + window - 1`` consecutive tokens are guaranteed to share a fingerprint within that passage, and
the stored positions locate the match. Matches shorter than ``k`` tokens are ignored as noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.frames import let

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
CHARACTER_PATTERN = r"[\p{L}\p{M}\p{N}]"
GRAM_TOKENS = 5
WINDOW = 8
# The Karp-Rabin hash is a polynomial in BASE modulo a prime small enough for all products to fit in 63 bits.
MODULUS = 2**31 - 1
BASE = 742_938_285
# Appending to a Spark array copies it, so the rolling hash is computed in strides of this many positions.
_STRIDE = 16


def fingerprint(
    text: Column | str,
    k: int = GRAM_TOKENS,
    window: int = WINDOW,
    tokens: str = WORD_PATTERN,
) -> Column:
    """Return a text's selected ``hash`` values, each with the ``position`` of its first token, in text order.

    Tokens are regex matches in the lowercased text, so case, whitespace and punctuation are ignored. Use
    ``CHARACTER_PATTERN`` for scripts without spaces. Ties within a window go to the rightmost minimum. A text with
    fewer than ``k`` tokens is treated as one k-gram, and a text with fewer than ``window`` k-grams as one window. Null
    texts and texts without tokens produce an empty array.
    """
    if k < 1 or window < 1:
        raise ValueError(f"k and window must be at least 1, not {k} and {window}")
    matches = F.regexp_extract_all(F.lower(text), F.lit(tokens), 0)
    token_hashes = F.transform(
        matches, lambda token: F.shiftrightunsigned(F.xxhash64(token), 33)
    )

    def select_hashes(token_hashes: Column) -> Column:
        # Pack the inverted position into the low bits, so the smallest key is the rightmost minimum hash.
        sort_keys = F.transform(
            _rolling_hashes(token_hashes, k),
            lambda value, i: F.shiftleft(value, 31) + (MODULUS - i),
        )
        minima = F.array_distinct(
            let(sort_keys, lambda sort_keys: _window_minima(sort_keys, 1, window))
        )
        unpacked = F.transform(
            minima,
            lambda packed: F.struct(
                F.shiftright(packed, 31).cast("int").alias("hash"),
                (MODULUS - packed.bitwiseAND(MODULUS)).cast("int").alias("position"),
            ),
        )
        return F.when(F.array_size(token_hashes) > 0, unpacked).otherwise(F.array())

    return let(token_hashes, select_hashes)


def winnow(
    docs: DataFrame,
    text_col: str = "text",
    k: int = GRAM_TOKENS,
    window: int = WINDOW,
    tokens: str = WORD_PATTERN,
) -> DataFrame:
    """Add or overwrite the ``fingerprint`` column, without a shuffle. All other columns pass through.

    The fingerprint depends only on the text, so duplicate texts get identical fingerprints. Null and empty texts get
    an empty array.
    """
    return docs.withColumn("fingerprint", fingerprint(text_col, k, window, tokens))


def jaccard_similarity(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size, union_size = (
        F.array_size(set_op(a["hash"], b["hash"]))
        for set_op in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def _rolling_hashes(token_hashes: Column, k: int) -> Column:
    """Hash every k-gram. Within a stride, each hash is derived from the last by adding one token and removing one."""
    last_start = F.greatest(F.array_size(token_hashes) - k, F.lit(0))

    def append_next_hash(hashes: Column, i: Column) -> Column:
        next_hash = (
            F.element_at(hashes, -1) * BASE
            + token_hashes[i + (k - 1)]
            - token_hashes[i - 1] * pow(BASE, k, MODULUS)
        )
        return F.array_append(hashes, F.pmod(next_hash, F.lit(MODULUS)))

    def hash_stride(start: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        end = F.least(start + (_STRIDE - 1), last_start)
        gram_indices = F.sequence(
            start, F.least(start + k, F.array_size(token_hashes)) - 1
        )
        initial = F.array(
            F.aggregate(
                gram_indices,
                zero,
                lambda acc, i: (acc * BASE + token_hashes[i]) % MODULUS,
            )
        )
        return F.aggregate(
            F.when(start < end, F.sequence(start + 1, end)).otherwise(F.array()),
            initial,
            append_next_hash,
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(0), last_start, F.lit(_STRIDE)), hash_stride)
    )


def _window_minima(minima: Column, current_width: int, window: int) -> Column:
    """Extend sliding-window minima from ``current_width`` to ``window`` by repeatedly doubling the width."""
    if current_width == window:
        return F.slice(
            minima, 1, F.greatest(F.array_size(minima) - (window - 1), F.lit(1))
        )
    step = min(current_width, window - current_width)
    merged_minima = F.zip_with(
        minima,
        F.slice(minima, step + 1, F.array_size(minima)),
        lambda a, b: F.least(a, b),
    )
    return let(
        merged_minima,
        lambda merged_minima: _window_minima(
            merged_minima, current_width + step, window
        ),
    )
