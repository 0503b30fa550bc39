"""Parse string values as numbers and labels, independently of the session's ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\r\f\v"
# The value that replaces infinity during cleaning, and the only non-attack label.
INFINITY_REPLACEMENT = 1e10
BENIGN = "BENIGN"


def quoted(name: str) -> str:
    """Quote a column name as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_number(cell: Column) -> Column:
    """Cast to double, returning null for missing or unparseable values. The result may be NaN or infinite."""
    return cell.try_cast("double")


def as_numbers(columns: Sequence[str]) -> Column:
    """Cast each column as ``as_number`` does and combine the results into an array."""
    return F.expr(
        "array("
        + ", ".join(f"try_cast({quoted(name)} AS double)" for name in columns)
        + ")"
    )


def texts_as_numbers(columns: Sequence[str]) -> Column:
    """Return the same array as ``as_numbers`` using a single cast. All columns must be strings."""
    return F.expr(
        f"try_cast(array({', '.join(map(quoted, columns))}) AS array<double>)"
    )


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def is_missing(cell: Column) -> Column:
    return cell.isNull() | (strip_whitespace(cell) == "")


def is_integer(cell: Column) -> Column:
    """Check whether the value is a valid 64-bit integer with no decimal point or exponent."""
    return (
        cell.isNotNull()
        & cell.rlike(r"\A\s*[+-]?[0-9]+\s*\z")
        & cell.try_cast("bigint").isNotNull()
    )


def is_finite(number: Column) -> Column:
    """Return false for null, infinity and NaN. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(number) < math.inf, F.lit(False))


def filled(number: Column, fill_value: float = 0.0) -> Column:
    """Replace null and NaN with ``fill_value``."""
    return F.coalesce(
        F.nanvl(number, F.lit(float(fill_value))), F.lit(float(fill_value))
    )


def replace_infinity(number: Column, magnitude: float = INFINITY_REPLACEMENT) -> Column:
    """Replace +/-infinity with +/-``magnitude``. Larger finite values are not clamped."""
    return F.when(F.abs(number) == math.inf, F.signum(number) * magnitude).otherwise(
        number
    )


def cleaned(number: Column) -> Column:
    """Replace null and NaN with 0, and +/-infinity with +/-``INFINITY_REPLACEMENT``."""
    return filled(replace_infinity(number))


def class_name(label: Column) -> Column:
    """Trim spaces from the label and replace null with an empty string. Tabs and case are preserved."""
    return F.coalesce(F.trim(label), F.lit(""))


def is_benign(label: Column) -> Column:
    """Return 1 for a benign label and 0 (attack) otherwise, including for missing or misspelt labels."""
    return (class_name(label) == BENIGN).cast("int")
