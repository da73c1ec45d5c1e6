"""Numeric column expressions: exact rounding, parsing and decimal text.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Weights are summed as decimals so that the result does not depend on the
# order of the additions. A double becomes the shortest decimal that reads
# back as the same double (0.015 stays 0.015).
WEIGHT_DECIMAL = T.DecimalType(38, 18)

_BOUND_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def weight_decimal(col: Column) -> Column:
    """A double weight as its shortest decimal."""
    return col.cast(WEIGHT_DECIMAL)


def round2(decimal_sum: Column) -> Column:
    """Round a decimal sum once to 2 decimals, halves away from zero, as a double."""
    return F.round(decimal_sum, 2).cast("double")


def sum_hundredths(col: Column) -> Column:
    """Aggregate: exact sum of values that are already whole hundredths, as a double.

    Tile weights are stored rounded to 2 decimals, so merging tiles (areas,
    coarser grids, neighbourhoods) adds whole hundredths. Adding them as
    integers is exact, needs no further rounding and stays on fast long
    arithmetic.
    """
    return F.sum(F.round(col * F.lit(100.0)).cast("long")).cast("double") / F.lit(100.0)


def round5_exact(col: Column) -> Column:
    """Round a double to 5 decimals by its exact binary value.

    A double that is exactly halfway between two 5-decimal values is a
    multiple of 1/64; its shortest decimal is exact, so the decimal
    ``round`` (halves away from zero) is right for it. Every other double is
    strictly nearer one neighbour, and the pattern formatter, which works on
    the exact binary value, finds that neighbour.
    """
    on_tie_grid = (col * 64) % 1 == 0
    formatted = F.call_function("format_number", col, F.lit("0.00000")).try_cast("double")
    return F.when(col.isNull(), F.lit(None).cast("double")).when(
        on_tie_grid, F.round(col, 5)).otherwise(formatted)


def parse_bound(col: Column) -> Column:
    """Parse a typed coordinate bound, or null when it is not a plain finite number.

    White space around the text is ignored. Accepted: an optional sign, digits
    with an optional point and fraction (or a point and fraction alone), and an
    optional exponent. Decimal commas, words, NaN, infinity and values that
    overflow a double are rejected.
    """
    text = F.regexp_replace(col, _EDGE_SPACE, "")
    value = F.when(text.rlike(_BOUND_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def double_text(col: Column) -> Column:
    """The shortest decimal text of a double, in plain notation ('10.0', '-12.25')."""
    java_text = col.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(col.cast(T.DecimalType(38, 12)).cast("string"), "0+$", ""),
        r"\.$", ".0")
    return F.when(java_text.contains("E") & plain.isNotNull(), plain).otherwise(java_text)
