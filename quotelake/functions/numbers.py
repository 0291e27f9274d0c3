"""Safe string-to-number casts and handling of NaN and infinite values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    repeat,
    rtrim,
    when,
)

from quotelake.functions.common import ColumnOrName, as_column, evaluate_once

# Spark's cast is too permissive: it parses `7d` as 7, `0x1p3` as 8 and `NaN` as a value greater
# than any other. Only strings that match these patterns are cast.
_DECIMAL = r"(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"[+-]?(?:{_DECIMAL}(?:[eE][+-]?\d+)?|(?i:inf|infinity))"
_NUMBER_PARTS_PATTERN = (
    r"\A\s*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"
)
_BIGINT_DIGITS = 19


def _full_match(text: Column, pattern: str, padded: bool) -> Column:
    padding = r"\s*+" if padded else ""
    return text.rlike(rf"\A{padding}{pattern}{padding}\z")


def to_double(text: Column, padded: bool = True) -> Column:
    """Cast a decimal, scientific notation or infinity string to double, or return null.

    `padded` allows leading and trailing whitespace.
    """
    return when(_full_match(text, _NUMBER, padded), text.try_cast("double"))


def to_bigint(text: Column, padded: bool = True) -> Column:
    """Cast a string such as `2`, `2.0` or `2e3` to bigint; null if it is not a 64-bit integer.

    The check uses the digits and exponent directly, since any numeric type would round.
    """

    def to_integer_string(number: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            regexp_extract(number, _NUMBER_PARTS_PATTERN, group)
            for group in range(1, 5)
        )
        digits = rtrim(concat(integer_part, fraction), lit("0"))
        shift = (
            when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
        )
        num_zeros = shift + length(integer_part) - length(digits)
        expanded = concat(sign, digits, repeat(lit("0"), num_zeros.cast("int")))
        return when(digits == "", "0").when(
            num_zeros.between(0, _BIGINT_DIGITS), expanded
        )

    return (
        when(_full_match(text, r"[+-]?\d++", padded), text)
        .when(
            _full_match(text, _NUMBER, padded) & text.rlike(r"\d"),
            evaluate_once(text, to_integer_string),
        )
        .try_cast("bigint")
    )


def nan_to_null_sql(column: str) -> str:
    """Build SQL that replaces NaN with null."""
    return f"nanvl({column}, NULL)"


def is_finite(column: ColumnOrName) -> Column:
    """Return whether a value is neither NaN nor infinite. Null stays null."""
    value = as_column(column)
    return (value > float("-inf")) & (value < float("inf"))


def is_finite_positive(column: ColumnOrName) -> Column:
    """Return whether a value is finite and positive, as required of a price, size or volume.

    Spark sorts NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    value = as_column(column)
    return (value > 0) & (value < float("inf"))
