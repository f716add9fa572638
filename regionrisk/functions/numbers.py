"""Null-safe numeric expressions. Missing or undefined results are null rather than an error or NaN."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
FRACTIONAL_TYPES = ("float", "double")

# Stricter than Spark's cast, which also accepts '3d', '2F', 'inf' and 'nan'.
_NUMBER_PATTERN = r"^\s*[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d{1,4})?\s*\z"
# Wide enough for any bigint, with enough scale to detect a fractional part.
_EXACT_DECIMAL_TYPE = "decimal(38, 19)"


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    value = col(number) if isinstance(number, str) else number
    return when(F.abs(value) < float("inf"), value)


def try_parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as the SQL type ``data_type``, returning null on failure.

    Numbers must be finite and in decimal or scientific notation. Exports write integers as '3.0' or '1.2E7' when
    their column has missing values, so these are accepted for integral types; '3.5' is not.
    """
    if data_type in FRACTIONAL_TYPES:
        return when(
            text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast(data_type))
        )
    if data_type in INTEGRAL_TYPES:
        has_float_notation = (
            text.contains(".") | text.contains("e") | text.contains("E")
        )
        exact_value = when(
            text.rlike(_NUMBER_PATTERN),
            try_cast_number(text.try_cast(_EXACT_DECIMAL_TYPE), data_type),
        )
        return when(has_float_notation, exact_value).otherwise(text.try_cast(data_type))
    return text.try_cast(data_type)


def try_cast_number(number: Column, data_type: str) -> Column:
    """Cast a number to the SQL type ``data_type``, returning null if it does not fit.

    When casting to string, integral values are formatted without a decimal point or exponent.
    """
    integral_value = when(
        number.try_cast("bigint") == number, number.try_cast("bigint")
    )
    if data_type in INTEGRAL_TYPES:
        return integral_value.try_cast(data_type)
    converted = finite_or_null(number).try_cast(data_type)
    return (
        coalesce(integral_value.cast(data_type), converted)
        if data_type == "string"
        else converted
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive and the result is finite, otherwise null."""
    return finite_or_null(when(denominator > 0, numerator / denominator))


def sum_ignoring_nulls(columns: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of the columns, treating nulls as 0."""
    return reduce(add, (coalesce(column, lit(0)) for column in columns))


def positive_flag(number: Column) -> Column:
    """Return 1 for a finite positive number and 0 for anything else, including null."""
    return when(finite_or_null(number) > 0, 1).otherwise(0)
