"""Parse and validate region codes: province * 100 + region number, stored as a string of at least four digits."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    rint,
    when,
)

CODE_WIDTH = 4
TEXT_CODE_PATTERN = r"^ *([0-9]{1,15})(?:\.[0-9]+)? *\z"
MAX_DOTTED_CODE = 1e12


def zero_pad(code: Column, width: int = CODE_WIDTH) -> Column:
    """Cast the code to a string and left-pad it with zeros. Unlike ``lpad``, this never truncates a longer code."""
    text = code.cast("string")
    return lpad(text, greatest(length(text), lit(width)), "0")


def is_valid_text_code(text: Column) -> Column:
    """Check whether a manually entered string can be parsed as a region code."""
    return text.rlike(TEXT_CODE_PATTERN)


def parse_text_code(text: Column) -> Column:
    """Parse a manually entered code: '701', ' 00701' and '701.0' all become '0701'. Invalid input returns null."""
    return zero_pad(regexp_extract(text, TEXT_CODE_PATTERN, 1).try_cast("bigint"))


def is_valid_dotted_code(number: Column) -> Column:
    """Check whether a ``province.region`` number is in the valid range. NaN is invalid."""
    return number.between(0.0, MAX_DOTTED_CODE)


def parse_dotted_code(number: Column) -> Column:
    """Convert a ``province.region`` number to a code: 41.1 becomes '4110'. Out-of-range values return null.

    The product is rounded to the nearest integer because truncating 32.12 * 100 would yield region 3211.
    """
    return zero_pad(
        when(is_valid_dotted_code(number), rint(number * 100).cast("bigint"))
    )
