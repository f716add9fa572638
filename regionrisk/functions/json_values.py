"""Expressions for JSON documents whose schema is not known in advance."""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    left,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from regionrisk.functions.numbers import try_cast_number

# Generated randomly per process so that it cannot collide with document content.
END_SENTINEL = uuid.uuid4().hex

ROOT_PATH = "$[0]"
"""JSON path of the document root in the result of ``parse_document``."""


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys in ``parse_document``, as JSON does. The last value for a key is kept."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse JSON into a variant with the document at ``ROOT_PATH``, or null unless it is exactly one valid document.

    Spark's parser stops after the first value and ignores trailing content, such as an error page appended to a
    response. Wrapping the text in an array that ends with a sentinel forces the parser to consume the entire input.
    """
    parsed = try_parse_json(concat(lit("["), text, lit(f',"{END_SENTINEL}"]')))
    return get(
        F.filter(
            array(parsed),
            lambda pair: try_variant_get(pair, "$[1]", "string") == END_SENTINEL,
        ),
        0,
    )


def scalar_to_string(value: Column) -> Column:
    """Convert a JSON string, number or boolean to a string. Objects, arrays and JSON null return null.

    Integral values are formatted without a decimal point or exponent.
    """
    text = value.try_cast("string")
    # schema_of_variant is slow, so only call it on values that look like an object, an array or a double.
    is_nested = left(text, lit(1)).isin("{", "[") & (
        schema_of_variant(value) != "STRING"
    )
    looks_like_double = text.contains(".") & (
        text.endswith(".0") | text.rlike(r"\dE\d")
    )
    is_double = looks_like_double & (schema_of_variant(value) == "DOUBLE")
    return when(is_double, try_cast_number(value.try_cast("double"), "string")).when(
        ~is_nested, text
    )
