"""Parsing of JSON response bodies from the shop's API."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shelftalk.functions.numbers import decimal_number


def parse_wrapped_json(body: Column) -> Column:
    """Parse a body wrapped in a JSON array, for use with ``unwrap_json_value``.

    Spark stops reading after the first JSON value and would accept trailing content. To detect it,
    the body is placed between two sentinels and is valid only if the second directly follows the
    value. The sentinel is the body's own hash, so a body cannot be crafted to contain it.
    """
    sentinel = xxhash64(body).cast("string")
    comma = lit(",")
    return try_parse_json(
        concat(lit("["), sentinel, comma, body, comma, sentinel, lit("]"))
    )


def unwrap_json_value(wrapped: Column) -> Column:
    """Extract the variant parsed by ``parse_wrapped_json``.

    Returns null unless the body was exactly one complete JSON value.
    """
    leading, trailing = (
        try_variant_get(wrapped, f"$[{index}]", "string") for index in (0, 2)
    )
    return when(leading == trailing, try_variant_get(wrapped, "$[1]", "variant"))


def number_or_default(
    document: Column, field: str, data_type: str, default: int
) -> Column:
    """Return a numeric JSON field, or ``default`` if it is missing, null or not a number."""
    number = decimal_number(try_variant_get(document, f"$.{field}", "string"))
    return coalesce(number.try_cast(data_type), lit(default).cast(data_type))


def reviewer_from_object(reviewer: Column, default: str = "N/A") -> Column:
    """Return the reviewer name from a JSON object, or ``default``."""
    return _get_first_existing_path(reviewer, ["$.name"], default)


def reviewer_from_any(reviewer: Column, default: str = "Anonymous") -> Column:
    """Return the reviewer name from a JSON object or an array's first element, or ``default``."""
    return _get_first_existing_path(reviewer, ["$.name", "$[0].name"], default)


def _get_first_existing_path(
    document: Column, paths: list[str], default: str
) -> Column:
    """Return the string at the first existing JSON path, or ``default``.

    An explicit JSON null counts as existing and is returned as null.
    """
    value = coalesce(*(try_variant_get(document, path, "variant") for path in paths))
    return when(value.isNull(), default).otherwise(value.try_cast("string"))
