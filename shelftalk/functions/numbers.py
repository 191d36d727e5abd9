"""Numeric parsing helpers. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, lit, regexp_extract, replace, rint, when
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType

# Spark's own casts also accept padding, "NaN", "Infinity", hexadecimals and a trailing "d" or "f".
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DOLLAR_AMOUNT_PATTERN = r"\$([0-9][0-9,]*(\.[0-9]+)?)"


def whole_number(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse a decimal number, with optional fraction and exponent, as a double."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def truncated(value: Column) -> Column:
    """Truncate a number to a 32-bit integer, e.g. 4.7 and '4.0' both become 4."""
    return value.try_cast("double").try_cast("int")


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``."""
    match data_type:
        case LongType():
            return whole_number(text)
        case IntegerType():
            return truncated(decimal_number(text))
        case DoubleType():
            return decimal_number(text)
    return text.try_cast(data_type)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < float("inf"), number)


def round_for_sorting(value: Column) -> Column:
    """Return a sort key that treats values differing only by floating-point noise as ties."""
    return rint(value * 1e9)


def dollar_amount(price: Column) -> Column:
    """The first dollar amount of a price text: 'From $1,299.99 to $1,500' gives 1299.99."""
    return replace(regexp_extract(price, _DOLLAR_AMOUNT_PATTERN, 1), lit(",")).try_cast(
        "double"
    )
