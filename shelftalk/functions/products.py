"""Product keys and category paths."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, concat_ws, get, regexp_replace, split

from shelftalk.functions.text import strip_whitespace

PATH_SEPARATOR = ", "

# Paths start with the shop and a department; the third level is the product type.
MAIN_CATEGORY_LEVEL = 3

# SKU values that mean "no product".
PLACEHOLDER_SKUS = ("", "0")


def is_valid_sku(sku: Column) -> Column:
    """Check that a SKU is neither null nor a placeholder. Never returns null."""
    return sku.isNotNull() & ~sku.isin(*PLACEHOLDER_SKUS)


def normalize_sku(sku: Column) -> Column:
    """Strip surrounding whitespace and the '.0' suffix added by tools that read SKUs as numbers."""
    return regexp_replace(strip_whitespace(sku), r"\A([0-9]+)\.0+\z", "$1")


def join_category_path(nodes: Column, separator: str = PATH_SEPARATOR) -> Column:
    """Join the non-empty names of category nodes into a path. A null array returns ''."""
    return concat_ws(separator, array_remove(nodes["name"], ""))


def split_category_path(path: Column, separator: str = PATH_SEPARATOR) -> Column:
    """Split a category path into levels. Names that contain the separator are split too."""
    return split(path, rf"\Q{separator}\E")


def main_category(
    path: Column, level: int = MAIN_CATEGORY_LEVEL, separator: str = PATH_SEPARATOR
) -> Column:
    """Return the category at the 1-based ``level`` of a path, or null if the path is shorter."""
    return get(split_category_path(path, separator), level - 1)
