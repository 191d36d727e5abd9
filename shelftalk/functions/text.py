"""Text normalization, truncation and tokenization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    to_json,
    trim,
    unhex,
    when,
)

ANONYMOUS = "anonymous"
DELETED = "[deleted]"

# Normalized reviewer names that mean "no name given".
PLACEHOLDER_NAMES = ("n/a", "null", "")

# All Unicode whitespace characters; the highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# A word is a maximal run of Unicode letters or numbers.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def normalize_text(text: Column) -> Column:
    """Lowercase text and trim spaces. Leading and trailing tabs and line breaks are preserved."""
    return lower(trim(text))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, preserving case."""
    return btrim(text, lit(WHITESPACE))


def canonical_reviewer(
    name: Column,
    sentinels: Sequence[str] = PLACEHOLDER_NAMES,
    replacement: str = ANONYMOUS,
) -> Column:
    """Replace nulls and placeholders in an already normalized name with ``replacement``."""
    return when(~name.isin(*sentinels), name).otherwise(replacement)


def author_or_deleted(author: Column) -> Column:
    """Replace a null post or comment author with the forum's deleted-account marker."""
    return coalesce(author, lit(DELETED))


def default_if_empty(text: Column, default: str = "") -> Column:
    """Replace null or empty text with ``default``."""
    return when(text != "", text).otherwise(default)


def text_preview(text: Column, length: int, suffix: str = "") -> Column:
    """Truncate text to ``length`` code points for display, always appending ``suffix``."""
    return concat(substring(text, 1, length), lit(suffix))


def words(text: Column) -> Column:
    """Tokenize text into words, preserving order and case. Null input returns null."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_pairs(word_list: Column) -> Column:
    """Return the bigrams of a word array as (``first``, ``second``) structs."""
    num_pairs = greatest(array_size(word_list) - 1, lit(0))
    return arrays_zip(
        F.slice(word_list, 1, num_pairs).alias("first"),
        F.slice(word_list, 2, num_pairs).alias("second"),
    )


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on runs of Unicode whitespace."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE}]+"), 0)


def digest(*columns: str) -> Column:
    """Compute a 32-byte SHA-256 of the columns, to compare large rows without shuffling them."""
    return unhex(sha2(to_json(struct(*columns)), 256))
