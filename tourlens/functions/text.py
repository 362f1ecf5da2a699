"""Token lists held in one string column, and string trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing characters up to U+0020 (spaces, tabs, newlines and other
# control characters) are stripped before splitting.
_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"
# A comma together with any white space around it separates two tokens.
_SEPARATOR = r"\s*,\s*"


def split_list(value: Column) -> Column:
    """Splits a comma-separated list the way the JVM's ``trim().split("\\s*,\\s*")`` does.

    Inner empty tokens stay ('1,,2' has three), trailing empty tokens are dropped,
    an empty string is one empty token and a string of only commas and white space
    has none. NULL gives NULL.
    """
    trimmed = F.regexp_replace(value, _EDGES, "")
    body = F.regexp_replace(trimmed, r"(" + _SEPARATOR + r")+$", "")
    return (
        F.when(value.isNull(), F.lit(None))
        .when(trimmed == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, _SEPARATOR, -1))
    )


def token_count_and_first(value: Column) -> tuple[Column, Column]:
    """Number of tokens and the token at index 0 (NULL when there is none)."""
    tokens = split_list(value)
    return F.when(tokens.isNotNull(), F.size(tokens)).cast("int"), F.get(tokens, 0)


def has_token(tokens: Column, token: str) -> Column:
    """1 when the token list holds ``token`` exactly, else 0; a NULL list gives 0."""
    return F.coalesce(F.array_contains(tokens, F.lit(token)), F.lit(False)).cast("int")


def drop_right(s: Column, n: int) -> Column:
    """``s`` without its last ``n`` characters (code points); a shorter string gives ''."""
    return F.left(s, F.length(s) - F.lit(n))


def product_number(c: Column) -> Column:
    """The product id in text that may have spaces around it and zeros before it.

    NULL unless 1 to 18 digits remain; a text of zeros names no product.
    """
    digits = F.regexp_extract(F.trim(c), r"\A0*([1-9][0-9]{0,17})\z", 1)
    return F.nullif(digits, F.lit("")).cast("bigint")
