"""Scalar column helpers. All of them stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the services write it in text: optional sign, digits with
# an optional fraction (or a bare fraction), and an optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Ledger messages keep at most this many characters (Unicode code points).
MESSAGE_LIMIT = 200


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is a decimal number; NULL text gives False."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(text: Column) -> Column:
    """The number ``text`` holds, or NULL when it is not a decimal number."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def truncate_message(message: Column, limit: int = MESSAGE_LIMIT) -> Column:
    """First ``limit`` code points of a message, as the ledger stores it."""
    return F.substring(message, 1, limit)


def whole_number(variant: Column, path: str) -> Column:
    """BIGINT at ``path`` of a variant when it holds a whole JSON number, else NULL.

    JSON integers, decimals with a zero fraction and doubles without a fraction
    count; strings, booleans and fractional numbers do not.
    """
    raw = F.try_variant_get(variant, path, "variant")
    kind = F.schema_of_variant(raw)
    as_double = F.try_variant_get(variant, path, "double")
    integral = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    fractional_type = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    whole = integral | (fractional_type & (as_double == F.floor(as_double)))
    return F.when(raw.isNotNull() & whole, F.try_variant_get(variant, path, "bigint"))
