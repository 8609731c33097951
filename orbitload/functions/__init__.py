"""Column expressions shared by the operators."""

from orbitload.functions.columns import (
    DECIMAL_PATTERN,
    MESSAGE_LIMIT,
    decimal_or_null,
    is_decimal_text,
    truncate_message,
    whole_number,
)
from orbitload.functions.windows import day_windows, tile_windows

__all__ = [
    "DECIMAL_PATTERN",
    "MESSAGE_LIMIT",
    "day_windows",
    "decimal_or_null",
    "is_decimal_text",
    "tile_windows",
    "truncate_message",
    "whole_number",
]
