"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_CODE_POINT_BYTES = 4


def truncate_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate text to at most `max_bytes` UTF-8 bytes without splitting a code point."""
    encoded = text.cast("binary")
    prefixes = [
        F.try_validate_utf8(
            F.substring(encoded, 1, max(max_bytes - trim_bytes, 0)).cast("string")
        )
        for trim_bytes in range(_MAX_CODE_POINT_BYTES)
    ]
    return F.when(F.octet_length(text) > max_bytes, F.coalesce(*prefixes)).otherwise(
        text
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim surrounding spaces for case-insensitive matching."""
    return F.lower(F.trim(text))
