"""Text lengths in Unicode code points and their fixed-width buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_length(text: Column | str) -> Column:
    """Code points, untrimmed and unnormalised; NULL text has length 0."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.char_length(c), F.lit(0))


def length_bucket(text: Column | str, width: int) -> Column:
    """Length rounded down to a multiple of ``width``; 0 for NULL or empty text."""
    return (F.floor(text_length(text) / F.lit(width)) * F.lit(width)).cast("int")
