"""Parsing of the export's text fields into typed values.

The export writes every field as text and shifted columns leave garbage behind
(``x``, ``4.0``, ``1,204``, ``2015-02-30``, ``2013/07/14``, ...). Each parser returns
NULL for text it cannot read; it never raises, so ANSI mode can stay on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z: "$" would also match before a final line break.
_DIGITS = r"\A[0-9]+\z"
_ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# reviews_<market>_<Category>_v1_<NN>.tsv.gz
_FILE_MARKET = r"^reviews_([^_]+)_"
_FILE_CATEGORY = r"^reviews_[^_]+_(.*)_v1_[0-9]+\.tsv\.gz$"
_FILE_SHARD = r"_v1_([0-9]+)\.tsv\.gz$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_star_rating(text: Column | str) -> Column:
    """A whole number 1 to 5 after trimming spaces, else NULL (``4.0``, ``0``, ``6`` -> NULL)."""
    t = F.trim(_col(text))
    value = t.try_cast("int")
    return F.when(t.rlike(_DIGITS) & value.between(1, 5), value)


def parse_vote_count(text: Column | str) -> Column:
    """A non-negative whole number of digits only after trimming, else NULL (``1,204`` -> NULL)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_DIGITS), t.try_cast("int"))


def parse_review_date(text: Column | str) -> Column:
    """A valid ``yyyy-MM-dd`` calendar day after trimming, else NULL (``2015-02-30`` -> NULL)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_ISO_DAY), F.try_to_date(t, "yyyy-MM-dd"))


def market_from_file(source_file: Column | str) -> Column:
    """Market code in a review file name, upper-cased (``reviews_uk_...`` -> ``UK``)."""
    return F.upper(F.nullif(F.regexp_extract(_col(source_file), _FILE_MARKET, 1), F.lit("")))


def category_from_file(source_file: Column | str) -> Column:
    """Category of a review file with underscores turned into spaces (``Video Games``)."""
    raw = F.nullif(F.regexp_extract(_col(source_file), _FILE_CATEGORY, 1), F.lit(""))
    return F.translate(raw, "_", " ")


def category_label(shard_name: Column | str) -> Column:
    """Label of a shard name such as ``Books_v1_02``: suffix dropped, underscores to spaces."""
    return F.translate(F.regexp_replace(_col(shard_name), r"_v1_[0-9]+.*$", ""), "_", " ")


def shard_from_file(source_file: Column | str) -> Column:
    """Shard number ``NN`` of a review file name."""
    return F.nullif(F.regexp_extract(_col(source_file), _FILE_SHARD, 1), F.lit("")).try_cast("int")
