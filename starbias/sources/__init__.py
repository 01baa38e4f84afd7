"""Readers for delivered review records and writers for reports."""

from starbias.sources.tables import (
    RAW_REVIEW_SCHEMA,
    REVIEW_FILE_FIELDS,
    load_table,
    read_review_rows,
)
from starbias.sources.tsv import read_reviews_tsv, load_categories, load_marketplaces, load_review_folders
from starbias.sources.views import register_views

__all__ = [
    "RAW_REVIEW_SCHEMA",
    "REVIEW_FILE_FIELDS",
    "load_table",
    "read_review_rows",
    "read_reviews_tsv",
    "load_categories",
    "load_marketplaces",
    "load_review_folders",
    "register_views",
]
