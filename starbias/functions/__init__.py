"""Column expressions used by the operators. All are native Spark expressions."""

from starbias.functions.parsing import (
    parse_star_rating,
    parse_vote_count,
    parse_review_date,
    market_from_file,
    category_from_file,
    category_label,
    shard_from_file,
)
from starbias.functions.calendar import CALENDAR_PARTS, calendar_part, calendar_columns
from starbias.functions.lengths import text_length, length_bucket
from starbias.functions.binning import equal_width_bin, left_closed_bin, log_bin, LOG_BIN_COUNT
from starbias.functions.stats import Z_95, rating_aggs, with_interval, mean_ci
from starbias.functions.weights import vote_importance, correction_alpha

__all__ = [
    "parse_star_rating", "parse_vote_count", "parse_review_date", "market_from_file",
    "category_from_file", "category_label", "shard_from_file", "CALENDAR_PARTS",
    "calendar_part", "calendar_columns", "text_length", "length_bucket", "equal_width_bin",
    "left_closed_bin", "log_bin", "LOG_BIN_COUNT", "Z_95", "rating_aggs", "with_interval",
    "mean_ci", "vote_importance", "correction_alpha",
]
