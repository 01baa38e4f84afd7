"""The helpfulness weight of the reviewer-habit correction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VOTE_RATE = 0.25
UNVERIFIED_BOOST = 0.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vote_importance(total_votes: Column | str, rate: float = VOTE_RATE) -> Column:
    """``1 - exp(-rate * total_votes)``: how much the helpful share can be trusted."""
    return F.lit(1.0) - F.exp(F.lit(-rate) * F.coalesce(_col(total_votes), F.lit(0)))


def correction_alpha(helpful_votes: Column | str, total_votes: Column | str,
                     verified_purchase: Column | str, rate: float = VOTE_RATE,
                     boost: float = UNVERIFIED_BOOST) -> Column:
    """How far the habit correction may move a rating (1 = fully).

    ``alpha = 1 - helpful / max(1, total) * importance``; a review whose flag is not
    exactly ``Y`` moves further: ``alpha + (1 - alpha) * boost``. NULL votes count as 0.
    """
    helpful = F.coalesce(_col(helpful_votes), F.lit(0))
    total = F.coalesce(_col(total_votes), F.lit(0))
    base = F.lit(1.0) - helpful / F.greatest(F.lit(1), total) * vote_importance(total, rate)
    verified = F.coalesce(_col(verified_purchase) == F.lit("Y"), F.lit(False))
    return F.when(verified, base).otherwise(base + (F.lit(1.0) - base) * F.lit(boost))
