"""Bin numbers for equal-width and logarithmic bins, computed with plain arithmetic.

Bins are defined by their edges, never by ``width_bucket`` (which is left-closed) or
by ``ceil(x * k)`` (which misplaces values that sit on an edge after rounding). A
candidate bin comes from arithmetic and is then checked against the exact edge values
``lo + i * ((hi - lo) / k)``, moving it by one when rounding put it on the wrong side.
Everything stays a native expression inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Logarithmic popularity bins: edges 10^(1 + 2i/49), i = 0..49, so 49 bins from 10 to 1,000.
LOG_BIN_LOW = 10
LOG_BIN_HIGH = 1000
LOG_BIN_COUNT = 49


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(c)


def _clamp(c: Column, lo: int, hi: int) -> Column:
    return F.least(F.lit(hi), F.greatest(F.lit(lo), c))


def equal_width_bin(x: Column | str, lo: Column | float, hi: Column | float, k: int) -> Column:
    """Right-closed bin of ``x`` among ``k`` equal bins spanning ``[lo, hi]``.

    The bin is the number of inner edges ``e_1 .. e_(k-1)`` strictly below ``x``, so
    ``lo`` falls in bin 0 and ``hi`` in bin ``k - 1``. When ``lo == hi`` every value is
    in bin 0.
    """
    xv, lov, hiv = _col(x).cast("double"), _col(lo).cast("double"), _col(hi).cast("double")
    width = (hiv - lov) / F.lit(float(k))

    def edge(i: Column) -> Column:
        return lov + i.cast("double") * width

    cand = _clamp((F.ceil((xv - lov) / width) - 1).cast("int"), 0, k - 1)
    up = F.when((cand < k - 1) & (edge(cand + 1) < xv), cand + 1).otherwise(cand)
    fixed = F.when((up > 0) & (edge(up) >= xv), up - 1).otherwise(up)
    return F.when(xv.isNull() | lov.isNull() | hiv.isNull(), F.lit(None).cast("int")) \
        .when(hiv == lov, F.lit(0)).otherwise(fixed)


def left_closed_bin(x: Column | str, lo: Column | float, hi: Column | float, k: int) -> Column:
    """Left-closed bin among ``k`` equal bins on ``[lo, hi]``; the last bin includes ``hi``.

    The bin is the number of inner edges ``e_1 .. e_(k-1)`` that are ``<= x``.
    """
    xv, lov, hiv = _col(x).cast("double"), _col(lo).cast("double"), _col(hi).cast("double")
    width = (hiv - lov) / F.lit(float(k))

    def edge(i: Column) -> Column:
        return lov + i.cast("double") * width

    cand = _clamp(F.floor((xv - lov) / width).cast("int"), 0, k - 1)
    up = F.when((cand < k - 1) & (edge(cand + 1) <= xv), cand + 1).otherwise(cand)
    fixed = F.when((up > 0) & (edge(up) > xv), up - 1).otherwise(up)
    return F.when(xv.isNull() | lov.isNull() | hiv.isNull(), F.lit(None).cast("int")) \
        .when(hiv == lov, F.lit(0)).otherwise(fixed)


def bin_edge(i: Column, lo: Column | float, hi: Column | float, k: int) -> Column:
    """Edge ``e_i = lo + i * ((hi - lo) / k)``."""
    lov, hiv = _col(lo).cast("double"), _col(hi).cast("double")
    return lov + i.cast("double") * ((hiv - lov) / F.lit(float(k)))


def log_edge(i: Column) -> Column:
    """Edge ``e_i = 10^(1 + 2i/49)`` of the popularity bins."""
    span = math.log10(LOG_BIN_HIGH) - math.log10(LOG_BIN_LOW)
    return F.pow(F.lit(10.0), F.lit(math.log10(LOG_BIN_LOW)) + F.lit(span) * i.cast("double")
                 / F.lit(float(LOG_BIN_COUNT)))


def log_bin(n: Column | str) -> Column:
    """Right-closed logarithmic bin 0..48 of a review count in ``[10, 1000]``, else NULL."""
    nv = _col(n).cast("double")
    span = math.log10(LOG_BIN_HIGH) - math.log10(LOG_BIN_LOW)
    t = (F.log10(nv) - F.lit(math.log10(LOG_BIN_LOW))) * F.lit(LOG_BIN_COUNT / span)
    cand = _clamp((F.ceil(t) - 1).cast("int"), 0, LOG_BIN_COUNT - 1)
    up = F.when((cand < LOG_BIN_COUNT - 1) & (log_edge(cand + 1) < nv), cand + 1).otherwise(cand)
    fixed = F.when((up > 0) & (log_edge(up) >= nv), up - 1).otherwise(up)
    return F.when(nv.between(LOG_BIN_LOW, LOG_BIN_HIGH), fixed)
