"""Attaching one-row aggregates (global minimum, maximum, count) to every row.

A scalar subquery referenced several times in an expression is planned once per
reference (the optimizer also copies expressions into inferred filters), and each
reference re-runs the plan beneath it. Instead, the one-row aggregate is broadcast and
joined on a constant key: a global aggregate has exactly one row, so the broadcast size
is bounded by construction, every input row probes it inside its own pipeline, and
expressions refer to plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = "_scalar_key"


def with_scalars(df: DataFrame, one_row: DataFrame, name: str = "_scalars") -> DataFrame:
    """``df`` plus a struct column ``name`` holding the fields of the one-row ``one_row``."""
    packed = one_row.select(F.lit(0).alias(_KEY), F.struct(*one_row.columns).alias(name))
    return df.withColumn(_KEY, F.lit(0)).join(F.broadcast(packed), _KEY, "inner").drop(_KEY)


def scalar_field(field: str, name: str = "_scalars") -> Column:
    return F.col(f"{name}.{field}")
