"""Lazy DataFrame -> DataFrame operators. None of them collects rows or caches."""

from starbias.operators import correction, curation, herding, markets, profiles, quantiles, tracking

__all__ = ["correction", "curation", "herding", "markets", "profiles", "quantiles", "tracking"]
