"""URL filtering by host and path rules held in a trie.

A rule names a host and a path prefix and either allows or blocks. The trie is keyed by the
host's labels from the last to the first and then by path segments, so the rules that fit a
URL lie on one walk from the root and the deepest of them decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The rules travel to every executor with the job, so their number is checked.
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str  # the host itself and all its subdomains
    path: str  # a path prefix ending in "/"


def build_trie(rules: Sequence[Rule]) -> dict:
    """Nested dicts: labels under "h", segments under "p", a rule's verdict under "rule"."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to every executor")
    root: dict = {}
    for rule in rules:
        if rule.verdict not in ("allow", "block") or not rule.host or not rule.path.startswith("/") or not rule.path.endswith("/"):
            raise ValueError(f"not a rule: {rule}")
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.setdefault("h", {}).setdefault(label, {})
        for segment in rule.path.split("/")[:-1]:
            node = node.setdefault("p", {}).setdefault(segment, {})
        # Of equal rules the blocking one holds.
        if node.get("rule", ("", "allow"))[1] != "block":
            node["rule"] = (rule.host.lower() + rule.path, rule.verdict)
    return root


def match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule that fits, as (rule, verdict); a longer host wins over a longer path."""
    found, node = None, trie
    # Only segments closed by "/" can be part of a rule's path.
    segments = path.split("/")[:-1]
    for label in reversed(host.split(".")):
        node = node.get("h", {}).get(label)
        if node is None:
            break
        below, best = node, None
        for segment in segments:
            below = below.get("p", {}).get(segment)
            if below is None:
                break
            best = below.get("rule", best)
        found = best or found
    return found or (None, None)


def url_host(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", keys: Sequence[str] = ("page_id",),
               default: str = "allow") -> DataFrame:
    """Verdict of every page's URL: ``keys``, host, path, rule and verdict.

    The trie is broadcast. ``rule`` is null and ``verdict`` is ``default`` where no rule fits,
    as for a null URL or one without "://", whose host and path are empty. Repeated rows stay
    repeated; other columns are left out, so their names can't clash.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            yield pd.DataFrame([match(trie.value, h, p) for h, p in zip(hosts, paths)],
                               columns=["rule", "verdict"], index=hosts.index, dtype=object)

    parts = pages.select(*keys, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    return parts.withColumn("_d", decide("host", "path")).select(
        *keys, "host", "path", "_d.rule", F.coalesce("_d.verdict", F.lit(default)).alias("verdict"))
