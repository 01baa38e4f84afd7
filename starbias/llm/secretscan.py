"""Scan of whole texts for passwords, keys and tokens.

An Aho-Corasick automaton finds the few places where a secret can begin; regular expressions
are tried at those places only. Long hexadecimal strings have no keyword: every eighth
character is looked at, and three hexadecimal ones in a row mark a place to check. Tokens
whose last characters are a checksum of the others count only if the checksum is right.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds of finds, in the order in which finds with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
HEX_SAMPLES = re.compile(r"[0-9a-f]{3,}")
CHECKED = {"github": re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
           "npm": re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")}
KEYWORDS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("AKIA",),
            "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "npm": ("npm_",)}
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24
HEX_STEP = 8
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def token_checksum(body: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits."""
    value, out = zlib.crc32(body.encode("ascii")), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = BASE62[digit] + out
    return out


def build_automaton() -> ahocorasick.Automaton:
    """Keywords of assignments are held in every mix of upper and lower case."""
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            for letters in product(*({c, c.upper()} for c in word)) if kind == "assign" else (word,):
                automaton.add_word("".join(letters), (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start and then by the order of ``KINDS``."""
    found = []
    free_from = dict.fromkeys(KINDS, 0)  # matches of a kind don't overlap
    for last, (kind, length) in automaton.iter(text):
        start = last - length + 1
        if start < free_from[kind]:
            continue
        if kind == "assign":
            if m := ASSIGNED.match(text, start):
                free_from[kind] = m.end()
                if m.end(1) - m.start(1) >= MIN_ASSIGNED:
                    found.append((start, m.end(), kind))
        elif kind == "access":
            if m := ACCESS_KEY.match(text, start):
                free_from[kind] = m.end()
                if m.end() - start >= MIN_ACCESS:
                    found.append((start, m.end(), kind))
        elif (m := CHECKED[kind].match(text, start)) and token_checksum(m[1]) == m[2]:
            free_from[kind] = m.end()
            found.append((start, m.end(), kind))
    for run in HEX_SAMPLES.finditer(text[::HEX_STEP]):
        # Its samples may belong to several strings, so each one with two more after it is checked.
        for start in range(run.start() * HEX_STEP, (run.end() - 2) * HEX_STEP, HEX_STEP):
            if start < free_from["hex"]:
                continue
            while start > 0 and text[start - 1] in "0123456789abcdef":
                start -= 1
            end = free_from["hex"] = HEX.match(text, start).end()
            if end - start >= MIN_HEX:
                found.append((start, end, "hex"))
    if len(found) > 1:
        found.sort(key=lambda f: (f[0], KINDS.index(f[2])))
    return found


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``secrets``, an array of (start, end, kind), for every row of ``docs``.

    Positions are code points, ends exclusive. Null and empty texts have no secrets; repeated
    rows stay repeated; other columns are left out, so their names can't clash.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for batch in batches:
            found = [find_secrets(t.as_py() or "", automaton) for t in batch.column(1)]
            spans = pa.array([[{"start": s, "end": e, "kind": k} for s, e, k in f] for f in found],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], [key, "secrets"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(
        scan, f"`{key}` {kind}, secrets array<struct<start:bigint,end:bigint,kind:string>>")
