"""Document likelihoods against a plain model of word pairs, on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starbias.llm import ngramlm

LOWER = {c: c + 32 for c in range(65, 91)}


def plain(texts, learnt):
    """Per text: tokens, known ones, score by words, score by pairs."""
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None] for t in texts]
    pairs = [list(zip([None, *own], own)) for own in tokens]
    words = Counter(w for own, on in zip(tokens, learnt) if on for w in own)
    seen = Counter(p for own, on in zip(pairs, learnt) if on for p in own)
    followers, total = Counter(a for a, _ in seen), sum(words.values())

    def alone(w):
        return (words[w] + 1) / (total + len(words) + 1)

    def after(a, w):
        if not words[a]:
            return alone(w)
        return max(seen[a, w] - ngramlm.DISCOUNT, 0) / words[a] + ngramlm.DISCOUNT * followers[a] / words[a] * alone(w)

    return [(len(own), sum(words[w] > 0 for w in own), total, sum(math.log10(alone(w)) for w in own), sum(math.log10(after(*p)) for p in both))
            for own, both in zip(tokens, pairs)]


@pytest.mark.parametrize("together", [2_000_000, 400])
def test_scores_equal_a_plain_model(spark, monkeypatch, together):
    monkeypatch.setattr(ngramlm, "TOGETHER", together)  # 400: many chunks and tries, and words too frequent for one
    rng = random.Random(7)
    words = ["the", "The", "of", "é", "日本", "x,", *(f"w{i}" for i in range(60))]
    texts = [" ".join(rng.choice(words[:6] if rng.random() < 0.6 else words) for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += [None, "", " \n\t", "the the the", "the the the", "never seen before", "a" * 5000, " ".join(rng.choice(words) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, chunk string, words int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in ngramlm.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    want = plain(texts, [i % 3 != 0 for i in range(len(texts))])
    assert len(got) == len(texts)
    for i, row in enumerate(want):
        assert got[i][:3] == row[:3] and math.isclose(got[i][3], row[3], rel_tol=1e-9)
        # Each quantised probability is off by 0.04% at most.
        assert got[i][4] < 0 and abs(got[i][4] - row[4]) <= 0.0002 * row[0]


def test_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(0, "one two three four five six"), (1, "one four three six five two")], "doc_id long, text string")
    got = {r.doc_id: r for r in ngramlm.score_texts(docs, F.col("doc_id") == 0).collect()}
    assert math.isclose(got[0].word_score, got[1].word_score) and got[0].score > got[1].score + 0.5


def test_nothing_to_learn_from_or_to_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {tuple(r) for r in ngramlm.score_texts(docs, F.lit(False)).collect()} == {(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)}
    assert ngramlm.score_texts(docs.where("false"), F.lit(True)).count() == 0


def test_elias_fano_finds_keys_and_no_others():
    rng = np.random.default_rng(5)
    keys = np.unique((rng.integers(0, 50, 3000, dtype=np.uint64) << np.uint64(32)) | rng.integers(0, 4000, 3000, dtype=np.uint64))
    level = ngramlm.EliasFano(*ngramlm.EliasFano.pack(keys, 50), 50)
    asked = (rng.integers(0, 50, 9000, dtype=np.uint64) << np.uint64(32)) | rng.integers(0, 4000, 9000, dtype=np.uint64)
    place = {k: i for i, k in enumerate(keys.tolist())}
    assert level.find(asked).tolist() == [place.get(k, -1) for k in asked.tolist()]
