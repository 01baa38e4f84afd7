"""Hard negatives against a plain search of all rows, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starbias.llm import hardneg

SCHEMA = "vec_id long, embedding array<float>, label int, id string, tree int"


def plain(rows, anchors):
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, label in rows}
    labels, out = {i: label for i, _, label in rows}, set()
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("tree", [4096, 100])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, tree):
    monkeypatch.setattr(hardneg, "TREE", tree)
    monkeypatch.setattr(hardneg, "TOGETHER", 10)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0.1, 0.3) for _ in range(6)], rng.randrange(4)) for i in range(700)]
    rows += [(i, rows[5][1], i % 3) for i in range(700, 1000)]  # one vector makes up a third
    rows += [(1000, [1.0, 2.0], 1), (1001, [], 1), (1050, [300.0] * 6, 2)]
    odd = [(1100, None, 1), (1101, [1.0, None], 1), (1102, [float("nan")], 1), (1103, [float("inf")], 2), (1104, [1.0], None), rows[0]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(3)
    got = hardneg.hard_negatives(table, F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in got.collect()} == plain(rows, [i for i, _, _ in rows if i % 50 == 0])
    assert hardneg.hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_boxes_outside_the_window_stay_closed(monkeypatch):
    opened = []
    rng = np.random.default_rng(4)
    tree = [(np.floor(rng.normal(c, 2, (50, 3))), np.arange(50) + 50 * k, np.zeros(50, np.int64)) for k, c in enumerate((0, 100, 200, 300))]
    count = hardneg.products

    def counted(a, b):
        if len(b) == 50:
            opened.append(b)
        return count(a, b)

    asked = hardneg.Queries(np.ones((1, 3)), np.array([-1]), np.array([1]), np.array([250]), np.array([700]), False, 2)
    monkeypatch.setattr(hardneg, "products", counted)
    _, ids, scores = hardneg.search(tree, asked)
    every = sorted(((-int(v.sum()), int(i)) for vectors, own, _ in tree for v, i in zip(vectors, own) if 250 <= v.sum() <= 700))
    assert [(-s, i) for s, i in zip(scores.tolist(), ids.tolist())] == every[:2] and len(opened) == 1
