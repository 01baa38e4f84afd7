"""Toxicity scores from a small convolutional text classifier, trained here in numpy.

A word is the sum of two hashed embeddings, so it is confused with another only where both
hashes meet. Filters over one, two and three words run along the text and the strongest
response of each decides. Scores are calibrated per language, which is told from a text's own
function words: 0.7 is the threshold that separated a language's texts best when models judged
those they hadn't learnt from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbias.llm.textbatch import IS_LETTER, LOWER, pieces, text_bytes, word_hashes
from starbias.session import materialize

BUCKETS = 1 << 16
DIM, FILTERS, WIDTHS = 8, 4, (1, 2, 3)
OFFSETS = sum(WIDTHS)
EPOCHS, BATCH, RATE = 4, 64, 0.05
# About so many texts are learnt from in one task, which holds them.
PART_TEXTS = 16000
# Shares of the texts; a model that learnt from the others calibrates the scores of each.
FOLDS = 2
# Pieces in which the tasks' changes are added up.
SLICES = 32
THRESHOLD = 0.7
# Function words by which a text's language is told.
FUNCTION_WORDS = {
    "en": "the and of to is that it for with are this by",
    "de": "der die das und ist nicht zu den mit von dem ein",
    "fr": "le les des et est une du dans pour qui par sur",
    "es": "el los las y del por con se una como lo al",
}


class Model(NamedTuple):
    tables: np.ndarray  # 2 x BUCKETS x (OFFSETS * FILTERS): each hashed word's part in each filter place
    bias: np.ndarray  # per filter
    weights: np.ndarray  # per filter
    offset: float
    thresholds: np.ndarray  # by language, the last for texts of no known one


def _function_words() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all function words and the number of each one's language."""
    words = [(w, i) for i, text in enumerate(FUNCTION_WORDS.values()) for w in text.split()]
    data, offsets = text_bytes(pa.array([w for w, _ in words]))
    hashes, _ = word_hashes(data, offsets)
    order = np.argsort(hashes)
    return hashes[order], np.array([i for _, i in words])[order]


def languages(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The language whose function words a text has most of; len(FUNCTION_WORDS) if it has none."""
    hashes, of = _function_words()
    at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
    hit = np.flatnonzero(hashes[at] == words)
    text = np.searchsorted(starts, hit, side="right") - 1
    n = len(FUNCTION_WORDS)
    counts = np.bincount(text * n + of[at[hit]], minlength=(len(starts) - 1) * n).reshape(-1, n)
    return np.where(counts.max(axis=1) > 0, counts.argmax(axis=1), n)


def _buckets(words: np.ndarray) -> np.ndarray:
    """Two bucket numbers per word."""
    return np.stack([words & np.uint64(BUCKETS - 1), (words >> np.uint64(32)) & np.uint64(BUCKETS - 1)]).astype(np.int64)


def responses(tables: np.ndarray, buckets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's strongest response per filter, and the word at which it begins (-1: none)."""
    n = len(starts) - 1
    parts = tables[0][buckets[0]] + tables[1][buckets[1]]
    best, where = np.zeros((n, FILTERS * len(WIDTHS)), np.float32), np.full((n, FILTERS * len(WIDTHS)), -1)
    place = 0
    for k, width in enumerate(WIDTHS):
        total = parts[:, place * FILTERS:(place + 1) * FILTERS].copy()
        for step in range(1, width):
            total[:-step] += parts[step:, (place + step) * FILTERS:(place + step + 1) * FILTERS]
        place += width
        # The last width - 1 words of a text begin no full window.
        whole = np.flatnonzero(np.diff(starts) >= width)
        for late in range(1, width):
            total[starts[1:][np.diff(starts) >= late] - late] = -np.inf
        if len(whole):
            filled = np.flatnonzero(np.diff(starts) > 0)
            top = np.maximum.reduceat(total, starts[:-1][filled], axis=0)
            top = top[np.searchsorted(filled, whole)]
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            best[whole, columns] = top
            if n <= BATCH:  # places matter for learning only
                for i in whole:
                    where[i, columns] = starts[i] + total[starts[i]:starts[i + 1]].argmax(axis=0)
    return best, where


def logits(model: Model, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    best, _ = responses(model.tables, buckets, starts)
    return np.maximum(best + model.bias, 0) @ model.weights + model.offset


class Net(NamedTuple):
    """What is learnt, and for each value the sum of its squared gradients."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    sums: tuple[np.ndarray, ...]


def unpacked(state: np.ndarray) -> Net:
    """Views into ``state``, which holds all numbers in a row."""
    count = FILTERS * len(WIDTHS)
    shapes = [(2, BUCKETS, DIM), (OFFSETS, DIM, FILTERS), (count,), (count,)]
    shapes = [*shapes, (1,), *shapes]
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    views = [part.reshape(shape) for part, shape in zip(np.split(state, ends[:-1]), shapes)]
    return Net(*views[:5], tuple(views[5:]))


def word_counts(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """In how many texts of either label each bucket occurs; at the end how many texts there are."""
    seen = np.zeros((2, 2, BUCKETS), np.float32)
    for text, label in zip(texts, toxic.astype(int)):
        for side in range(2):
            seen[label, side, np.unique(text[side])] += 1
    return np.append(seen, [(toxic == 0).sum(), toxic.sum()]).astype(np.float32)


def first_state(counts: np.ndarray, seed: int = 7) -> np.ndarray:
    """Start: the first dimension is how much more often a bucket's words are in toxic texts."""
    rng = np.random.default_rng(seed)
    clean, bad = counts[:-2].reshape(2, 2, BUCKETS)
    prior = np.clip(counts[-1] / max(counts[-2:].sum(), 1), 1e-3, 1 - 1e-3)
    embed = rng.normal(0, 0.05, (2, BUCKETS, DIM))
    embed[:, :, 0] = np.log((bad + 10 * prior) / (clean + 10 * (1 - prior)) * (1 - prior) / prior) / 2
    filters = rng.normal(0, 0.1, (OFFSETS, DIM, FILTERS))
    filters[:, 0] += np.repeat([1 / w for w in WIDTHS], WIDTHS)[:, None]
    count = FILTERS * len(WIDTHS)
    values = [embed.ravel(), filters.ravel(), np.full(count, -1.0), np.full(count, 1.5 / count)]
    sums = np.full(sum(map(len, values)), 1e-2)
    return np.concatenate([*values, [np.log(prior / (1 - prior))], sums]).astype(np.float32)


def learn(state: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray, seed: int) -> np.ndarray:
    """How one pass over some texts changes ``state``."""
    after = state.copy()
    embed, filters, bias, weights, offset, sums = unpacked(after)
    first, place = np.cumsum([0, *WIDTHS]), np.zeros(BUCKETS, np.int64)

    def descend(value, total, gradient, at=...):
        total[at] += gradient ** 2
        value[at] -= RATE * gradient / np.sqrt(total[at])

    order = np.random.default_rng(seed).permutation(len(texts))
    for lo in range(0, len(order), BATCH):
        some = order[lo:lo + BATCH]
        starts = np.concatenate([[0], np.cumsum([texts[i].shape[1] for i in some])])
        buckets = np.concatenate([texts[i] for i in some], axis=1)
        used = np.flatnonzero(np.bincount(buckets.ravel(), minlength=BUCKETS))
        place[used] = np.arange(len(used))
        inverse = place[buckets]
        small = embed[:, used] @ filters.transpose(1, 0, 2).reshape(DIM, -1)
        best, where = responses(small, inverse, starts)
        active = np.maximum(best + bias, 0)
        error = 1 / (1 + np.exp(-(active @ weights + offset))) - toxic[some]
        back = error[:, None] * weights * (active > 0) * (where >= 0)
        doc, f = np.nonzero(back)
        if len(doc):
            step = back[doc, f].astype(np.float32)
            d_embed, d_filters = np.zeros((2, len(used), DIM), np.float32), np.zeros_like(filters)
            for k, width in enumerate(WIDTHS):
                own = f // FILTERS == k
                for j in range(width):
                    at, column, g = where[doc[own], f[own]] + j, f[own] % FILTERS, step[own]
                    spot = inverse[:, at]
                    word = embed[0, used[spot[0]]] + embed[1, used[spot[1]]]
                    np.add.at(d_filters[first[k] + j].T, column, g[:, None] * word)
                    for side in range(2):
                        np.add.at(d_embed[side], spot[side], g[:, None] * filters[first[k] + j].T[column])
            for side in range(2):
                changed = np.flatnonzero(np.any(d_embed[side], axis=1))
                descend(embed[side], sums[0][side], d_embed[side, changed], used[changed])
            descend(filters, sums[1], d_filters / len(some))
        descend(bias, sums[2], back.sum(axis=0) / len(some))
        descend(weights, sums[3], error @ active / len(some))
        offset -= RATE * error.mean()
    return after - state


def model_of(state: np.ndarray) -> Model:
    net = unpacked(state)
    tables = np.concatenate([net.embed @ net.filters[k] for k in range(OFFSETS)], axis=2)
    return Model(tables, net.bias, net.weights, float(net.offset[0]), np.zeros(len(FUNCTION_WORDS) + 1))


def best_threshold(values: np.ndarray, toxic: np.ndarray, texts: np.ndarray, default: float, least: int = 10) -> float:
    """The middle of the gap at which the F1 score is best; ``default`` with under ``least`` toxic texts.

    ``toxic`` and ``texts`` count the texts at each of the distinct ``values``.
    """
    if toxic.sum() < least or toxic.sum() == texts.sum():
        return default
    order = np.argsort(-values)
    ranked, found = values[order], np.cumsum(toxic[order])
    k = int((2 * found / (np.cumsum(texts[order]) + toxic.sum())).argmax())
    return float((ranked[k] + ranked[min(k + 1, len(ranked) - 1)]) / 2)


def _texts(words: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(w, np.uint16).reshape(2, -1) for w in words]


def _combined(known: DataFrame, parts: int, work: Callable[[int, list[np.ndarray], np.ndarray], np.ndarray], mean: bool) -> dict[int, np.ndarray]:
    """What ``work`` makes of each part's texts, added up by model.

    Model 0 learns from all texts; each of the others leaves out one of ``FOLDS`` equal shares.
    With ``mean``, each number is averaged over the parts in which it isn't zero, so a word
    that few parts hold is learnt as fast as the others.
    """
    def learner(model: int) -> DataFrame:
        def worked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [row for batch in batches for row in zip(batch["words"].to_pylist(), batch["y"].to_pylist())]
            if rows:
                rows.sort()  # as a shuffle delivers them in any order
                words, toxic = zip(*rows)
                found = np.array_split(work(model, _texts(words), np.array(toxic, np.float32)), SLICES)
                yield pa.RecordBatch.from_arrays([pa.array([model] * SLICES, pa.int32()), pa.array(range(SLICES), pa.int32()),
                                                  pa.array([x.tobytes() for x in found], pa.binary())], ["model", "slice", "numbers"])

        return known.where(F.col("fold") != model - 1).select("words", "y").coalesce(parts).mapInArrow(worked, schema)

    def add(rows: pa.Table) -> pa.Table:
        total, used = 0.0, 0
        for numbers in sorted(rows["numbers"].to_pylist()):
            numbers = np.frombuffer(numbers, np.float32)
            total, used = total + numbers.astype(np.float64), used + (numbers != 0)
        total = (total / np.maximum(used, 1) if mean else total).astype(np.float32)
        return rows.slice(0, 1).set_column(2, "numbers", pa.array([total.tobytes()], pa.binary()))

    schema = "model int, slice int, numbers binary"
    found = reduce(DataFrame.unionByName, map(learner, range(FOLDS + 1)))
    slices = found.groupBy("model", "slice").applyInArrow(add, schema).toArrow()
    slices = slices.sort_by([("model", "ascending"), ("slice", "ascending")]).to_pylist()
    return {m: np.concatenate([np.frombuffer(r["numbers"], np.float32) for r in slices if r["model"] == m])
            for m in {r["model"] for r in slices}}


def _labelled(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """All labelled texts as word buckets, stored once: (y, fold, words, lang).

    Texts are spread over the partitions by a hash of their key.
    """
    # Labels grow with the texts, so neither side is sent to all executors.
    known = labels.select(key, F.col(label).cast("int").alias("_y")).where("_y is not null").hint("merge")
    texts = docs.select(key, F.col(text).cast("string").alias("_t")).join(known, key).select(
        "_y", F.pmod(F.xxhash64(key), F.lit(FOLDS)).cast("int"), "_t")

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for a, b in pieces(offsets):
                words, starts = word_hashes(LOWER[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a], IS_LETTER)
                buckets = _buckets(words).astype(np.uint16)
                held = [buckets[:, i:j].tobytes() for i, j in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(a, b - a) for k in range(2)), pa.array(held, pa.binary()),
                                                  pa.array(languages(words, starts), pa.int32())], ["y", "fold", "words", "lang"])

    return materialize(texts.mapInArrow(hash_words, "y int, fold int, words binary, lang int"))


def _calibrated(known: DataFrame, states: dict[int, np.ndarray]) -> np.ndarray:
    """Thresholds by language from all texts, each judged by a model that didn't learn from it."""
    sent = known.sparkSession.sparkContext.broadcast({m: model_of(state) for m, state in states.items() if m})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 4 * BATCH):
                rows = pa.Table.from_batches([batch.slice(lo, 4 * BATCH)])
                texts, fold, values = _texts(rows["words"].to_pylist()), rows["fold"].to_numpy(), np.zeros(len(rows))
                for k in np.unique(fold):
                    own = np.flatnonzero(fold == k)
                    starts = np.concatenate([[0], np.cumsum([texts[i].shape[1] for i in own])])
                    values[own] = logits(sent.value[k + 1], np.concatenate([texts[i] for i in own], axis=1), starts)
                yield from rows.select(["lang", "y"]).append_column("value", pa.array(values.round(2))).to_batches()

    judged = known.select("lang", "y", "fold", "words").mapInArrow(judge, "lang int, y int, value double")
    # Rounded values bound what comes back, however many texts there are.
    found = judged.groupBy("lang", "value").agg(F.sum("y").alias("toxic"), F.count("y").alias("texts")).toPandas()
    everywhere = found.groupby("value", as_index=False)[["toxic", "texts"]].sum()
    overall = best_threshold(*(everywhere[c].to_numpy() for c in ("value", "toxic", "texts")), 0.0)
    by_language = [found[found["lang"] == k] for k in range(len(FUNCTION_WORDS) + 1)]
    return np.array([best_threshold(*(own[c].to_numpy() for c in ("value", "toxic", "texts")), overall) for own in by_language])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model | None:
    """Train on all labelled documents; None if only one class is labelled.

    Labels without a document and null labels are left out. Parts learn side by side; after
    each pass over the texts their changes are averaged. Only the model comes to the driver.
    """
    known = _labelled(docs, labels, key, text, label)
    parts = known.count() // PART_TEXTS + 1
    counts = _combined(known, parts, lambda model, texts, toxic: word_counts(texts, toxic), mean=False)
    if 0 not in counts or not counts[0][-2:].all():
        return None
    states = {m: first_state(c) for m, c in counts.items()}
    for epoch in range(EPOCHS):
        sent = docs.sparkSession.sparkContext.broadcast(states)
        changes = _combined(known, parts, lambda model, texts, toxic: learn(sent.value[model], texts, toxic, epoch), mean=True)
        states = {m: state + changes[m] for m, state in states.items()}
        sent.destroy()
    return model_of(states[0])._replace(thresholds=_calibrated(known, states))


def toxicity(docs: DataFrame, model: Model | None, text: Column) -> Column:
    """Score of each text from 0 to 1; toxic from ``THRESHOLD`` on. Null texts count as empty.

    Without a model (no labels of both kinds) every score is 0.
    """
    if model is None:
        return F.lit(0.0)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sent.value
        for texts in batches:
            data, offsets = text_bytes(texts)
            out = [np.zeros(0)]
            for a, b in pieces(offsets, 1 << 18):
                words, starts = word_hashes(LOWER[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a], IS_LETTER)
                over = logits(model, _buckets(words), starts) - model.thresholds[languages(words, starts)]
                out.append(1 / (1 + np.exp(-np.clip(over, -30, 30)) * (1 / THRESHOLD - 1)))
            yield pa.array(np.concatenate(out).astype(np.float64))

    return score(text)
