"""Operators on text corpora against plain Python versions, on small made-up texts."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starbias.llm import (bpe, components, decontaminate, exactdedup, neardup, repeats, secretscan, sharding, suffixsort,
                          toxicity, urlfilter)

SCHEMA = "doc_id long, text string, `component` string, size string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "ru", "sta", "tion", "ver") for b in ("n", "r", "s", "lo", "mi", "ta", "xe", "é")]


def made_text(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", "", ".", ",\n")) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [made_text(rng, rng.randrange(1, 150)) for _ in range(60)]
    edited = [t.replace(t.split()[len(t.split()) // 2], "zzz", 1) for t in base[:15]]
    passage = made_text(rng, 60)
    shared = [made_text(rng, 20) + passage + made_text(rng, 20) for _ in range(5)]
    odd = [None, "", "  \n ", "one two", "one two", "a" * 3000, "日本語 🙂 é́", "x\u00a0y", base[0], base[0], made_text(rng, 8000)]
    return list(enumerate(base + edited + shared + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With two columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "c", "s") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return {r[0]: r for r in df.collect()}


def test_codes_equal_the_tokenizer_librarys(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    odd = ["".join(rng.choice("ab  \n'stre.,1é日\u00a0<|") for _ in range(rng.randrange(50))) for _ in range(500)]
    more = spark.createDataFrame([(1000 + i, t, "", "") for i, t in enumerate([*odd, "x <|endoftext|> y"])], SCHEMA)
    library = Tokenizer.from_file(path)
    coded = bpe.encode_texts(docs.union(more), path).select("doc_id", "text", "token_ids")
    for r in bpe.decode_tokens(coded, path).collect():
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    assert bpe.encode_texts(empty, path).count() == 0


def test_codes_of_a_large_batch_come_in_parts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = bpe.BytePairTokenizer(f.read())
    texts = [None, "", *(f"{i} " * 1000 for i in range(1000))]
    parts = list(bpe.encoded_parts(tokenizer, pa.array(texts)))
    assert len(parts) > 2 and max(len(p.flatten()) for p in parts) <= bpe.TOGETHER
    for part in parts:
        assert all(len(p) < len(texts) / 2 for p in bpe.decoded_parts(tokenizer.bytes_of, part))
    back = [t for p in bpe.decoded_parts(tokenizer.bytes_of, pa.concat_arrays(parts)) for t in p.to_pylist()]
    assert back == [t or "" for t in texts]


def test_shards_are_even_and_keep_copies_together(docs, texts, empty):
    got = rows(sharding.shard_documents(docs, 4))
    assert len(got) == len(texts)
    by_shard = {}
    for i, t in texts:
        assert (got[i]["size"], got[i].text_crc32) == (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
        by_shard.setdefault(got[i].shard, []).append(got[i])
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    assert got[0].shard == got[len(texts) - 3].shard == got[len(texts) - 2].shard
    assert sharding.shard_documents(empty, 4).count() == 0


def test_a_text_larger_than_a_shard_is_split(spark):
    copies = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 700, "same").otherwise(F.col("id").cast("string")).alias("text"))
    sizes = Counter(r.shard for r in sharding.shard_documents(copies, 4).collect())
    assert max(sizes.values()) - min(sizes.values()) < 40


def test_similar_documents_equal_all_pairs(docs, texts, empty):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets[i] = frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()
    links = {i: {j for j in sets if j != i and (sets[i] == sets[j] or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))} for i in sets}
    got = rows(neardup.similar_documents(docs))
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    assert all(got[i].class_id == got[j].class_id for i in links for j in links[i])
    assert all(got[i].class_id == i for i in links if not links[i])
    assert neardup.similar_documents(empty).count() == 0


def test_similar_pairs_meet_in_buckets_that_are_split_twice():
    rng = np.random.default_rng(6)
    a = rng.integers(1, 1 << 63, (50_000, neardup.SAMPLES), dtype=np.uint64)
    b = np.where(rng.random(a.shape) < 0.8, a, rng.integers(1, 1 << 63, a.shape, dtype=np.uint64))
    apart = np.arange(len(a))
    for root in neardup.mix(np.arange(1, neardup.runs_for(0.999, 0.8) + 1, dtype=np.uint64)):
        pair, path = apart, np.full(len(apart), root)
        for _ in range(3):
            (row, ours), (_, theirs) = (neardup.picks(x[pair], x[pair] > 0, path, 0.8) for x in (a, b))
            path, at, _ = np.intersect1d(ours, theirs, return_indices=True)
            pair = pair[row[at]]
        apart = np.setdiff1d(apart, pair)
    assert len(apart) <= 0.001 * len(a)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}


def test_full_buckets_are_split_once_per_level(spark, monkeypatch):
    # Made-up texts: near copies of one text, and others that have only a passage in common with them.
    passage = [f"p{k}" for k in range(12)]
    texts = [passage + [f"c{k}" if k != i else f"x{i}" for k in range(120)] for i in range(40)]
    texts += [passage + [f"o{i}-{k}" for k in range(20)] for i in range(40)]
    plans = []

    def stored(df):
        plans.append(df._jdf.queryExecution().logical().toString())
        return components.stored(df)

    monkeypatch.setattr(neardup, "SMALL_BUCKET", 10)
    monkeypatch.setattr(neardup, "stored", stored)
    got = rows(neardup.similar_documents(spark.createDataFrame([(i, " ".join(t), "", "") for i, t in enumerate(texts)], SCHEMA)))
    assert [got[i].class_id for i in range(80)] == [0] * 40 + list(range(40, 80))
    assert 1 <= sum("split(" in plan for plan in plans) < neardup.MAX_DEPTH


def test_few_edges_are_joined_in_one_step(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(components, "stored", lambda df, stored=components.stored: kept.append(stored(df)) or kept[-1])
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)], "a long, b long").coalesce(1)
    assert {tuple(r) for r in components.connected_components(edges).collect()} == {(i, 0) for i in range(51)}
    assert len(kept) == 1


def test_secrets_equal_a_search_of_the_whole_text(spark, empty):
    # All secrets here are made up for the test.
    body = "abcDEF0123456789ghijKLMNOPqrst"
    parts = ["password = hunter22", "API_key:'aB3", "Token=x", "AKIA" + "Q" * 16, "AKIAQ", "deadbeef" * 4, "face bad", "é secret: k_9.aaaa",
             "ghp_" + body + secretscan.token_checksum(body), "ghp_" + body + "000000", "ſecret=abcdefgh", " ", "\n", "cafe"]
    rng = random.Random(3)
    texts = [None, ""] + ["".join(rng.choice(parts) + rng.choice(("", " ", "a")) for _ in range(12)) for _ in range(300)]
    got = rows(secretscan.scan_secrets(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)))
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, t in enumerate(texts):
        want = {(m.start(), m.end(), "assign") for m in assigned.finditer(t or "") if len(m[2]) >= 6}
        want |= {(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", t or "") if len(m[0]) >= 20}
        want |= {(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", t or "") if len(m[0]) >= 24}
        assert {tuple(s) for s in got[i].secrets if s.kind in ("assign", "access", "hex")} == want
    checked = secretscan.find_secrets(parts[8] + " " + parts[9], secretscan.build_automaton())
    assert [f for f in checked if f[2] == "github"] == [(0, 40, "github")]
    assert secretscan.scan_secrets(empty).count() == 0


def test_toxic_words_are_learnt(spark, empty):
    rng = random.Random(4)
    # "grrk" and "blargh" stand for insults.
    bad = [rng.random() < 0.2 for _ in range(1500)]
    made = [(i, made_text(rng, 40) + (rng.choice((" grrk ", " blargh ")) if b else " ") + made_text(rng, 40), "", "") for i, b in enumerate(bad)]
    docs = spark.createDataFrame(made + [(5000, None, "", ""), (5001, "", "", "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad[:1000])] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = rows(docs.select("doc_id", toxicity.toxicity(docs, model, F.col("text")).alias("score")))
    right = sum((got[i].score >= toxicity.THRESHOLD) == bad[i] for i in range(1000, 1500))
    assert right >= 490 and got[5000].score == got[5001].score < toxicity.THRESHOLD
    assert toxicity.fit(empty, labels) is None and empty.select(toxicity.toxicity(empty, None, F.col("text"))).count() == 0


def test_every_labelled_text_is_learnt_from(spark, monkeypatch):
    # "grrk" stands for an insult.
    docs = spark.range(8100).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "you grrk").otherwise("you there").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    seen, start = [], toxicity.first_state
    monkeypatch.setattr(toxicity, "first_state", lambda counts: seen.append(counts[-2:].tolist()) or start(counts))
    monkeypatch.setattr(toxicity, "PART_TEXTS", 3000)
    stored, store = [], toxicity.materialize
    monkeypatch.setattr(toxicity, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    model = toxicity.fit(docs, labels)
    assert [df.count() for df in stored] == [8100]  # once, whatever the number of models
    shares = [n for n in seen if n != [7290, 810]]
    assert len(seen) == 3 and [sum(n) for n in zip(*shares)] == [7290, 810]
    wrong = docs.where((toxicity.toxicity(docs, model, F.col("text")) >= toxicity.THRESHOLD) != (F.col("doc_id") % 10 == 0))
    assert wrong.count() == 0


def test_the_last_copy_stays(docs, texts, empty):
    groups = {}
    for i, t in texts:
        groups.setdefault(t or "", []).append(i)
    got = rows(exactdedup.exact_groups(docs))
    for t, ids in groups.items():
        for i in ids:
            assert tuple(got[i]) == (i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
    assert exactdedup.exact_groups(empty).count() == 0


def test_an_index_is_looked_up_and_grows(spark):
    def groups(texts):
        made = [(hashlib.sha256(t.encode()).digest(), winner, size) for t, winner, size in texts]
        return spark.createDataFrame(made, "digest binary, winner long, size long")

    index = exactdedup.build_index(groups([(f"t{i}", i, 1) for i in range(300)]), 3)
    grown = exactdedup.add_to_groups(groups([("t7", 900, 2), ("t8", 1, 5), ("t9", None, 1), ("new", 4, 6)]), index, 3)
    again = exactdedup.add_to_groups(groups([("new", None, 1), ("none", None, 2)]), exactdedup.build_index(grown, 3), 3)
    got = {bytes(r.digest): (r.winner, r.size) for r in again.collect()}
    want = {f"t{i}": (i, 1) for i in range(300)} | {"t7": (900, 3), "t8": (8, 6), "t9": (9, 2), "new": (4, 7), "none": (None, 2)}
    assert again.count() == len(got) and got == {hashlib.sha256(t.encode()).digest(): v for t, v in want.items()}


def test_copies_without_ids(spark):
    made = [(None, "a"), (3, "a"), (None, "b"), (None, "b"), (9, "c")]
    got = exactdedup.exact_groups(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == Counter(
        [(None, 3, 2, False), (3, 3, 2, True), (None, None, 2, True), (None, None, 2, True), (9, 9, 1, True)])


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for _ in range(500):
        t = bytes(rng.choice(b"abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(30))) * rng.randrange(1, 4)
        assert suffixsort.suffix_array(t) == sorted(range(len(t)), key=lambda i: t[i:])


@pytest.mark.parametrize("crowded", [1000, 1])
def test_repeated_passages_go(docs, texts, empty, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    raw = {i: (t or "").encode() for i, t in texts}
    seen = Counter(b[k:k + 200] for b in raw.values() for k in range(len(b) - 199))
    got = rows(repeats.remove_repeats(docs))
    for i, b in raw.items():
        gone = [False] * len(b)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = [True] * 200
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert tuple(got[i]) == (i, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g))
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_passages_go_from_rows_with_equal_keys(spark):
    rng = random.Random(5)
    shared, other = ("".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (250, 900))
    made = [(1, shared + "x"), (1, other), (1, "short"), (2, "yy" + shared), (None, shared), (None, None)]
    got = repeats.remove_repeats(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in got) == Counter(
        [(1, 250, "x"), (1, 0, other), (1, 0, "short"), (2, 250, "yy"), (None, 250, ""), (None, 0, "")])


def test_url_rules(spark):
    rules = [urlfilter.Rule("allow", "com", "/"), urlfilter.Rule("block", "example.com", "/en/"), urlfilter.Rule("allow", "www.example.com", "/en/")]
    cases = {"http://a.example.com/en/1?x": ("example.com/en/", "block"), "HTTP://WWW.Example.com/en/": ("www.example.com/en/", "allow"),
             "http://example.com/en": ("com/", "allow"), "http://example.com": (None, "allow"), "http://notexample.com/en/a": ("com/", "allow"),
             "x.com/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "a://b://example.com/en/": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = rows(urlfilter.judge_urls(pages, rules))
    assert [(got[i].rule, got[i].verdict) for i in range(len(cases))] == list(cases.values())
    assert got[0].host == "a.example.com" and got[0].path == "/en/1" and got[6].host == got[6].path == ""


def test_benchmark_items_are_found_copied_and_edited(spark, docs, empty):
    rng = random.Random(8)
    items = [" ".join("".join(rng.choice("abdegiklmnoprstu") for _ in range(6)) for _ in range(30)) for _ in range(20)]
    edited = items[1].split()
    edited[7:8], edited[15] = [], "other"
    made = [(900, "Before it. " + items[0].upper() + "! After.", "", ""), (901, made_text(rng, 300) + " " + " ".join(edited), "", ""),
            (902, " ".join(items[2].split()[:6]), "", "")]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "two words")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontaminate.find_leaks(docs.union(spark.createDataFrame(made, SCHEMA)), benchmark).collect()}
    assert set(got) == {(900, 0), (901, 1)} and got[900, 0] == 1 and 0.8 < got[901, 1] < 1
    assert decontaminate.find_leaks(empty, benchmark).count() == 0 == decontaminate.find_leaks(docs, benchmark.where("false")).count()


def test_benchmark_items_are_found_whatever_is_edited(spark):
    # Words and edits are made up for the test.
    rng = random.Random(9)
    items = [[f"w{chr(97 + i)}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(n)] for i, n in enumerate([30, 12, 8, 3] * 5)]
    made, want = [], {}
    for i, item in enumerate(items):
        edits = [["other" if k % 5 == 4 else w for k, w in enumerate(item)], item]
        for share in (0.1, 0.2, 0.3) * 5:
            edits.append([x for w in item for x in rng.choice(([w, "more"], ["other"], [])) * (rng.random() < share) or [w]])
        for words in edits:
            text = ["before"] * rng.randrange(40) + words + ["after"] * rng.randrange(40)
            hashed = [decontaminate.normal_words(pa.array([" ".join(x)]))[0][None] for x in (text, item)]
            score = int(decontaminate.align(*hashed)[0]) / len(item)
            if score >= 0.5:
                want[len(made), i] = score
            made.append((len(made), " ".join(text), "", ""))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(made, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == want and (0, 0) in want


def test_seeds_of_many_items_are_worked_off_in_portions(monkeypatch):
    # Short items that share most of their word pairs.
    rng = random.Random(10)
    items = [" ".join(rng.choice(("of the", "in a", "to be", "so it")) for _ in range(4)) for _ in range(400)]
    texts = [" ".join(rng.choices(items, k=30)) for _ in range(5)]
    seeds = decontaminate.Seeds(*decontaminate.normal_words(pa.array(items)))
    seeds.keep_rarest(np.ones(len(seeds.grams), np.int64), 0.5)
    words, starts = decontaminate.normal_words(pa.array(texts))

    def found():
        return [set(part.itertuples(index=False, name=None)) for part in decontaminate._search(words, starts, seeds)]

    whole = found()
    monkeypatch.setattr(decontaminate, "HITS", 20_000)
    parts = found()
    assert len(whole) == 1 and len(parts) > 5 and set().union(*parts) == whole[0]
    assert sum(map(len, parts)) == len(whole[0]) > 400


def test_only_what_stretches_can_share_is_sorted():
    rng = random.Random(8)
    left, anchor, right = (bytes(rng.randrange(97, 123) for _ in range(n)) for n in (136, 64, 136))
    rows = [(1, 1, "a", 10, 136, left + anchor + right),
            (1, 1, "b", 20, 136, b"-" * 56 + left[56:] + anchor + right[:70] + b"-" * 66),  # 214 bytes in common
            (1, 1, "c", 30, 136, b"+" * 66 + left[66:] + anchor + b"+" * 136),  # 134 bytes, too few
            (2, 1, "d", 40, 136, left + anchor + right)]  # the only one of its anchor
    common = left[56:] + anchor + right[:70]
    assert repeats.with_partners(rows, 200, 64) == [(1, 1, "a", 66, 80, common), (1, 1, "b", 76, 80, common)]
    assert repeats.with_partners([], 200, 64) == []
