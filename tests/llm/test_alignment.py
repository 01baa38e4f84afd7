"""Token alignment against a plain walk along both token lists, on small made-up texts."""

import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from starbias.llm import bpe, tokenalign

PARTS = ["a", " ", "  ", "\n", " \n", "é", "日本", "the ", " word", "▁", "<|endoftext|>", "\x00", "'s", "12 3", "　", "🙂", "\x1c", "\t "]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_links(texts, files):
    """Per text the groups and links that a walk from token to token finds."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    with open(files[0], encoding="utf-8") as f:
        a_bytes = bpe.token_bytes(json.load(f))

    def b_bytes(i):
        piece = second.id_to_piece(i)
        byte = re.fullmatch("<0x(..)>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    out = {}
    for key, text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if text and not b"".join(a_bytes[i] for i in a) == b"".join(map(b_bytes, b)) == (" " + text).encode():
            a, b = [], []
        groups, links, i, j, x, y, start = [], [], 0, 0, 0, 0, (0, 0)
        while i < len(a):
            links.append((a[i], b[j]))
            a_end, b_end = x + len(a_bytes[a[i]]), y + len(b_bytes(b[j]))
            if a_end <= b_end:
                i, x = i + 1, a_end
            if b_end <= a_end:
                j, y = j + 1, b_end
            if a_end == b_end:
                groups.append("|".join(",".join(map(str, ids)) for ids in (a[start[0]:i], b[start[1]:j])))
                start = i, j
        out[key] = (len(a), len(b), len(groups), ";".join(groups)), links
    return out


@pytest.mark.parametrize("long", [1 << 17, 15])
def test_tokens_are_aligned_as_by_a_plain_walk(spark, files, monkeypatch, long):
    monkeypatch.setattr(tokenalign, "LONG", long)  # 15: nearly all texts are composed of ranges
    monkeypatch.setattr(tokenalign, "RANGE", 7)
    rng = random.Random(1)
    texts = [(i, "".join(rng.choice(PARTS) for _ in range(rng.randrange(60)))) for i in range(200)]
    texts += [(600, None), (601, ""), (602, " "), (603, "x" * 300), (604, "the same"), (604, "the same")]
    docs = spark.createDataFrame([(*t, 0, "") for t in texts], "doc_id long, text string, chunk int, links string").repartition(3)
    got = tokenalign.count_links(tokenalign.align_texts(docs, *files)).collect()
    want = plain_links(texts, files)
    texts_with = Counter(pair for key, _ in texts for pair in set(want[key][1]))
    best = {}
    for (a, _), n in texts_with.items():
        best[a] = max(best.get(a, 0), n)
    assert len(got) == len(texts)
    for r in got:
        tokens, links = want[r.doc_id]
        assert tuple(r)[1:5] == tokens
        assert tuple(r)[5:] == (len(links), sum(texts_with[p] == best[p[0]] for p in links), sum(texts_with[p] for p in links))
    assert tokenalign.count_links(tokenalign.align_texts(docs.where("false"), *files)).count() == 0


def test_fragments_compose_in_any_order(files):
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        two = tokenalign.TwoTokenizers(f.read(), g.read())
    found = two.tokens(["internationalisation", "of", "Übergrößenträger", "日本語"])
    ends = np.cumsum(two.a_size[found.a]), np.cumsum(two.b_size[found.b])
    rng = random.Random(2)
    whole = tokenalign.fragment(two, found.a, ends[0], found.b, ends[1])
    for _ in range(50):
        cuts = [0, *sorted(rng.sample(range(1, int(ends[0][-1])), 5)), int(ends[0][-1])]
        parts = []
        for low, high in zip(cuts, cuts[1:]):
            (a1, a2), (b1, b2) = (np.searchsorted(e, [low, high], side="right") for e in ends)
            parts.append(tokenalign.fragment(two, found.a[a1:a2], ends[0][a1:a2], found.b[b1:b2], ends[1][b1:b2]))
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i:i + 2] = [tokenalign.compose(two, parts[i], parts[i + 1])]
        assert parts[0] == whole
