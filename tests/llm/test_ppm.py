"""The byte model against a plain one held in dictionaries, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendspark.llm import ppm

DOCS = "doc_id bigint, text string, pack string, kind int"


class Trie:
    """Counts of each byte after each context of up to four bytes."""

    def __init__(self, texts):
        self.seen = defaultdict(Counter)
        for text in texts:
            padded = b"\xff" * 4 + text + b"\xff"
            for i in range(4, len(padded)):
                for n in range(5):
                    self.seen[padded[i - n : i]][padded[i]] += 1

    def probability(self, context, symbol):
        p, excluded = 1.0, set()
        for n in range(4, -1, -1):
            counts = {b: c for b, c in self.seen.get(context[4 - n :], {}).items() if b not in excluded}
            if symbol in counts:
                return p * (counts[symbol] - 0.5) / sum(counts.values())
            if counts:
                p *= len(counts) / 2 / sum(counts.values())
                excluded |= set(counts)
        return p / (256 - len(excluded))

    def score(self, text):
        padded = b"\xff" * 4 + text + b"\xff"
        return sum(log10(self.probability(padded[i - 4 : i], padded[i])) for i in range(4, len(padded)))


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)}).encode()


@pytest.mark.parametrize("pack", [1 << 20, 300])
def test_scores_match_a_plain_model(spark, pack, monkeypatch):
    monkeypatch.setattr(ppm, "PACK_BYTES", pack)
    pick = random.Random(4)
    words = ["the", "The", "theme", "ten", "é", "\x00", "zoo", *(f"q{i}" for i in range(30))]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 40))) for _ in range(70)] + [None, "", " \n", "ẞß unseen", "a " * 2000]
    texts += texts[:5]
    docs = spark.createDataFrame([(i, x, "a", 1) for i, x in enumerate(texts)], DOCS).repartition(3)
    got = {r.doc_id: r for r in ppm.score_texts(docs, F.when(F.col("doc_id") > 0, F.col("doc_id") % 5 == 3)).collect()}
    learned = [lower(x) for i, x in enumerate(texts) if i % 5 != 3]
    trie, counts = Trie(learned), Counter(w for x in learned for w in [*x.split(), None])
    total = sum(counts.values())
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        tokens = [*lower(text).split(), None]
        want = (i % 5 == 3, len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == want
        assert got[i].base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
        assert got[i].score == pytest.approx(trie.score(lower(text)))


def test_probabilities_add_up_to_one():
    trie = Trie([b"banana band", b"bandana", b"an"])
    grams = sorted({int.from_bytes(c + bytes([b]), "big") for c in (b"bana", b"xana", b"\xff\xff\xff\xff", b"zzzz") for b in range(256)}
                   | {int.from_bytes(c + bytes([b]), "big") for c, after in trie.seen.items() if len(c) == 4 for b in after})
    counts = [trie.seen.get((g >> 8).to_bytes(4, "big"), {}).get(g & 255, 0) for g in grams]
    short = np.array([trie.seen.get(bytes([a]), {}).get(b, 0) for a in range(256) for b in range(256)])
    found = dict(zip(grams, ppm.log_probabilities(np.array(grams), np.array(counts), short)))
    for context in (b"bana", b"xana", b"\xff\xff\xff\xff", b"zzzz"):
        assert sum(10 ** found[int.from_bytes(context + bytes([b]), "big")] for b in range(256)) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab", "a", 1)], DOCS)
    row = ppm.score_texts(docs, F.lit(True)).first()
    assert (row.n_known, row.train_tokens) == (0, 0) and row.score == pytest.approx(-3 * log10(256))
    assert ppm.score_texts(docs.limit(0), F.lit(True)).count() == 0
