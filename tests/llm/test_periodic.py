"""Runs of repeated words against a brute-force search, on small made-up texts."""

from __future__ import annotations

import random

import pytest

from lendspark.llm import periodic


def brute(words, rounds, least):
    """Every run by trying all periods, smallest first."""
    runs = {}
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, rounds * q):
                runs.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def made_texts():
    pick = random.Random(11)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a " * 3000, "é b " * 900 + "é", "a b a b a b a b", "x a b c a b c a b c a b c a"]
    for _ in range(150):
        words = pick.choices("abc"[: pick.randint(1, 3)], k=pick.randint(1, 60))
        for _ in range(pick.randint(0, 3)):
            unit = pick.choices(["a", "b", "c", "dd", "é"], k=pick.randint(1, 7))
            at = pick.randrange(len(words))
            words[at:at] = (unit * 8)[: pick.randint(1, 8 * len(unit))]
        texts.append("\t".join(words))
    return texts + texts[-3:]


@pytest.mark.parametrize(("rounds", "least"), [(4, 6), (2, 2), (3, 10)])
def test_runs_match_brute_force(spark, rounds, least):
    texts = made_texts()
    docs = spark.createDataFrame([(i, x, "a", 1) for i, x in enumerate(texts)], "doc_id bigint, text string, runs string, start int").repartition(3)
    got = {r.doc_id: r for r in periodic.collapse_runs(docs, rounds, least).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute(words, rounds, least)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (got[i].n_words, [tuple(r) for r in got[i].runs]) == (len(words), runs), text
        assert got[i].collapsed == " ".join(x for k, x in enumerate(words) if k not in gone)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x a a a a a a b b b b b b"), (2, None)], "doc_id bigint, text string")
    first, second = sorted(periodic.digests(periodic.collapse_runs(docs)).collect())
    assert tuple(first)[1:6] == (2, 1, 6, 1, 6000)
    assert tuple(second)[1:6] == (0, None, None, None, None) and second.runs_sha256 == second.collapsed_sha256
    assert periodic.digests(periodic.collapse_runs(docs.limit(0))).count() == 0
