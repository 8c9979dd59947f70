"""The stages from raw documents to a training mix, on small made-up texts."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def through(spark, folder, texts, stages):
    """What the first ``stages`` stages leave of ``(doc_id, text)`` rows, without any labels."""
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([(i, x, "en", "a", len(x)) for i, x in texts], DOCS).repartition(5)
    for _, stage in corpus_pipeline.STAGES[:stages]:
        docs = stage(spark, docs, folder)
    return sorted((r.doc_id, r.text) for r in docs.collect())


def test_much_copied_text_stays_once_and_whole(spark, scratch):
    verses = ["\n".join(f"In town {i} they sang{i} of sea{i} and wind{i}" for i in range(n, n + 6)) for n in (0, 6)]
    song = "\n\n".join(f"{verse}\nAnd all join in" for verse in verses)
    own = [(100 + i, f"page {i} has words of its own {i * i}\nAll rights reserved") for i in range(12)]
    # The first copy is there twice, as the very same row.
    rows = [(1, song), *((i, song) for i in range(1, 21)), *own]
    left = through(spark, scratch, rows, 3)
    assert left[0] == (1, song)
    assert left[1:] == [(i, x if i == 100 else x.split("\n")[0]) for i, x in own]


def test_copy_with_a_longer_end_goes(spark, scratch):
    words = [f"w{i}" for i in range(124)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(words))]
    assert through(spark, scratch, rows, 3) == rows[:1]


def test_every_stage_keeps_columns_of_any_name(spark, scratch):
    names = ["key", "keep", "items", "n_words", "kept", "size", "c0", "root", "n.chars"]
    rows = [(i, " ".join(f"w{i * j}" for j in range(40)) + "\nAll rights reserved", "en", "ab"[i % 2], 1, *[f"{name}{i}" for name in names]) for i in range(1, 31)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *names]).repartition(3)
    spark.createDataFrame([(i, i % 2, 0) for i in range(30)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"w{3 * j}" for j in range(12)))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, scratch)
        assert left.columns == docs.columns, name
        found = left.collect()
        assert found and all(row[n] == f"{n}{row.doc_id}" for row in found for n in names), name
        assert all(row.n_chars == len(row.text) for row in found), name
