"""Stages of the corpus pipeline on small made-up documents."""

from collections import Counter

import corpus_pipeline


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "the garden", None), (2, "été", None), (3, "123 !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_missing_and_repeated_ids_lose_no_text(spark, tmp_path):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b", "c", "d", "e")]
    near = texts[0] + " more"
    rows = [(1, texts[0]), (2, near), (2, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (3, texts[4]), (3, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (3, texts[4])])
    item = " ".join(texts[2].split()[10:30])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    shared = spark.createDataFrame([(2, texts[2]), (2, texts[1]), (None, "x " + texts[2]), (None, texts[3])], "doc_id long, text string")
    clean = corpus_pipeline.without_benchmark(spark, shared, str(tmp_path)).collect()
    assert Counter(map(tuple, clean)) == Counter([(2, texts[1]), (None, texts[3])])


def test_columns_named_like_an_operators_own_come_back_unchanged(spark, tmp_path):
    # The credential is made up for the test.
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b")] + ["the token=abcdef12 here"]
    extra = "score string, lang_pred string, spans string, digest string, row string, class_id string, kept_0 string, `a b.c` string"
    rows = [(i, text, "en", len(text), *[f"{c}{i}" for c in "slpdrcxy"]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, n_chars long, {extra}")
    spark.createDataFrame([(1, "some other words that no document holds at all")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        got = stage(spark, docs, str(tmp_path))
        assert got.schema.simpleString() == docs.schema.simpleString() and sorted(map(tuple, got.collect())) == rows
    masked = corpus_pipeline.without_secrets(spark, docs, "")
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect())) == [*rows[:2], (2, "the [SECRET] here", "en", 17, *rows[2][4:])]
