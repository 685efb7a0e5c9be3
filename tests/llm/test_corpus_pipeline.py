import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_near_copies_leave_one_row(spark):
    """Made-up rows that repeat an id, with the same text, a near copy and another text."""
    rng = random.Random(3)
    one, other, third = (" ".join(str(rng.random()) for _ in range(60)) for _ in range(3))
    rows = [(1, one), (1, one), (1, one + " more"), (2, one), (3, other), (3, third), (4, "a b c"), (4, "a b c")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text[:30]) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept) == sorted([(1, one[:30]), (3, other[:30]), (3, third[:30]), (4, "a b c")])


def test_null_ids_and_undeclared_languages(spark, tmp_path):
    """Made-up documents without ids or languages pass all stages; a leak among them goes."""
    rng = random.Random(4)
    texts = [" ".join(str(rng.random()) + "abc" for _ in range(60)) for _ in range(6)]
    rows = [(None if i < 4 else i, t, None, "s", len(t)) for i, t in enumerate([*texts, "12 34"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[0][:600])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(r[0], r[1]) for r in rows[1:6]}


def test_stages_keep_clean_documents(spark, tmp_path):
    """A made-up corpus: clean texts, copies, near copies, a leak, a shared passage, a repeated row and rows without text."""
    rng = random.Random(8)
    draw = lambda n: " ".join("".join(rng.choices(["ka", "to", "mi", "ren", "sul", "da"], k=3)) for _ in range(n))
    item, passage = draw(30), draw(60)
    clean = {i: draw(150) for i in range(60)}
    rows = {**clean, 100: clean[3], 101: clean[4] + " changed", 102: None, 103: "", 104: "12 34",
            105: draw(80) + " " + item + " " + draw(80), 106: draw(90) + " " + passage, 107: passage + " " + draw(90)}
    spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in [*rows.items(), (5, clean[5])]],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == corpus_pipeline.COLUMNS
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == len(kept)
    assert kept.keys() == clean.keys() | {106, 107}
    assert all(kept[i] == text for i, text in clean.items())
    assert passage not in kept[106] and passage not in kept[107] and len(kept[106]) > 300
    mixed = corpus_pipeline.run(spark, str(tmp_path)).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in mixed}
    assert 1.6 < counts["s1"] / counts["s0"] < 2.5


def test_cuts_drop_only_broken_characters(spark):
    """A replacement character that a text held before stays; the halves of a character that a cut left go."""
    rows = [("wh\ufffdle é 😀".encode(),), ("a\ufffd".encode() + b"\xa9b\xc3" + "ü".encode(),), (b"\xf0\x9f\x98",), (None,)]
    found = spark.createDataFrame(rows, "kept binary").select(corpus_pipeline.without_stray_bytes(F.col("kept"))).collect()
    assert [r[0] for r in found] == ["wh\ufffdle é 😀", "a\ufffdbü", "", None]


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "a question")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
