import random

import pytest
from pyspark.sql import functions as F

from pixelsieve.llm.language_id import declared_language, host_of, identify_languages, suffix_of, train_trigrams

SYLLABLES = {"aa": "ka ki ku ra ri", "bb": "sch ein ung der lich", "cc": "ka ki ku ein ung"}


def made_up_text(rng: random.Random, language: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(made_up_text(rng, x, 60), x) for x in SYLLABLES for _ in range(60)] + [(None, "aa"), ("text", None)]
    return train_trigrams(spark.createDataFrame(rows, "text string, language string"), "text", "language")


def test_held_out_accuracy(spark, model):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, x, 25), x) for i, x in enumerate(list(SYLLABLES) * 60)]
    table = spark.createDataFrame(rows, "id long, text string, truth string").repartition(3)
    found = identify_languages(table.selectExpr("id", "text", "null as declared", "null as host", "null as suffix"), model)
    assert {r.id: r.language for r in found.collect()} == {i: x for i, _, x in rows}


def test_other_evidence_decides_short_texts(spark, model):
    """The hosts and declarations are made up: one host writes bb, one declaration goes with cc."""
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, "bb", 20), None, "one.test", "test") for i in range(200)]
    rows += [(i, made_up_text(rng, "cc", 20), "cc", "two.test", "test") for i in range(200, 300)]
    rows += [(900, None, None, "one.test", "test"), (901, "", "cc", None, None), (902, "!", None, "new.test", "test")]
    found = {r.id: r for r in identify_languages(spark.createDataFrame(
        rows, "id long, text string, declared string, host string, suffix string"), model).collect()}
    assert len(found) == len(rows) and all(0 < r.probability <= 1 for r in found.values())
    assert [found[i].language for i in (900, 901, 902)] == ["bb", "cc", "bb"]


def test_odd_tables(spark, model):
    empty = spark.createDataFrame([], "id long, text string, declared string, host string, suffix string")
    assert identify_languages(empty, model).collect() == []
    untrained = train_trigrams(spark.createDataFrame([], "text string, language string"), "text", "language")
    row = identify_languages(spark.createDataFrame([(1, "a", None, None, None)], empty.schema), untrained).first()
    assert row.language is None and row.probability is None


def test_address_and_markup(spark):
    rows = spark.createDataFrame([("https://user@Blog.Example.org:80/x?y#z", '<!doctype html><HTML class=a lang="de-AT">'),
                                  ("no address", "<p lang=fr>"), (None, None)], "url string, html string")
    host = host_of(F.col("url"))
    found = rows.select(host, suffix_of(host), declared_language(F.col("html"))).collect()
    assert list(map(tuple, found)) == [("blog.example.org", "org", "de"), (None, None, None), (None, None, None)]
