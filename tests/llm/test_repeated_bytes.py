import random
from collections import Counter

from pixelsieve.llm.repeated_bytes import cut_repeated_bytes


def brute_force(texts: list[str | None], size: int) -> list[bytes]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    kept = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        kept.append(bytes(b for b, g in zip(d, gone) if not g))
    return kept


def made_up_texts(seed: int) -> list[str | None]:
    """Random letters with shared passages, edited copies, loops and odd rows, made up for the test."""
    rng = random.Random(seed)
    letters = "abcdé "
    draw = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [draw(rng.randint(15, 60)) for _ in range(6)]
    texts: list[str | None] = [None, "", "a", "ab" * 60, "x" * 90, "x" * 20, "x" * 19]
    for _ in range(60):
        text = "".join(rng.choice([draw(rng.randint(0, 25)), rng.choice(passages)]) for _ in range(4))
        texts.append(text)
        if rng.random() < 0.4:
            at = rng.randrange(len(text) + 1)
            texts.append(text[:at] + rng.choice(letters) + text[at + 1:])
        if rng.random() < 0.2:
            texts.append(text)
    return texts


def test_equals_brute_force(spark):
    for seed in range(3):
        texts = made_up_texts(seed)
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
        result = {r.doc_id: r for r in cut_repeated_bytes(rows, min_bytes=20).collect()}
        assert [bytes(result[i].kept) for i in range(len(texts))] == brute_force(texts, 20)
        for i, text in enumerate(texts):
            cuts = [(c.start, c.end) for c in result[i].cuts]
            assert result[i].n_bytes == len((text or "").encode())
            assert sum(b - a for a, b in cuts) == result[i].n_bytes - len(result[i].kept)
            assert all(b < c for (_, b), (c, _) in zip(cuts, cuts[1:]))


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert cut_repeated_bytes(empty).collect() == []
    twice = spark.createDataFrame([(None, "q" * 30, 1), (None, "q" * 30, 1), (5, None, 2)],
                                  "doc_id long, text string, cuts int")
    result = cut_repeated_bytes(twice, min_bytes=20).collect()
    assert sorted(len(r.kept) for r in result) == [0, 0, 0] and len(result) == 3
