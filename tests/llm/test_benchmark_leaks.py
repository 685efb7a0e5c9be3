import random
from collections import Counter
from math import log

import numpy as np

from pixelsieve.llm.benchmark_leaks import Item, ItemIndex, benchmark_leaks


def test_search_equals_scoring_every_item():
    """Made-up items of few words, so that many score alike."""
    rng = random.Random(1)
    items = [[(rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 2)).encode() for _ in range(rng.randint(1, 12))]
             for _ in range(90)]
    mean = sum(map(len, items)) / len(items)
    held = Counter(w for item in items for w in set(item))
    known = sorted(held)

    def share(item: list[bytes], words: set[bytes]) -> float:
        scores = {w: log(1 + (90 - held[w] + 0.5) / (held[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / mean))
                  for w, n in Counter(item).items()}
        return sum(s for w, s in scores.items() if w in words) / sum(scores.values())

    for least in (0.301, 0.601, 0.901):
        index = ItemIndex([Item(i, b" ".join(x).decode(), None, held) for i, x in enumerate(items)], len(items), mean, 5, least)
        passages = [np.sort(rng.sample(range(len(known)), rng.randint(1, 20))) for _ in range(60)]
        keys = np.concatenate([i * len(known) + words for i, words in enumerate(passages)])
        found = {(int(p), index.ids[i]) for hits in index.search(keys, least) for p, i in zip(*hits)}
        assert found == {(p, i) for p, words in enumerate(passages) for i, item in enumerate(items)
                         if share(item, {known[w] for w in words}) >= least}


def test_finds_items_wherever_they_stand(spark):
    """Texts and items are made up; items lie at the start, the end and across passages of long texts."""
    rng = random.Random(2)
    draw = lambda n: [rng.choice("bcdfgklmn") + rng.choice("aeiou") + rng.choice("xyz") * rng.randint(0, 3) + rng.choice("rst")
                      for _ in range(n)]
    items = [(i, " ".join(draw(rng.randint(8, 60))), " ".join(draw(rng.randint(1, 9))) if i % 2 else None) for i in range(40)]
    rows, expected = [(900, None), (901, ""), (902, "short")], set()
    for i in range(120):
        words = draw(rng.choice([0, 50, 400, 1500]))
        if i % 3 == 0:
            item = rng.choice(items)
            at = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[at:at] = f"{item[1]} {item[2] or ''}".upper().split()
            expected.add((i, item[0]))
        elif i % 3 == 1:  # a question without its answer is no leak
            question = rng.choice([item for item in items if item[2] and len(item[2].split()) > 4])[1]
            words += question.split()
        rows.append((i, " ".join(words)))
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                            spark.createDataFrame(items + [(77, None, None), (78, "", None)],
                                                  "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_parts_and_repeated_rows_do_not_change_results(spark):
    """Made-up texts that hold parts of items, so that scores lie around the threshold; columns have clashing names."""
    rng = random.Random(3)
    draw = lambda n: [rng.choice(["the", "of", "a"]) if rng.random() < 0.3 else rng.choice("bcdfg") + rng.choice("aeiou") * rng.randint(1, 3) + rng.choice("rst")
                      for _ in range(n)]
    items = [(i, " ".join(draw(rng.randint(5, 30))), None) for i in range(60)]
    rows = [(i, " ".join(draw(40) + [w for w in rng.choice(items)[1].split() if rng.random() < 0.9] + draw(40)), "x") for i in range(200)]
    documents = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, item_id string")
    table = spark.createDataFrame(items + items[:5], "item_id long, question string, answer string")
    whole, parts = (sorted(map(tuple, benchmark_leaks(documents, table, width=2, least_overlap=0.5, part_bytes=size).collect()))
                    for size in (1 << 24, 900))
    assert whole == parts and len(whole) > 20


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, question string, answer string")
    assert benchmark_leaks(documents, items).collect() == []
    assert benchmark_leaks(documents.limit(0), items).collect() == []
