import random
from collections import defaultdict

from pixelsieve.llm.repeated_lines import drop_shared_lines

WHITE = " \t\n\x0b\f\r"
TO_LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows: list[tuple], min_documents: int, min_chars: int) -> list[tuple]:
    key = lambda line: line.strip(WHITE).translate(TO_LOWER)
    holders = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            holders[key(line)].add(row[:2])
    found = []
    for i, text in (row[:2] for row in rows):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents]
        found.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found, key=repr)


def made_up_rows(seed: int) -> list[tuple]:
    """Made-up texts of common and rare lines, in changing case and with white space around them."""
    rng = random.Random(seed)
    common = ["Home | About", "É Menu", "é menu", " ", "x", "All rights reserved", "\x1f"]
    texts: list[str | None] = [None, "", "\n", "\n\n \n", "Home | About", *("a\n" * 3000 for _ in range(2))]
    for _ in range(60):
        lines = [rng.choice([rng.choice(common), rng.choice(common).upper() + "\r", "\t" + rng.choice(common), "", str(rng.random())])
                 for _ in range(rng.randint(1, 12))]
        texts.append("\n".join(lines))
    rows: list[tuple] = list(enumerate(texts))
    return rows + [rows[9], (None, texts[10]), (None, texts[11]), (3, texts[12])]


def test_equals_brute_force(spark):
    for seed, min_documents, min_chars in ((0, 10, 1), (1, 3, 2), (2, 2, 0)):
        rows = made_up_rows(seed)
        table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, position int").repartition(4)
        found = [tuple(r) for r in drop_shared_lines(table, min_documents, min_chars).collect()]
        assert sorted(found, key=repr) == brute_force(rows, min_documents, min_chars)


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_runs_in_the_jvm(spark):
    """No Python worker takes part, and the text meets its bitmap without a cross join."""
    table = spark.createDataFrame([(1, "a\nb")], "doc_id long, text string")
    plan = drop_shared_lines(table)._jdf.queryExecution().toString()
    assert "Arrow" not in plan and "PythonUDF" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan
