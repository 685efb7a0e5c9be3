import random

from hypothesis import given, strategies as st

from pixelsieve.llm.repeated_passages import cut_known_passages
from pixelsieve.llm.suffix_automaton import SuffixAutomaton


def brute_force(rows: list[tuple[int, str | None]], window: int) -> dict[int, str]:
    known: set[tuple[bytes, ...]] = set()
    kept = {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        runs = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
        gone = {j for i, run in enumerate(runs) if run in known for j in range(i, i + window)}
        kept[doc_id] = b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
        known.update(runs)
    return kept


@given(st.lists(st.text("ab", max_size=12), max_size=5), st.text("abc", max_size=15))
def test_automaton_matching_statistics(strings, query):
    automaton = SuffixAutomaton()
    for s in strings:
        automaton.add(s)
    longest = [max(n for n in range(end + 1) if n == 0 or any(query[end - n:end] in s for s in strings))
               for end in range(1, len(query) + 1)]
    assert list(automaton.matches(query)) == longest


def test_equals_brute_force(spark):
    """The texts are made up: random words with shared passages, edits, loops and odd white space."""
    for seed in range(3):
        rng = random.Random(seed)
        draw = lambda n: [rng.choice(["a", "b", "é", "the", "the", "of"]) for _ in range(n)]
        passages = [draw(rng.randint(6, 40)) for _ in range(8)]
        rows = [(0, None), (3, ""), (7, " \n"), (8, "the " * 50), (9, "the " * 30), (11, "a b " * 20)]
        for i in range(80):
            words = sum((rng.choice([draw(rng.randint(0, 15)), rng.choice(passages)]) for _ in range(4)), [])
            if words and rng.random() < 0.5:
                words[rng.randrange(len(words))] = "new"
            rows.append((20 + i, rng.choice([" ", "\n", "\t "]).join(words)))
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        result = {r.doc_id: r for r in cut_known_passages(table, window=8).collect()}
        assert {k: r.kept for k, r in result.items()} == brute_force(rows, 8)
        assert all(r.n_words - r.n_removed == len(r.kept.encode().split()) for r in result.values())


def test_odd_rows(spark):
    assert cut_known_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    text = "one two three four five"
    rows = spark.createDataFrame([(None, text, 0), (None, text, 0), (4, text, 1), (4, text, 1), (6, text, 2)],
                                 "doc_id long, text string, found int")
    result = sorted((r.doc_id or 0, r.kept) for r in cut_known_passages(rows, window=3).collect())
    assert result == [(0, text), (0, text), (4, text), (4, text), (6, "")]
