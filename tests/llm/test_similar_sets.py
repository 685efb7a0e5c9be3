import random

import numpy as np

from pixelsieve.llm import similar_sets
from pixelsieve.llm.components import connected_components
from pixelsieve.llm.similar_sets import similar_groups


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(1, len(words)))))


def brute_force(rows: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text, width) for i, text in rows}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_rows(seed: int, n: int = 150) -> list[tuple[int, str | None]]:
    """Random words; copies with up to four changed words, so that similarities lie around the limit."""
    rng = random.Random(seed)
    draw = lambda k: [rng.choice(["The", "of", "a", "B", "é"]) + rng.choice("xyzuvw") for _ in range(k)]
    passage = draw(40)
    texts: list[str | None] = [None, "", " ", "one", "One", "one two", "one  two\n", "one two three"]
    bases = [draw(rng.choice([9, 12, 25, 60, 120])) for _ in range(6)]
    for _ in range(n):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 1)] = draw(1)
        texts.append(" ".join(words + passage * (rng.random() < 0.2)))
    rng.shuffle(texts)
    return list(enumerate(texts, 3))


def test_equals_brute_force(spark):
    for seed, width, percent in ((0, 3, 90), (1, 3, 90), (2, 5, 80)):
        rows = made_up_rows(seed)
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        result = {r[0]: (r[1], r[2]) for r in similar_groups(table, width, percent).collect()}
        assert result == brute_force(rows, width, percent)


def test_signatures_meet_whatever_the_levels():
    """Sets that are alike share a signature where both can still share enough, for any frequency levels."""
    rng = np.random.default_rng(5)
    for _ in range(400):
        n = int(rng.integers(9, 120))
        pool = np.unique(rng.integers(0, 1 << 62, 2 * n).astype(np.uint64))
        one = np.sort(rng.permutation(pool)[:n])
        gone = int(rng.integers(0, n // 10 + 1))
        extra = rng.integers(0, 1 << 62, int(rng.integers(0, n // 10 + 1))).astype(np.uint64)
        other = np.unique(np.concatenate((rng.permutation(one)[gone:], extra)))
        common = len(np.intersect1d(one, other))
        if 100 * common < 90 * (len(one) + len(other) - common) or np.array_equal(one, other):
            continue
        levels = rng.choice([0, 1, 3], similar_sets.SLOTS // 1024, p=rng.dirichlet([1, 1, 1])).astype(np.uint8)
        a, b = (dict(zip(*similar_sets.signatures(x, levels, 90))) for x in (one, other))
        assert any(min(a[s], b[s]) * 190 >= 90 * (len(one) + len(other)) for s in a.keys() & b.keys())


def test_small_sets_of_frequent_shingles_meet():
    """Alike sets of any size share a signature where both can still share enough, down to a single shingle."""
    rng = np.random.default_rng(7)
    for percent in (50, 67, 80, 90):
        for _ in range(1500):
            n = int(rng.integers(1, 20))
            one = np.unique(rng.integers(0, 1 << 62, n).astype(np.uint64))
            extra = rng.integers(0, 1 << 62, int(rng.integers(0, n // 2 + 2))).astype(np.uint64)
            other = np.unique(np.concatenate((rng.permutation(one)[int(rng.integers(0, n // 2 + 1)):], extra)))
            common = len(np.intersect1d(one, other))
            if 100 * common < percent * (len(one) + len(other) - common) or np.array_equal(one, other):
                continue
            levels = rng.choice([0, 1, 3], similar_sets.SLOTS // 1024, p=[0.1, 0.6, 0.3]).astype(np.uint8)
            a, b = (dict(zip(*similar_sets.signatures(x, levels, percent))) for x in (one, other))
            assert any(min(a[s], b[s]) * (100 + percent) >= percent * (len(one) + len(other)) for s in a.keys() & b.keys())


def test_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(3)
    for _ in range(500):
        pool = np.unique(rng.integers(0, 1 << 62, int(rng.integers(1, 900))).astype(np.uint64))
        one, other = (pool[rng.random(len(pool)) < share] for share in rng.choice([0.1, 0.5, 0.9, 1.0], 2))
        least = similar_sets.least_difference(similar_sets.parity_sketch(one), similar_sets.parity_sketch(other))
        assert least <= len(np.setxor1d(one, other))
    apart = [np.arange(i, i + 300).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for i in (0, 300)]
    assert similar_sets.least_difference(*map(similar_sets.parity_sketch, apart)) > 0.12 * 600


def test_bitmap_keeps_all_wanted_rows(spark):
    rows, wanted = spark.range(-5000, 5000), spark.range(-5000, 5000, 37)
    found = {r.id for r in similar_sets.only_wanted(rows, wanted).collect()}
    assert found >= set(range(-5000, 5000, 37)) and len(found) < 300
    assert similar_sets.only_wanted(rows, wanted.limit(0)).collect() == []


def test_odd_rows(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    text = "a b c d e f g"
    rows = spark.createDataFrame([(None, text, 1), (4, text, 1), (4, text, 1), (2, None, 1), (9, text.upper(), 2)],
                                 "doc_id long, text string, component_id int")
    result = similar_groups(rows).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in result) == \
        [(0, 3, None), (2, 0, 2), (4, 3, 4), (4, 3, 4), (9, 3, 4)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (130, 99), (130, 101)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 99 for i in range(99, 131)}}
