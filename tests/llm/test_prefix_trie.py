import hashlib
import random

from pixelsieve.llm.prefix_trie import conversation_trie, ends_digests
from pixelsieve.llm.radix_tree import Node, insert


def brute_force(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for i in sorted(talks):
        for depth in range(len(talks[i]) + 1):
            members.setdefault(tuple(talks[i][:depth]), []).append(i)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}
    found, sums = set(), {}
    for p in sorted(members, key=len, reverse=True):
        words = len(p[-1][1].encode().split()) if p else 0
        leaves = sum(sums[q][0] for q in children[p]) or 1
        saved = sum(sums[q][1] for q in children[p]) + (len(members[p]) - 1) * words
        sums[p] = leaves, saved
        ends = ",".join(str(i) for i in members[p] if len(talks[i]) == len(p))
        found.add((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves, saved,
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def made_up_talks(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats of few distinct turns; a third are equal, some have no turns, one is very long."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hello there", "a b  c", "ok\n"]))
    talks = {i: [turn() for _ in range(rng.randint(0, 5))] for i in range(-5, 150)}
    talks |= {i: talks[7] + [("user", "the same")] for i in range(200, 280)}
    long = [("user", "x")] + [turn() for _ in range(1500)]
    return talks | {500: long, 501: long[:900] + [turn()], 502: [("user", str(i)) for i in range(2)]} | \
        {600 + i: [("user", f"question {i}")] for i in range(300)}


def test_equals_brute_force(spark):
    for seed, size in ((0, 1 << 16), (1, 7), (2, 1)):
        talks = made_up_talks(seed)
        rows = [(i, at or None, *turn, 9) for i, turns in talks.items() for at, turn in enumerate(turns)]
        rows = [(i, at, role or None, text or None, depth) for i, at, role, text, depth in rows] + [(None, 1, "user", "lost", 9)]
        turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
        ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
        found = ends_digests(*conversation_trie(turns, ids, size)).collect()
        result = {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found}
        assert len(result) == len(found) and result == brute_force(talks)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert ends_digests(*conversation_trie(turns)).collect() == []


def test_tree_holds_all_keys_in_every_layout():
    rng = random.Random(1)
    keys = {bytes(rng.choice([0, 255, rng.randrange(256)]) for _ in range(rng.randint(0, 4))) for _ in range(6000)}
    root = Node(b"")
    for i, key in enumerate(sorted(keys, key=lambda k: rng.random())):
        insert(root, key, i)
        insert(root, key, i)
    found, open_ = [], [(root, b"")]
    while open_:
        node, before = open_.pop()
        found += [before + node.path] * (len(node.ends) // 2)
        for byte in range(256):
            if kid := node.child(byte):
                open_.append((kid, before + node.path + bytes([byte])))
    assert len(found) == len(keys) and set(found) == keys
