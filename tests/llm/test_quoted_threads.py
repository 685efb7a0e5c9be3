import random

from pixelsieve.llm.quoted_threads import link_quotations, quote_levels


def quoted(text: str) -> str:
    return "\n".join("> " + line for line in text.split("\n"))


def test_quote_levels():
    """A made-up mail with two levels."""
    text = "Yes.\n\nOn Monday, Ann wrote:\n> Shall we?\n>> On Sunday, Bob wrote:\n> > > Deep\n\nBye"
    assert quote_levels(text) == [(0, "Yes."), (1, "Shall we?"), (3, "Deep"), (0, "Bye")]
    assert quote_levels("") == quote_levels("\n > \n") == []


def test_threads_round_trip(spark):
    """Made-up threads: each reply quotes an earlier message in full, nested quotations included, or one paragraph of it."""
    rng = random.Random(6)
    bodies, own, truth = {}, {}, {}
    for i in range(300):
        own[i] = "\n\n".join(" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(12)) for _ in range(rng.randint(1, 3)))
        if i > 5 and rng.random() < 0.8:
            parent = rng.randrange(i)
            part = bodies[parent] if rng.random() < 0.6 else rng.choice(own[parent].split("\n\n"))
            bodies[i] = own[i] + "\n\nOn 1 May, someone wrote:\n" + quoted(part)
            truth[i] = (parent, truth[parent][1], truth[parent][2] + 1)
        else:
            bodies[i], truth[i] = own[i], (None, i, 0)
    rows = spark.createDataFrame([(i, x, 0) for i, x in bodies.items()] + [(900, None, 0), (901, "", 0), (None, "x", 0)],
                                 "message_id long, text string, depth int").repartition(3)
    found = {r.message_id: r for r in link_quotations(rows).collect()}
    assert {i: (found[i].parent_id, found[i].thread_id, found[i].depth) for i in truth} == truth
    assert {i: found[i].text for i in own} == own
    assert (found[900].thread_id, found[901].text, found[None].thread_id, found[None].text) == (900, "", None, "x")


def test_common_passages_do_not_join_threads(spark):
    """Made-up threads that run at the same time, open with the same text and share a short answer."""
    rows, truth = [], {}
    for k in range(200):
        first, at = ("Hello, I need help." if k % 3 else f"Question {k}"), 10 * k
        turns = [first, f"Answer {k}", "Thanks!", f"Welcome {k}", "Thanks!\n\nBye"]
        for i, text in enumerate(turns):
            # later turns come after the next threads have begun
            number = at + i if i < 2 else at + 35 + i
            quotes = [quoted(turns[i - 1])] * (i > 0) + [quoted(quoted(turns[i - 2]))] * (i > 1)
            rows.append((number, "\n\n".join([text, *quotes])))
            truth[number] = at
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string").repartition(3)).collect()
    assert {r.message_id: r.thread_id for r in found} == truth


def test_empty_table(spark):
    assert link_quotations(spark.createDataFrame([], "message_id long, text string")).collect() == []
