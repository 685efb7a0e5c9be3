import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pixelsieve.llm.quality_rules import SYMBOLS, TEXT_RULES, first_broken_rule, judge_quality, order_rules, \
    with_text_measures


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_brute_force(spark):
    """Made-up texts of few words with repeated runs and lines, odd white space and wide characters."""
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "   ", "a b c d e f g h " * 3, "# # *|\n\n#", "x\r\nx\r\nx", "a\x1cb 😀é"]
    for _ in range(300):
        run = [rng.choice(["a", "b#", "é", "😀"]) for _ in range(rng.randint(1, 30))]
        texts.append("".join(w + rng.choice(["\n", " ", "  ", "\x0b"]) for w in run * rng.randint(1, 3)))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in with_text_measures(rows).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == measures(row.text), row


def test_order_changes_the_named_rule_but_not_the_verdict(spark):
    rows = with_text_measures(spark.createDataFrame(
        [(1, "fine words of usual length"), (2, "# # # #"), (3, None), (4, "x" * 99), (5, "a a b")], "doc_id long, text string"))
    names = list(TEXT_RULES)
    verdicts = [[r[0] is None for r in rows.orderBy("doc_id").select(first_broken_rule(TEXT_RULES, order)).collect()]
                for order in (names, names[::-1])]
    assert verdicts[0] == verdicts[1] == [True, False, True, False, False]


def test_rule_that_rejects_goes_first(spark):
    rows = spark.range(1000).withColumn("text", F.lit("x"))
    rules = {"never": lambda: F.lit(False), "null": lambda: F.lit(None).cast("boolean"), "half": lambda: F.col("id") % 2 == 0}
    assert order_rules(rows, rules)[0] == "half"
    assert judge_quality(rows, rules).where("broken_rule = 'half'").count() == 500
    assert judge_quality(rows.limit(0), rules).count() == 0
