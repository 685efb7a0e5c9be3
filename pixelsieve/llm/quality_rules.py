"""Quality rules over documents, evaluated as a short-circuit cascade of SQL expressions.

A document fails with its first broken rule, and the rules after it are not evaluated.
The verdict does not depend on the order, but the cost does. The order comes from a
sample: each rule's time and the share of documents that it rejects there. The rule
that rejects most for its cost goes first.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_in(text: Column) -> Column:
    """The runs of anything but ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")


def count_chars(text: Column, chars: str) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.char_length(text) - F.char_length(F.translate(text, chars, ""))).cast("long")


def word_chars(text: Column) -> Column:
    return F.char_length(F.translate(F.coalesce(text, F.lit("")), WHITE, "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.translate(x, WHITE, "") != "")
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column, width: int = 8) -> Column:
    """Words within runs of ``width`` words that occur twice or more, the first time included."""
    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - x, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def places(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        return bind(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, i: F.coalesce((x["run"] == F.get(o, i - 1)["run"]), F.lit(False))
                     | F.coalesce((x["run"] == F.get(o, i + 1)["run"]), F.lit(False))), lambda x: x["at"])))

    # the runs that start near the end are shorter than the others, so they equal none
    runs = F.transform(words, lambda _, i: F.xxhash64(F.slice(words, i + 1, width)))
    return bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0)
                .otherwise(bind(places(r), covered))).cast("long")


def with_text_measures(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; all 0 for a null text."""
    text = F.col(text_column)
    return documents.withColumn("n_words", bind(words_in(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")))) \
        .select(*(c for c in documents.columns), F.col("n_words.n").alias("n_words"), word_chars(text).alias("word_chars"),
                count_chars(text, SYMBOLS).alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"),
                F.col("n_words.repeated").alias("n_repeat_words"))


#: Broken when true; null counts as kept. Mean word length, symbols for each word, and lines that repeat.
TEXT_RULES: dict[str, Callable[[], Column]] = {
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 15 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.size(F.split("text", "\n")),
}


def order_rules(documents: DataFrame, rules: dict[str, Callable[[], Column]], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names, those first that reject most documents for their cost on a sample of ``sample_rows``."""
    sample = documents.limit(sample_rows)
    value = {}
    for name, broken in rules.items():
        began = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(broken(), F.lit(False)).cast("double"))).first()[0] or 0.0
        value[name] = share / max(1e-6, time.perf_counter() - began)
    return sorted(rules, key=lambda name: -value[name])


def first_broken_rule(rules: dict[str, Callable[[], Column]], order: list[str]) -> Column:
    """The name of the first broken rule, or null; later rules are not evaluated."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name](), F.lit(name)).otherwise(verdict)
    return verdict


def judge_quality(documents: DataFrame, rules: dict[str, Callable[[], Column]] | None = None,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``broken_rule``, one of the rules that the document breaks, or null if it keeps them all."""
    rules = TEXT_RULES if rules is None else rules
    return documents.withColumn("broken_rule", first_broken_rule(rules, order_rules(documents, rules, sample_rows)))
