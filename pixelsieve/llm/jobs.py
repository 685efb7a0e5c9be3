"""Jobs over the stored text tables; each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one ``<table>.parquet`` for each table. The operators keep their
texts, spans and files; these jobs report ids, counts and digests of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve.llm.benchmark_leaks import benchmark_leaks
from pixelsieve.llm.language_id import declared_language, host_of, identify_languages, suffix_of, train_trigrams
from pixelsieve.llm.main_text import extract_main_text
from pixelsieve.llm.mixing import mix_sources
from pixelsieve.llm.quality_rules import judge_quality, with_text_measures
from pixelsieve.llm.repeated_bytes import cut_repeated_bytes
from pixelsieve.llm.repeated_lines import drop_shared_lines
from pixelsieve.llm.repeated_passages import cut_known_passages
from pixelsieve.llm.similar_sets import similar_groups
from pixelsieve.llm.token_prefixes import count_tokens
from pixelsieve.sources.tables import read_table

MOST_TOKENS = 1024
#: A language is accepted from this probability on.
SURE_LANGUAGE = 0.5


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    items = read_table(spark, base_dir, "benchmark").select("item_id", F.col("text").alias("question"),
                                                            F.lit(None).cast("string").alias("answer"))
    return benchmark_leaks(read_table(spark, base_dir, "documents"), items)


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of each document by links of 90 % Jaccard similarity of three-word shingles."""
    return similar_groups(read_table(spark, base_dir, "documents"), width=3, percent=90)


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices, adverts and comments."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of each document, repeats counted."""
    mix = mix_sources(read_table(spark, base_dir, "documents"), weights=(1, 2, 3), most=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_byte_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that occur twice in the corpus."""
    cut = cut_repeated_bytes(read_table(spark, base_dir, "documents").select("doc_id", "text"), min_bytes=200)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("cuts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of each document's text and whether it passes the base test and the quality rules."""
    measured = with_text_measures(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judge_quality(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & F.col("broken_rule").isNull()).alias("kept"))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, whether it exceeds 1,024 tokens, and how many characters fit into them.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, base_dir, "documents"), path, budget=MOST_TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"),
                          F.char_length("within").cast("long").alias("n_chars_within"))


def languages_of_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``language``, ``probability`` and ``kept`` for rows with a declared ``lang`` and a ``source``.

    Sources take the place of hosts. A document is rejected if it has no letters or no language is sure enough.
    If no row declares a language, none can be told, and all texts with letters are kept.
    """
    model = train_trigrams(documents, "text", "lang")
    found = identify_languages(documents.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"),
        F.lit(None).cast("string").alias("suffix")), model, keep_letters=True)
    return found.select(F.col("id").alias("doc_id"), "language", "probability",
                        (F.col("has_letters") & (F.coalesce("probability", F.lit(1.0)) >= SURE_LANGUAGE)).alias("kept"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document from its text, its declared language and its source."""
    return languages_of_documents(read_table(spark, base_dir, "documents"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each web page from its main text, its markup's declaration and its address."""
    documents = read_table(spark, base_dir, "documents")
    host = host_of(F.col("url"))
    pages = read_table(spark, base_dir, "pages").select(
        F.col("page_id").alias("id"), declared_language(F.col("html")).alias("declared"), host.alias("host"),
        suffix_of(host).alias("suffix"), "html")
    found = identify_languages(extract_main_text(pages), train_trigrams(documents, "text", "lang"))
    return found.withColumnRenamed("id", "page_id")


def known_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without runs of 50 words that an earlier document holds."""
    cut = cut_known_passages(read_table(spark, base_dir, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without lines that at least ten documents hold."""
    left = drop_shared_lines(read_table(spark, base_dir, "documents"), min_documents=10, min_chars=1)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
