"""Clean and mix a corpus of documents in five stages.

Each stage takes ``(spark, docs, base_dir)``, works on all that the one before it kept,
and returns the documents that it keeps. Stages are written and read again, so a lost
executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve.llm.benchmark_leaks import benchmark_leaks
from pixelsieve.llm.jobs import languages_of_documents
from pixelsieve.llm.mixing import mix_sources
from pixelsieve.llm.repeated_bytes import cut_repeated_bytes
from pixelsieve.llm.similar_sets import similar_groups
from pixelsieve.session import work_path
from pixelsieve.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` that only equal rows share, as ids can be null or repeated."""
    return docs.withColumn("row_key", F.xxhash64(*COLUMNS))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told; null and letterless texts go.

    Without a single declared language, all texts with letters stay. A null id is kept.
    """
    keyed = with_row_keys(docs)
    kept = languages_of_documents(keyed.withColumn("doc_id", F.col("row_key"))).where("kept").select(F.col("doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies: five-word shingles, 80 % alike.

    Rows that repeat an id are documents of their own: near copies leave one row, other texts stay.
    """
    keyed = with_row_keys(docs)
    groups = similar_groups(keyed, id_column="row_key").select("row_key", "component_id").distinct()
    folder = work_path(spark, "firsts")
    keyed.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("times")).join(groups, "row_key") \
        .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "times")).alias("first")) \
        .select("first.row_key", "first.times").write.parquet(f"{folder}/rows")
    kept = keyed.join(spark.read.parquet(f"{folder}/rows"), "row_key")
    return kept.where("times = 1").union(kept.where("times > 1").dropDuplicates(["row_key"])).select(COLUMNS)


#: Whole characters of several bytes (kept), or a byte that belongs to none; each byte is one character here.
CHARACTER_OR_STRAY_BYTE = r"([\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3})|[\x80-\xFF]"


def without_stray_bytes(kept: Column) -> Column:
    """The bytes as text, without the rests of characters that a cut went through."""
    text = kept.cast("string")
    whole = F.regexp_replace(F.decode(kept, "ISO-8859-1"), F.lit(CHARACTER_OR_STRAY_BYTE), F.lit("$1"))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(whole, "ISO-8859-1").cast("string"))


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without strings of 200 bytes that occur twice; a text that was nothing else goes.

    A cut inside a character drops what is left of it.
    """
    text = F.when(F.size("cuts") > 0, without_stray_bytes(F.col("kept"))).otherwise(F.col("text"))
    return cut_repeated_bytes(docs).withColumn("text", text).where(r"text rlike '\\S'") \
        .withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = read_table(spark, base_dir, "benchmark").select(
        "item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))
    keyed = with_row_keys(docs)
    return keyed.join(benchmark_leaks(keyed, items, id_column="row_key").select("row_key"), "row_key", "left_anti").select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; ``copy`` numbers the repeats from 1."""
    keyed = with_row_keys(docs)
    copies = mix_sources(keyed, id_column="row_key").groupBy("row_key").agg(F.max("copies").alias("copies")).where("copies > 0")
    return keyed.join(copies, "row_key").select(*COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated strings", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
