"""Find lines that many documents share, such as menus and notices, and drop them everywhere.

Only hashes of lines travel. They are dealt by ranges of hash and document and sorted
by document and position, so one pass over a range sees the first occurrence of each
line in each document, and counting these gives the documents that hold a line.

The result is a keep bitmap for each document that loses lines, coded by runs: the first and
last number of each run of dropped lines. ``without_dropped_lines`` applies it to a text.

A line in a third of all documents would send a third of all hashes to one task when they meet
the frequent lines. At most ``HOT_PARTS`` lines can each make up more than that part of all
lines. They are broadcast, and only the others are joined by a shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelsieve.session import work_path

WHITE = " \t\n\x0b\f\r"
HOT_PARTS = 1000


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z as a-z."""
    plain = F.btrim(line, F.lit(WHITE))
    return F.when(F.octet_length(plain) == F.char_length(plain), F.lower(plain)) \
        .otherwise(F.translate(plain, string.ascii_uppercase, string.ascii_lowercase))


def lines_of(text: Column) -> Column:
    """The lines between line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def document_key(id_column: str, text_column: str) -> Column:
    """Tells documents apart whose id is null or repeated."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"))


def runs_of(numbers: Column) -> Column:
    """The first and last number of each run in a sorted array without repeats."""
    starts = F.filter(numbers, lambda x, i: (i == 0) | (F.get(numbers, i - 1) != x - 1))
    ends = F.filter(numbers, lambda x, i: (i == F.size(numbers) - 1) | (F.get(numbers, i + 1) != x + 1))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def shared_line_bitmaps(documents: DataFrame, min_documents: int = 10, min_chars: int = 1, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``document`` (see ``document_key``) and ``dropped``, the runs of its lines that at least ``min_documents`` hold.

    Lines are alike if their ``line_key`` is; those shorter than ``min_chars`` characters always stay.
    Documents that keep all lines have no row. Lines are numbered from 0. Rows that
    repeat both id and text count as one document.
    """
    folder = work_path(documents.sparkSession, "shared-lines")
    documents.select(document_key(id_column, text_column).alias("document"),
                     F.posexplode(lines_of(F.col(text_column))).alias("position", "line")) \
        .withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_chars) \
        .select(F.xxhash64("line").alias("key"), "document", "position").write.parquet(f"{folder}/lines")
    lines = documents.sparkSession.read.parquet(f"{folder}/lines")

    in_document = Window.partitionBy("key", "document").orderBy("position")
    lines.repartitionByRange("key", "document").sortWithinPartitions("key", "document", "position") \
        .withColumn("first", (F.row_number().over(in_document) == 1).cast("long")) \
        .groupBy("key").agg(F.sum("first").alias("n_documents"), F.count("*").alias("n_lines")) \
        .where(F.col("n_documents") >= min_documents).write.parquet(f"{folder}/frequent")
    frequent = documents.sparkSession.read.parquet(f"{folder}/frequent")

    is_hot = F.col("n_lines") * HOT_PARTS > lines.count()
    hot, others = F.broadcast(frequent.where(is_hot).select("key")), frequent.where(~is_hot).select("key")
    dropped = lines.join(hot, "key", "left_semi").unionAll(
        lines.join(hot, "key", "left_anti").join(others, "key", "left_semi"))
    return dropped.groupBy("document").agg(F.collect_set("position").alias("numbers")) \
        .withColumn("numbers", F.array_sort("numbers")).select("document", runs_of(F.col("numbers")).alias("dropped"))


def without_dropped_lines(lines: Column, dropped: Column) -> Column:
    """The lines outside the runs, joined by line feeds; a null bitmap keeps all."""
    after = lambda i: F.coalesce(F.get(dropped, i - 1)["last"] + 1, F.lit(0))
    before = F.transform(dropped, lambda run, i: F.slice(lines, after(i) + 1, run["first"] - after(i)))
    end = after(F.size(dropped))
    return F.array_join(F.when(dropped.isNull(), lines).otherwise(
        F.concat(F.flatten(before), F.slice(lines, end + 1, F.size(lines) - end))), "\n")


def drop_shared_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Each document's id with ``n_lines``, ``n_dropped`` and ``kept``, the text without lines that many documents share.

    See ``shared_line_bitmaps`` for what counts as shared. A text of which nothing remains, or null, gives an empty one.
    """
    bitmaps = shared_line_bitmaps(documents, min_documents, min_chars, id_column, text_column)
    texts = documents.select(document_key(id_column, text_column).alias("document"), lines_of(F.col(text_column)).alias("lines"))
    n_dropped = F.aggregate("dropped", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    return texts.join(bitmaps, "document", "left").select(
        F.col("document.id").alias(id_column), F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
        without_dropped_lines(F.col("lines"), F.col("dropped")).alias("kept"))
