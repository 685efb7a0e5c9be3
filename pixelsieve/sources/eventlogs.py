"""Reading Spark event-log folders into (log_path, line_no, line) rows.

Plain logs are read as text in ordinary splits, so a large log spans many
tasks: rows are numbered within their split in read order, and each split
starts where the splits before it in the file end.

Compressed logs (zstd, Spark's default codec) cannot be split; each file is
decompressed as a stream in one task. Spark rolls such logs into files of
bounded size (``spark.eventLog.rolling.maxFileSize``), which bounds that
task's memory. The rolled files of one application (an ``eventlog_v2_*``
folder of ``events_<n>_*`` files) form one log whose line numbers continue
from file to file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelsieve.functions.paths import decode_uri, strip_file_scheme
from pixelsieve.session import ship_package
from pixelsieve.sources.files import escape_glob, existing_paths

COMPRESSED = r"\.(zstd|zst)(\.inprogress)?$"
#: Codecs whose logs Spark writes but this reader does not decode.
UNREAD_CODECS = (".lz4", ".lzf", ".snappy")
ROLLING_DIR = "eventlog_v2_"
#: Compressed bytes decoded at a time.
CHUNK_BYTES = 1 << 18
FILE_LINES = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("line_in_file", T.LongType()),
                           T.StructField("line", T.StringType())])


def _plain_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of uncompressed logs numbered per file without sorting a whole file in one task.

    Rows are numbered within their split (bounded by the split size), and each
    split's offset is a prefix sum over a table of one row per split.
    """
    raw = spark.read.format("text").load([escape_glob(p) for p in paths]).select(
        strip_file_scheme(decode_uri(F.col("_metadata.file_path"))).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    numbered = raw.withColumn(
        "_k", F.row_number().over(Window.partitionBy("file_path", "_start").orderBy("_id")))
    splits = raw.groupBy("file_path", "_start").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, ["file_path", "_start"]).select(
        "file_path", (F.col("_offset") + F.col("_k")).cast("long").alias("line_in_file"), "line")


def _decompressed(content: bytes) -> Iterator[bytes]:
    """The content of a zstd file, frame by frame; raises ``EOFError`` when its last frame is incomplete."""
    import zstandard

    view, at, frame = memoryview(content), 0, None
    while at < len(view):
        frame = frame or zstandard.ZstdDecompressor().decompressobj()
        chunk = view[at:at + CHUNK_BYTES]
        yield frame.decompress(chunk)
        at += len(chunk)
        if frame.eof:
            at -= len(frame.unused_data)
            frame = None
    if frame is not None:
        raise EOFError("the last frame is incomplete")


def _log_lines(path: str, content: bytes, unfinished: bool) -> Iterator[str]:
    """The lines of a compressed log; only an unfinished one may break off."""
    import zstandard

    rest = b""
    try:
        for piece in _decompressed(content):
            *whole, rest = (rest + piece).split(b"\n")
            for line in whole:
                yield line.decode("utf-8", "replace")
    except (zstandard.ZstdError, EOFError) as error:
        if not unfinished:
            raise ValueError(f"the event log {path} is damaged: {error}") from error
    if rest:
        yield rest.decode("utf-8", "replace")


def _decompress_lines(batches, unfinished: bool, rows_per_batch: int = 4096):
    arrow_schema = pa.schema([("file_path", pa.string()), ("line_in_file", pa.int64()), ("line", pa.string())])
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            numbers, lines = [], []
            for k, line in enumerate(_log_lines(path, content, unfinished), start=1):
                numbers.append(k)
                lines.append(line)
                if len(lines) == rows_per_batch:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(lines)), pa.array(numbers, pa.int64()), pa.array(lines)],
                        schema=arrow_schema)
                    numbers, lines = [], []
            if lines:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(lines)), pa.array(numbers, pa.int64()), pa.array(lines)],
                    schema=arrow_schema)


def _compressed_lines(spark: SparkSession, paths: list[str], unfinished: bool) -> DataFrame:
    ship_package(spark)
    files = spark.read.format("binaryFile").load([escape_glob(p) for p in paths]).select("path", "content")
    lines = files.repartition(max(1, len(paths)), "path").mapInArrow(partial(_decompress_lines, unfinished=unfinished), FILE_LINES)
    return lines.withColumn("file_path", strip_file_scheme(F.col("file_path")))


def read_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every event log under ``folder``, numbered per application log.

    A compressed log of a running or killed application may break off and is read up to there.
    One that finished must be whole: a damaged one raises an error that names it.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(escape_glob(folder)) \
        .select(strip_file_scheme(F.col("path")).alias("path"), "length")
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    rolled = F.regexp_extract(parent, r"([^/]*)$", 1).startswith(ROLLING_DIR)
    files = listing.select(
        "path", F.when(rolled, parent).otherwise(F.col("path")).alias("log_path"),
        F.when(rolled, F.regexp_extract(name, r"^events_(\d+)_", 1).cast("int")).otherwise(0).alias("part"),
        (rolled & ~name.startswith("events_")).alias("status_file"),
        F.col("path").rlike(COMPRESSED).alias("compressed"), F.col("path").endswith(".inprogress").alias("unfinished")).where(~F.col("status_file"))
    # The listing is metadata (one row per log file), so it is read on the driver like a file index.
    chosen = files.collect()
    newest: dict[str, int] = {}
    for r in chosen:
        newest[r.log_path] = max(r.part, newest.get(r.log_path, 0))
    # A running application's rolled log is marked by an empty status file, which listings leave out.
    markers = {f"{log}/appstatus_{log.rsplit('/', 1)[1].removeprefix(ROLLING_DIR)}.inprogress": log
               for log in {r.log_path for r in chosen if r.compressed and r.path != r.log_path}}
    running = {markers[m] for m in existing_paths(spark, list(markers))}
    unread = [r.path for r in chosen if r.path.removesuffix(".inprogress").endswith(UNREAD_CODECS)]
    if unread:
        raise ValueError(f"event logs in a codec that is not supported: {unread[:5]}; Spark's default, zstd, is")
    plain = [r.path for r in chosen if not r.compressed]
    packed: dict[bool, list[str]] = {}
    for r in chosen:
        if r.compressed:
            open_ = r.unfinished or (r.log_path in running and r.part == newest[r.log_path])
            packed.setdefault(open_, []).append(r.path)
    parts = []
    if plain:
        parts.append(_plain_lines(spark, plain))
    for open_, paths in packed.items():
        parts.append(_compressed_lines(spark, paths, open_))
    if not parts:
        return spark.createDataFrame([], "log_path string, line_no long, line string")
    lines = reduce(DataFrame.unionByName, parts)
    meta = spark.createDataFrame([(r.path, r.log_path, r.part) for r in chosen],
                                 "file_path string, log_path string, part int")
    counts = lines.groupBy("file_path").agg(F.max("line_in_file").alias("n")).join(meta, "file_path")
    offsets = counts.select("file_path", F.coalesce(F.sum("n").over(
        Window.partitionBy("log_path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("offset"), "log_path")
    return lines.join(offsets, "file_path").select(
        "log_path", (F.col("offset") + F.col("line_in_file")).alias("line_no"), "line")
