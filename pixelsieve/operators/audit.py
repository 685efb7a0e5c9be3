"""Audits of stage outputs, each a Spark job that returns a table.

Audits check every row (not a sample or the first row), report statuses as
data rather than printing them, and keep going past a failing stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelsieve.functions.paths import file_name, label_from_path, parent_folder, split_from_path
from pixelsieve.operators.features import is_usable, n_values
from pixelsieve.schemas import EMBEDDING_SIZE, FEATURES

EXPECTED_CLASS_FOLDERS = ("train/FAKE", "train/REAL", "test/FAKE", "test/REAL")


def count_status(actual: Column, expected: Column) -> Column:
    """'empty' for 0 (or unknown), else ok / short / excess against ``expected``."""
    return (F.when(actual.isNull() | (actual == 0), F.lit("empty"))
            .when(actual == expected, F.lit("ok"))
            .when(actual < expected, F.lit("short"))
            .otherwise(F.lit("excess")))


def is_visible_file(path: Column, length: Column) -> Column:
    """What a file scan sees: non-empty and not hidden by a leading '_'."""
    return (length > 0) & ~F.startswith(file_name(path), F.lit("_"))


def batch_folders(paths: DataFrame, marker: str = "batch-") -> DataFrame:
    """Every folder prefix whose last segment starts with ``marker``."""
    parts = F.split(F.col("path"), "/")
    prefixes = F.filter(
        F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                    lambda i: F.when(F.startswith(F.element_at(parts, i), F.lit(marker)),
                                     F.array_join(F.slice(parts, 1, i), "/"))),
        lambda x: x.isNotNull())
    return paths.select(F.explode(prefixes).alias("batch")).distinct()


def file_inventory(listing: DataFrame, children: Sequence[str] = EXPECTED_CLASS_FOLDERS) -> DataFrame:
    """Visible files directly inside each expected class folder of every batch.

    ``listing`` holds (path, length) of the storage listing. The expected
    folders are few (batches × classes), so the outer side stays small; the
    per-folder counts are aggregated before joining.
    """
    files = listing.select("path", "length").dropDuplicates(["path"])
    expected = batch_folders(files).select(
        F.explode(F.array(*[F.concat(F.col("batch"), F.lit("/" + c)) for c in children])).alias("folder"))
    counts = (files.where(is_visible_file(F.col("path"), F.col("length")))
              .groupBy(parent_folder("path").alias("folder"))
              .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes")))
    joined = expected.distinct().join(counts, "folder", "left")
    return joined.select(
        "folder", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"),
        F.when(F.coalesce("n_files", F.lit(0)) > 0, "ok").otherwise("missing").alias("status"))


# Images a complete corpus holds per (split, label): 50,000 per class for training, 10,000 for testing.
FULL_CORPUS_COUNTS = {("train", 1): 50_000, ("train", 0): 50_000,
                             ("test", 1): 10_000, ("test", 0): 10_000}


def expected_table(spark: SparkSession, expected: Mapping[tuple[str, int], int]) -> DataFrame:
    """A (split, label, expected) table from a mapping of expected counts."""
    schema = T.StructType([T.StructField("split", T.StringType()), T.StructField("label", T.IntegerType()),
                           T.StructField("expected", T.LongType())])
    return spark.createDataFrame([(s, lab, n) for (s, lab), n in expected.items()], schema)


def completeness_check(spark: SparkSession, stages: Mapping[str, DataFrame],
                       expected: DataFrame) -> DataFrame:
    """Per stage and (split, label): actual count against the expected count.

    ``stages`` maps a stage name to rows with ``split`` and ``label``.
    """
    per_stage = None
    for name, rows in stages.items():
        counts = rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("actual"))
        exp = expected.select("split", "label", "expected")
        both = counts.join(exp, ["split", "label"], "full").withColumn("stage", F.lit(name))
        per_stage = both if per_stage is None else per_stage.unionByName(both)
    actual = F.coalesce(F.col("actual"), F.lit(0)).cast("long")
    exp = F.coalesce(F.col("expected"), F.lit(0)).cast("long")
    return per_stage.select("stage", "split", F.col("label").cast("int").alias("label"),
                            actual.alias("actual"), exp.alias("expected"),
                            count_status(actual, exp).alias("status"))


def schema_audit(spark: SparkSession, stored: DataFrame, declared: T.StructType = FEATURES) -> DataFrame:
    """Declared against stored column types, with NULL counts of every stored column."""
    actual = {f.name: f.dataType.simpleString() for f in stored.schema.fields}
    wanted = {f.name: f.dataType.simpleString() for f in declared.fields}
    names = list(wanted) + [n for n in actual if n not in wanted]
    meta_schema = T.StructType([T.StructField("column_name", T.StringType()),
                                T.StructField("expected_type", T.StringType()),
                                T.StructField("actual_type", T.StringType())])
    meta = spark.createDataFrame([(n, wanted.get(n), actual.get(n)) for n in names], meta_schema)
    if actual:
        nulls = stored.agg(*[F.count(F.when(F.col(f"`{n}`").isNull(), 1)).alias(n) for n in actual])
        pairs = ", ".join(f"'{n}', `{n}`" for n in actual)
        null_long = nulls.selectExpr(f"stack({len(actual)}, {pairs}) AS (column_name, n_null)")
        meta = meta.join(null_long, "column_name", "left")
    else:
        meta = meta.withColumn("n_null", F.lit(None).cast("long"))
    status = (F.when(F.col("actual_type").isNull(), "missing")
              .when(F.col("expected_type").isNull(), "unexpected")
              .when(F.col("expected_type") != F.col("actual_type"), "type_mismatch")
              .otherwise("ok"))
    return meta.select("column_name", "expected_type", "actual_type",
                       F.col("n_null").cast("long").alias("n_null"), status.alias("status"))


def dimension_check(features: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Every row's embedding length, counted per distinct length."""
    out = features.groupBy(n_values().alias("n_values")).agg(F.count(F.lit(1)).alias("n_rows"))
    return out.withColumn("ok", F.coalesce(F.col("n_values") == size, F.lit(False)))


def feature_status_per_origin(features: DataFrame) -> DataFrame:
    """Per origin: whether its latest extraction is usable (a usable tie wins).

    The latest time and usability are packed into one long so that the
    aggregation stays a fixed-width hash aggregate with map-side combining.
    """
    key = F.unix_micros(F.col("extracted_at")) * 2 + is_usable().cast("long")
    return features.groupBy("origin").agg(F.max(key).alias("_k")).select(
        "origin", F.lit(True).alias("featured"), ((F.col("_k") % 2) == 1).alias("usable"))


def scanned_origins(images: DataFrame) -> DataFrame:
    """Distinct non-NULL origins of a scanned image table."""
    return (images.select(F.col("image")["origin"].alias("origin"))
            .where(F.col("origin").isNotNull()).distinct())


def stage_reconciliation(images: DataFrame, features: DataFrame) -> DataFrame:
    """How many scanned images reach the feature table usable, per split."""
    scanned = scanned_origins(images).withColumn("scanned", F.lit(True))
    status = feature_status_per_origin(features)
    both = scanned.join(status, "origin", "full").withColumn("split", split_from_path("origin"))
    agg = both.groupBy("split").agg(
        F.count(F.when(F.col("scanned"), 1)).alias("n_scanned"),
        F.count(F.when(F.col("scanned") & F.col("featured"), 1)).alias("n_featured"),
        F.count(F.when(F.col("scanned") & F.col("usable"), 1)).alias("n_usable"),
        F.count(F.when(F.col("scanned").isNull() & F.col("featured"), 1)).alias("n_orphans"))
    agg = agg.where(F.col("n_scanned") > 0)
    return agg.select("split", "n_scanned", "n_featured", "n_usable",
                      (F.col("n_scanned") - F.col("n_usable")).alias("lost"),
                      (F.col("n_usable") / F.col("n_scanned")).alias("retention"), "n_orphans")


def lost_rows(images: DataFrame, features: DataFrame) -> DataFrame:
    """Each scanned image without a usable feature row, with the reason."""
    status = feature_status_per_origin(features)
    lost = scanned_origins(images).join(status, "origin", "left").where(
        F.col("usable").isNull() | ~F.col("usable"))
    o = F.col("origin")
    return lost.select(
        "origin", split_from_path(o).alias("split"), label_from_path(o).alias("label"),
        F.when(F.col("featured").isNull(), "no_feature_row").otherwise("failed_extraction")
        .alias("reason"))


def repeated_content_audit(images: DataFrame) -> DataFrame:
    """Pixel buffers stored under several origins, flagging train/test leaks.

    Buffers are reduced to their SHA-256 before any shuffle. Two aggregation
    levels, (content, origin) then content, each combine map-side, so a
    placeholder picture shared by a third of all rows is never gathered in
    one task.
    """
    i = F.col("image")
    rows = images.where(i["data"].isNotNull() & (F.octet_length(i["data"]) > 0)).select(
        F.sha2(i["data"], 256).alias("sha256"), i["height"].alias("height"),
        i["width"].alias("width"), i["nChannels"].alias("n_channels"), i["origin"].alias("origin"))
    keys = ["sha256", "height", "width", "n_channels"]
    per_origin = rows.groupBy(*keys, "origin").agg(F.count(F.lit(1)).alias("n"))
    split = split_from_path("origin")
    per_content = per_origin.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        F.count("origin").alias("n_origins"),
        F.count(F.when(F.col("origin").isNotNull() & (split == "train"), 1)).alias("n_train"),
        F.count(F.when(F.col("origin").isNotNull() & (split == "test"), 1)).alias("n_test"))
    return per_content.where(F.col("n_origins") >= 2).select(
        *keys, F.col("n_rows").cast("long").alias("n_rows"), "n_origins", "n_train", "n_test",
        ((F.col("n_train") > 0) & (F.col("n_test") > 0)).alias("cross_split"))


def approx_distinct_content(images: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows with HyperLogLog++ estimates of distinct buffers and origins."""
    i = F.col("image")
    data = F.when(F.octet_length(i["data"]) > 0, i["data"])
    return images.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.approx_count_distinct(data, rsd).alias("approx_distinct_data"),
                      F.approx_count_distinct(i["origin"], rsd).alias("approx_distinct_origins"))


def sample_counts(features: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """One row: total, per-split, other, distinct-origin and usable counts."""
    s = F.col("split")
    return features.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(s == "train", 1)).alias("train_rows"),
        F.count(F.when(s == "test", 1)).alias("test_rows"),
        F.count(F.when(s.isNull() | ~s.isin("train", "test"), 1)).alias("other_rows"),
        F.count_distinct("origin").alias("distinct_origins"),
        F.count(F.when(is_usable(size=size), 1)).alias("usable_rows"))


def class_balance(features: DataFrame, split: str = "train") -> DataFrame:
    """Class counts in one split; the share's window runs over one row per label."""
    rows = features.where(F.col("split") == split).groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    return rows.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))


def verify_stages(spark: SparkSession, stages: Mapping[str, tuple], expected: Mapping[str, int],
                  size: int = EMBEDDING_SIZE) -> DataFrame:
    """Readability, row counts and vector lengths of every stage in one report.

    ``stages`` maps a stage name to ``(open, count_distinct_column, check_vectors)``:
    ``open`` returns the stage's DataFrame; a stage that fails to open or to
    count is reported unreadable and the others are still checked.
    """
    schema = T.StructType([
        T.StructField("stage", T.StringType()), T.StructField("readable", T.BooleanType()),
        T.StructField("n_rows", T.LongType()), T.StructField("bad_vectors", T.LongType())])

    def check(name, opener, distinct_col, check_vectors):
        try:
            df = opener()
            n = F.count_distinct(distinct_col) if distinct_col else F.count(F.lit(1))
            bad = F.count(F.when(~is_usable(size=size), 1)) if check_vectors else F.lit(None)
            row = df.agg(n.cast("long").alias("n_rows"), bad.cast("long").alias("bad_vectors")).collect()[0]
            return name, True, row["n_rows"], row["bad_vectors"]
        except Exception:
            return name, False, None, None

    # The stages are independent scans, so they run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, len(stages))) as pool:
        parts = list(pool.map(lambda item: check(item[0], *item[1]), stages.items()))
    report = spark.createDataFrame(parts, schema)
    exp = spark.createDataFrame([(k, int(v)) for k, v in expected.items()],
                                "stage string, expected bigint")
    out = report.join(exp, "stage", "left")
    return out.select("stage", "readable", "n_rows", "expected",
                      count_status(F.col("n_rows"), F.col("expected")).alias("status"), "bad_vectors")


def label_consistency(features: DataFrame) -> DataFrame:
    """Feature rows whose stored split or label differs from what the path says."""
    rows = features.select(
        F.col("split").alias("stored_split"), split_from_path("origin").alias("path_split"),
        F.col("label").alias("stored_label"), label_from_path("origin").alias("path_label"))
    differs = ~F.col("stored_split").eqNullSafe(F.col("path_split")) | \
        ~F.col("stored_label").eqNullSafe(F.col("path_label"))
    return rows.where(differs).groupBy("stored_split", "path_split", "stored_label", "path_label") \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def scoring_coverage(scored: DataFrame, features: DataFrame) -> DataFrame:
    """Per run and model: held-out feature rows scored, and scores of unknown images.

    ``scored`` holds de-duplicated held-out predictions. Both sides are reduced
    to one row per origin (or per run, model and origin) before the join, so
    the join key's frequency is bounded by the number of runs.
    """
    usable_test = (features.where(is_usable() & (F.col("split") == "test") & F.col("label").isin(0, 1))
                   .select("origin").distinct().withColumn("usable_test", F.lit(True)))
    known = features.select("origin").distinct().withColumn("known", F.lit(True))
    n_featured = usable_test.agg(F.count(F.lit(1))).scalar()
    keys = scored.select("run_id", "model", "origin")
    joined = keys.join(usable_test, "origin", "left").join(known, "origin", "left")
    per_run = joined.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("scored_test"),
        F.count(F.when(F.col("usable_test"), 1)).alias("covered"),
        F.count(F.when(F.col("known").isNull(), 1)).alias("unknown_origins"))
    return per_run.withColumn("featured_test", n_featured).select(
        "run_id", "model", "scored_test", "covered", "featured_test",
        F.try_divide(F.col("covered").cast("double"), F.col("featured_test").cast("double")).alias("coverage"),
        "unknown_origins")


def file_outcomes(listing: DataFrame, ingested: DataFrame) -> DataFrame:
    """What became of each listed file (path, length): ingested, undecodable, hidden, empty or lost."""
    files = listing.select("path", "length").dropDuplicates(["path"])
    rows = ingested.groupBy(F.col("origin").alias("path")).agg(F.max(F.col("height") >= 0).alias("decoded"))
    outcome = (F.when(F.col("decoded"), "ingested").when(~F.col("decoded"), "undecodable")
               .when(F.startswith(file_name("path"), F.lit("_")), "hidden")
               .when(F.col("length") == 0, "empty").otherwise("lost"))
    return files.join(rows, "path", "left").select(
        "path", split_from_path("path").alias("split"), "length", outcome.alias("outcome"))


def outcome_shares(outcomes: DataFrame) -> DataFrame:
    """Files and bytes per split and outcome, with the outcome's share of the split's files."""
    counts = outcomes.groupBy("split", "outcome").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes"))
    return counts.withColumn("share", F.col("n_files") / F.sum("n_files").over(Window.partitionBy("split")))
