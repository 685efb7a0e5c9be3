"""Declared schemas of every stored stage, checked when a stage is read."""

from __future__ import annotations

from pyspark.sql import types as T

IMAGE_STRUCT = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

SCANNED_IMAGES = T.StructType([T.StructField("image", IMAGE_STRUCT)])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

FEATURES = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
])

SCORES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

RUN_LOG_LINES = T.StructType([
    T.StructField("log_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

INGESTED = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

METRICS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1_score", T.DoubleType()),
    T.StructField("true_positive", T.LongType()),
    T.StructField("true_negative", T.LongType()),
    T.StructField("false_positive", T.LongType()),
    T.StructField("false_negative", T.LongType()),
    T.StructField("train_samples", T.LongType()),
    T.StructField("test_samples", T.LongType()),
])

RUN_METRICS = T.StructType([T.StructField("run_id", T.StringType()), *METRICS.fields])

PREDICTIONS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("p_real", T.DoubleType()),
    T.StructField("p_fake", T.DoubleType()),
])

HELD_OUT_SCORES = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
])

TABLE_SCHEMAS = {
    "image_files": IMAGE_FILES,
    "scanned_images": SCANNED_IMAGES,
    "image_features": FEATURES,
    "image_scores": SCORES,
    "run_log_lines": RUN_LOG_LINES,
}

EMBEDDING_SIZE = 1280
