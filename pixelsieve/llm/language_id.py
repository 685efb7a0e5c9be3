"""Identify the language of texts from the text, the declared language and the address.

Three kinds of evidence are multiplied, as in Bayes' rule:

* how likely the text's byte trigrams are in each language, from labelled rows;
* how often texts of a language carry this declaration, right or wrong;
* which languages the host has. Hosts with few texts lean on their address suffix, and
  suffixes with few texts on the whole corpus.

The last two are counted over all rows, by the language that the text alone suggests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelsieve.llm.arrays import LOWER, row_slices, text_slices
from pixelsieve.session import ship_package, work_path

BINS = 1 << 16
TRAINING_ROWS = 20_000


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A bin for each run of three bytes; digits, white space and punctuation count as spaces."""
    plain = LOWER[data].astype(np.uint32)
    plain[(plain < 97) | ((plain > 122) & (plain < 128))] = 32
    mixed = (plain[:-2] * 961 + plain[1:-1] * 31 + plain[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(16)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("language").to_pylist()
        for part in text_slices(batch.column("text"), 1):
            if len(part.data) > 2:
                own = counts.setdefault(languages[part.first], np.zeros(BINS))
                own += np.bincount(_trigrams(part.data), minlength=BINS)
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                      pa.array([x.tobytes() for x in counts.values()], pa.binary())], ["language", "counts"])


def _sum_counts(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py()) for x in table.column("counts"))
    return pa.table({"language": table.column("language").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})


class TrigramModel:
    """Log-likelihoods of byte trigrams for each language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        table = np.stack([counts[x] for x in self.languages], axis=1) if counts else np.zeros((BINS, 0))
        self.table = np.log((table + 0.05) / (table + 0.05).sum(axis=0)).astype(np.float32)

    def scores(self, column: pa.Array) -> np.ndarray:
        """The log-likelihood of each text; 0 for all languages where a text has no trigram."""
        result = np.zeros((len(column), len(self.languages)))
        for part in text_slices(column):
            if len(part.data) < 3:
                continue
            seen = _trigrams(part.data)
            begin, end = part.offsets[:-1], np.maximum(part.offsets[:-1], part.offsets[1:] - 2)
            rows = np.flatnonzero(end > begin)
            edges = np.stack((begin[rows], end[rows]), axis=1).ravel()
            for k in range(len(self.languages)):
                values = np.append(self.table[:, k][seen], np.float32(0)).astype(np.float64)
                result[part.first + rows, k] = np.add.reduceat(values, edges)[::2]
        return result


def train_trigrams(labelled: DataFrame, text_column: str, language_column: str, most_rows: int = TRAINING_ROWS) -> TrigramModel:
    """Fit the text model on about ``most_rows`` labelled rows at most, drawn at random."""
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(language_column).isNotNull())
    share = min(1.0, most_rows / max(1, rows.count()))
    counts = rows.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).sample(share, seed=1) \
        .mapInArrow(_count_trigrams, "language string, counts binary") \
        .groupBy("language").applyInArrow(_sum_counts, "language string, counts binary").collect()
    return TrigramModel({r.language: np.frombuffer(r.counts) for r in counts})


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            scores = model.value.scores(batch.column("text"))
            names = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(list(scores), pa.list_(pa.float64()))],
                                             [*names, "likelihood"])
    return run


def host_of(url: Column) -> Column:
    return F.nullif(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def declared_language(html: Column) -> Column:
    """The primary language of the lang attribute of a page's html element."""
    return F.nullif(F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit(""))


def identify_languages(texts: DataFrame, model: TrigramModel, smoothing: float = 50.0, text_weight: float = 0.2,
                       keep_letters: bool = False) -> DataFrame:
    """``id``, ``language`` and its ``probability`` for each row of ``id, text, declared, host, suffix``.

    ``smoothing`` is how many texts of the wider group count as much as a host's own.
    Neighbouring trigrams repeat each other's evidence, so text counts with ``text_weight``.
    Nulls in ``declared``, ``host`` or ``suffix`` are values of their own. A text without three
    bytes, or null, is judged by the other evidence. Without a trained language both results are null.
    ``keep_letters`` adds ``has_letters``, whether the text has a letter at all.
    """
    spark = texts.sparkSession
    ship_package(spark)
    kinds = dict(texts.dtypes)
    keys = ["declared", "host", "suffix"]
    results = ["id", *(["has_letters"] if keep_letters else [])]
    folder = work_path(spark, "languages")
    n = len(model.languages)
    texts.select("id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in keys)).mapInArrow(
        _score(spark.sparkContext.broadcast(model)),
        f"id {kinds['id']}, has_letters boolean, declared string, host string, suffix string, likelihood array<double>"
    ).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    if not n:
        return scored.select(*results, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))

    # texts of each language by the text alone, for each declaration, host and suffix
    likely = F.array_position("likelihood", F.array_max("likelihood"))
    tally = scored.groupBy(*keys).agg(*(F.count_if(likely == k + 1).cast("double").alias(f"n{k}") for k in range(n)))
    total = [F.sum(f"n{k}").alias(f"n{k}") for k in range(n)]
    overall = [x + 1.0 for x in tally.agg(*(F.coalesce(x, F.lit(0.0)) for x in total)).first()]

    def prior(own: DataFrame, wider: list[Column]) -> list[Column]:
        """Shares of each language, drawn towards those of the wider group."""
        size = sum((own[f"n{k}"] for k in range(n)), F.lit(0.0))
        return [(own[f"n{k}"] + smoothing * wider[k]) / (size + smoothing) for k in range(n)]

    suffixes = tally.groupBy("suffix").agg(*total)
    suffixes = suffixes.select("suffix", *(x.alias(f"s{k}") for k, x in enumerate(
        prior(suffixes, [F.lit(x / sum(overall)) for x in overall]))))
    hosts = tally.groupBy("host", "suffix").agg(*total).join(suffixes, "suffix")
    hosts = hosts.select("host", "suffix", F.array(*prior(hosts, [F.col(f"s{k}") for k in range(n)])).alias("prior"))
    declared = tally.groupBy("declared").agg(*total)
    declared = declared.select("declared", F.array(*((declared[f"n{k}"] + 1.0) / F.lit(overall[k] + 1.0) for k in range(n))).alias("fits"))
    joined = scored.join(hosts, ["host", "suffix"]).join(declared, "declared")
    evidence = F.array(*(F.col("likelihood")[k] * text_weight + F.log(F.col("prior")[k]) + F.log(F.col("fits")[k]) for k in range(n)))
    return joined.withColumn("evidence", evidence).withColumn("best", F.array_max("evidence")).select(
        *results, F.array(*map(F.lit, model.languages))[F.array_position("evidence", F.col("best")).cast("int") - 1].alias("language"),
        (1 / F.aggregate("evidence", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("best")))).alias("probability"))
