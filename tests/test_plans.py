"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

from pixelsieve.operators import inference as INF
from pixelsieve.plans import feature_jobs as FJ
from pixelsieve.plans import image_audits as IA
from pixelsieve.plans import score_reports as R
from pixelsieve.sources.tables import read_table
from tests.conftest import sf_dir


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_filters_and_columns_reach_the_scan(spark, capsys):
    text = plan(R.accuracy(spark, sf_dir("sf0.01")), capsys)
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,test), In(label, [0,1])]" in text
    read = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "probability" not in read and "scored_at" not in read


def test_deduplication_is_a_hash_aggregate(spark, capsys):
    text = plan(R.confident_errors(spark, sf_dir("sf0.01")), capsys)
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_top_k_limits_before_the_shuffle(spark, capsys):
    text = plan(R.confident_errors(spark, sf_dir("sf0.01")), capsys)
    tree = text.split("\n\n")[0]
    assert re.search(r"Exchange[^\n]*\n[^\n]*WindowGroupLimit", tree), tree


def test_embeddings_do_not_cross_the_shuffle_for_key_only_jobs(spark, capsys):
    text = plan(FJ.hash_split(spark, sf_dir("sf0.01")), capsys)
    for block in re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", text):
        assert "embedding" not in block


def test_reconciliation_joins_without_extra_shuffles(spark, capsys):
    text = plan(IA.stage_reconciliation(spark, sf_dir("sf0.01")), capsys)
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 3


def test_inference_is_one_arrow_stage_without_row_udfs(spark, capsys):
    images = read_table(spark, sf_dir("sf0.01"), "scanned_images")
    text = plan(INF.batch_inference(images, INF.PooledProjectionBackbone()), capsys)
    assert "MapInArrow" in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_split_reads_prune_partitions(spark, capsys, tmp_path):
    out = f"file://{tmp_path}/features"
    FJ.stage_sink_job(spark, sf_dir("sf0.01"), out_path=out)
    text = plan(spark.read.parquet(out).where("split = 'test'"), capsys)
    assert re.search(r"PartitionFilters: \[[^\]]*split[^\]]*test", text)
