"""Batch inference: per-row errors, one load per worker, one call per row, safe replacement."""

from __future__ import annotations

import glob
import os
import sys
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark import cloudpickle

from pixelsieve.operators import inference as INF
from pixelsieve.plans import feature_extraction as FE
from pixelsieve.schemas import SCANNED_IMAGES

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class CountingModel:
    """Mean pixel per channel; every call appends its row count to a file in ``log_dir``."""
    log_dir: str
    fail_on_dark: bool = False

    @property
    def key(self):
        return f"counting:{self.log_dir}:{self.fail_on_dark}"

    def load(self):
        with open(os.path.join(self.log_dir, f"load-{os.getpid()}-{id(self)}"), "w"):
            pass

        def run(x):
            with open(os.path.join(self.log_dir, f"calls-{os.getpid()}"), "a") as f:
                f.write(f"{len(x)}\n")
            if self.fail_on_dark and (x.mean(axis=(1, 2, 3)) < -1.9).any():
                raise ValueError("dark image")
            return x.mean(axis=(2, 3))
        return run


@dataclass(frozen=True)
class BrokenModel:
    key: str = "broken"

    def load(self):
        raise OSError("weights not found")


def _images(spark, n=24):
    # Made-up images for the test; a few are dark (all zero) and a few invalid.
    rows = []
    for k in range(n):
        level = 0 if k % 6 == 0 else (k * 10) % 256
        rows.append(((f"/c/{'train' if k % 2 else 'test'}/{'FAKE' if k % 3 else 'REAL'}/{k}.png",
                      4, 4, 3, 16, bytes([level]) * 48),))
    rows.append((("/c/test/REAL/short.png", 4, 4, 3, 16, bytes(40)),))
    rows.append((("/c/test/REAL/two.png", 2, 2, 2, -1, bytes(8)),))
    rows.append((("/c/test/REAL/null.png", 2, 2, 3, 16, None),))
    return spark.createDataFrame(rows, SCANNED_IMAGES)


def _calls(log_dir):
    total = 0
    for path in glob.glob(os.path.join(log_dir, "calls-*")):
        with open(path) as f:
            total += sum(int(line) for line in f)
    return total


def test_each_valid_row_is_inferred_once(spark, tmp_path):
    out = INF.batch_inference(_images(spark), CountingModel(str(tmp_path)), batch_size=5).collect()
    assert len(out) == 27
    assert _calls(tmp_path) == 24
    errors = {r.origin: r.error for r in out if r.error}
    assert errors == {"/c/test/REAL/short.png": "size_mismatch",
                      "/c/test/REAL/two.png": "unsupported_channels",
                      "/c/test/REAL/null.png": "no_data"}
    loads = glob.glob(os.path.join(tmp_path, "load-*"))
    workers = {os.path.basename(p).split("-")[1] for p in loads}
    assert len(loads) == len(workers)


def test_failing_rows_do_not_sink_their_batch(spark, tmp_path):
    out = INF.batch_inference(_images(spark), CountingModel(str(tmp_path), fail_on_dark=True),
                              batch_size=8).collect()
    failed = {r.origin for r in out if r.output is None and r.error and r.error.startswith("ValueError")}
    assert failed == {f"/c/{'train' if k % 2 else 'test'}/{'FAKE' if k % 3 else 'REAL'}/{k}.png"
                      for k in range(24) if k % 6 == 0}
    assert sum(r.output is not None for r in out) == 20


def test_model_that_cannot_load_fails_the_job(spark):
    with pytest.raises(Exception, match="weights not found"):
        INF.batch_inference(_images(spark), BrokenModel()).collect()


def test_batch_size_does_not_change_embeddings(spark):
    images = _images(spark)
    a = {r.origin: np.array(r.embedding) for r in INF.embed_images(images, batch_size=1).collect()}
    b = {r.origin: np.array(r.embedding) for r in INF.embed_images(images, batch_size=16).collect()}
    assert a.keys() == b.keys() and len(a) == 24
    for k in a:
        assert len(a[k]) == 1280 and (a[k] >= 0).all()
        assert np.allclose(a[k], b[k], rtol=1e-5, atol=1e-6)


def test_reject_share_guard_keeps_earlier_output(spark, tmp_path):
    out = f"file://{tmp_path}/features"
    first = FE.extract_features(spark, _images(spark), out, backbone=INF.PooledProjectionBackbone())
    assert first.count() == 24
    with pytest.raises(FE.RejectShareExceeded):
        FE.extract_features(spark, _images(spark), out, backbone=CountingModel(str(tmp_path), fail_on_dark=True),
                            max_reject_share=0.05)
    assert spark.read.parquet(out).count() == 24


def test_resume_embeds_only_missing_images(spark, tmp_path):
    out = f"file://{tmp_path}/features"
    images = _images(spark)
    subset = images.where("image.origin LIKE '/c/train/%'")
    done = FE.extract_features(spark, subset, out).count()
    appended = FE.resume_feature_extraction(spark, images, out).collect()
    assert done == 12 and len(appended) == 12
    assert all("/test/" in r.origin for r in appended)
    assert spark.read.parquet(out).count() == 24
    assert FE.resume_feature_extraction(spark, images, out).count() == 0


def test_identical_content_is_embedded_once(spark, tmp_path):
    images = _images(spark)
    shared = FE.extract_features(spark, images, f"file://{tmp_path}/a", backbone=CountingModel(str(tmp_path)))
    calls = _calls(tmp_path)
    distinct_buffers = len({bytes(r.image.data) for r in images.collect()
                            if r.image.data is not None and len(r.image.data) == 48})
    assert calls == distinct_buffers < 24
    plain = INF.batch_inference(images.dropDuplicates(), CountingModel(str(tmp_path)))
    a = {r.origin: r.embedding for r in shared.collect()}
    b = {r.origin: r.output for r in plain.where("output is not null").collect()}
    assert a == b and len(a) == 24
