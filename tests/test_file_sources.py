"""File sources on made-up folder trees: scans, tolerant scan, ingestion and packing."""

from __future__ import annotations

import os
import struct
import zlib

import pytest

from pixelsieve.plans import ingest as ING


def png(w, h, channels, pixels):
    """Encode 8-bit pixels (R,G,B(,A) or grey) as a minimal PNG."""
    ctype = {1: 0, 3: 2, 4: 6}[channels]
    raw = b"".join(b"\x00" + bytes(pixels[y * w * channels:(y + 1) * w * channels]) for y in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


# Made-up corpus for the test: odd names, hidden, empty and junk files, deeper folders.
FILES = {
    "b-1/train/FAKE/rgb.png": png(1, 1, 3, [10, 20, 30]),
    "b-1/train/FAKE/alpha.jpg": png(1, 1, 4, [10, 20, 30, 40]),
    "b-1/train/REAL/grey.png": png(1, 1, 1, [77]),
    "b-1/train/REAL/img%20a copy.png": png(2, 1, 3, [1, 2, 3, 4, 5, 6]),
    "b-1/test/FAKE/фото_1_ñ.png": png(1, 1, 3, [200, 100, 0]),
    "b-1/test/FAKE/junk.jpg": b"not an image" * 4,
    "b-1/test/FAKE/_hidden.png": png(1, 1, 3, [1, 1, 1]),
    "b-1/test/FAKE/empty.png": b"",
    "b-1/test/FAKE/deeper/x.png": png(1, 1, 3, [9, 9, 9]),
    "b-1/val/REAL/v.png": png(1, 1, 3, [5, 5, 5]),
}


@pytest.fixture()
def tree(tmp_path):
    for rel, data in FILES.items():
        path = tmp_path / "corpus" / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    return str(tmp_path / "corpus")


def test_scan_reads_direct_children_and_skips_missing_folders(spark, tree):
    folders = ING.class_folders([f"{tree}/b-1"])
    rows = {r.origin: r for r in ING.image_scan(spark, folders).collect()}
    assert set(rows) == {f"{tree}/b-1/{p}" for p in (
        "train/FAKE/rgb.png", "train/FAKE/alpha.jpg", "train/REAL/grey.png", "train/REAL/img%20a copy.png",
        "test/FAKE/фото_1_ñ.png", "test/FAKE/junk.jpg")}
    rgb = rows[f"{tree}/b-1/train/FAKE/rgb.png"]
    assert (rgb.height, rgb.width, rgb.n_channels, rgb.mode, bytes(rgb.data)) == (1, 1, 3, 16, bytes([30, 20, 10]))
    alpha = rows[f"{tree}/b-1/train/FAKE/alpha.jpg"]
    assert (alpha.n_channels, alpha.mode, bytes(alpha.data)) == (4, 24, bytes([30, 20, 10, 40]))
    grey = rows[f"{tree}/b-1/train/REAL/grey.png"]
    assert (grey.n_channels, grey.mode, bytes(grey.data)) == (1, 0, bytes([77]))
    junk = rows[f"{tree}/b-1/test/FAKE/junk.jpg"]
    assert (junk.height, junk.width, junk.n_channels, junk.mode, bytes(junk.data)) == (-1, -1, -1, -1, b"")


def test_scan_of_only_missing_folders_is_empty(spark, tree):
    assert ING.image_scan(spark, [f"{tree}/nowhere/train/FAKE"]).count() == 0


def test_relocated_origins(spark, tree):
    rows = ING.image_scan(spark, [f"{tree}/b-1/train/REAL"], from_root=tree,
                          to_root="hdfs://store.invalid:8020/up").collect()
    assert sorted(r.origin for r in rows) == ["hdfs://store.invalid:8020/up/b-1/train/REAL/grey.png",
                                              "hdfs://store.invalid:8020/up/b-1/train/REAL/img%20a copy.png"]


def test_ingest_labels_and_writes(spark, tree, tmp_path):
    out = f"file://{tmp_path}/ingested"
    rows = {r.origin.rsplit("/corpus/", 1)[1]: r for r in ING.ingest_images(spark, tree, out).collect()}
    assert set(rows) == {p for p, d in FILES.items() if d and not os.path.basename(p).startswith("_")}
    assert (rows["b-1/val/REAL/v.png"].split, rows["b-1/val/REAL/v.png"].label) == ("test", 0)
    assert (rows["b-1/train/FAKE/rgb.png"].split, rows["b-1/train/FAKE/rgb.png"].label) == ("train", 1)
    folders = sorted(n for n in os.listdir(f"{tmp_path}/ingested") if n.startswith("split="))
    assert folders == ["split=test", "split=train"]
    report = spark.read.parquet(f"{out}_report").collect()
    assert sum(r.n_rows for r in report) == len(rows)


def test_metrics_read_back_with_declared_schema(spark, tmp_path):
    from pixelsieve import schemas
    from pixelsieve.sources.tables import read_metrics
    row = [("random_forest", 0.9, 0.9, 0.9, 0.9, 9, 9, 1, 1, 80, 20)]
    spark.createDataFrame(row, schemas.METRICS).write.parquet(f"file://{tmp_path}/m")
    back = read_metrics(spark, f"file://{tmp_path}/m")
    assert back.schema == schemas.METRICS and back.collect()[0].test_samples == 20


def test_scan_takes_folder_names_literally(spark, tmp_path):
    # Made-up folders for the test: one name holds glob characters, one folder is missing.
    for rel in ("b{1}/train/FAKE/a.png", "b-2/train/FAKE/b.png"):
        path = tmp_path / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(png(1, 1, 3, [1, 2, 3]))
    folders = [f"{tmp_path}/b{{1}}/train/FAKE", f"{tmp_path}/b-2/train/FAKE", f"{tmp_path}/b-3/train/FAKE"]
    rows = sorted(r.origin.rsplit("/", 4)[1] for r in ING.image_scan(spark, folders).collect())
    assert rows == ["b-2", "b{1}"]
    plain = sorted(r.origin.rsplit("/", 4)[1] for r in ING.image_scan(spark, folders[1:]).collect())
    assert plain == ["b-2"]
