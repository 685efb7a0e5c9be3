"""The ONNX adapter runs an exported network through onnxruntime on the executors."""

from __future__ import annotations

import numpy as np
import pytest

from pixelsieve.operators import inference as INF
from pixelsieve.schemas import SCANNED_IMAGES

ort = pytest.importorskip("onnxruntime")


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _field(number: int, payload) -> bytes:
    if isinstance(payload, int):
        return _varint(number << 3) + _varint(payload)
    data = payload.encode() if isinstance(payload, str) else payload
    return _varint((number << 3) | 2) + _varint(len(data)) + data


def _tensor_value(name: str, dims: list) -> bytes:
    shape = b"".join(_field(1, _field(2, d) if isinstance(d, str) else _field(1, d)) for d in dims)
    tensor_type = _field(1, 1) + _field(2, shape)
    return _field(1, name) + _field(2, _field(1, tensor_type))


def pooling_model() -> bytes:
    """A made-up two-node network: global average pooling, then flatten to [n, 3]."""
    pool = _field(1, "x") + _field(2, "p") + _field(3, "pool") + _field(4, "GlobalAveragePool")
    axis = _field(1, "axis") + _field(3, 1) + _field(20, 2)
    flat = _field(1, "p") + _field(2, "y") + _field(3, "flat") + _field(4, "Flatten") + _field(5, axis)
    graph = (_field(1, pool) + _field(1, flat) + _field(2, "g")
             + _field(11, _tensor_value("x", ["n", 3, 224, 224])) + _field(12, _tensor_value("y", ["n", 3])))
    return _field(1, 8) + _field(7, graph) + _field(8, _field(1, "") + _field(2, 13))


def test_onnx_backbone_matches_numpy(spark, tmp_path):
    path = tmp_path / "pool.onnx"
    path.write_bytes(pooling_model())
    backbone = INF.OnnxBackbone(str(path), dim=3)
    # Made-up images for the test.
    rows = [((f"/c/test/FAKE/{k}.png", 2, 3, 3, 16, bytes((k * 40 + i) % 256 for i in range(18))),)
            for k in range(5)]
    images = spark.createDataFrame(rows, SCANNED_IMAGES)
    got = {r.origin: np.array(r.output) for r in
           INF.batch_inference(images, backbone, output_dim=3).collect()}
    prep = INF.ImagePreprocess()
    for (o, h, w, c, m, d), in rows:
        stack = np.frombuffer(d, np.uint8).reshape(1, h, w, c)
        want = prep(stack).mean(axis=(2, 3))[0]
        assert np.allclose(got[o], want, rtol=1e-4, atol=1e-4)
