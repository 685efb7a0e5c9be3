"""Batch inference on executors with a caller-supplied model.

A *model* is a small picklable object with a stable ``key`` and a ``load()``
that returns a function from ``float32[n, 3, h, w]`` to ``float32[n, d]``.
The function is loaded at most once per Python worker (workers are reused
across tasks) and applied to sub-batches inside one ``mapInArrow`` stage that
also decodes, converts, resizes and normalises the pixels, so the large
tensors never become Spark rows. Invalid images and failing rows get an
error instead of an output, and their neighbours are unaffected; a model
that cannot load fails the job rather than silently emptying it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelsieve.functions import tensors
from pixelsieve.functions.images import image_reject_reason, is_image_shaped
from pixelsieve.operators.pixels import binary_parts, shape_groups, stack_rows
from pixelsieve.session import ship_package

EMBEDDING_DIM = 1280
_LOADED: dict[str, Callable[[np.ndarray], np.ndarray]] = {}


def loaded_model(model) -> Callable[[np.ndarray], np.ndarray]:
    """The model's function, loaded once per worker process."""
    fn = _LOADED.get(model.key)
    if fn is None:
        fn = model.load()
        _LOADED[model.key] = fn
    return fn


@dataclass(frozen=True)
class PooledProjectionBackbone:
    """A frozen, weight-free feature extractor with a fixed output size.

    Average-pools each channel of the normalised 224×224 input onto a
    ``grid``×``grid`` lattice and maps the pooled values through a fixed
    seeded Gaussian projection and a ReLU. It stands in for a pretrained
    network where none is available: deterministic, batch-size independent
    and non-negative like pooled CNN activations.
    """
    dim: int = EMBEDDING_DIM
    grid: int = 7
    seed: int = 20240101

    @property
    def key(self) -> str:
        return f"pooled-projection-{self.dim}-{self.grid}-{self.seed}"

    def load(self):
        inputs = 3 * self.grid * self.grid
        weights = (np.random.default_rng(self.seed).standard_normal((inputs, self.dim))
                   / np.sqrt(inputs)).astype(np.float32)
        g = self.grid

        def run(x: np.ndarray) -> np.ndarray:
            n, c, h, w = x.shape
            pooled = x.reshape(n, c, g, h // g, g, w // g).mean(axis=(3, 5)).reshape(n, -1)
            return np.maximum(pooled.astype(np.float32) @ weights, 0.0)
        return run


@dataclass(frozen=True)
class OnnxBackbone:
    """A user's exported network (for example MobileNetV2 without its classifier).

    ``path`` is a file readable on every executor (a shared folder, or a file
    added with ``SparkContext.addFile`` and named by its base name).
    """
    path: str
    input_name: str | None = None
    output_name: str | None = None
    threads: int = 1
    dim: int | None = None

    @property
    def key(self) -> str:
        return f"onnx:{self.path}:{self.output_name}"

    def load(self):
        import onnxruntime as ort
        from pyspark import SparkFiles

        path = self.path if os.path.exists(self.path) else SparkFiles.get(os.path.basename(self.path))
        opts = ort.SessionOptions()
        opts.intra_op_num_threads = self.threads
        session = ort.InferenceSession(path, sess_options=opts, providers=["CPUExecutionProvider"])
        inp = self.input_name or session.get_inputs()[0].name
        out = self.output_name or session.get_outputs()[0].name

        def run(x: np.ndarray) -> np.ndarray:
            y = session.run([out], {inp: x.astype(np.float32)})[0]
            return y.reshape(len(x), -1).astype(np.float32)
        return run


@dataclass(frozen=True)
class JoinedBackbones:
    """Several networks applied to the same preprocessed images, their outputs end to end.

    An image that one of them fails on fails for all, so every network sees the same images.
    """
    parts: tuple

    @property
    def key(self) -> str:
        return "+".join(part.key for part in self.parts)

    @property
    def dim(self) -> int:
        return sum(part.dim for part in self.parts)

    def load(self):
        networks = [part.load() for part in self.parts]
        return lambda x: np.concatenate([run(x) for run in networks], axis=1)


@dataclass(frozen=True)
class ImagePreprocess:
    """Image to network input: true RGB, resize and centre crop, ImageNet normalisation."""
    short_side: int = tensors.RESIZE_SHORT_SIDE
    crop: int = tensors.CROP_SIZE
    mean: tuple = tensors.IMAGENET_MEAN
    std: tuple = tensors.IMAGENET_STD
    order: str = "rgb"

    def __call__(self, stack: np.ndarray) -> np.ndarray:
        planar = tensors.resize_crop_planar(tensors.to_rgb(stack, self.order), self.short_side, self.crop)
        return tensors.normalize_planar(planar, self.mean, self.std)


def _error_text(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def _infer(fn, preprocess, stack: np.ndarray, batch_size: int, dim: int | None):
    """Outputs and errors for a stack of equally shaped images, retrying failed sub-batches per row."""
    n = len(stack)
    outputs: list[np.ndarray | None] = [None] * n
    errors: list[str | None] = [None] * n
    for start in range(0, n, batch_size):
        part = stack[start:start + batch_size]
        try:
            y = np.asarray(fn(preprocess(part)), dtype=np.float32).reshape(len(part), -1)
            if dim is not None and y.shape[1] != dim:
                raise ValueError(f"model returned {y.shape[1]} values, expected {dim}")
            if not np.all(np.isfinite(y)):
                raise FloatingPointError("non-finite output")
            for k in range(len(part)):
                outputs[start + k] = y[k]
        except Exception:
            for k in range(len(part)):
                try:
                    y = np.asarray(fn(preprocess(part[k:k + 1])), dtype=np.float32).reshape(-1)
                    if dim is not None and y.shape[0] != dim:
                        raise ValueError(f"model returned {y.shape[0]} values, expected {dim}")
                    if not np.all(np.isfinite(y)):
                        raise FloatingPointError("non-finite output")
                    outputs[start + k] = y
                except Exception as exc:
                    errors[start + k] = _error_text(exc)
    return outputs, errors


def _list_array(outputs: list) -> pa.Array:
    """A float list array from per-row vectors, NULL where a row has none."""
    lengths = np.array([0 if o is None else len(o) for o in outputs], dtype=np.int32)
    offsets = np.zeros(len(outputs) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    present = [o for o in outputs if o is not None]
    values = np.concatenate(present).astype(np.float32) if present else np.zeros(0, np.float32)
    mask = pa.array([o is None for o in outputs], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=mask)


INFERENCE_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("output", T.ArrayType(T.FloatType())),
    T.StructField("error", T.StringType()),
])


def batch_inference(images: DataFrame, model, preprocess=ImagePreprocess(), batch_size: int = 32,
                    output_dim: int | None = None, rows_per_batch: int = 256) -> DataFrame:
    """Apply ``model`` to every image row: (origin, output, error), one row per input row.

    Validation runs in the JVM first; invalid rows carry their reject reason
    as the error and never reach the model.
    """
    ship_package(images.sparkSession)
    i = F.col("image")
    reason = F.coalesce(image_reject_reason(),
                        F.when(~i["nChannels"].isin(1, 3, 4), F.lit("unsupported_channels")),
                        F.when((i["height"] <= 0) | (i["width"] <= 0), F.lit("bad_dimensions")))
    flat = images.select(i["origin"].alias("origin"), i["height"].alias("height"),
                         i["width"].alias("width"), i["nChannels"].alias("n_channels"),
                         F.when(reason.isNull(), i["data"]).alias("data"), reason.alias("reason"))
    arrow_schema = pa.schema([pa.field("origin", pa.string()), pa.field("output", pa.list_(pa.float32())),
                              pa.field("error", pa.string())])

    def run(batches):
        fn = loaded_model(model)
        for big in batches:
            for start in range(0, big.num_rows, rows_per_batch):
                batch = big.slice(start, rows_per_batch)
                n = batch.num_rows
                reasons = batch.column("reason").to_pylist()
                outputs: list = [None] * n
                errors: list = list(reasons)
                ok = np.array([r is None for r in reasons], dtype=bool)
                if ok.any():
                    h = batch.column("height").to_numpy(zero_copy_only=False)
                    w = batch.column("width").to_numpy(zero_copy_only=False)
                    c = batch.column("n_channels").to_numpy(zero_copy_only=False)
                    offsets, values = binary_parts(batch.column("data").fill_null(b""))
                    idx = np.nonzero(ok)[0]
                    for gh, gw, gc, rows in shape_groups(h[idx].astype(np.int64), w[idx].astype(np.int64),
                                                         c[idx].astype(np.int64)):
                        members = idx[rows]
                        stack = stack_rows(offsets, values, members, gh * gw * gc).reshape(-1, gh, gw, gc)
                        outs, errs = _infer(fn, preprocess, stack, batch_size, output_dim)
                        for m, o, e in zip(members, outs, errs):
                            outputs[m], errors[m] = o, e
                out_arr = _list_array(outputs)
                yield pa.RecordBatch.from_arrays([batch.column("origin"), out_arr, pa.array(errors, pa.string())],
                                                 schema=arrow_schema)

    return flat.mapInArrow(run, INFERENCE_SCHEMA)


def embed_images(images: DataFrame, backbone=PooledProjectionBackbone(), batch_size: int = 32) -> DataFrame:
    """(origin, embedding) for each valid image; a row the network fails on has a NULL embedding."""
    valid = images.where(is_image_shaped())
    out = batch_inference(valid, backbone, batch_size=batch_size, output_dim=getattr(backbone, "dim", None))
    return out.select("origin", F.col("output").alias("embedding"))
