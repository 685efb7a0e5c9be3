"""Session and shared-folder helpers.

Jobs that write intermediate tables, models or streaming checkpoints put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never
under a machine-local temporary folder. Only a local-mode session without that
setting gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "pixelsieve", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a local-mode session gets a fresh private
    folder, registered as its checkpoint folder; a cluster session must name
    one, because a machine-local folder is invisible to other executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="pixelsieve-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique location under the shared folder for one job's output."""
    leaf = "-".join([*parts, uuid.uuid4().hex[:12]]) if parts else uuid.uuid4().hex
    root = checkpoint_root(spark)
    return f"{root}/pixelsieve/{leaf}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/ML checkpointing has a folder, returning it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def local_path(uri: str) -> str:
    """Filesystem path of a ``file:`` URI or a plain path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, wherever the driver runs.

    The package is zipped once per application and handed to Spark with
    ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="pixelsieve-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "pixelsieve"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="pixelsieve")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
