"""Session-level helpers: table loading, shared scratch space."""

from __future__ import annotations

import contextlib
import os
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``.

    A missing table raises instead of yielding an empty frame, so a job never
    reports a count over data it could not find.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(f"input table {name!r} not found at {path}")
    return spark.read.parquet(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session that leaves it unset gets a private folder; executors of a
    cluster could not share one, so there the setting is required.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="tablecraft-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """``settings`` hold for the enclosed lines; afterwards the session has those of before."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique path below the shared checkpoint folder for one run (not created)."""
    return f"{checkpoint_dir(spark)}/tablecraft-{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
