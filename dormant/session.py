"""Session helpers: a sensible local session and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "dormant", cores: int | str = "*") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    folder of its own, so tests and single-machine runs work out of the box;
    on a cluster an unset folder is an error, since a machine-local path would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="dormant-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession, *parts: str) -> str:
    """A working folder for stage tables, below the shared checkpoint folder.

    One folder per application, so results written by one job of a session
    (for example a trained model version) are reused by the next.
    """
    base = checkpoint_dir(spark).rstrip("/")
    app = spark.sparkContext.applicationId
    return "/".join([base, "dormant-work", app, *[p.strip("/") for p in parts if p]])


def unique_name(prefix: str) -> str:
    """A fresh name for a write-once artefact."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (driver-side metadata call)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def entries(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of what lies directly in a folder, by name (driver-side metadata call)."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in listed)


def source_key(spark: SparkSession, source_dir: str) -> str:
    """A short folder name for a source folder as it is now.

    It changes when a table is replaced or a table's folder gets or loses
    files, so results kept under the name never outlive their sources.
    """
    state = (os.path.normpath(source_dir), entries(spark, source_dir))
    return hashlib.sha1(repr(state).encode()).hexdigest()[:12]
