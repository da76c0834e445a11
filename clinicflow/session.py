"""Spark session helpers.

Library operators never create sessions; these helpers are for command-line runs and tests, and for the few
jobs that need a shared folder to write results or cut lineage.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "clinicflow.output.dir"
LOCAL_SHARED_CONF = "clinicflow.shared.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "clinicflow") -> SparkSession:
    """A session tuned for these jobs: adaptive execution with partition coalescing and skew-join splitting,
    UTC session clock, and no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session, as a cluster names it. Only when it is unset (local runs
    and tests) a fresh local folder is created once and recorded under ``clinicflow.shared.dir``, so later
    calls agree; ``spark.checkpoint.dir`` itself cannot be changed once the session runs."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_SHARED_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="clinicflow-")
        spark.conf.set(LOCAL_SHARED_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a writing job: ``clinicflow.output.dir`` if set, else under the shared
    folder. Each run takes a fresh subfolder, so a job never overwrites a table that it is reading."""
    root = spark.conf.get(OUTPUT_CONF, None) or os.path.join(shared_dir(spark), "tables")
    return os.path.join(root, job, uuid.uuid4().hex)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The path by which any program reaches a folder of a local or mounted disk; None for folders in other stores."""
    if not re.match(r"[A-Za-z][\w+.-]*:", path):
        path = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").rstrip("/") + os.path.abspath(path)
    return re.sub(r"^file:(//[^/]*)?", "", path) if path.startswith("file:") else None


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of finished queries. Spark does so once the driver's JVM has collected their
    plans, which may otherwise take as long as the next queries need to fill the disk."""
    spark.sparkContext._jvm.System.gc()
