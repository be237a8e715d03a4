"""Spark session helpers: the shared work folder and a default session."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that store tables, checkpoints or reports without an explicit path
    put them here, so every executor sees them and they survive the loss of
    any one machine. On a cluster a missing setting is an error. A local
    session has one machine only, so its SQL warehouse folder does as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which ``job`` keeps its outputs for the tables under ``source``.

    It is the same at every call, so a rerun finds and replaces earlier outputs,
    and tables from another folder never mix with them.
    """
    return f"{work_root(spark)}/daytally/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/daytally/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def build_session(app_name: str = "daytally", master: str | None = None, work: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions. The UI stays off for batch runs.
    ``work`` is the shared folder for the jobs' outputs (``spark.checkpoint.dir``);
    it can't be changed once the session runs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if work:
        builder = builder.config("spark.checkpoint.dir", work)
    return builder.getOrCreate()
