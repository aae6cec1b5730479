"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tidewater", **conf: str) -> SparkSession:
    """Create or reuse a session with settings suited to this pipeline.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and skew-join handling splits oversized shuffle partitions.  The
    session time zone is pinned to UTC so that timestamps print consistently;
    the library itself never depends on it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def footer_session(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` that takes counts, and extremes of numbers and dates, from the footers of Parquet files.

    Spark has this only in its newer file reader, which this session alone uses.  Its
    tables can't be joined with those of another session.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.sources.useV1SourceList", "avro,csv,json,kafka,orc,text")
    own.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return own


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Stream checkpoints, stored tables written by the queries and lineage cuts
    all live below it, so that any executor (and a restarted driver) can reach
    them.  It is read from the session; callers that run without a cluster
    setting must set ``spark.checkpoint.dir`` themselves.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get())
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a private
        # temporary folder is as shared as it gets.
        local = tempfile.mkdtemp(prefix="tidewater-")
        spark.sparkContext.setCheckpointDir(local)
        return str(spark.sparkContext._jsc.sc().getCheckpointDir().get())
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/tidewater/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, folder: str) -> str:
    """The folder that keeps ``name`` for one input folder between runs and sessions.

    It lies in the folder that ``spark.checkpoint.dir`` names, not in the part of
    it that Spark sets aside for one application.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{shared.rstrip('/')}/tidewater/{name}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"
