"""Spark session settings the engine relies on, and where it keeps its own files."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every feedlens session should carry. Days and buckets are computed in UTC
# independently of the session zone, but timestamps are shown in it, so UTC is pinned.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "feedlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, working tables and streaming checkpoints go below it. Where the setting
    is missing, a session whose tasks all run on this machine (``local[...]``) gets a
    scratch folder; a cluster session fails, because its executors could not see one.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not folder and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="feedlens-"))
    return (folder or context.getCheckpointDir()).rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where the engine's own tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def dataset_key(source_dir: str) -> str:
    """A short stable name for one input address, so outputs of different inputs never mix."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_location(spark: SparkSession, source_dir: str, name: str) -> str:
    """Folder of table ``name`` derived from the dataset at ``source_dir``."""
    return f"{warehouse_root(spark)}/feedlens/{dataset_key(source_dir)}/{name}"


def stream_checkpoint_location(spark: SparkSession, source_dir: str, name: str) -> str:
    """Checkpoint folder of the stream that fills table ``name`` over the dataset at ``source_dir``.

    The table carries a mark that names the folder. Where the warehouse was emptied or
    replaced, a new table so starts from the first row, not after those its predecessor had.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{output_location(spark, source_dir, name)}/_progress")
    files = marks.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(marks):
        files.mkdirs(spark._jvm.org.apache.hadoop.fs.Path(marks, uuid.uuid4().hex))
    mark = min(status.getPath().getName() for status in files.listStatus(marks))
    return f"{checkpoint_root(spark)}/feedlens/{dataset_key(source_dir)}/{name}-{mark}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The address of a folder below the checkpoint folder, not yet made, that no other run uses."""
    return f"{checkpoint_root(spark)}/feedlens-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses.

    This is a reliable ``checkpoint``: the rows are written below the session's checkpoint
    folder and the plan's lineage is cut, so a lost executor never forces the source scan
    to be redone.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
