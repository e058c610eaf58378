"""Session settings and shared-folder helpers.

The settings below are the ones every job in the library is tuned for:
adaptive query execution (runtime join selection, partition coalescing and
skew-join splitting), UTC as the session time zone (all tables store UTC
instants and all windows are aligned to UTC), and Arrow for the Python
paths.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams must not silently drop rows a stateful operator still needs.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Keyed streaming state (running totals, station monitor) can outgrow the
    # JVM heap; RocksDB keeps it on local disk, checkpointed to the shared folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only state changes per micro-batch instead of full snapshots.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "rivulet", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOT_KEY = "spark.rivulet.localCheckpointRoot"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stream outputs and lineage cuts all live below
    it, so they survive the loss of any executor.  On a cluster the setting
    is required.  In local mode (one machine, as in tests) a private
    temporary folder is created and used when the setting is absent.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, object store) before running streaming jobs")
        root = tempfile.mkdtemp(prefix="rivulet-checkpoints-")
        spark.conf.set(_LOCAL_ROOT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/rivulet/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``rivulet`` importable in the session's Python workers.

    Operators that run Python on executors (pandas UDFs, grouped state)
    call this; it zips the package once per session and adds it with
    ``addPyFile``, which is what ``spark-submit --py-files`` does.
    Installing the package on every node makes it unnecessary.
    """
    import os
    import zipfile

    import rivulet

    flag = "spark.rivulet.packageShipped"
    if spark.conf.get(flag, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(rivulet.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="rivulet-pyfiles-"), "rivulet.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(flag, "true")
