"""Spark session settings and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or side tables put
them under the folder the cluster names in ``spark.checkpoint.dir``. That
setting is read from the session; a folder is created here only when it is
unset and Spark runs in local mode (tests, a laptop), never on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for event time, ANSI casts, AQE for runtime
# re-planning and skew splitting, RocksDB for streaming state.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sensorkit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
            "checkpoints and intermediate tables")
    folder = tempfile.mkdtemp(prefix="sensorkit-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark)
    # the checkpoint dir of a SparkContext gets a per-application subfolder;
    # the configured root is what other jobs and restarts can find again
    root = spark.conf.get("spark.checkpoint.dir", None) or base
    return os.path.join(str(root).rstrip("/"), "sensorkit", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Steps that run Python in tasks (pandas functions, keyed state, sink
    clients) refer to its classes. The package is zipped once per Spark
    application into the shared folder and added with ``addPyFile``, which
    distributes it to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = work_path(spark, "pyfiles") + ".zip"
    if "://" in target and not target.startswith("file:"):
        # a remote shared folder: the zip only has to be readable by the
        # driver, which uploads it to the executors itself
        target = os.path.join(tempfile.mkdtemp(prefix="sensorkit-pyfiles-"), "sensorkit.zip")
    target = target.removeprefix("file:")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
