"""Spark session settings and the shared work folder.

Every job in the library runs on an ordinary ``SparkSession``. Adaptive query
execution is left on so Spark can coalesce small shuffles, turn joins with a
small materialised side into broadcast joins, and split skewed join
partitions at run time.

Jobs that cut lineage or stage intermediate results write under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be on
shared storage; the library only falls back to a private temporary folder when
the session runs in local mode and the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming jobs keep state for every key (no watermark drops late rows),
    # so state lives in RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "lodestar",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_fallback_roots: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and staged results, read from the session.

    Uses ``spark.checkpoint.dir`` when the cluster sets it. Only a local-mode
    session without that setting gets a private temporary folder, which is then
    also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    key = id(sc)
    if key not in _fallback_roots:
        _fallback_roots[key] = tempfile.mkdtemp(prefix="lodestar-")
        sc.setCheckpointDir(_fallback_roots[key])
    return _fallback_roots[key]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable location under the shared folder, e.g. for a job's output."""
    return "/".join([shared_root(spark), "lodestar", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the shared folder."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}") if parts \
        else work_path(spark, uuid.uuid4().hex[:12])
