"""Spark session settings and the shared working folder.

Every job in the library runs on a session built by the caller. ``build_session``
gives the settings the library is tuned for (adaptive execution with skew
splitting, UTC time, no web UI), and ``work_dir`` hands out fresh folders below
the shared checkpoint folder that the cluster names in ``spark.checkpoint.dir``.
Jobs that must cut lineage or keep streaming state write there, never to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on. AQE re-plans joins from runtime sizes and
# splits skewed shuffle partitions (one movie or user may hold a large share
# of all rows); the session time zone pins epoch conversions to UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (the current rating per user and movie) lives in RocksDB
    # on local disk, not on the JVM heap, and commits as changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Remove checkpoint files once the DataFrame that made them is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ratinglens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings.

    ``conf`` entries override the defaults; pass ``spark.checkpoint.dir`` to
    name the shared folder used for checkpoints and streaming state.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class MissingCheckpointDir(RuntimeError):
    """Raised when a job needs the shared checkpoint folder and none is set."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; when the SparkContext already has a
    checkpoint folder, that one is used. A local-mode session without either
    gets a fresh folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # Single-machine session without the setting: every task runs on this
        # machine, so a fresh local folder is shared by all of them.
        root = tempfile.mkdtemp(prefix="run-")
    if not root:
        raise MissingCheckpointDir(
            "spark.checkpoint.dir is not set; jobs that checkpoint or keep "
            "streaming state need a shared folder reachable by every executor")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/ratinglens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan that
    Catalyst would otherwise compute once per branch. A lost executor costs a
    re-read of the checkpoint, not a recomputation from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
