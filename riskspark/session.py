"""Session helpers: building a session and finding the shared work folder.

Jobs that cut lineage (iterative clustering) or write tables put their files
under the folder named by ``spark.checkpoint.dir``, which a cluster points at
shared storage. A job never invents a machine-local folder on a cluster: when
the setting is missing outside local mode it stops with a clear error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.riskspark.outputDir"


def build_session(master: str = "local[*]", app_name: str = "riskspark", **conf) -> SparkSession:
    """A session with the settings the jobs are tuned for; extra settings win."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (one entry per customer, or per day and customer) can
        # outgrow executor memory; RocksDB keeps it on local disk with
        # incremental changelog checkpoints.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint``.

    Reads ``spark.checkpoint.dir`` (or a folder already given to the context).
    Only a local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage so that "
                "iterative jobs and written tables survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="riskspark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# Bumped whenever the layout or meaning of written tables changes, so state
# written by an older release is never taken up as if it were current.
TABLE_FORMAT = "v3"


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and restart state the jobs write.

    ``spark.riskspark.outputDir`` when set; else ``riskspark-tables/<format>``
    under the configured ``spark.checkpoint.dir`` (the stable base folder, not
    the per-application subfolder Spark adds, so restarts in a new application
    find their ledgers and checkpoints); in local mode without either, under
    the session's temporary checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not base:
        base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/riskspark-tables/{TABLE_FORMAT}"


def source_key(data_dir: str) -> str:
    """A short stable key for an input folder, so state kept for one source never mixes with another's."""
    import hashlib

    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the checkpoint folder for one run's files."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def table_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *[p.strip("/") for p in parts]])


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Subfolders of ``path`` whose write ended well, sorted; none if ``path`` is missing."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [x.getPath().getName() for x in fs.listStatus(hadoop_path) if x.isDirectory()]
    return [f"{path}/{name}" for name in sorted(names) if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's filesystem so any scheme works."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
