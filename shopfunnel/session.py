"""Session helpers: a sensible local session and the shared working folder."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
#: Setting that keeps the state of live reports on disk instead of in the executors' heap.
STATE_STORE = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def local_session(app_name: str = "shopfunnel", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests: UTC, ANSI, AQE on, no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(*STATE_STORE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage: executors would each write to a
    machine-local folder, and later reads would miss their files. Only a session on one machine
    may leave it unset; a fresh folder is created and set then.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # getCheckpointDir returns a per-application sub-folder of the configured root.
        return root
    conf_root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if conf_root:
        spark.sparkContext.setCheckpointDir(conf_root)
        return spark.sparkContext.getCheckpointDir() or conf_root
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError(f"{CHECKPOINT_DIR_KEY} must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="shopfunnel-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's outputs."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, as a table in the shared folder that is removed when the program ends.

    Later steps read the table, so neither several uses nor a lost executor repeat the work
    before it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    atexit.register(remove_folder, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, rows: int, *keys: str, task_rows: int = 50_000) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt out by ``keys`` over tasks of about ``task_rows`` each.

    The number of tasks grows with the rows, so that each task can sort its part in memory. Spark
    does not merge tasks of a given number, as it does with those that shuffle few bytes.
    """
    return df.repartition(max(1, -(-rows // task_rows)), *keys)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder made by ``new_work_dir``, if the session is still there."""
    context = spark.sparkContext
    if context._jsc is not None:
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
