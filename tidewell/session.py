"""Session helpers: table loading and the shared working folder.

Jobs that write side outputs (quarantine rows, reports, cleaned tables,
stream checkpoints) put them below one working root.  The root is the
cluster's shared ``spark.checkpoint.dir``; a session on one machine may leave
that out and gets a folder in its SQL warehouse.  Each run takes a fresh
sub-folder, so concurrent or repeated runs never clobber each other.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidewell", **conf: str) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffles at
    run time; streaming state is kept in RocksDB; timestamps carry no zone, so the session zone is pinned to
    UTC to keep date arithmetic identical everywhere.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (de-duplication ids, open windows) on executor disk, not heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        # Delete checkpoint files of this application once they are unused.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints of this session."""
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        # A folder set on the context (setCheckpointDir) is the next choice.
        ctx_dir = spark.sparkContext.getCheckpointDir()
        if ctx_dir:
            return ctx_dir.rstrip("/")
    if root is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if root is None:
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = warehouse.rstrip("/") + "/_tidewell_work"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a reliable checkpoint folder if it has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(spark) + "/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used inside iterative jobs (graph components, clustering) so that the
    plan does not grow with the number of rounds and a lost executor only
    costs the current round.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_step(df: DataFrame) -> DataFrame:
    """``cut_lineage`` for loops that join what earlier rounds stored.

    A stored table keeps the size that Spark estimated for its plan, and a join
    is estimated at the product of its sides.  Each round would double the
    digits of that number until it fills the driver's memory.  Cached rows have
    the size that they really take, so they are cached until they are stored.
    Unions add up partitions; no more are stored than a shuffle has.
    """
    cached = df.persist(StorageLevel.DISK_ONLY)
    try:
        cached.count()
        return cut_lineage(cached.coalesce(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))))
    finally:
        cached.unpersist()
