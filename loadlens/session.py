"""Session helpers: a sensible builder and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "loadlens"


def build_session(master: str | None = None, app_name: str = "loadlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs assume.

    Wall-clock timestamps are kept as TIMESTAMP_NTZ, the session zone is UTC
    so that date arithmetic never shifts a day, AQE re-plans joins and
    coalesces small shuffles at run time, and Arrow carries pandas batches.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and lineage cuts.

    This is ``spark.checkpoint.dir`` as the session names it.  When the
    session has none, a folder under the SQL warehouse is registered as the
    checkpoint folder, so that ``DataFrame.checkpoint()`` works too.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        local = warehouse.startswith(("file:", "/"))
        if local and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share: "
                             f"the warehouse {warehouse} may be local to the driver")
        path = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    return path.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder for this library's tables.

    The session setting ``loadlens.work.dir`` moves it, for example to keep
    one run's tables apart from another's.
    """
    root = spark.conf.get("loadlens.work.dir", None) or f"{shared_dir(spark)}/{WORK_SUBDIR}"
    return "/".join([root.rstrip("/"), *parts])


def new_run_id() -> str:
    """A unique id for one run, used to name its output folders."""
    return uuid.uuid4().hex[:16]
