"""Session helpers: where jobs may write, and sensible defaults for tests.

Jobs that materialise tables (curated data, quarantine rows, models, streaming
checkpoints) write under the shared folder named by ``spark.checkpoint.dir``.
On a cluster that folder must be set by the operator and be visible to every
executor; on a local master a private temporary folder is created when it is
missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_APP_FOLDER = "lodgelens"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, creating one locally if unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect: the server owns the checkpoint folder
        context = None
    if not path and context is not None:
        path = context.getCheckpointDir()
    if not path:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="lodgelens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for this library's tables."""
    return "/".join([shared_dir(spark), _APP_FOLDER, *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job that writes a table."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def local_test_session(
    app_name: str = "lodgelens-tests", cores: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A local session configured like the library expects (used by tests and examples)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark
