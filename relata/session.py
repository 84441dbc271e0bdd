"""Session defaults and the shared work folder.

Jobs that write intermediate or final tables place them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage on a cluster).  A
local session without that setting gets a fresh temporary folder; a cluster
session without it is refused, since a machine-local folder is not visible to
other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution (coalescing and skew-join
#: splitting at runtime), UTC session time and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "relata") -> SparkSession:
    """Build (or return) a local session with the library's defaults."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset.

    The setting is read from the session first; the SparkContext is consulted
    only when the setting is missing (sessions without a local context, such
    as Spark Connect, must set ``spark.checkpoint.dir``).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so that staged tables survive the loss of an executor")
        root = tempfile.mkdtemp(prefix="relata-checkpoint-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/relata/{job}/{run_id}"


def source_key(path: str) -> str:
    """A folder name for what is kept about one source, the same in every run."""
    return hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]
