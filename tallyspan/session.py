"""SparkSession setup and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative operators reuse more plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming and caching clone the session. With artifact isolation, each clone would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every AQE plan update generates an explain string for the Spark UI, even though the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "tallyspan", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master is set by ``conf`` or by spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_CONF, **(conf or {})})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def unless_configured(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL config defaults for the duration of a ``with`` block, skipping keys already set on the session."""
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, making sure that checkpoints can be taken.

    Only a local session may go without the setting: a temporary folder on one machine is of no use to
    executors on others.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyspan-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
