"""Spark session helpers and the session configuration that the library reads."""

import tempfile
import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.daypart.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20

# Building a broadcast uses several times its size in memory, and a job may hold multiple broadcasts.
_HEAP_TO_BROADCAST_RATIO = 16


def start_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for these jobs. The library itself works with any session."""
    builder = SparkSession.builder.appName("daypart").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Long-running jobs checkpoint on every run, so let Spark clean up unreferenced checkpoints.
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # The default, INT96, has no statistics for predicate pushdown on timestamps.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Avoid spawning new Python workers and recompiling plans every time a stream starts.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(conf_overrides or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus ``conf_overrides``, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf_overrides}.items():
        if inherited_conf.get(key) != value:
            # Spark rejects changes to application-level configs, which all sessions share anyway.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Fall back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daypart-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss.

    Upstream shuffle files are cleaned up immediately. Spark would otherwise keep them on disk until its next
    garbage collection.
    """
    shared_dir = get_shared_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    checkpointed_df = df.checkpoint()
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    Prefer this to ``checkpoint_to_shared_dir`` for large results, which benefit from compression and column pruning.
    """
    path = new_work_dir(df.sparkSession, prefix)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit. Always false if auto broadcast is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    default_limit = min(DEFAULT_BROADCAST_LIMIT, heap_bytes // _HEAP_TO_BROADCAST_RATIO)
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(default_limit))
    )
