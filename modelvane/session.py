"""Spark session utilities and shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

MAX_CONCURRENT_STEPS = 8

# Spark's default size estimate, in bytes, for a relation without statistics.
_UNKNOWN_SIZE = 2**63 - 1

# Larger than any real partition count.
_ANY_PARTITIONS = 2**30

# With `with_concurrent_writers`, a task that writes more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs build wide, multi-stage plans. These settings reduce planning and compilation overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile longer methods, and interpreting them is several times slower than Spark's fallback.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("modelvane").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session_with_conf(
    spark: SparkSession, conf_key: str, conf_value: str
) -> SparkSession:
    """Clone the session and override one config value without affecting concurrent jobs."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level configs cannot be set per session and do not need to be copied.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set(conf_key, conf_value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, accessible to all executors.

    The config is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="modelvane-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory to avoid recomputing reused or iterative results."""
    spark = rows.sparkSession
    get_shared_dir(spark)
    checkpointed_df = rows.checkpoint()
    query_execution = checkpointed_df._jdf.queryExecution()
    if int(str(query_execution.analyzed().stats().sizeInBytes())) <= _UNKNOWN_SIZE:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop, the estimate's digit
    # count doubles on each iteration until planning hangs, so discard inflated estimates.
    return truncate_plan(checkpointed_df)


def truncate_plan(rows: DataFrame) -> DataFrame:
    """Truncate the logical plan so that all consumers reuse its shuffle output instead of recomputing it."""
    spark = rows.sparkSession
    internal_rdd = rows._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, rows._jdf.schema(), False
        ),
        spark,
    )


class ScratchTable:
    """A temporary Parquet copy of `rows`, stored in a new subdirectory of the shared directory."""

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self._folder = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        rows.write.parquet(self._folder)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)

    def remove(self) -> None:
        """Delete the table's directory. Call this only when its rows are no longer needed."""
        fs, path = resolve_hadoop_path(self.rows.sparkSession, self._folder)
        fs.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `uri`. Hadoop supports every store that Spark can read."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def with_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary after `rows` without shuffling or merging partitions.

    Spark fuses a chain of projections into one method, and the JVM does not JIT-compile very long methods.
    """
    return rows.coalesce(_ANY_PARTITIONS)


def with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Enable concurrent output writers, so tasks with few output partitions keep a file open for each and skip the sort.

    Spark supports this only as a session-level config, so `rows` is rebound to a cloned session.
    """
    spark = rows.sparkSession
    view_name = f"unsorted_{uuid.uuid4().hex}"
    session = clone_session_with_conf(
        spark,
        MAX_OPEN_FILES_CONF,
        spark.conf.get(MAX_OPEN_FILES_CONF, str(MAX_OPEN_FILES)),
    )
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
