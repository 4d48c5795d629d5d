"""Spark session setup and helpers for scratch storage, local DataFrames and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wheelsdown.sources.files import resolve_hadoop_path

MAX_CONCURRENT_JOBS = 9

_released_folder: ContextVar[str | None] = ContextVar("released_folder", default=None)


def create_session_builder(app_name: str = "wheelsdown") -> SparkSession.Builder:
    """Return a builder with the recommended config, leaving master and memory to the launcher."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Capturing the Python call site of each column costs more than planning the query.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Compile generated code once per JVM instead of once per job and stream.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wheelsdown-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return (
        f"{_released_folder.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created in this context under one folder that is deleted on exit.

    Data that must outlive the context has to be written to a path chosen before entering it.
    """
    folder = make_scratch_path(spark, "job")
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    token = _released_folder.set(folder)
    try:
        yield
    finally:
        _released_folder.reset(token)
        fs.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so it survives executor loss, preserving its partitioning."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str, partition_by: str | None = None) -> DataFrame:
    """Stage ``df`` as Parquet. Prefer this to ``checkpoint`` when later reads can be pruned."""
    return materialise_to_parquet(
        df, make_scratch_path(df.sparkSession, prefix), partition_by
    )


def materialise_to_parquet(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, max_tasks: int | None = None) -> DataFrame:
    """Repartition a scan across cores for costly per-row work, only if it has few partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, max_tasks or num_cores)
    return (
        df.repartition(num_tasks) if 2 * df.rdd.getNumPartitions() <= num_tasks else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to bypass Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Call ``func`` on each item in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_properties(spark, func), item)
            for item in items
        ]
        return [future.result() for future in futures]


def inherit_job_properties(spark: SparkSession, func: Callable) -> Callable:
    """Wrap ``func`` to run in another thread with this thread's job group and scheduler pool."""
    return inheritable_thread_target(spark)(func)
