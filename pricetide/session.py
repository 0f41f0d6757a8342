"""Spark session setup and storage for intermediate results that tolerates executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat the same plans. A shared class loader and larger codegen cache avoid recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}
# Without this, a cached DataFrame retains even tiny shuffle partitions, and each is written as a separate file.
_COALESCE_CACHED_PARTITIONS = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("pricetide").config(
        map={**SETTINGS, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession) -> str:
    """A path that nothing has used yet, inside the shared folder named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pricetide-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/pricetide-{uuid.uuid4().hex}"


def materialized(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, so all downstream reads see the same rows."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently to make use of idle cores.

    Results are returned in input order. If a job fails, its exception is raised after the other jobs finish.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_COALESCE_CACHED_PARTITIONS)
    conf.set(_COALESCE_CACHED_PARTITIONS, "true")
    try:
        rows.persist()
    finally:
        conf.set(_COALESCE_CACHED_PARTITIONS, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()
