"""Spark session setup, shared storage for intermediate results, and concurrent job execution."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Prefer a shuffled hash join to sort-merge when every partition of one side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A run has hundreds of stages, repeated in every micro-batch, so cache their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; the jobs also run in any other session."""
    builder = SparkSession.builder.appName("playmart").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Estimate a partition count where AQE cannot coalesce, capped at the shuffle partitions."""
    return max(
        1, min(math.ceil(total_size / partition_size), get_shuffle_partitions(spark))
    )


def planned_bytes(rows: DataFrame) -> int:
    """Return the optimizer's file-based size estimate for ``rows``, without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a plain scan, so rereading it recomputes no upstream work."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan before costly per-row work if its splits would leave most cores idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 2 * rows.rdd.getNumPartitions() <= cores else rows


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and make it the checkpoint directory if unset.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only a local session, whose
    executors share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="playmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so the result survives executor loss.

    A checkpoint retains the optimizer's size estimate, which every join multiplies. In a loop the
    estimate would grow until planning stalls, so use ``scratch_table`` for iterative jobs.
    """
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so the optimizer has accurate size statistics.

    Use it for the side of a join that is usually small. If it is, it is broadcast before the
    large side is shuffled; otherwise the join shuffles as usual. Row order is not preserved.
    """
    folder = new_scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def in_even_tasks(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition ``rows`` evenly by row count, before work that holds a partition in memory.

    Spark sizes tasks by compressed bytes, which can mean many millions of narrow rows. Derived rows
    are materialized first, so they are computed once and task retries partition them identically.
    """
    source = rows if is_scan(rows) else scratch_table(rows)
    n_tasks = math.ceil(source.count() / rows_per_task)
    return (
        source.repartition(n_tasks, monotonically_increasing_id())
        if n_tasks > 1
        else source
    )


@contextmanager
def running(spark: SparkSession, *jobs: Callable[[], object]) -> Iterator[list[Future]]:
    """Submit independent jobs concurrently, so straggler tasks do not leave the cluster idle.

    Exiting the context waits for all jobs to finish, even after a failure.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        yield [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results in submission order."""
    with running(spark, *jobs) as futures:
        return [future.result() for future in futures]
