"""Spark session setup, shared checkpoint storage and concurrent job execution."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_SESSION_DEFAULTS = {
    # Large enough to broadcast lookup tables with one row per airport and day, or per route.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Narrow flight rows are so compact that Spark's default of 1 MB leaves cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split skewed partitions early; hot keys compress well, so shuffle size understates the skew.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Flight rows compress so well that a file with millions would be one unsplittable row group.
ROWS_PER_FILE = 500_000

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

_shared_dir_lock = threading.Lock()
_min_partitions_lock = threading.Lock()
_min_partitions_requests: dict[SparkSession, list[int]] = {}


def start_session(
    app_name: str = "offblock", config: dict[str, str] | None = None
) -> SparkSession:
    """Start a session for batch jobs. Cluster settings take precedence over the SQL defaults."""
    base_config = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=base_config | (config or {}))
        .getOrCreate()
    )
    for key, value in _SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, visible to all executors.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="offblock-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for output with no explicit destination."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_rows`, but use Parquet for size statistics and column pruning."""
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def finer_scans(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Temporarily raise the minimum number of file scan partitions to about ``n_tasks``.

    The setting is session-wide, so the largest value among overlapping calls applies, and the
    original value is restored when the last one exits.
    """

    def update_min_partitions(counts: list[int]) -> None:
        original_count, max_count = counts[0], max(counts)
        if original_count or max_count > spark.sparkContext.defaultParallelism:
            spark.conf.set(_MIN_PARTITIONS_CONF, max_count)
        else:
            spark.conf.unset(_MIN_PARTITIONS_CONF)

    with _min_partitions_lock:
        requested_counts = _min_partitions_requests.setdefault(
            spark, [int(spark.conf.get(_MIN_PARTITIONS_CONF, None) or 0)]
        )
        requested_counts.append(n_tasks)
        update_min_partitions(requested_counts)
    try:
        yield
    finally:
        with _min_partitions_lock:
            del requested_counts[requested_counts.index(n_tasks, 1)]
            update_min_partitions(requested_counts)
            if len(requested_counts) == 1:
                del _min_partitions_requests[spark]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame that can be read without starting a Python worker."""
    columns = [list(values) for values in zip(*rows)]
    if not columns:
        return spark.createDataFrame([], schema).filter("false")
    return spark.createDataFrame(
        pa.table(columns, StructType.fromDDL(schema).names), schema
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run ``job`` on every item as concurrent Spark jobs and return the results in order.

    Iterative fits and small writes leave most cores idle between stages, so running several
    concurrently takes little longer than running one.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
