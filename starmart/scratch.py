"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmart.sources import files

P = ParamSpec("P")

# Dictionary encoding and statistics cost more to write than they save over a few full scans.
_TEMP_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starmart-"))
    return configured_dir or sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return files.join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, for fast scans and accurate size estimates.

    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    return _write_table(rows, _cleanup.get(), partition_by)


def _write_table(
    rows: DataFrame,
    cleanup: ExitStack | None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    spark = rows.sparkSession
    path = work_folder(spark, "table")
    rows.write.mode("errorifexists").options(**_TEMP_PARQUET_OPTIONS).parquet(
        path, partitionBy=partition_by
    )
    if cleanup is not None:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        cleanup.callback(file_system.delete, hadoop_path, True)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created inside the block.

    Intended for jobs that persist their results. Also covers actions run via ``run_concurrently``.
    """
    with ExitStack() as cleanup:
        token = _cleanup.set(cleanup)
        try:
            yield
        finally:
            _cleanup.reset(token)


def keeps_only_result(func: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_cleanup = _cleanup.get()
        with discarding_intermediates():
            return _write_table(func(*args, **kwargs), outer_cleanup)

    return wrapper


def store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """``checkpoint`` or ``materialize`` the rows, and collect aggregate metrics in the same job."""
    observation = Observation()
    metric_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return store_fn(rows.observe(observation, *metric_columns)), observation.get
