"""Scratch space on the cluster's shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Keys are mostly hexadecimal digests, which Snappy does not compress.
COMPRESSION = "zstd"

_STEPS_PER_TABLE = 5

DataFrameWithMetrics = tuple[DataFrame, dict[str, Any]]


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="marginbook-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, truncating the lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def tabulate(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    The table is smaller than a checkpoint and supports column pruning, but is not cleaned up.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _store_with_metrics(
    store: Callable[[DataFrame], DataFrame], rows: DataFrame, metrics: Mapping[str, str]
) -> DataFrameWithMetrics:
    observation = Observation()
    stored_df = store(
        rows.observe(
            observation,
            *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()),
        )
    )
    return stored_df, observation.get


def materialize_measured(rows: DataFrame, **metrics: str) -> DataFrameWithMetrics:
    """Run ``materialize`` and collect ``metrics`` (SQL aggregate expressions) in the same pass."""
    return _store_with_metrics(materialize, rows, metrics)


def materialize_step(
    rows: DataFrame, step: int, **metrics: str
) -> DataFrameWithMetrics:
    """Like ``materialize_measured``, but for the output of one ``step`` of an iterative algorithm.

    A checkpoint retains its plan's size estimate, and joins multiply estimates. In a loop, the number of digits
    in the estimate would grow exponentially until planning took longer than execution. Writing a Parquet table
    every few steps resets the estimate to a known size.
    """
    return _store_with_metrics(
        materialize if step % _STEPS_PER_TABLE else tabulate, rows, metrics
    )
