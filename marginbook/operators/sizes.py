"""Table size estimates for choosing an execution strategy. These affect performance only, never results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Files up to this size may be broadcast, and are processed in full without prefiltering.
SMALL_FILE_BYTES = 8 << 20
# Source size at which the clustering of a table's rows into files starts to matter.
LARGE_FILE_BYTES = 1 << 30
# Maximum in-memory size for broadcasting an intermediate result.
BROADCAST_MEMORY_BYTES = 32 << 20


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on the underlying file sizes. No data is read."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    return _estimate_size_bytes(rows) <= SMALL_FILE_BYTES


def is_large(rows: DataFrame) -> bool:
    return _estimate_size_bytes(rows) >= LARGE_FILE_BYTES


def memory_size_expr(columns: Sequence[str]) -> str:
    """Build a SQL aggregate that estimates the size in bytes of a hash table holding ``columns``."""
    row_size_expr = " + ".join(
        f"16 + zeroifnull(octet_length(string({name})))" for name in columns
    )
    return f"zeroifnull(sum(32 + {row_size_expr}))"


def fits_broadcast(measured_bytes: int) -> bool:
    return measured_bytes <= BROADCAST_MEMORY_BYTES
