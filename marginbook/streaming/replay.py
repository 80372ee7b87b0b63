"""Backfill a new store by replaying historical tables through a streaming job."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from marginbook.functions.times import time_bucket
from marginbook.scratch import COMPRESSION, new_scratch_path
from marginbook.sources.catalog import TRANSACTIONS, Sources, resolve_table_path
from marginbook.storage import files
from marginbook.streaming.runner import Landing, StreamJob, verify_columns


def _batch_index_expr(df: DataFrame, num_batches: int) -> Column:
    """Assign rows to batches by equal ``loaddate`` ranges, nulls last, or by row hash if that column is absent."""
    if "loaddate" not in df.columns:
        return pmod(xxhash64(*df.columns), lit(num_batches))
    load_second = time_bucket("loaddate", 1)
    start, end = df.selectExpr(
        f"zeroifnull(min({load_second}))", f"zeroifnull(max({load_second}))"
    ).first()
    return expr(
        f"ifnull(({load_second} - {start}) * {num_batches} DIV {end - start + 1}, {num_batches - 1})"
    )


def replay(
    spark: SparkSession,
    history_dir: str,
    job_factory: Callable[[Landing, str], StreamJob],
    tables: Sequence[str] = (TRANSACTIONS,),
    num_batches: int = 3,
) -> str:
    """Run a job over all rows of ``tables`` in roughly ``num_batches`` batches and return the path of its new store.

    The tables are first split into batches, regardless of their file layout. The job stops after each batch and
    resumes from its store, like a scheduled run. To stream from a directory without copying it, give the job a
    ``Landing`` for that directory.
    """
    sources = Sources.from_folder(spark, history_dir)
    store = new_scratch_path(spark, "stream")
    for table in tables:
        verify_columns(spark, resolve_table_path(spark, history_dir, table), table)

    staging_dir = f"{store}/waiting"
    landing_dir = f"{store}/landing"
    for table in tables:
        df = sources[table]
        index_expr = _batch_index_expr(df, num_batches)
        # Scan once per batch, because a partitioned write would sort each task's entire input in memory.
        for batch_index in range(num_batches):
            if not (batch_df := df.filter(index_expr == batch_index)).isEmpty():
                batch_df.write.parquet(
                    f"{staging_dir}/{table}/part={batch_index}", compression=COMPRESSION
                )
        df.limit(0).write.parquet(f"{landing_dir}/{table}")
    job = job_factory(Landing(landing_dir, sources), store)
    for batch_index in range(num_batches):
        for table in tables:
            batch_dir = f"{staging_dir}/{table}/part={batch_index}"
            if files.exists(spark, batch_dir) and not files.rename(
                spark, batch_dir, f"{landing_dir}/{table}/{batch_index}"
            ):
                raise OSError(f"could not deliver {batch_dir}")
        job.catch_up()
    return store
