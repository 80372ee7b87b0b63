"""Schema, primary key and foreign key constraints of the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marginbook.operators.joins import (
    broadcast_if_fits,
    null_safe_join,
    filter_by_keys,
    flag_possible_matches,
)
from marginbook.operators.sizes import memory_size_expr, fits_broadcast
from marginbook.plans.fact import TOTALS
from marginbook.plans.keys import CALENDAR_KEYS, TIME_ROLES
from marginbook.scratch import materialize_measured
from marginbook.sources.catalog import TRANSACTIONS
from marginbook.storage.schemas import ContractViolation

FACT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        *(StructField(name, LongType()) for name in CALENDAR_KEYS),
        *(
            StructField(f"{name}_key", StringType())
            for name in ("wallet", "client", "employee", "profile", "txn")
        ),
        StructField("is_employee", BooleanType()),
        StructField("amount", DoubleType()),
        *(
            StructField(f"total_{name}", DecimalType(18, 2))
            for name in (*TOTALS, "profit")
        ),
        StructField("loaddate", TimestampNTZType()),
    ]
)

# Maps each fact column to (dimension, referenced column). Each relationship is expected to be many-to-one.
FOREIGN_KEYS = {
    **{f"date_txn_{role}_key": ("date_dimension", "date_id") for role in TIME_ROLES},
    **{f"time_txn_{role}_key": ("time_dimension", "time_id") for role in TIME_ROLES},
    "wallet_key": ("wallets_dimension", "id"),
    "client_key": ("clients_dimension", "id"),
    "employee_key": ("employees_dimension", "id"),
    "profile_key": ("profiles_dimension", "id"),
    "txn_key": (TRANSACTIONS, "id"),
}


def validate_batch_ids(batch: DataFrame) -> None:
    """Raise ``ContractViolation`` if the batch contains a null or duplicate id.

    Only hashes of the ids are shuffled. The ids themselves are compared only for duplicate hashes: first for a single
    hash, which is nearly always conclusive, and only then for all of them.
    """
    ids = batch.selectExpr("id", "IF(id IS NULL, NULL, xxhash64(id)) AS hash")
    null_or_duplicate_hashes = (
        ids.groupBy("hash").count().filter("hash IS NULL OR count > 1")
    )
    candidates, metrics = materialize_measured(
        null_or_duplicate_hashes, suspected="sum(count)"
    )
    if not metrics["suspected"]:
        return
    for hashes in (
        candidates.agg(F.min("hash").alias("hash")),
        candidates.select("hash"),
    ):
        if (
            violation := filter_by_keys(ids, hashes)
            .groupBy("id")
            .count()
            .filter("id IS NULL OR count > 1")
            .first()
        ):
            message = f"is null or repeated on up to {metrics['suspected']} rows, such as {violation.id!r}"
            raise ContractViolation({"id": message})


def find_replaced_rows(
    existing: DataFrame, batch: DataFrame, size: int, count: int
) -> DataFrame:
    """Return the existing rows that ``batch`` replaces.

    Raises ``ContractViolation`` if the batch reuses the id of a row that it does not replace.

    The lookup and the check share one pass over ``txn_key`` and ``id``. If the batch is too large to broadcast, each
    side is pre-filtered by the other's keys, so that little more than their overlap is shuffled. ``count`` is the
    batch's row count, and ``size`` is the in-memory size of those two columns, as given by ``memory_size_expr``.
    """
    matches = existing.drop(*(set(FACT_SCHEMA.names) - {"txn_key", "id"}))
    batch_keys = {column: batch.select(column) for column in ("txn_key", "id")}
    if not fits_broadcast(size):
        for column, values in batch_keys.items():
            matches = flag_possible_matches(matches, values, f"likely_{column}", count)
        candidates = matches.filter("likely_txn_key OR likely_id").drop(
            "likely_txn_key", "likely_id"
        )
        matches, candidate_metrics = materialize_measured(candidates, count="count(*)")
        for column, values in batch_keys.items():
            batch_keys[column] = (
                flag_possible_matches(
                    values, matches.select(column), "likely", candidate_metrics["count"]
                )
                .filter("likely")
                .drop("likely")
            )
    for column, values in batch_keys.items():
        distinct_keys = values.distinct().withColumn(f"same_{column}", lit(True))
        matches = null_safe_join(
            matches, broadcast_if_fits(distinct_keys, size), [column], "left"
        )
    matches, match_metrics = materialize_measured(
        matches.filter("same_txn_key OR same_id"),
        taken="min(IF(same_txn_key, NULL, id))",
    )
    if match_metrics["taken"] is not None:
        raise ContractViolation(
            {"id": f"would be repeated, such as {match_metrics['taken']!r}"}
        )
    return matches
