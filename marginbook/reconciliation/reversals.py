"""Match ATM reversals to their original transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marginbook.functions.money import CENTS
from marginbook.functions.times import seconds_between
from marginbook.functions.transactions import CREATED, SETTLED, of_type
from marginbook.operators.latest import latest
from marginbook.operators.ordered import as_of_join, with_running_sums
from marginbook.sources.catalog import Sources

_ORIGINAL = of_type("ATM_CASH_OUT", "ATM_CASH_IN")
_REVERSAL = of_type("ATM_CASH_OUT_REVERSAL", "ATM_CASH_IN_REVERSAL")


def match_reversals(transactions: DataFrame) -> DataFrame:
    """Match each settled reversal, by type and reference, to the latest settled original created at or before it.

    A null ``original_id`` indicates an orphan, a nonzero ``amount_gap`` a partial reversal, and an ``attempt`` above
    1 a duplicate reversal. ``original_flagged`` is false if the original is not flagged as reversed.
    """
    join_keys = ["kind", "transactionreference"]
    atm_transactions = latest(
        transactions,
        "replace(txntype, '_REVERSAL') AS kind",
        "transactionreference",
        f"{CREATED} AS time",
        f"{_REVERSAL} AS is_reversal",
        "txn_amount",
        "isreversedflag IS TRUE AS flagged",
        where=f"{SETTLED} AND ({_ORIGINAL} OR {_REVERSAL})",
    )
    originals = (
        atm_transactions.filter("NOT is_reversal")
        .groupBy(*join_keys, "time")
        .agg(expr("min(struct(id, time, txn_amount, flagged)) AS original"))
    )
    matched_df = as_of_join(
        atm_transactions.filter("is_reversal"),
        originals,
        join_keys,
        "time",
        "id",
        "original",
    ).selectExpr(
        "id AS reversal_id",
        "original.id AS original_id",
        f"bigint(floor({seconds_between('original.time', 'time')})) AS delay_seconds",
        f"CAST(original.txn_amount - txn_amount AS {CENTS}) AS amount_gap",
        "original.flagged AS original_flagged",
        "time",
    )
    numbered_df = with_running_sums(
        matched_df, ["original_id"], ["time", "reversal_id"], {"attempt": "1"}
    )
    return numbered_df.selectExpr(
        *matched_df.drop("time").columns,
        "IF(original_id IS NULL, NULL, int(attempt)) AS attempt",
    )


def reversal_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match ATM reversals to their originals to identify orphan, partial, duplicate and unflagged reversals."""
    return match_reversals(Sources.from_folder(spark, source_dir).transactions)
