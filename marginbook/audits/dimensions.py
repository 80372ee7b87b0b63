"""Audits of the dimension tables and of the dimension lookups for transactions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, get, lit

from marginbook.functions.money import total
from marginbook.functions.transactions import CLIENT_ID, CREATED, DISBURSEMENT, SETTLED
from marginbook.operators.latest import latest
from marginbook.operators.ordered import as_of_join, with_preceding_max
from marginbook.plans.keys import TIME_ROLES
from marginbook.sources.catalog import Sources

NATURAL_KEYS = {
    "wallets_dimension": ("walletid", "NULL"),
    "clients_dimension": ("clientid", "NULL"),
    "employees_dimension": ("employee_mobile", "clientid"),
    "profiles_dimension": ("walletprofileid", "partnerid"),
}

# Ordered from worst to best. A deposit gets the best outcome across its matching wallet rows.
_EMPLOYMENT_OUTCOMES = (
    "no_wallet",
    "no_employee",
    "outside_period",
    "open_end",
    "matched",
)


def current_row_faults(sources: Sources) -> DataFrame:
    """Find natural keys with no current row (causing missing foreign keys) or several (causing fact row fan-out)."""
    versions = (
        sources[table].selectExpr(
            f"'{table}' AS table_name",
            f"{key_1} AS key_1",
            f"string({key_2}) AS key_2",
            "id",
            "currentflag",
        )
        for table, (key_1, key_2) in NATURAL_KEYS.items()
    )
    return (
        reduce(DataFrame.union, versions)
        .groupBy("table_name", "key_1", "key_2")
        .agg(
            count("*").alias("versions"),
            count_if("currentflag").alias("current_rows"),
            F.expr("count_if(currentflag IS NULL) AS null_flags"),
            F.expr(
                "array_join(sort_array(collect_list(IF(currentflag, id, NULL))), ',') AS current_ids"
            ),
        )
        .filter("current_rows != 1")
    )


def key_resolution(sources: Sources) -> DataFrame:
    """Count dimension lookup outcomes by transaction type: resolved, ambiguous, or the reason for no match."""
    date_keys = sources["date_dimension"].selectExpr("string(full_date)", "true")
    lookups = {
        "wallet": (
            "walletdetailsid",
            sources["wallets_dimension"].select("walletid", "currentflag"),
        ),
        "client": (
            CLIENT_ID,
            sources["clients_dimension"].select("clientid", "currentflag"),
        ),
        **{
            f"{role}_date": (f"string(date({time_col}))", date_keys)
            for role, time_col in TIME_ROLES.items()
        },
    }
    source_key_counts = (
        sources.transactions.selectExpr(
            "txntype", *(f"{expr} AS {name}" for name, (expr, _) in lookups.items())
        )
        .unpivot("txntype", list(lookups), "lookup", "value")
        .groupBy("lookup", "txntype", "value")
        .count()
    )
    dim_keys = (
        df.toDF("value", "current").withColumn("lookup", lit(name))
        for name, (_, df) in lookups.items()
    )
    matches = (
        reduce(DataFrame.union, dim_keys)
        .groupBy("lookup", "value")
        .agg(count_if("current").alias("matches"))
    )
    outcome = """CASE WHEN value IS NULL THEN 'no_value' WHEN matches IS NULL THEN 'unknown'
                      WHEN matches = 0 THEN 'not_current' WHEN matches = 1 THEN 'resolved' ELSE 'ambiguous' END"""
    return (
        source_key_counts.join(matches, ["lookup", "value"], "left")
        .groupBy("lookup", "txntype", F.expr(outcome).alias("outcome"))
        .agg(
            F.sum("count").alias("source_rows"), count("value").alias("distinct_values")
        )
    )


def employment_matches(sources: Sources) -> DataFrame:
    """Summarize employee lookup outcomes for settled business and payroll deposits, per client.

    To avoid a range join, deposits and employment periods are unioned into one timeline per mobile number. Each
    deposit then only needs the latest end of the periods that started before it. Every period also emits a sentinel
    row with a null time, which sorts first, so that earlier deposits can detect that the employee exists.
    """
    deposits = latest(
        sources.transactions,
        f"{CLIENT_ID} AS clientid",
        "txn_amount",
        "walletdetailsid AS walletid",
        f"{CREATED} AS time",
        where=f"{SETTLED} AND {DISBURSEMENT}",
    )
    wallets = sources.current("wallets_dimension").selectExpr(
        "walletid", "walletnumber", "true AS has_wallet"
    )
    periods = (
        sources.current("employees_dimension")
        .filter("employee_mobile IS NOT NULL")
        .selectExpr(
            "employee_mobile AS walletnumber",
            "explode(array(NULL, employee_createdat_local)) AS time",
            "employee_deletedat_local AS job_end",
        )
    )
    timeline = deposits.join(wallets.distinct(), "walletid", "left").unionByName(
        periods, allowMissingColumns=True
    )
    is_start = "id IS NULL AND time IS NOT NULL"
    timeline_state = with_preceding_max(
        timeline,
        ["walletnumber"],
        ["time", "id"],
        {
            "employed": "id IS NULL",
            "reach": f"IF({is_start}, job_end, NULL)",
            "running": f"{is_start} AND job_end IS NULL",
        },
    )
    rank = "CASE WHEN reach >= time THEN 4 WHEN running THEN 3 WHEN employed THEN 2 WHEN has_wallet THEN 1 ELSE 0 END"
    best_outcome = get(lit(list(_EMPLOYMENT_OUTCOMES)), F.max(F.expr(rank)))
    return (
        timeline_state.filter("id IS NOT NULL")
        .groupBy("id", "clientid", "txn_amount")
        .agg(best_outcome.alias("outcome"))
        .groupBy("clientid", "outcome")
        .agg(count("*").alias("transactions"), total("txn_amount").alias("amount"))
    )


def wallet_versions(sources: Sources) -> DataFrame:
    """Join each transaction to its wallet version as of creation time. The fact table uses the current version."""
    transactions = latest(
        sources.transactions, "walletdetailsid AS walletid", f"{CREATED} AS time"
    )
    versions = sources["wallets_dimension"].selectExpr(
        "walletid",
        "loaddate AS time",
        "struct(id AS wallet_key, profileid, partnerid, currentflag IS TRUE AS still_current) AS version",
    )
    return as_of_join(
        transactions, versions, ["walletid"], "time", "id", "version"
    ).select("id", "version.*")


def audit_current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report natural keys in the versioned dimensions that do not have exactly one current row."""
    return current_row_faults(Sources.from_folder(spark, source_dir))


def audit_key_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report why wallet, client and date lookups return no key or multiple keys."""
    return key_resolution(Sources.from_folder(spark, source_dir))


def audit_employment_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report employee lookup outcomes for business and payroll deposits."""
    return employment_matches(Sources.from_folder(spark, source_dir))


def wallet_version_at_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each transaction's wallet version as of the transaction's creation time."""
    return wallet_versions(Sources.from_folder(spark, source_dir))
