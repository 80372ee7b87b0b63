"""Resolve the party, date and time dimension keys for transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from marginbook.functions.packing import pack_text, unpack_text
from marginbook.functions.transactions import (
    CLIENT_ID,
    COMMITTED,
    CREATED,
    MODIFIED,
    may_have_detail,
)
from marginbook.operators.joins import broadcast_if_small, salted_lookup_join
from marginbook.operators.unions import union_by_name
from marginbook.sources.catalog import Sources

TIME_ROLES = {"modified": MODIFIED, "created": CREATED, "commit": COMMITTED}
CALENDAR_KEYS = tuple(
    f"{part}_txn_{role}_key" for role in TIME_ROLES for part in ("date", "time")
)
PARTY_KEYS = ("wallet_key", "profile_key", "employee_key", "client_key")

# Salt that distributes rows with null join keys across partitions. Works with a packed or unpacked ``txn_key``.
ROW_SALT = "string(txn_key)"

_TRUNCATE_TO_MINUTE = "({0} - make_dt_interval(0, 0, 0, extract(SECOND FROM {0})))"
_CREATED_MINUTE = f"ifnull({_TRUNCATE_TO_MINUTE.format(CREATED)}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"

# A client ID must be a JSON string or number. Values that look like other JSON types are rare, so reparsing is cheap.
_SCALAR_CLIENT_ID = r"""
    CASE WHEN clientid NOT IN ('true', 'false') AND left(clientid, 1) NOT IN ('{', '[') THEN clientid
         WHEN clientid IS NULL THEN NULL
         WHEN schema_of_variant(try_variant_get(try_parse_json(clientdetails), '$.clientId')) = 'STRING' THEN clientid
    END"""


def prune_client_details(transactions: DataFrame) -> DataFrame:
    """Reduce the ``clientdetails`` JSON to ``clientId``, the only field needed for key resolution."""
    with_client_id = transactions.withColumn("clientid", expr(CLIENT_ID))
    return with_client_id.withColumn(
        "clientdetails", expr(f"to_json(struct({_SCALAR_CLIENT_ID} AS clientId))")
    ).drop("clientid")


def _with_calendar_keys(df: DataFrame, sources: Sources) -> DataFrame:
    date_dim = broadcast_if_small(
        sources["date_dimension"].selectExpr("full_date", "date_id")
    )
    time_dim = broadcast_if_small(
        sources["time_dimension"]
        .filter(r"full_time RLIKE r'^[0-2][0-9]:[0-5][0-9]:00\z'")
        .selectExpr(
            "try_cast(replace(left(full_time, 5), ':') AS int) AS hhmm", "time_id"
        )
    )
    for role, time_col in TIME_ROLES.items():
        role_date_dim = date_dim.toDF(f"{role}_date", f"date_txn_{role}_key")
        role_time_dim = time_dim.toDF(f"{role}_hhmm", f"time_txn_{role}_key")
        df = df.join(role_date_dim, expr(f"date({time_col}) = {role}_date"), "left")
        df = df.join(
            role_time_dim,
            expr(f"100 * hour({time_col}) + minute({time_col}) = {role}_hhmm"),
            "left",
        )
    return df


def _get_current_clients(sources: Sources) -> DataFrame:
    return sources.current("clients_dimension").selectExpr(
        "clientid", "id AS client_key"
    )


def _get_current_wallets(sources: Sources) -> DataFrame:
    return sources.current("wallets_dimension").selectExpr(
        "walletid", "walletnumber", "profileid", "partnerid", "id AS wallet_key"
    )


def _get_current_employments(sources: Sources) -> DataFrame:
    return sources.current("employees_dimension").selectExpr(
        "employee_mobile AS walletnumber",
        "employee_createdat_local AS hired",
        "employee_deletedat_local AS gone",
        "id AS employee_key",
    )


def _with_profile_key(df: DataFrame, sources: Sources) -> DataFrame:
    profiles = sources.current("profiles_dimension").selectExpr(
        "walletprofileid AS profileid", "partnerid", "id AS profile_key"
    )
    return df.join(broadcast_if_small(profiles), ["profileid", "partnerid"], "left")


def _with_party_keys(df: DataFrame, sources: Sources) -> DataFrame:
    """Add party keys. The wallet, employee and client dimensions grow, so Spark picks the join strategy by size."""
    df = salted_lookup_join(
        df, _get_current_clients(sources), "clientid", salt="txn_key"
    )
    df = _with_profile_key(
        salted_lookup_join(
            df, _get_current_wallets(sources), "walletid", salt="txn_key"
        ),
        sources,
    )
    return salted_lookup_join(
        df,
        _get_current_employments(sources),
        "walletnumber",
        salt="txn_key",
        condition=f"{CREATED} BETWEEN hired AND gone",
    )


def _select_natural_keys(transactions: DataFrame, *passthrough_cols: str) -> DataFrame:
    return transactions.withColumn("clientid", expr(CLIENT_ID)).selectExpr(
        "id AS txn_key",
        "txndetailsid",
        "txn_amount AS amount",
        "walletdetailsid AS walletid",
        f"{_SCALAR_CLIENT_ID} AS clientid",
        *TIME_ROLES.values(),
        *passthrough_cols,
    )


def resolve_keys(transactions: DataFrame, sources: Sources) -> DataFrame:
    """Return one row per input row and combination of matching dimension rows. Unmatched keys are null.

    Only current dimension versions are joined. An employment period must contain the transaction's creation time,
    so one with a null end date never matches; the employment audit reports what this excludes.
    """
    keyed_df = _with_calendar_keys(
        _with_party_keys(_select_natural_keys(transactions), sources), sources
    )
    return keyed_df.selectExpr(
        "txn_key", "txndetailsid", "amount", *PARTY_KEYS, *CALENDAR_KEYS
    )


def _with_packed_key(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(key, expr(pack_text(key)))


def resolve_client_key(
    transactions: DataFrame, sources: Sources, *passthrough_cols: str
) -> DataFrame:
    """Resolve the client key (stage one of ``resolve_keys``), returning narrow rows plus ``passthrough_cols``.

    Only rows that may contain a client ID are shuffled. Timestamps that need only minute precision are delta-encoded
    against the creation minute for better compression. ``txn_key`` and ``client_key`` stay packed until stage two.
    """
    may_have_client_id = may_have_detail("clientId")
    time_offsets = {
        time_col: expr(f"{_TRUNCATE_TO_MINUTE.format(time_col)} - {_CREATED_MINUTE}")
        for time_col in (MODIFIED, COMMITTED)
    }
    candidate_df, no_client_df = (
        _with_packed_key(
            _select_natural_keys(transactions.filter(predicate), *passthrough_cols),
            "txn_key",
        ).withColumns(time_offsets)
        for predicate in (may_have_client_id, f"({may_have_client_id}) IS NOT TRUE")
    )
    clients = _with_packed_key(_get_current_clients(sources), "client_key")
    return union_by_name(
        salted_lookup_join(candidate_df, clients, "clientid", salt=ROW_SALT),
        no_client_df,
    ).drop("clientid")


def resolve_other_keys(df: DataFrame, sources: Sources) -> DataFrame:
    """Run stage two of ``resolve_keys``, pre-joining profiles and employments to wallets to shuffle ``df`` once."""
    employments = (
        _get_current_employments(sources)
        .filter("walletnumber IS NOT NULL AND hired <= gone")
        .groupBy("walletnumber")
    )
    employments = employments.agg(
        expr("collect_list(struct(hired, gone, employee_key)) AS jobs")
    )
    wallets = salted_lookup_join(
        _with_packed_key(_get_current_wallets(sources), "wallet_key"),
        employments,
        "walletnumber",
        salt="walletid",
    )
    employee_keys_expr = (
        f"filter(jobs, job -> {CREATED} BETWEEN job.hired AND job.gone).employee_key"
    )
    df = salted_lookup_join(
        df, _with_profile_key(wallets, sources), "walletid", salt=ROW_SALT
    )
    df = df.withColumns(
        {key: expr(unpack_text(key)) for key in ("txn_key", "client_key", "wallet_key")}
    )
    df = df.withColumns(
        {
            time_col: expr(f"{_CREATED_MINUTE} + {time_col}")
            for time_col in (MODIFIED, COMMITTED)
        }
    )
    return _with_calendar_keys(
        df.selectExpr("*", f"explode_outer({employee_keys_expr}) AS employee_key"),
        sources,
    )


def has_unique_keys(sources: Sources) -> bool:
    """Return whether every dimension has unique keys, so no input row resolves to duplicate key rows."""
    parties = ("wallets", "profiles", "employees", "clients")
    key_dfs = [sources.current(f"{party}_dimension").select("id") for party in parties]
    key_dfs += [
        sources[f"{part}_dimension"].select(f"{part}_id") for part in ("date", "time")
    ]
    hashes = (
        df.select(xxhash64(lit(dim_index), *df.columns).alias("hash"))
        for dim_index, df in enumerate(key_dfs)
    )
    return union_by_name(*hashes).groupBy("hash").count().filter("count > 1").isEmpty()


def transaction_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each transaction's wallet, profile, employee and client keys, and its three date/time key pairs."""
    sources = Sources.from_folder(spark, source_dir)
    return resolve_keys(sources.transactions, sources)
