"""Build the transaction profit fact table.

Costs and revenues are booked by details id, which is shared by retries and by items in a basket. A transaction
therefore joins to every combination of cost line and revenue line for its details id, and each such *pairing* adds
its margin to the profit. Pairings with the same keys and totals are aggregated into one fact row.

Pairings are counted rather than materialized: each book is first aggregated to its distinct totals per details id,
with a line count for each, and those counts are multiplied.

A *singleton* is a transaction row whose id and details id are both unique. It joins only to its own lines, so in
large tables it is processed separately and skips the shuffles that co-locate related rows, unless its pricing needs
more than a single tariff lookup.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode_outer, xxhash64

from marginbook.functions.money import CENTS, SHORT_LINE_AMOUNT
from marginbook.functions.times import local_time
from marginbook.operators.joins import (
    broadcast_if_fits,
    null_safe_join,
    salted_lookup_join,
    flag_possible_duplicates,
)
from marginbook.operators.sizes import memory_size_expr, is_small
from marginbook.operators.unions import union_by_name
from marginbook.plans.clock import REPORTING_CLOCK, to_load_timestamp
from marginbook.plans.costs import COSTS
from marginbook.plans.keys import (
    CALENDAR_KEYS,
    PARTY_KEYS,
    ROW_SALT,
    has_unique_keys,
    resolve_client_key,
    resolve_keys,
    resolve_other_keys,
)
from marginbook.plans.revenues import REVENUES
from marginbook.plans.rules import (
    compute_line_totals,
    compute_lines_with_duplicates,
    flag_complex_pricing,
    price_without_shuffle,
)
from marginbook.scratch import materialize, materialize_measured, tabulate
from marginbook.sources.catalog import TRANSACTIONS, Sources

BOOKS = (COSTS, REVENUES)
TOTALS = (
    "cost_before_vat",
    "revenue_before_vat",
    "cost_after_vat",
    "revenue_after_vat",
)

_TEXT_KEYS = ("txn_key", *PARTY_KEYS)
_NUMBERS = (*CALENDAR_KEYS, "amount", *TOTALS)

_MEASURES = ("cost", "revenue")
_PAIRINGS_PER_SALT = 10_000
_MAX_SALTS = 4096
# A details id with more transaction rows than this is treated as skewed and spread across tasks.
_ROWS_PER_BASKET = 64


def count_line_totals(sources: Sources, clock: datetime) -> DataFrame:
    """Count ``lines`` per details id, ``book`` and distinct pair of before-VAT and after-VAT totals."""
    lines = compute_line_totals(BOOKS, sources, clock, "txndetailsid").filter(
        "txndetailsid IS NOT NULL"
    )
    return lines.groupBy("txndetailsid", "book", "before_vat", "after_vat").agg(
        count("*").alias("lines")
    )


def materialize_book_totals(sources: Sources, clock: datetime) -> DataFrame:
    """Materialize ``count_line_totals`` and pack each row's totals into a struct column named after its book."""
    total_exprs = (
        f"IF(book = '{book}', struct(before_vat, after_vat, lines), NULL) AS {book}"
        for book in _MEASURES
    )
    return materialize(count_line_totals(sources, clock)).selectExpr(
        "txndetailsid", "lines", *total_exprs
    )


def join_with_totals(keys: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each key row to all ``combinations`` of ``cost`` and ``revenue`` totals for its details id.

    Most details ids have one combination and need a single lookup. For the rest, key rows are salted by transaction
    and totals are replicated per salt. The salt count grows with the cross product to spread it across tasks.
    """
    combination_count = "greatest(count(cost), 1) * greatest(count(revenue), 1)"
    salt_count = f"int(least(ceil(double({combination_count}) * sum(lines) / {_PAIRINGS_PER_SALT}), {_MAX_SALTS}))"
    details_summary = totals.groupBy("txndetailsid").agg(
        F.expr(f"{combination_count} AS combinations"),
        F.expr(f"IF({combination_count} > 1, {salt_count}, NULL) AS salts"),
        *(F.max(book).alias(book) for book in _MEASURES),
    )
    totals_to_salt = null_safe_join(
        totals,
        details_summary.select("txndetailsid", "salts").dropna(),
        ["txndetailsid"],
    )
    salted_totals = totals_to_salt.selectExpr(
        *_MEASURES,
        "explode(transform(sequence(0, salts - 1), salt -> concat(salt, ':', txndetailsid))) AS salted",
    )
    rows = salted_lookup_join(keys, details_summary, "txndetailsid", salt=ROW_SALT)
    rows = rows.withColumn(
        "salted", F.expr("concat(pmod(xxhash64(txn_key), salts), ':', txndetailsid)")
    )
    for book in _MEASURES:
        book_totals = salted_totals.selectExpr("salted", f"{book} AS each").dropna()
        rows = (
            salted_lookup_join(rows, book_totals, "salted", salt=ROW_SALT)
            .withColumn(book, coalesce("each", book))
            .drop("each")
        )
    return rows


def _join_small_groups(
    rows: DataFrame, sources: Sources, clock: datetime, redelivered: DataFrame
) -> DataFrame:
    """Join totals like ``join_with_totals`` for details ids with few rows, shuffling the rows and lines once each.

    The ``alone`` column is true when the row's details id is non-null and not in ``redelivered``.
    """
    lines = union_by_name(
        compute_lines_with_duplicates(BOOKS, sources, clock, "txndetailsid"),
        redelivered,
    )
    collect_exprs = (
        f"collect_list(IF(book = '{book}', struct(before_vat, after_vat, lines), NULL))"
        for book in _MEASURES
    )
    grouped_totals = (
        lines.filter("txndetailsid IS NOT NULL")
        .repartition("txndetailsid")
        .distinct()
        .groupBy("txndetailsid", "book", "before_vat", "after_vat")
        .agg(count("*").alias("lines"))
        .groupBy(col("txndetailsid").alias("basket"))
        .agg(
            F.expr("every(book IS NOT NULL) AS delivered_once"),
            *(
                F.expr(expr).alias(f"{book}s")
                for book, expr in zip(_MEASURES, collect_exprs)
            ),
        )
    )
    return (
        rows.join(
            grouped_totals,
            F.expr(
                f"ifnull(txndetailsid, {ROW_SALT}) = basket AND txndetailsid IS NOT NULL"
            ),
            "left",
        )
        .withColumn(
            "combinations",
            F.expr("greatest(size(costs), 1L) * greatest(size(revenues), 1L)"),
        )
        .withColumn("cost", explode_outer("costs"))
        .withColumn("revenue", explode_outer("revenues"))
        .withColumn(
            "alone", F.expr("coalesce(delivered_once, txndetailsid IS NOT NULL)")
        )
        .select(*rows.columns, *_MEASURES, "combinations", "alone")
    )


def _join_totals_before_keys(
    batch: DataFrame, sources: Sources, clock: datetime
) -> DataFrame:
    """Join the output of ``resolve_client_key`` to its totals. Rows flagged ``alone`` are guaranteed a unique id."""
    deliveries = batch.groupBy(xxhash64("id")).agg(
        F.expr("IF(count(*) > 1, collect_set(txndetailsid), NULL) AS ids")
    )
    redelivered = deliveries.selectExpr("explode(ids) AS txndetailsid")

    tables = [batch] if batch is sources.transactions else [batch, sources.transactions]
    counts = union_by_name(
        *(
            rows.select("txndetailsid").dropna().groupBy("txndetailsid").count()
            for rows in tables
        )
    )
    skewed_ids, metrics = materialize_measured(
        counts.filter(f"count > {_ROWS_PER_BASKET}").drop("count"),
        size=memory_size_expr(["txndetailsid"]),
    )
    if not metrics["size"]:
        return _join_small_groups(
            resolve_client_key(batch, sources), sources, clock, redelivered
        )

    def filter_by_skew(how: str) -> tuple[DataFrame, Sources]:
        ids = broadcast_if_fits(skewed_ids, metrics["size"])
        batch_rows, source_rows = (
            salted_lookup_join(rows, ids, "txndetailsid", salt="id", how=how)
            for rows in (batch, sources.transactions)
        )
        return resolve_client_key(batch_rows, sources), sources.having(
            **{TRANSACTIONS: source_rows}
        )

    skewed_rows, skewed_sources = filter_by_skew("left_semi")
    salted = join_with_totals(
        skewed_rows, materialize_book_totals(skewed_sources, clock)
    )
    return _join_small_groups(
        *filter_by_skew("left_anti"), clock, redelivered
    ).unionByName(
        salted.selectExpr(
            *skewed_rows.columns, *_MEASURES, "combinations", "false AS alone"
        )
    )


def split_singletons(
    transactions: DataFrame, sources: Sources, wanted: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Split transactions into guaranteed singletons that can be priced without a shuffle, and the remaining rows.

    No id or details id appears in both outputs. The remaining rows are read repeatedly, so they are persisted in one
    pass. Singletons that fail the SQL predicate ``wanted`` affect no other row and may be omitted from both outputs.
    """
    flagged = flag_possible_duplicates(
        transactions, _redelivered="id", _shared="txndetailsid"
    )
    flagged = flag_complex_pricing(BOOKS, flagged, sources, "_more_terms")
    may_share_key = "_redelivered OR _shared OR txndetailsid IS NULL"
    singletons = flagged.filter(f"({wanted}) AND NOT ({may_share_key} OR _more_terms)")
    remaining = flagged.filter(f"{may_share_key} OR (({wanted}) AND _more_terms)")
    return singletons.select(*transactions.columns), tabulate(
        remaining.select(*transactions.columns)
    )


def _join_totals_with_singletons(
    batch: DataFrame, lone: DataFrame, sources: Sources, clock: datetime
) -> DataFrame:
    """Apply ``_join_totals_before_keys`` to ``batch`` and union the result with the separately priced singletons.

    ``lone`` holds the rows that ``split_singletons`` removed from the batch and the sources.
    """
    priced = price_without_shuffle(BOOKS, lone, sources, clock)
    singletons = resolve_client_key(priced, sources, *_MEASURES).selectExpr(
        "*", "1L AS combinations", "true AS alone"
    )
    return _join_totals_before_keys(batch, sources, clock).unionByName(singletons)


def _with_totals(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        *(name for name in joined.columns if name not in (*_MEASURES, "combinations")),
        *(
            f"{book}.{total} AS {book}_{total}"
            for book in _MEASURES
            for total in ("before_vat", "after_vat")
        ),
        "ifnull(cost.lines, 1) * ifnull(revenue.lines, 1) AS pairings",
        "1 / ifnull(combinations, 1) AS key_share",
    )


def _with_other_keys(rows: DataFrame, sources: Sources) -> DataFrame:
    """Apply ``resolve_other_keys`` to rows with totals, downcasting the totals to reduce shuffle size.

    A decimal of up to 18 digits takes a third of the space. Totals that need more digits are kept in a separate struct.
    """
    downcasts = {name: f"try_cast({name} AS {SHORT_LINE_AMOUNT})" for name in TOTALS}
    is_lossless = " AND ".join(f"{name} <=> {expr}" for name, expr in downcasts.items())
    rows = rows.withColumn(
        "long", F.expr(f"IF({is_lossless}, NULL, struct({', '.join(TOTALS)}))")
    )
    keyed = resolve_other_keys(
        rows.withColumns({name: F.expr(expr) for name, expr in downcasts.items()}),
        sources,
    )
    return keyed.withColumns({name: coalesce(f"long.{name}", name) for name in TOTALS})


def _select_pairing_columns(keyed: DataFrame) -> DataFrame:
    return keyed.select(*_TEXT_KEYS, *_NUMBERS, "pairings", "key_share")


def _add_up(pairings: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("pairings", "key_share"))
    return pairings.groupBy(*_TEXT_KEYS, *_NUMBERS).agg(*sums)


def count_pairings(
    sources: Sources, clock: datetime, batch: DataFrame, lone: DataFrame | None = None
) -> DataFrame:
    """Count ``pairings`` at the fact table's grain: distinct keys, amount and unrounded totals.

    ``key_share`` allocates each key row evenly across its fact rows. Singletons passed in ``lone`` are treated as part
    of both the batch and the sources.

    Small tables use the plan with the fewest scans; larger ones minimise shuffle. Dimension keys double the row width,
    so the latter plan resolves them last and reshuffles only rows that may be duplicates for the final aggregation.
    """
    if lone is None and is_small(batch) and is_small(sources.transactions):
        return _add_up(
            _with_totals(
                join_with_totals(
                    resolve_keys(batch, sources),
                    materialize_book_totals(sources, clock),
                )
            )
        )
    if lone is None and batch is sources.transactions:
        lone, batch = split_singletons(batch, sources)
        sources = sources.having(**{TRANSACTIONS: batch})
    joined = (
        _join_totals_before_keys(batch, sources, clock)
        if lone is None
        else _join_totals_with_singletons(batch, lone, sources, clock)
    )
    keyed = _with_other_keys(_with_totals(joined), sources)
    if not has_unique_keys(sources):
        return _add_up(keyed)
    return _add_up(keyed.filter("NOT alone")).unionByName(
        _select_pairing_columns(keyed.filter("alone"))
    )


def fact_columns(clock: datetime) -> list[str]:
    """Return the SQL expressions that derive the fact table's columns from the output of ``count_pairings``.

    ``id`` is a hash of the grain columns and the run timestamp, so task retries and reruns write the same ids. Strings
    are length-prefixed so that distinct rows never produce the same hash input.
    """
    load_timestamp = to_load_timestamp(clock)
    id_parts = [
        *(f"concat(length({name}), ':', {name})" for name in _TEXT_KEYS),
        *(f"string({name})" for name in _NUMBERS),
    ]
    hash_inputs = ", ".join(f"ifnull({part}, '')" for part in id_parts)
    return [
        f"md5(concat_ws('|', '{load_timestamp}', {hash_inputs})) AS id",
        *CALENDAR_KEYS,
        "wallet_key",
        "client_key",
        "employee_key",
        "profile_key",
        "txn_key",
        "client_key IS NOT NULL AND employee_key IS NOT NULL AS is_employee",
        "double(amount) AS amount",
        *(f"CAST(zeroifnull({name}) AS {CENTS}) AS total_{name}" for name in TOTALS),
        f"CAST(pairings * (zeroifnull(revenue_before_vat) - zeroifnull(cost_before_vat)) AS {CENTS}) AS total_profit",
        f"{local_time(load_timestamp)} AS loaddate",
    ]


def build_fact(
    sources: Sources,
    clock: datetime = REPORTING_CLOCK,
    batch: DataFrame | None = None,
    lone: DataFrame | None = None,
) -> DataFrame:
    """Build the fact rows for ``batch`` (default: all transactions), using costs and revenues from all transactions."""
    pairing_counts = count_pairings(
        sources, clock, sources.transactions if batch is None else batch, lone
    )
    return pairing_counts.selectExpr(*fact_columns(clock))


def transaction_profit(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Compute the profit fact rows from the sources without writing them to the fact table."""
    return build_fact(Sources.from_folder(spark, source_dir), clock)
