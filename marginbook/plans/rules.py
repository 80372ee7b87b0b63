"""Pricing rules and the books of priced lines they produce.

Rules are declarative: each defines a filter on settled transactions, the lookups it needs, and its formulas. Rules
that share a fee feed are evaluated in one pass over the transactions, so adding one requires no extra scan.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from marginbook.functions.hashing import fingerprint
from marginbook.functions.money import LINE_AMOUNT
from marginbook.functions.transactions import SETTLED
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.plans.terms import Lookup, flag_multiple_tariffs, network_tariff
from marginbook.sources.catalog import Sources
from marginbook.sources.fee_feeds import has_malformed_fees

DELIVERY_COLUMNS = ("id", "loaddate", "txndetailsid", "txntype")


@dataclass(frozen=True)
class PricingRule:
    """A pricing rule for settled transactions. Predicates and formulas are Spark SQL expressions.

    applies:    predicate on transaction columns that selects the rows to price
    before_vat: line total excluding VAT
    after_vat:  line total including VAT; defaults to ``before_vat``
    items:      line items that break down the total
    lookups:    joins to the small lookup tables used by the formulas
    requires:   predicate on the lookup results that must hold to produce a line
    feed:       join to the fee feed used by the formulas
    fees:       feed columns in which a malformed value fails the job
    """

    applies: str
    before_vat: str
    after_vat: str | None = None
    items: Mapping[str, str] = field(default_factory=dict)
    lookups: tuple[Lookup, ...] = ()
    requires: str = "true"
    feed: Lookup | None = None
    fees: tuple[str, ...] = ()

    @property
    def is_plain(self) -> bool:
        """Whether the rule needs no fee feed and no lookup other than the network tariff."""
        return not self.feed and set(self.lookups) <= {network_tariff}

    def totals(self, prefix: str = "") -> str:
        return (
            f"CAST({self.before_vat} AS {LINE_AMOUNT}) AS {prefix}before_vat, "
            f"CAST({self.after_vat or self.before_vat} AS {LINE_AMOUNT}) AS {prefix}after_vat"
        )


def priced_line_expr(
    rules: Iterable[PricingRule], build_projection: Callable[[PricingRule], str]
) -> str:
    """Build SQL for a struct of the matching rule's ``build_projection`` columns, or null if no rule matches.

    Malformed fees raise an error only here, when they would be used to price a line.
    """
    when_clauses = []
    for rule in rules:
        line_expr = f"struct({build_projection(rule)})"
        if rule.fees:
            raw_fee_exprs = ", ".join(f"'{name}=' || {name}_text" for name in rule.fees)
            message = f"concat('fee text of transaction ', id, ' is not a number: ', concat_ws(', ', {raw_fee_exprs}))"
            line_expr = f"IF({has_malformed_fees(*rule.fees)}, raise_error({message}), {line_expr})"
        when_clauses.append(
            f"WHEN ({rule.applies}) AND ({rule.requires}) THEN {line_expr}"
        )
    return f"CASE {' '.join(when_clauses)} END" if when_clauses else "NULL"


@dataclass(frozen=True)
class Book:
    """The pricing rules for one ``measure`` (cost or revenue) and their shared line ``items``.

    Rules must be mutually exclusive. An item that a rule does not define defaults to 0, or to null if it is one of
    the string columns listed in ``labels``.
    """

    measure: str
    rules: tuple[PricingRule, ...]
    items: tuple[str, ...]
    labels: tuple[str, ...] = ()

    def only(self, *rules: PricingRule) -> "Book":
        """Return a copy of the book restricted to the given rules and their line items."""
        return replace(
            self,
            rules=rules,
            items=tuple(dict.fromkeys(name for rule in rules for name in rule.items)),
        )

    def item(self, rule: PricingRule, name: str) -> str:
        if name in self.labels:
            return f"string({rule.items.get(name, 'NULL')})"
        return f"CAST({rule.items.get(name, '0')} AS {LINE_AMOUNT})"

    def lines(self, sources: Sources, clock: datetime = REPORTING_CLOCK) -> DataFrame:
        """Return the distinct priced lines for each delivery of a settled transaction."""

        def build_projection(book: Book, rule: PricingRule) -> str:
            item_exprs = "".join(
                f"{book.item(rule, name)} AS {name}, " for name in book.items
            )
            return item_exprs + rule.totals(f"{book.measure}_")

        return _apply_pricing_rules(
            [self], build_projection, DELIVERY_COLUMNS, sources, clock
        ).distinct()


def compute_line_totals(
    books: Sequence[Book], sources: Sources, clock: datetime, *columns: str
) -> DataFrame:
    """Price several books in shared passes, returning ``id``, ``loaddate``, ``columns``, ``book`` and the totals.

    Lines that differ only in an item remain distinct. Items are not returned, so deduplication shuffles only their
    64-bit hash. Collision risk is limited to the few lines of one delivery that match on both totals.
    """
    return (
        compute_lines_with_duplicates(books, sources, clock, *columns)
        .distinct()
        .drop("items")
    )


def compute_lines_with_duplicates(
    books: Sequence[Book], sources: Sources, clock: datetime, *columns: str
) -> DataFrame:
    """Return line totals with their ``items`` hash, for callers that deduplicate in their own shuffle."""

    def build_projection(book: Book, rule: PricingRule) -> str:
        items_hash = fingerprint(book.item(rule, name) for name in rule.items)
        return f"'{book.measure}' AS book, {items_hash} AS items, {rule.totals()}"

    return _apply_pricing_rules(
        books, build_projection, ("id", "loaddate", *columns), sources, clock
    )


def flag_complex_pricing(
    books: Sequence[Book], transactions: DataFrame, sources: Sources, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` marking transactions that need pricing terms beyond a single tariff."""
    conditions = (
        f"({rule.applies})"
        for book in books
        for rule in book.rules
        if not rule.is_plain
    )
    is_complex = f"{flag_col} OR ({SETTLED} AND ({' OR '.join(conditions) or 'false'}))"
    flagged_df = flag_multiple_tariffs(transactions, sources, flag_col)
    return flagged_df.selectExpr(
        *transactions.columns, f"({is_complex}) IS TRUE AS {flag_col}"
    )


def price_without_shuffle(
    books: Sequence[Book], transactions: DataFrame, sources: Sources, clock: datetime
) -> DataFrame:
    """Price transactions without a shuffle. Expects only rows not flagged by ``flag_complex_pricing``.

    Each row has at most one line per book. Its totals are returned in a struct column named after the book's measure.
    """

    def build_measure_expr(book: Book) -> str:
        line_expr = priced_line_expr(
            (rule for rule in book.rules if rule.is_plain),
            lambda rule: f"{rule.totals()}, 1L AS lines",
        )
        return f"IF({SETTLED}, {line_expr}, NULL) AS {book.measure}"

    return network_tariff(transactions, sources, clock).selectExpr(
        *transactions.columns, *map(build_measure_expr, books)
    )


def _apply_pricing_rules(
    books: Sequence[Book],
    build_projection: Callable[[Book, PricingRule], str],
    columns: Sequence[str],
    sources: Sources,
    clock: datetime,
) -> DataFrame:
    rules = [rule for book in books for rule in book.rules]
    priced_dfs = []
    for feed in dict.fromkeys(rule.feed for rule in rules):
        feed_rules = [rule for rule in rules if rule.feed is feed]
        any_rule_applies = " OR ".join(f"({rule.applies})" for rule in feed_rules)
        df = sources.transactions.filter(f"{SETTLED} AND ({any_rule_applies})")
        for lookup in filter(
            None,
            dict.fromkeys(
                [feed, *(lookup for rule in feed_rules for lookup in rule.lookups)]
            ),
        ):
            df = lookup(df, sources, clock)
        line_exprs = (
            priced_line_expr(
                (rule for rule in book.rules if rule in feed_rules),
                partial(build_projection, book),
            )
            for book in books
        )
        priced_dfs.append(
            df.selectExpr(*columns, f"explode(array({', '.join(line_exprs)})) AS line")
        )
    return (
        reduce(DataFrame.union, priced_dfs)
        .filter("line IS NOT NULL")
        .selectExpr(*columns, "line.*")
    )
