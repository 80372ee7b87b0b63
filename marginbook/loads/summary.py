"""Incremental maintenance of the daily profit summary table."""

from marginbook.functions.money import CENTS_TOTAL
from marginbook.storage.table import Snapshot, sync_derived_table
from marginbook.storage.totals import Totals

DAILY_PROFIT = Totals(
    keys=("date_txn_modified_key", "profile_key"),
    count="fact_rows",
    sums={
        "cost": ("total_cost_before_vat", CENTS_TOTAL),
        "revenue": ("total_revenue_before_vat", CENTS_TOTAL),
        "profit": ("total_profit", CENTS_TOTAL),
    },
)


def refresh_summary(fact_table: Snapshot, summary_path: str) -> Snapshot:
    """Apply unprocessed fact table changes to the summary. Only the changed rows are read."""
    return sync_derived_table(fact_table, summary_path, DAILY_PROFIT.apply)
