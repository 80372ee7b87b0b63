"""Registry of jobs that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from marginbook.audits.fact import control_totals, orphan_keys
from marginbook.audits.quality_gate import constraint_report
from marginbook.models.anomalies import profit_anomalies
from marginbook.reports.clients import client_profit, employee_split
from marginbook.reports.margins import profit_inflation
from marginbook.reports.star import star_rows
from marginbook.reports.statements import (
    daily_profit,
    partner_rollup,
    vat_statement,
    worst_losses,
)
from marginbook.reports.wallets import (
    cohort_profit,
    profit_concentration,
    rolling_profit,
)
from marginbook.sources.catalog import Sources
from marginbook.streaming.clients import client_volume_job
from marginbook.streaming.fact import fact_job
from marginbook.streaming.intake import intake_job, open_transactions_job
from marginbook.streaming.revenue import bank_revenue_job, hourly_revenue_job
from marginbook.streaming.runner import Landing, StreamJob
from marginbook.streaming.sessions import wallet_sessions_job
from marginbook.streaming.transfers import transfer_legs_job

FACT_REPORTS: dict[str, Callable[[DataFrame, Sources], DataFrame]] = {
    "rows": lambda fact, sources: fact,
    "star": star_rows,
    "daily-profit": daily_profit,
    "partner-rollup": partner_rollup,
    "vat": vat_statement,
    "worst-losses": worst_losses,
    "client-profit": client_profit,
    "employee-split": employee_split,
    "wallet-concentration": profit_concentration,
    "wallet-rolling": rolling_profit,
    "wallet-cohorts": cohort_profit,
    "inflation": profit_inflation,
    "anomalies": profit_anomalies,
    "constraints": constraint_report,
    "control-totals": control_totals,
    "orphan-keys": orphan_keys,
}

STREAMS: dict[str, Callable[[Landing, str], StreamJob]] = {
    "fact": fact_job,
    "intake": intake_job,
    "open-transactions": open_transactions_job,
    "hourly-revenue": hourly_revenue_job,
    "bank-revenue": bank_revenue_job,
    "client-volume": client_volume_job,
    "transfer-legs": transfer_legs_job,
    "wallet-sessions": wallet_sessions_job,
}

_JOB_PACKAGES = "audits estimates graphs loads models plans reconciliation reports sources streaming".split()


def batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the data mart's batch jobs: functions whose first two parameters are ``(spark, source_dir)``."""
    packages = (import_module(f"marginbook.{name}") for name in _JOB_PACKAGES)
    modules = (
        import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }
