import re
from datetime import datetime

import pytest

from marginbook.cli import main
from marginbook.jobs import FACT_REPORTS
from marginbook.loads.constraints import FACT_SCHEMA
from marginbook.loads.fact_load import get_watermark
from marginbook.sources.catalog import TRANSACTIONS, Sources
from marginbook.storage.table import open_table
from marginbook.streaming.runner import open_result_table
from tests.support import kind, make_rows, transaction, write_rows, write_tables

pytestmark = pytest.mark.slow


def test_load_report_and_roll_back_commands(spark, tmp_path):
    fact, summary, report = (
        str(tmp_path / name) for name in ("fact", "summary", "report")
    )
    first = transaction("a", service_fees="1")
    second = transaction("b", service_fees="2", loaddate=datetime(2024, 4, 9))

    def run_load(clock, *rows):
        sources = write_tables(tmp_path / "sources", transactions_dimension=rows)
        assert (
            main(
                [
                    "load",
                    "--sources",
                    sources,
                    "--fact",
                    fact,
                    "--summary",
                    summary,
                    "--clock",
                    clock,
                ]
            )
            == 0
        )

    run_load("2024-04-01T02:00+02:00", first)
    run_load("2024-05-01", first, second)
    assert (
        main(
            [
                "report",
                "vat",
                "--sources",
                str(tmp_path / "sources"),
                "--fact",
                fact,
                "--output",
                report,
            ]
        )
        == 0
    )
    assert spark.read.parquet(report).first().revenue == 3

    assert main(["roll-back", "1", "--fact", fact, "--summary", summary]) == 0
    assert get_watermark(open_table(spark, fact)) == datetime(2024, 4, 1, 3)
    assert open_table(spark, summary).rows().first().profit == 1


def test_load_fails_when_source_tables_are_missing(spark, tmp_path, caplog):
    source_args = ["--sources", str(tmp_path), "--table", "bankpayments=nowhere"]
    assert main(["load", *source_args, "--fact", str(tmp_path / "fact")]) == 1
    assert (
        "wallets_dimension cannot be read" in caplog.text
        and "bankpayments cannot be read" in caplog.text
    )
    assert not open_table(spark, str(tmp_path / "fact")).exists


def test_table_option_reads_source_from_catalog(
    spark, sample_dir, empty_dir, tmp_path, capsys
):
    Sources.from_folder(spark, sample_dir)["time_dimension"].createOrReplaceTempView(
        "minutes"
    )
    open_table(spark, str(tmp_path)).overwrite(
        spark.createDataFrame([], FACT_SCHEMA).limit(0)
    ).publish()
    source_args = ["--sources", empty_dir, "--table", "time_dimension=minutes"]
    assert main(["report", "constraints", *source_args, "--fact", str(tmp_path)]) == 0
    assert re.search(r"time_dimension *\|1440", capsys.readouterr().out)


def test_run_command_runs_job_by_name(spark, sample_dir, capsys):
    assert main(["run", "cost_bill_share", "--sources", sample_dir, "--show", "1"]) == 0
    assert "cost_before_vat" in capsys.readouterr().out


def test_stream_processes_available_files_and_stops(spark, empty_dir, tmp_path):
    write_rows(
        tmp_path / TRANSACTIONS / "1.parquet",
        TRANSACTIONS,
        [transaction("a", service_fees="4")],
    )
    store = str(tmp_path / "store")
    assert (
        main(
            [
                "stream",
                "hourly-revenue",
                "--sources",
                empty_dir,
                "--landing",
                str(tmp_path),
                "--store",
                store,
            ]
        )
        == 0
    )
    assert open_result_table(spark, store).rows().first().revenue == 4


@pytest.mark.parametrize("name", FACT_REPORTS)
def test_reports_handle_empty_fact_table(spark, empty_dir, name):
    report = FACT_REPORTS[name](
        spark.createDataFrame([], FACT_SCHEMA), Sources.from_folder(spark, empty_dir)
    )
    assert len(report.collect()) == (20 if name == "constraints" else 0)


def test_clock_option_bounds_open_ended_rates_in_jobs_and_reports(
    spark, tmp_path, capsys
):
    rate = make_rows(
        "txn_proc_cost_table",
        (kind("SEND_BANK_PAYMENT"), "processor x", "", "1", datetime(2024, 1, 1)),
    )
    payment = transaction(
        "a", "SEND_BANK_PAYMENT", transaction_createdat_local=datetime(2025, 1, 1)
    )
    source_args = [
        "--sources",
        write_tables(
            tmp_path, transactions_dimension=[payment], txn_proc_cost_table=rate
        ),
    ]
    for clock_args in ([], ["--clock", "2025-01-01"]):
        assert main(["run", "cost_bank_payments", *source_args, *clock_args]) == 0
        assert ("processor x" in capsys.readouterr().out) == bool(clock_args)
    open_table(spark, f"{tmp_path}/fact").overwrite(
        spark.createDataFrame([], FACT_SCHEMA).limit(0)
    ).publish()
    assert (
        main(
            [
                "report",
                "inflation",
                *source_args,
                "--fact",
                f"{tmp_path}/fact",
                *clock_args,
            ]
        )
        == 0
    )


def test_fact_write_commands_support_quality_gate(spark, tmp_path, caplog):
    sources = write_tables(tmp_path, transactions_dimension=[transaction("copied")] * 2)
    for command in (
        "load-files",
        "backfill 2024-03",
        "repair-wallets 2024-01-01",
        "reprice",
        "load --full-refresh",
    ):
        caplog.clear()
        assert (
            main(
                [
                    *command.split(),
                    "--sources",
                    sources,
                    "--fact",
                    f"{tmp_path}/fact",
                    "--gate",
                ]
            )
            == 0
        )
        assert f"many_to_one check of {TRANSACTIONS}" in caplog.text
