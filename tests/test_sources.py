from decimal import Decimal

import pytest

from marginbook.sources.catalog import SCHEMAS, Sources
from marginbook.sources.fee_feeds import load_typed_feeds
from marginbook.sources.preflight import verify_sources
from marginbook.storage.schemas import ContractViolation
from marginbook.storage.table import open_table
from tests.support import make_sources, make_rows, write_rows


def test_verify_sources_reports_all_missing_tables_and_invalid_columns(spark, tmp_path):
    for table in set(SCHEMAS) - {"bankpayments", "network_cost"}:
        write_rows(tmp_path / f"{table}.parquet", table, [])
    sources = Sources.as_stored(spark, str(tmp_path)).having(
        date_dimension=spark.sql("SELECT 1 AS date_id"),
        time_dimension=spark.sql("SELECT 1L AS time_id, '' AS full_time, 0 AS extra"),
    )
    with pytest.raises(ContractViolation) as exc_info:
        verify_sources(sources)
    expected_violations = [
        "bankpayments",
        "date_dimension.date_id",
        "date_dimension.full_date",
        "network_cost",
    ]
    assert list(exc_info.value.faults) == expected_violations


def test_malformed_rows_are_quarantined_unchanged_and_load_is_idempotent(
    spark, tmp_path
):
    # The malformed values are synthetic test data.
    batches = make_rows(
        "bankpayments", ("clean", " 1.5", None, "25e-1"), ("dirty", "1,50", "1.14", "")
    )
    sources = make_sources(spark, tmp_path / "sources", [], bankpayments=batches)
    for _ in range(2):
        load_typed_feeds(sources, str(tmp_path))
    [typed] = open_table(spark, f"{tmp_path}/typed/bankpayments").rows().collect()
    [quarantined] = (
        open_table(spark, f"{tmp_path}/quarantine/bankpayments").rows().collect()
    )
    assert tuple(typed) == ("clean", Decimal("1.5"), None, Decimal("2.5"))
    assert tuple(quarantined) == ("dirty", "1,50", "1.14", "", ["discount", "fees"])


def test_sources_can_be_read_from_catalog(spark):
    spark.range(3).createOrReplaceTempView("calendar")
    assert (
        Sources.from_catalog(spark, {"date_dimension": "calendar"})[
            "date_dimension"
        ].count()
        == 3
    )
