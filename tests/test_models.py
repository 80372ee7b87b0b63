"""Tests that evaluate the models against held-out outcomes."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import expr, struct

from marginbook.models.anomalies import profit_anomaly_detection
from marginbook.models.churn import score_churn_risk, wallet_churn_model
from marginbook.models.failures import score_failure_risk, failure_risk_model
from marginbook.models.forecast import fee_revenue_forecast, forecast_fees
from marginbook.models.missing_fees import estimate_fees, service_fee_imputation
from marginbook.models.segments import segment_wallets, wallet_segments
from marginbook.scratch import new_scratch_path
from marginbook.sources.catalog import Sources
from marginbook.storage.table import open_table
from tests.support import (
    FAILED,
    POSTED,
    kind,
    read_settled_transactions,
    transaction,
    write_tables,
)

pytestmark = pytest.mark.slow

CREATED = "transaction_createdat_local"
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def settled(large_dir):
    return pd.DataFrame(read_settled_transactions(large_dir))


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_failure_model_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    scored = failure_risk_model(spark, large_dir).toPandas()
    assert compute_roc_auc(scored.risk, scored.failed) >= 0.72
    assert scored.risk.mean() == pytest.approx(scored.failed.mean(), abs=0.03)


def test_churn_model_meets_auc_threshold(spark, large_dir, settled):
    scored = (
        wallet_churn_model(spark, large_dir).toPandas().set_index("walletdetailsid")
    )
    may, june = (
        settled[settled[CREATED].dt.month == month].walletdetailsid.value_counts()
        for month in (5, 6)
    )
    assert scored.may_transactions.to_dict() == may.to_dict()
    assert set(scored[scored.churned].index) == set(may.index) - set(june.index)
    assert compute_roc_auc(scored.risk, scored.churned) >= 0.70


def test_segmentation_explains_type_mix_variance_and_stores_centroids(
    spark, large_dir, settled, tmp_path
):
    assignments = segment_wallets(
        Sources.from_folder(spark, large_dir).transactions, str(tmp_path)
    ).toPandas()
    segments = assignments.set_index("walletdetailsid").segment
    type_counts = pd.crosstab(settled.walletdetailsid, settled.txntype)
    type_shares = type_counts.div(type_counts.sum(axis=1), axis=0)[
        type_counts.sum(axis=1) >= 5
    ]
    assert sorted(segments.index) == sorted(type_shares.index) and set(segments) == set(
        range(5)
    )

    inertia = (
        ((type_shares - type_shares.groupby(segments).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.65 * ((type_shares - type_shares.mean()) ** 2).to_numpy().sum()
    centroids = type_shares.groupby(segments).mean().stack()
    stored = {
        (row.segment, row.txntype): row.share
        for row in open_table(spark, str(tmp_path)).rows().collect()
    }
    assert stored == pytest.approx(centroids[centroids > 0].to_dict())


def test_two_week_forecast_is_close_to_actual_fees(spark, large_dir, settled):
    predictions = fee_revenue_forecast(spark, large_dir).toPandas()
    fees = settled.groupby(["txntype", settled[CREATED].dt.date]).service_fees.sum()
    assert Counter(predictions.day) == {date(2024, 6, day): 2 for day in range(17, 31)}
    assert list(predictions.actual) == [
        fees[row.txntype, row.day] for row in predictions.itertuples()
    ]
    assert (
        predictions.forecast / predictions.actual.astype(float) - 1
    ).abs().median() <= 0.18


def test_fee_imputation_beats_per_type_median_baseline(spark, large_dir, settled):
    labeled = settled[settled.hasservicefees.eq(True)].dropna(
        subset=["txntype", "txn_amount", CREATED, "service_fees"]
    )
    labeled = labeled.assign(fee=labeled.service_fees.astype(float)).set_index("id")
    train = labeled[labeled[CREATED] < str(JUNE)]
    holdout = labeled[labeled[CREATED] >= str(JUNE)]
    predictions = (
        service_fee_imputation(spark, large_dir)
        .where("role = 'holdout'")
        .toPandas()
        .set_index("id")
    )
    assert sorted(predictions.index) == sorted(holdout.index)
    baseline = holdout.txntype.map(train.groupby("txntype").fee.median()).fillna(0)
    assert (predictions.estimate - holdout.fee).abs().median() <= 0.5 * (
        baseline - holdout.fee
    ).abs().median()


def test_anomaly_detection_flags_only_mistyped_fee_outlier_amount_and_volume_spike(
    spark, tmp_path
):
    def make_top_up(name, day, fee, amount="100"):
        created = datetime(2024, 1, 1) + timedelta(days=day)
        return transaction(
            name,
            service_fees=fee,
            txn_amount=amount,
            transaction_createdat_local=created,
        )

    rows = [
        make_top_up(f"{day}-{i}", day, f"2.{i}") for day in range(70) for i in range(10)
    ]
    rows += [
        make_top_up("mistyped", 10, "250"),
        make_top_up("peerless", 10, "2500", amount="100000"),
    ]
    rows += [make_top_up(f"rush-{i}", 40, "2.5") for i in range(40)]
    anomalies = profit_anomaly_detection(
        spark, write_tables(tmp_path, transactions_dimension=rows)
    ).collect()
    assert {anomaly.measure for anomaly in anomalies} == {"revenue", "profit"}
    assert {(anomaly.level, anomaly.day, anomaly.txn_key) for anomaly in anomalies} == {
        ("transaction", date(2024, 1, 11), "mistyped"),
        ("transaction", date(2024, 1, 11), "peerless"),
        ("day", date(2024, 1, 11), None),
        ("day", date(2024, 2, 10), None),
    }


@pytest.mark.parametrize(
    ("job", "prediction", "low", "high"),
    [
        (failure_risk_model, "risk", 0, 1),
        (wallet_churn_model, "risk", 0, 1),
        (wallet_segments, "segment", 0, 4),
        (fee_revenue_forecast, "forecast", 0, math.inf),
        (service_fee_imputation, "estimate", -math.inf, math.inf),
    ],
)
def test_predictions_are_valid_on_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, job, prediction, low, high
):
    values = [
        row[prediction]
        for folder in (awkward_dir, empty_dir)
        for row in job(spark, folder).collect()
    ]
    assert values and all(
        math.isfinite(value) and low <= value <= high for value in values
    )


@pytest.mark.parametrize(
    "predict",
    [
        lambda df, path: score_failure_risk(df, path, JUNE).select("id", "risk"),
        lambda df, path: score_churn_risk(df, path, MAY).select(
            "walletdetailsid", "risk"
        ),
        lambda df, path: estimate_fees(df, path, JUNE).select("id", "estimate"),
        lambda df, path: forecast_fees(df, JUNE, 14).select(
            struct("txntype", "day"), "forecast"
        ),
    ],
    ids=["failures", "churn", "missing fees", "forecast"],
)
def test_future_outcomes_do_not_leak_into_predictions(spark, sample_dir, predict):
    source_df = Sources.from_folder(spark, sample_dir).transactions
    future = f"{CREATED} >= '{JUNE}'"
    altered_df = source_df.withColumns(
        {
            "transactionstatus": expr(
                f"IF({future}, IF(hash(id) > 0, '{FAILED}', '{POSTED}'), transactionstatus)"
            ),
            "service_fees": expr(
                f"CAST(IF({future}, 999, service_fees) AS decimal(10,2))"
            ),
        }
    )
    before, after = (
        dict(predict(df, new_scratch_path(spark, "model")).collect())
        for df in (source_df, altered_df)
    )
    common_keys = list(before.keys() & after.keys())
    assert common_keys and [after[key] for key in common_keys] == pytest.approx(
        [before[key] for key in common_keys]
    )


@pytest.mark.parametrize("mixes", [1, 4, 7])
def test_segmentation_separates_wallets_that_differ_only_in_rare_types(
    spark, tmp_path, mixes
):
    rows = [
        transaction(f"{wallet} {type_id}", str(type_id), walletdetailsid=str(wallet))
        for wallet in range(2 * mixes)
        for type_id in (*range(66), 100 + wallet % mixes)
    ]
    assignments = wallet_segments(
        spark, write_tables(tmp_path, transactions_dimension=rows)
    ).collect()
    assert {row.segment for row in assignments} == set(range(min(mixes, 5)))
    assert (
        len({(int(row.walletdetailsid) % mixes, row.segment) for row in assignments})
        == mixes
    )


def make_top_ups(day, count, fee):
    created = datetime(2024, 1, 1) + timedelta(days=day)
    return [
        transaction(f"{day} {fee} {n}", service_fees=fee, **{CREATED: created})
        for n in range(count)
    ]


def test_forecast_uses_full_history_and_is_robust_to_outliers(spark, tmp_path):
    def forecast(name, extra_rows):
        rows = [
            row for day in range(110, 168) for row in make_top_ups(day, 20, "1")
        ] + extra_rows
        forecast_df = fee_revenue_forecast(
            spark, write_tables(tmp_path / name, transactions_dimension=rows)
        )
        return [
            row.forecast
            for row in forecast_df.collect()
            if row.txntype == kind("TOP_UP")
        ]

    assert sum(forecast("low", make_top_ups(0, 1, "5"))) != pytest.approx(
        sum(forecast("high", make_top_ups(0, 1, "25")))
    )
    assert forecast("mistyped", make_top_ups(160, 1, "90000")) == pytest.approx(
        [20] * 14, rel=0.01
    )


def test_anomaly_detection_flags_small_group_outlier_and_missing_day(spark, tmp_path):
    rows = [row for day in range(70) if day != 40 for row in make_top_ups(day, 10, "2")]
    bills = [*make_top_ups(69, 25, "2.0"), *make_top_ups(69, 1, "90000")]
    rows += [{**row, "txntype": kind("BILL_PAYMENT")} for row in bills]
    anomalies = profit_anomaly_detection(
        spark, write_tables(tmp_path, transactions_dimension=rows)
    ).collect()
    assert {anomaly.txn_key or anomaly.day for anomaly in anomalies} == {
        "69 90000 0",
        date(2024, 2, 10),
    }
