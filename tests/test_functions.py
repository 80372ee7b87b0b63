from datetime import datetime
from decimal import Decimal

from marginbook.functions.hashing import fingerprint
from marginbook.functions.money import LINE_AMOUNT, parse_fee
from marginbook.functions.times import truncate_to_hour, seconds_between, time_bucket
from marginbook.functions.transactions import CLIENT_ID
from tests.support import configured


def evaluate(spark, column, expression, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], f"{column} string")
    return dict(df.selectExpr(column, expression).collect())


def test_parse_fee_returns_exact_decimals(spark):
    expected = {
        " 2.50 ": "2.5",
        "250e-2": "2.5",
        "+.5": "0.5",
        "7.": "7",
        "-0.0000005": "-1e-6",
        "1e-999999999": "0",
    }
    actual = evaluate(spark, "fee", parse_fee("fee", LINE_AMOUNT), expected)
    assert actual == {text: Decimal(number) for text, number in expected.items()}


def test_parse_fee_returns_null_for_malformed_or_overflowing_values(spark):
    # These invalid values are synthetic test data.
    invalid = [
        None,
        "",
        ".",
        "N/A",
        "1,50",
        "14%",
        "٣",
        "NaN",
        "Infinity",
        "1d",
        "2\n",
        "\t2",
        "1e14",
        "1e999999999",
    ]
    assert evaluate(
        spark, "fee", parse_fee("fee", LINE_AMOUNT), invalid
    ) == dict.fromkeys(invalid)


def test_client_id_is_extracted_only_from_top_level_of_valid_json(spark):
    # The malformed JSON documents are synthetic test data.
    expected = {
        '{"clientId": "12"}': "12",
        ' {"a": [1], "clientId": 12} ': "12",
        '{"client\\u0049d": "12"}': "12",
        '{"clientId": " 12"}': " 12",
        '{"clientId": "null"}': "null",
        '{"clientId": null}': None,
        '{"clientid": "12"}': None,
        '{"referrer": {"clientId": "12"}}': None,
        '[{"clientId": "12"}]': None,
        '{"clientId": "12"': None,
        '{"clientId": "12",}': None,
        '{"clientId": "12"} x': None,
        '{"clientId": "12"}, {}': None,
        '{"clientId": "12"}]': None,
        '{"clientId": "12"},{}] x': None,
        '{"clientId": "12"},{"clientId": "12"}]': None,
        '{"clientId": 1.50}': "1.50",
        '{"clientId": 01}': None,
        '{"clientId": "12"}}': None,
        "{'clientId': '12'}": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, "clientdetails", CLIENT_ID, expected) == expected


def test_time_arithmetic_ignores_daylight_saving(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-10 01:30' AS early, TIMESTAMP_NTZ '2024-03-10 02:45:00.5' AS late"
    )
    bucket_diff = f"{time_bucket('late', 1800)} - {time_bucket('early', 1800)}"
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = df.selectExpr(
            truncate_to_hour("late"), seconds_between("early", "late"), bucket_diff
        ).first()
    assert tuple(actual) == (datetime(2024, 3, 10, 2), Decimal("4500.5"), 2)


def test_fingerprint_depends_on_null_position(spark):
    left, right = (
        spark.range(1)
        .selectExpr(fingerprint(["'x'", "NULL"]), fingerprint(["NULL", "'x'"]))
        .first()
    )
    assert left != right
