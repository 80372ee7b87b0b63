"""Test operators against window functions and brute-force results, with a hot key that spans many partitions."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr, lit, rank

from marginbook.functions.money import total
from marginbook.operators.components import group_by_links
from marginbook.operators.joins import salted_lookup_join, filter_by_keys
from marginbook.operators.latest import latest
from marginbook.operators.ordered import (
    as_of_join,
    with_cumulative_counts,
    with_preceding_max,
    quantile,
    rank_descending,
    with_running_sums,
    top_n_per_group,
)
from marginbook.operators.rollup import rollup_distinct
from marginbook.scratch import materialize
from tests.support import collect_multiset, configured


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def values():
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", "x", "y", None]
    return [
        (row_id, rng.choice(keys), rng.choice([None, *range(40)]), rng.randint(-5, 5))
        for row_id in range(600)
    ]


@pytest.fixture(scope="module")
def rows(spark, values):
    return materialize(
        spark.createDataFrame(values, "id int, key string, time int, value int")
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums(rows, keys):
    window = Window.partitionBy(*keys)
    expected = rows.select(
        "*",
        F.sum("value").over(window.orderBy(desc("time"), "id")),
        F.sum("value").over(window),
    )
    assert collect_multiset(
        with_running_sums(rows, keys, [desc("time"), "id"], {"sum": "value"})
    ) == collect_multiset(expected)


def test_preceding_max(rows):
    sparse_expr = "IF(id % 97 = 0, id, NULL)"
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.select("*", F.max(expr(sparse_expr)).over(preceding_window))
    assert collect_multiset(
        with_preceding_max(rows, ["key"], ["time", "id"], {"found": sparse_expr})
    ) == collect_multiset(expected)


def test_ties_share_a_rank(rows):
    expected = rows.select(
        "*", rank().over(Window.partitionBy("key").orderBy(desc("value")))
    )
    assert collect_multiset(
        rank_descending(rows, ["key"], "value", "rank")
    ) == collect_multiset(expected)


def test_quantiles_are_exact(rows):
    histogram = with_cumulative_counts(
        rows.groupBy("key", "time").count(), ["key"], "time", "count"
    )
    expected = rows.groupBy("key").agg(
        expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY time)")
    )
    assert collect_multiset(
        histogram.groupBy("key").agg(quantile("time", 75))
    ) == collect_multiset(expected)


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_group(spark, rows, threshold):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    expected = rows.withColumn("place", row_number).filter("place <= 5")
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        assert collect_multiset(
            top_n_per_group(rows, ["key"], ["value", "id"], 5, "place")
        ) == collect_multiset(expected)


def test_as_of_join(rows, values):
    versions = [row for row in values if row[0] % 20 == 0 and None not in row]

    def get_version_as_of(key, time):
        candidates = [
            (ts, row_id)
            for row_id, row_key, ts, _ in versions
            if row_key == key and time is not None and ts <= time
        ]
        return max(candidates)[1] if candidates else None

    versions_df = rows.filter("id % 20 = 0").selectExpr("key", "time", "id AS version")
    actual = as_of_join(rows, versions_df, ["key"], "time", "id", "version")
    assert collect_multiset(actual) == Counter(
        (*row, get_version_as_of(row[1], row[2])) for row in values
    )


def test_rollup_distinct(rows):
    df = rows.selectExpr(
        "key",
        "time % 3 AS part",
        "string(id DIV 2) AS many",
        "string(time) AS few",
        "value",
    )
    expected = df.rollup("key", "part").agg(
        expr("2 - bit_count(grouping_id()) AS level"),
        count_distinct("few").alias("few"),
        count_distinct("many").alias("many"),
        total("value").alias("value"),
    )
    actual = rollup_distinct(
        df, ["key", "part"], {"few": "few", "many": "many"}, {"value": "value"}
    )
    assert collect_multiset(actual) == collect_multiset(
        expected.select(*actual.columns)
    )


def test_salted_lookup_join_equals_left_join_when_salt_collides_with_key(spark, rows):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('a', 3), (NULL, 4) AS t (key, found)"
    )
    salted_df = rows.withColumn("salt", lit("a"))
    actual = salted_lookup_join(salted_df, lookup_df, "key", "salt")
    assert collect_multiset(actual) == collect_multiset(
        salted_df.join(lookup_df, "key", "left").select(*actual.columns)
    )


def test_filter_by_keys(rows, values, at_any_size):
    filter_keys = {row[1:3] for row in values[:60]}
    actual = filter_by_keys(rows, rows.filter("id < 60").select("key", "time"))
    assert collect_multiset(actual) == Counter(
        row for row in values if row[1:3] in filter_keys
    )
    assert filter_by_keys(rows, rows.filter("id < 0").select("key")).isEmpty()


def test_latest_deduplicates_before_filtering(spark):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    records = [
        ("a", early, 1),
        ("a", late, -1),
        ("b", None, 2),
        ("b", early, 3),
        ("c", None, 4),
        ("c", None, 4),
    ]
    df = spark.createDataFrame(records, "id string, loaddate timestamp_ntz, value int")
    assert collect_multiset(latest(df, "value", where="value > 0")) == Counter(
        [("b", 3), ("c", 4)]
    )


def test_group_by_links_finds_connected_components_in_chain_and_star_graphs(spark):
    rng = random.Random(5)
    memberships = [
        (f"chain{i:03}", f"c{i + offset}") for i in range(300) for offset in (0, 1)
    ]
    memberships += [(f"star{i}", "centre") for i in range(300)]
    memberships += [
        (f"m{rng.randrange(200)}", rng.choice([None, f"l{rng.randrange(150)}"]))
        for _ in range(400)
    ]

    components = {member: {member} for member, _ in memberships}
    members_by_link = defaultdict(list)
    for member, link in memberships:
        if link is not None:
            members_by_link[link].append(member)
    for members in members_by_link.values():
        merged = set().union(*(components[member] for member in members))
        components.update(dict.fromkeys(merged, merged))

    actual = group_by_links(
        spark.createDataFrame(memberships, "member string, link string")
    )
    assert collect_multiset(actual) == Counter(
        (member, min(component), len(component))
        for member, component in components.items()
    )
