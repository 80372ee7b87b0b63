from pathlib import Path
from types import SimpleNamespace

import pytest

from marginbook.scratch import materialize, new_scratch_path, get_scratch_dir
from marginbook.storage.schemas import ContractViolation
from marginbook.storage.table import ConcurrentUpdate, sync_derived_table, open_table
from marginbook.storage.totals import Totals


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory for specs like ``a1 b2``, where each token is a key (``_`` for null) and a digit."""

    def make_df(spec):
        values_sql = ", ".join(f"('{key}', {value})" for key, value in spec.split())
        return spark.sql(
            f"SELECT nullif(key, '_') AS key, value FROM VALUES {values_sql} AS t (key, value)"
        ).coalesce(1)

    return make_df


def format_rows(df):
    return " ".join(sorted(f"{row.key or '_'}{row.value}" for row in df.collect()))


def test_draft_is_not_visible_until_published(spark, root, rows):
    draft = open_table(spark, root).append(rows("a1"))
    assert format_rows(draft.rows()) == "a1"
    with pytest.raises(FileNotFoundError):
        open_table(spark, root).rows()
    draft.publish()
    assert format_rows(open_table(spark, root).rows()) == "a1"


def test_upsert_replaces_all_rows_with_matching_keys(spark, root, rows, at_any_size):
    before = (
        open_table(spark, root)
        .append(rows("c1 d1"))
        .publish()
        .append(rows("a1 a2 b1 _1"))
        .publish()
    )
    after = before.replace_keys(rows("a3 a3 e1 _2"), ["key"]).publish()
    assert format_rows(open_table(spark, root).rows()) == "_2 a3 a3 b1 c1 d1 e1"
    assert (format_rows(after.removed()), format_rows(after.added())) == (
        "_1 a1 a2",
        "_2 a3 a3 e1",
    )
    assert format_rows(before.rows()) == "_1 a1 a2 b1 c1 d1"


def test_upsert_rewrites_only_files_with_matching_keys(spark, root, rows, as_if_large):
    initial = open_table(spark, root).append(rows("a1 d1")).publish()
    table = initial.append(rows("b1 c1")).publish()
    replaced = table.replace_keys(rows("b2"), ["key"])
    assert set(table.live_folders) & set(replaced.live_folders) == set(
        initial.live_folders
    )
    assert set(table.live_folders) <= set(
        table.replace_keys(rows("e1"), ["key"]).live_folders
    )


def test_stale_keys_are_removed_without_replacement(spark, root, rows, at_any_size):
    table = open_table(spark, root).append(rows("a1 b1")).publish()
    assert (
        format_rows(table.replace_keys(rows("c1"), ["key"], stale=rows("a0")).rows())
        == "b1 c1"
    )


def test_only_rows_with_new_keys_are_appended(spark, root, rows, at_any_size):
    table = open_table(spark, root).append_new(rows("a1 _1"), ["key"]).publish()
    for _ in range(2):
        table = table.append_new(rows("a2 b2 _2"), ["key"]).publish()
    assert format_rows(table.rows()) == "_1 a1 b2"


def test_second_concurrent_writer_is_rejected(spark, root, rows):
    table = open_table(spark, root).append(rows("a1")).publish()
    first_draft = table.append(rows("b1"))
    second_draft = table.append(rows("c1"))
    first_draft.publish()
    with pytest.raises(ConcurrentUpdate):
        second_draft.publish()
    assert format_rows(open_table(spark, root).rows()) == "a1 b1"


def test_append_matches_columns_by_name_without_casting(spark, root, rows):
    table = open_table(spark, root).append(rows("a1")).publish()
    assert (
        format_rows(table.append(rows("b2").select("value", "key")).rows()) == "a1 b2"
    )
    with pytest.raises(ContractViolation) as exc_info:
        table.append(rows("b2").selectExpr("key AS name", "bigint(value) AS value"))
    assert exc_info.value.faults == {
        "key": "is missing",
        "name": "is not declared",
        "value": "is bigint, not int",
    }


def test_restore_rolls_back_rows_and_properties(spark, root, rows):
    initial = open_table(spark, root).append(rows("a1")).noting(mark=1).publish()
    initial.overwrite(rows("b1")).noting(mark=2).publish().restore(
        initial.version
    ).publish()
    restored = open_table(spark, root)
    assert (restored.version, restored.properties, format_rows(restored.rows())) == (
        3,
        {"mark": 1},
        "a1",
    )
    with pytest.raises(FileNotFoundError):
        restored.restore(4)


def test_derived_totals_apply_each_change_exactly_once(spark, root, rows):
    totals = Totals(keys=["key"], count="rows", sums={"value": ("value", "bigint")})
    table = open_table(spark, root).append(rows("a1 a2 b1")).publish()
    assert (
        format_rows(sync_derived_table(table, f"{root}-totals", totals.apply).rows())
        == "a3 b1"
    )

    table = (
        table.replace_keys(rows("a5"), ["key"], stale=rows("a0 b0"))
        .publish()
        .append(rows("a1 _4"))
        .publish()
    )
    for _ in range(2):
        assert (
            format_rows(
                sync_derived_table(table, f"{root}-totals", totals.apply).rows()
            )
            == "_4 a6"
        )
    assert (
        format_rows(
            sync_derived_table(
                table.restore(1).publish(), f"{root}-totals", totals.apply
            ).rows()
        )
        == "a3 b1"
    )


def test_scratch_space_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert Path(new_scratch_path(spark, "anything")).parent == checkpoint_dir


def test_scratch_dir_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)
