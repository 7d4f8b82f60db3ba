"""Test incremental and single-pass SCD Type 2 loads against a Python reference implementation."""

import random

import pytest
from pyspark.sql.functions import col

from gaugehouse.operators.history import (
    Dimension,
    apply_snapshot,
    find_hard_deletes,
    replay_snapshots,
    roll_back_history,
)
from tests.support import assert_rows_equal, create_df, jan_date

MEMBER_DIMENSION = Dimension("code", ("name",))
SNAPSHOT_SCHEMA = "list_date date, code string, name string"
HISTORY_SCHEMA = "code string, name string, valid_from date, valid_to date"
HISTORY_COLUMNS = "code name valid_from valid_to"


def build_expected_history(rows):
    closed, current = [], {}
    for day in sorted({row[0] for row in rows}):
        for code in {row[1] for row in rows} - {None}:
            names = {
                name
                for snapshot_date, key, name in rows
                if (snapshot_date, key) == (day, code)
            }
            if len(names) > 1 or (code in current and names == {current[code][0]}):
                continue
            if code in current:
                closed.append((code, *current.pop(code), day))
            if names:
                current[code] = (names.pop(), day)
    return closed + [(code, *version, None) for code, version in current.items()]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return [
        (jan_date(day), code, rng.choice(["a", "a", "a", "b", None]))
        for day in (1, 2, 5, 6, 7, 9)
        for code in [None, *map(str, range(150))]
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def test_incremental_snapshots_match_reference(spark, rows):
    history_df = create_df(spark, [], HISTORY_SCHEMA)
    for day in sorted({row[0] for row in rows}):
        snapshot_df = create_df(
            spark, [row for row in rows if row[0] == day], SNAPSHOT_SCHEMA
        ).drop("list_date")
        history_df = create_df(
            spark,
            apply_snapshot(history_df, snapshot_df, MEMBER_DIMENSION, day).collect(),
            HISTORY_SCHEMA,
        )
    assert_rows_equal(history_df, HISTORY_COLUMNS, build_expected_history(rows))


def test_single_pass_replay_matches_reference(spark, rows):
    assert_rows_equal(
        replay_snapshots(create_df(spark, rows, SNAPSHOT_SCHEMA), MEMBER_DIMENSION),
        HISTORY_COLUMNS,
        build_expected_history(rows),
    )


@pytest.mark.parametrize("day", [jan_date(1), jan_date(6), jan_date(10)])
def test_rollback_then_replay_restores_history(spark, rows, day):
    rolled_back_df = roll_back_history(
        create_df(spark, build_expected_history(rows), HISTORY_SCHEMA), day
    )
    assert_rows_equal(
        rolled_back_df,
        HISTORY_COLUMNS,
        build_expected_history([row for row in rows if row[0] < day]),
    )
    later_snapshots_df = create_df(spark, rows, SNAPSHOT_SCHEMA).filter(
        col("list_date") >= day
    )
    assert_rows_equal(
        replay_snapshots(later_snapshots_df, MEMBER_DIMENSION, rolled_back_df),
        HISTORY_COLUMNS,
        build_expected_history(rows),
    )


def test_untracked_columns_are_retained_without_creating_versions(spark):
    history_rows = [
        (1, "first", "A", "a", jan_date(1), None),
        (2, "first", "B", "b", jan_date(1), None),
    ]
    history_df = create_df(
        spark, history_rows, f"id bigint, english string, {HISTORY_SCHEMA}"
    )
    snapshot_rows = [("A", "a", "second"), ("B", "b2", "second"), ("B", "b2", None)]
    snapshot_df = create_df(
        spark, snapshot_rows, "code string, name string, english string"
    )
    assert_rows_equal(
        apply_snapshot(history_df, snapshot_df, MEMBER_DIMENSION, jan_date(2)),
        f"id english {HISTORY_COLUMNS}",
        [
            history_rows[0],
            (*history_rows[1][:-1], jan_date(2)),
            (None, "second", "B", "b2", jan_date(2), None),
        ],
    )


def test_absent_keys_can_be_left_open(spark):
    history_rows = [("A", "a", jan_date(1), None)]
    empty_snapshot_df = create_df(spark, [], "code string, name string")
    history_df = create_df(spark, history_rows, HISTORY_SCHEMA)
    result_df = apply_snapshot(
        history_df, empty_snapshot_df, MEMBER_DIMENSION, jan_date(2), close_absent=False
    )
    assert_rows_equal(result_df, HISTORY_COLUMNS, history_rows)


def test_hard_deletes_are_distinguished_from_updates(spark):
    intervals = [(1, 2), (2, 3), (5, 6)]
    history_df = create_df(
        spark,
        [("A", "a", jan_date(start), jan_date(end)) for start, end in intervals],
        HISTORY_SCHEMA,
    )
    deleted_df = find_hard_deletes(history_df, MEMBER_DIMENSION)
    assert_rows_equal(
        deleted_df,
        "valid_to returned_on",
        [(jan_date(3), jan_date(5)), (jan_date(6), None)],
    )
