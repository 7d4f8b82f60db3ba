"""Tests for refreshing the province and station dimensions from synthetic index pages."""

from functools import partial

import pytest

from gaugehouse.errors import EmptySnapshotError, OutOfOrderRunError
from gaugehouse.plans import dimensions
from tests.support import (
    assert_rows_equal,
    jan_timestamp,
    collect_multiset,
    create_df,
    jan_date,
)


def create_index_pages_df(spark, links_by_day):
    def render_html(links):
        return "".join(
            f'<area alt="{name}" href="?prec_no={query}">' for query, name in links
        )

    rows = [
        (day, "/", jan_timestamp(day), 200, render_html(links))
        for day, links in links_by_day.items()
    ]
    return create_df(spark, rows, "index_pages")


@pytest.fixture
def refresh(spark, warehouse):
    names_df = create_df(spark, [("01", "Coast")], "province_names")
    return lambda day, *links: dimensions.refresh_provinces(
        warehouse, create_index_pages_df(spark, {day: links}), names_df, jan_date(day)
    )


def test_refresh_lands_and_reloads_snapshot_quarantines_conflicts_and_preserves_ids(
    spark, warehouse, refresh
):
    history_table = warehouse.table("warehouse.province_history")
    refresh(2, ("01", "a"), ("02", "b"), ("03", "c"))
    initial_ids = collect_multiset(history_table.read(), "id", "province_code")
    second_snapshot = [("01", "renamed"), ("02", "x"), ("02", "y")]
    refresh(3, *second_snapshot)
    history_before_rerun = collect_multiset(history_table.read())
    refresh(3, *second_snapshot)

    assert collect_multiset(history_table.read()) == history_before_rerun
    assert initial_ids < collect_multiset(history_table.read(), "id", "province_code")
    assert_rows_equal(
        history_table.read(),
        "province_code province_name province_en valid_from valid_to",
        [
            ("01", "a", "Coast", jan_date(2), jan_date(3)),
            ("01", "renamed", "Coast", jan_date(3), None),
            ("02", "b", None, jan_date(2), None),
            ("03", "c", None, jan_date(2), jan_date(3)),
        ],
    )
    assert warehouse.landing.names() == [
        f"province_table-2024010{day}.csv" for day in (1, 2)
    ]
    assert_rows_equal(
        warehouse.read("raw.provinces"), "province_code province_name", second_snapshot
    )
    assert_rows_equal(
        spark.table("dim_province"), "province_en", [("Coast",), (None,), (None,)]
    )
    quarantined_df = warehouse.read("quarantine.province_conflicts")
    assert_rows_equal(
        quarantined_df,
        "list_date province_name",
        [(jan_date(3), "x"), (jan_date(3), "y")],
    )


def test_empty_and_out_of_order_snapshots_leave_tables_unchanged(warehouse, refresh):
    refresh(2, ("01", "a"))
    with pytest.raises(EmptySnapshotError):
        refresh(3)
    with pytest.raises(OutOfOrderRunError):
        refresh(1, ("01", "older"))
    assert len(warehouse.landing.names()) == 1
    assert_rows_equal(warehouse.read("raw.provinces"), "province_name", [("a",)])
    assert_rows_equal(
        warehouse.read("warehouse.province_history"), "valid_to", [(None,)]
    )


def test_rerun_reverts_deletion_caused_by_partial_snapshot(warehouse, refresh):
    provinces = [("01", "a"), ("02", "b")]
    refresh(2, *provinces)
    history_before = collect_multiset(warehouse.read("warehouse.province_history"))
    refresh(3, provinces[0])
    refresh(3, *provinces)
    assert (
        collect_multiset(warehouse.read("warehouse.province_history")) == history_before
    )


def test_station_catch_up_uses_point_in_time_provinces(spark, warehouse, refresh):
    refresh(2, ("01", "a"))
    refresh(5, ("02", "b"))
    links = [
        ("01&block_no=1", "one"),
        ("02&block_no=2", "two"),
        ("01&block_no=00", "all"),
    ]
    dimensions.catch_up_stations(
        warehouse,
        create_index_pages_df(
            spark,
            {
                1: links,
                3: links,
                4: links[2:],
                5: links,
                6: [("02&block_no=9", "late")],
            },
        ),
        partial(dimensions.landed_provinces, warehouse),
        create_df(spark, [("1", "Zed"), ("1", "Abe"), ("1", None)], "city_names"),
        until=jan_date(5),
    )
    assert_rows_equal(
        warehouse.read("warehouse.station_history"),
        "city_code city_en valid_from valid_to",
        [("1", "Abe", jan_date(3), jan_date(5)), ("2", None, jan_date(5), None)],
    )
