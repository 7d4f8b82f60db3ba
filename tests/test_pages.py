"""Tests for extracting data from HTML pages. All markup here, valid or malformed, is synthetic."""

import html
import random

import pytest

from gaugehouse.schemas import CELL_COLUMNS
from gaugehouse.sources import pages
from tests.support import assert_rows_equal, jan_timestamp, create_df, jan_date


def make_page(page_id, body, city="0001", day=1, status=200, fetched=2):
    url = f"/tenmin?prec_no=01&block_no={city}&year=2024&month=1&day={day}"
    return page_id, url, jan_timestamp(fetched), status, body


def make_html_row(*cells):
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def stations(spark, *codes):
    return create_df(
        spark,
        [("01", code) for code in codes],
        "province_code string, city_code string",
    )


def test_extracts_station_links_from_irregular_markup(spark):
    body = """
        <a href="?prec_no=90"><areas href="?prec_no=91"><!-- <area href="?prec_no=92"> -->
        <AREA data-alt="pin" HREF='?block_no=007&amp;prec_no=01#map'
              Alt = ' a "b" &amp;lt; c>d '/>
        <area alt="legend" href="?prec_no=">
        <area title="x alt='no'" hidden href=?prec_no=02>
        <area alt="cut" href="?prec_no=03"
    """
    page_rows = [
        make_page(1, body),
        make_page(2, body, status=404),
        make_page(3, None),
        make_page(4, body, status=None),
    ]
    assert_rows_equal(
        pages.extract_station_links(create_df(spark, page_rows, "station_pages")),
        "page_id link_no city_code city_name province_code url",
        [
            (1, 1, "007", ' a "b" &lt; c>d ', "01", "?block_no=007&prec_no=01#map"),
            (1, 2, "N/A", None, "02", "?prec_no=02"),
        ],
    )


def test_readings_round_trip_through_html(spark):
    rng = random.Random(2)
    cell_values = ["1.5", "--", "<0.5", "a & b", '"q"', "北", "&lt;", "1.5 )", ""]
    rows = [[rng.choice(cell_values) for _ in range(11)] for _ in range(3000)]
    cell_templates = [
        "<td>{}</td>",
        '<TD class="v">  {} </TD>\n',
        "<td><b>{}</b><br/></td >",
    ]
    body = "".join(
        "<TR class=r>"
        + "".join(rng.choice(cell_templates).format(html.escape(t)) for t in row)
        + "</tr>"
        for row in rows
    )
    assert_rows_equal(
        pages.extract_readings(create_df(spark, [make_page(1, body)], "reading_pages")),
        " ".join(["row_no", "obs_time", *CELL_COLUMNS]),
        [
            (row_no, *(text or None for text in row))
            for row_no, row in enumerate(rows, start=1)
        ],
    )


def test_extracts_only_closed_eleven_cell_rows_from_valid_pages(spark):
    cells = ["0"] * 10
    body = "".join(
        [
            make_html_row("menu"),
            make_html_row("wide", *cells, "0"),
            f"<!--\n{make_html_row('hidden', *cells)}-->",
            make_html_row("unclosed", *cells).removesuffix("</tr>"),
            make_html_row("kept", *cells[1:], "<i>x</i>" * 50_000),
            make_html_row("cut", *cells)[:-3],
        ]
    )
    page_rows = [
        make_page(1, body),
        make_page(2, body, day=32),
        make_page(3, body, city=""),
        make_page(4, None),
    ]
    readings_df = pages.extract_readings(create_df(spark, page_rows, "reading_pages"))
    assert_rows_equal(
        readings_df,
        "page_id row_no obs_time daylight_minutes",
        [(1, 1, "kept", "x" * 50_000)],
    )


def test_selects_latest_successful_page_per_active_station(spark):
    page_rows = [
        make_page(9, "", fetched=2),
        make_page(1, "", fetched=3),
        make_page(2, None, fetched=3),
        make_page(3, "", fetched=4, status=503),
        make_page(4, "", fetched=5, day=2),
        make_page(5, "", city="0002"),
    ]
    active_stations_df = stations(spark, "0001")
    latest_df = pages.get_latest_pages(
        create_df(spark, page_rows, "reading_pages"), active_stations_df, jan_date(1)
    )
    assert_rows_equal(latest_df, "page_id", [(2,)])


def test_refetch_reasons(spark):
    page_rows = [
        make_page(1, "</HTML>", "done"),
        make_page(2, "", "done", status=500),
        make_page(3, None, "short"),
        make_page(4, "</html>", "short", status=404, fetched=3),
        make_page(5, None, "down", status=None),
        make_page(6, "</html>", "never", day=2),
    ]
    active_stations_df = stations(spark, "done", "short", "down", "never")
    assert_rows_equal(
        pages.build_refetch_list(
            active_stations_df,
            create_df(spark, page_rows, "reading_pages"),
            jan_date(1),
        ),
        "city_code attempts last_fetched_at reason",
        [
            ("short", 2, jan_timestamp(3), "cut_short"),
            ("down", 1, jan_timestamp(2), "failed"),
            ("never", 0, None, "never_fetched"),
        ],
    )


def test_request_manifest_date_range_is_inclusive(spark):
    manifest_df = pages.build_request_manifest(
        stations(spark, "007"), jan_date(31), jan_date(32), base_url="/t"
    )
    assert_rows_equal(
        manifest_df,
        "url",
        [
            ("/t?prec_no=01&block_no=007&year=2024&month=1&day=31&view=",),
            ("/t?prec_no=01&block_no=007&year=2024&month=2&day=1&view=",),
        ],
    )
    with pytest.raises(ValueError):
        pages.build_request_manifest(stations(spark, "007"), jan_date(2), jan_date(1))
