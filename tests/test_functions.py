"""Tests for column expressions: numeric parsing, exact means, time slots, dates and URLs."""

import random
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from gaugehouse.functions import clock, exact, markup, urls
from gaugehouse.functions.cells import number, numeric_text
from gaugehouse.operators.staging import round_measures
from tests.support import create_df


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = create_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return dict(df.select("x", expression).collect())


def test_number_parses_only_plain_decimals(spark):
    valid = {"1.5": 1.5, "-2": -2.0, "+007": 7.0, "  3 ": 3.0, "1" + "0" * 30: 1e30}
    invalid = [
        "--",
        "1.5 )",
        "1d",
        "1e2",
        "NaN",
        "",
        " ",
        "1,5",
        ".5",
        "5.",
        "１",
        "3\n",
        "\t3",
        None,
    ]
    assert evaluate_expression(spark, number("x"), [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


@pytest.mark.parametrize("places", [0, 2, 6])
def test_exact_mean_matches_decimal_arithmetic(spark, places):
    rng = random.Random(1)
    groups = defaultdict(list, tie=["1.00", "1.01"], negative_tie=["-1.00", "-1.01"])
    groups["just_below_tie"] = ["1.005"] * 999 + ["1.004999"]
    groups["huge"] = ["1" + "0" * 20, "3" + "0" * 20]
    groups["seven_places"], groups["negative"] = ["1.0049996"], ["-1.004" + "9" * 20]
    groups["tie_in_last_place"] = ["+0.004999999999999999", " 0.005000000000000001 "]
    groups["mixed_signs"] = ["-3.000000000000000001", "0.990000000000000002"]
    for _ in range(3000):
        groups[str(rng.randrange(1000))].append(
            f"{rng.uniform(-50, 1100):.{rng.randrange(4)}f}"
        )
    df = create_df(
        spark, [(g, x) for g, xs in groups.items() for x in xs], "g string, x string"
    )

    actual = dict(
        df.groupBy("g").agg(exact.exact_mean(numeric_text("x"), places)).collect()
    )

    for group, values in groups.items():
        mean = sum(map(Decimal, values)) / len(values)
        assert actual[group] == float(
            mean.quantize(Decimal(10) ** -places, ROUND_HALF_UP)
        ), group


def test_rounded_mean_resolves_near_tie_over_trillion_rows(spark):
    total = exact.parse_exact(lit("1004999999999.999999"))
    count = lit(10**12)
    assert spark.range(1).select(exact.rounded_mean(total, count)).first()[0] == 1.0


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    ratios = evaluate_expression(
        spark, exact.rounded_ratio(col("x"), lit(1000)), [1005, -1005, -4], "int"
    )
    assert ratios == {1005: 1.01, -1005: -1.01, -4: 0.0}


def test_measures_are_rounded_half_away_from_zero_to_any_scale(spark):
    values = (1.005, "-2.5", "1.0049996", "--")
    df = create_df(spark, [values], "a double, b string, c string, d string")
    assert tuple(round_measures(df, df.columns).first()) == (1.01, -2.5, 1.0, None)
    assert tuple(round_measures(df, ["a", "b"], 0).first()) == (
        1.0,
        -3.0,
        "1.0049996",
        "--",
    )


def test_is_slot_time_accepts_exactly_144_times(spark):
    times = [
        f"{hour:02}:{minute:02}" for hour in range(26) for minute in range(0, 70, 5)
    ]
    actual = evaluate_expression(
        spark, clock.is_slot_time(col("x")), [*times, "7:20", "07:20\n", ""]
    )
    assert [time for time, is_slot in actual.items() if is_slot] == [
        f"{slot // 6:02}:{slot % 6}0" for slot in range(1, 145)
    ]


def test_last_slot_maps_to_next_midnight(spark):
    timestamp = clock.slot_to_timestamp(
        clock.epoch_slot(lit(date(1969, 2, 28)), col("x"))
    )
    assert evaluate_expression(spark, timestamp.cast("string"), ["00:10", "24:00"]) == {
        "00:10": "1969-02-28 00:10:00",
        "24:00": "1969-03-01 00:00:00",
    }


def test_business_date_formatting_and_extract_filenames(spark):
    interval_end = datetime(2024, 3, 1, 23, 59)
    day = clock.business_date(clock.timestamp_ntz_literal(interval_end))
    formatted_df = spark.range(1).select(
        clock.format_slash_date(day),
        clock.parse_slash_date(clock.format_slash_date(day)),
        clock.extract_name(lit("city"), day),
        clock.extract_name(lit("City"), day),
    )
    filename = "city_table-20240229.csv"
    assert tuple(formatted_df.first()) == (
        "2024/02/29",
        date(2024, 2, 29),
        filename,
        None,
    )
    assert (
        clock.format_extract_filename("city", clock.day_before(interval_end))
        == filename
    )


def test_html_entities_are_decoded_once(spark):
    decoded = {
        "&lt;a&gt; &quot;b&#39; &amp;c": "<a> \"b' &c",
        "&amp;lt;&#38;amp;": "&lt;&amp;",
        "5&deg;C &times; &hearts;&NotEqual;": "5°C × ♥≠",
        "&#21271;&#x20BB7;;": "北𠮷;",
    }
    unchanged = [
        "",
        "a & b; c",
        "&&",
        "&amp",
        "&what;",
        "&#0;",
        "&#xD800;",
        "&#9999999;",
        None,
    ]
    expected = {**decoded, **{text: text for text in unchanged}}
    assert (
        evaluate_expression(spark, markup.decode_entities(col("x")), expected)
        == expected
    )


def test_extract_query_parameter_returns_first_exact_match(spark):
    expected = {
        "/p?prec_no=03": "03",
        "/p?old_prec_no=1&prec_no=2&prec_no=3#map": "2",
        "/a page?x=|&prec_no=4": "4",
        "/p?prec_no=&prec_no=5": None,
        "/p?PREC_NO=6": None,
        "/p?x=1#map&prec_no=7": None,
        "/p&prec_no=8": None,
    }
    assert (
        evaluate_expression(
            spark, urls.extract_query_parameter(col("x"), "prec_no"), expected
        )
        == expected
    )


def test_parse_requested_date_returns_null_for_invalid_dates(spark):
    expected = {
        "?day=09&month=03&year=2024": date(2024, 3, 9),
        "?year=2023&month=2&day=29": None,
        "?year=0&month=1&day=1": None,
        "?year=99999999999&month=1&day=1": None,
        "?year=2024&month=x&day=1": None,
        "?year=2024&month=1": None,
    }
    assert (
        evaluate_expression(spark, urls.parse_requested_date(col("x")), expected)
        == expected
    )
