"""Compare per-station time series calculations with pure Python reference implementations.

The synthetic series is dense around the boundaries of the time blocks used for partitioning.
"""

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import pytest

from gaugehouse.operators.series import BLOCK_SLOTS
from gaugehouse.quality import sensors
from gaugehouse.reports.climate import find_rolling_rain_peaks
from tests.support import assert_rows_equal, make_reading, make_reading_at, readings

SLOT = timedelta(minutes=10)
HOUR = timedelta(hours=1)
BLOCK_BOUNDARIES = [
    datetime(1970, 1, 1) + SLOT * BLOCK_SLOTS * block for block in (617, 618, 621)
]


@pytest.fixture(scope="module")
def series():
    """Generate time-ordered (timestamp, value) points for each station."""
    rng, points_by_station = random.Random(9), {}
    raw_values = ("0.3", "5.3", "5.31", "-7.005", "11", "5.3000004", "1.0049999999996")
    values = list(map(Decimal, raw_values))
    for code in map(str, range(40)):
        points_by_station[code], value = [], values[0]
        for boundary in BLOCK_BOUNDARIES:
            ts = boundary - 10 * HOUR
            while ts < boundary + 10 * HOUR:
                ts += SLOT * rng.choice([1, 1, 1, 1, 2, 2, 5, 6, 6, 7])
                value = rng.choice(values) if rng.random() < 0.25 else value
                points_by_station[code].append((ts, value))
    points_by_station["frozen"] = [
        (BLOCK_BOUNDARIES[0] + HOUR * hour, values[0]) for hour in range(-2, 1600)
    ]
    return points_by_station


@pytest.fixture(scope="module")
def raw(spark, series):
    """Return the series as raw readings, plus invalid and superseded rows that must be ignored."""
    rows = [
        make_reading(None),
        make_reading(city=None),
        make_reading(time="12:05", city="0", temperature_c="1"),
    ]
    for code, points in series.items():
        for ts, value in points:
            versions = [(900, "99"), (901, str(value)), (901, "-99"), (902, "--")]
            rows += [
                make_reading_at(
                    ts,
                    city=code,
                    loaded=load_day,
                    temperature_c=cell,
                    precipitation_mm=cell,
                )
                for load_day, cell in versions
            ]
    return readings(spark, *rows)


def test_detects_outages(series, raw):
    expected = [
        (
            code,
            last_seen_at,
            resumed_at,
            (resumed_at - last_seen_at) // timedelta(minutes=1),
        )
        for code, points in series.items()
        for (last_seen_at, _), (resumed_at, _) in pairwise(points)
        if resumed_at - last_seen_at > HOUR
    ]
    outages_df = sensors.detect_outages(raw)
    assert_rows_equal(
        outages_df, "city_code last_seen_at resumed_at gap_minutes", expected
    )


def test_detects_stuck_sensors(series, raw):
    expected = []
    for code, points in series.items():
        runs = [[points[0]]]
        for (prev_ts, prev_value), (ts, value) in pairwise(points):
            if value != prev_value or ts - prev_ts > HOUR:
                runs.append([])
            runs[-1].append((ts, value))
        expected += [
            (code, run[0][0], run[-1][0], len(run), float(run[0][1]))
            for run in runs
            if run[-1][0] - run[0][0] >= 3 * HOUR
        ]
    stuck_df = sensors.detect_stuck_sensors(raw)
    assert_rows_equal(
        stuck_df, "city_code started_at ended_at readings temperature_c", expected
    )


def test_detects_temperature_spikes(series, raw):
    expected = [
        (code, ts, float(value), float(prev_value), float(next_value))
        for code, points in series.items()
        for (prev_ts, prev_value), (ts, value), (next_ts, next_value) in zip(
            points, points[1:], points[2:]
        )
        if max(ts - prev_ts, next_ts - ts) <= HOUR
        and (
            value - max(prev_value, next_value) > 5
            or min(prev_value, next_value) - value > 5
        )
    ]
    spikes_df = sensors.detect_temperature_spikes(raw)
    assert expected
    assert_rows_equal(
        spikes_df, "city_code observed_at temperature_c previous_c next_c", expected
    )


def test_interpolates_temperature_gaps(series, raw):
    def round_half_up(value):
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))

    expected = []
    for code, points in series.items():
        expected += [(code, ts, round_half_up(value), False) for ts, value in points]
        for (start_ts, start_value), (end_ts, end_value) in pairwise(points):
            steps = (end_ts - start_ts) // SLOT
            expected += [
                (
                    code,
                    start_ts + SLOT * step,
                    round_half_up(
                        start_value + (end_value - start_value) * step / steps
                    ),
                    True,
                )
                for step in range(1, steps if steps <= 6 else 0)
            ]
    interpolated_df = sensors.interpolate_temperature_gaps(raw)
    assert_rows_equal(
        interpolated_df, "city_code observed_at temperature_c is_filled", expected
    )


def test_finds_rolling_rain_peaks(series, raw):
    expected = []
    for code, points in series.items():
        for hours in (1, 3, 24):
            windows = {
                end_ts: [
                    mm
                    for ts, mm in points[max(i - 144, 0) : i + 1]
                    if end_ts - ts < hours * HOUR
                ]
                for i, (end_ts, _) in enumerate(points)
            }
            end_ts, values = max(windows.items(), key=lambda window: sum(window[1]))
            expected.append((code, hours, float(sum(values)), end_ts, len(values)))
    peaks_df = find_rolling_rain_peaks(raw)
    assert_rows_equal(
        peaks_df, "city_code window_hours rain_mm ended_at readings", expected
    )
