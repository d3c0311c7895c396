"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from airtraffic.operators import sketches
from airtraffic.queries import estimates
from airtraffic.sources import dataset
from tests.compare import records, to_sorted_tuples
from tests.rows import create_bronze_df, make_bronze_row


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_aircraft_per_day_and_week(spark, data_dir):
    addresses = defaultdict(list)
    for row in records(dataset.bronze(spark, data_dir).filter("icao24 IS NOT NULL")):
        addresses[
            row["origin_country"],
            datetime.fromtimestamp(row["snapshot_time"], UTC).date(),
        ].append(row["icao24"])
    actual = to_sorted_tuples(estimates.approx_distinct_aircraft(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(daily_addresses) for key, daily_addresses in addresses.items()
    }
    for country, day, _, aircraft_day, aircraft_week in actual:
        weekly_addresses = {
            address
            for days_ago in range(7)
            for address in addresses.get((country, day - timedelta(days_ago)), [])
        }
        assert aircraft_day == pytest.approx(
            len(set(addresses[country, day])), rel=0.05
        )
        assert aircraft_week == pytest.approx(len(weekly_addresses), rel=0.05)


def test_high_cardinality_sketch_is_compact_and_accurate(spark):
    sketches_df = sketches.build_daily_aircraft_sketches(
        create_bronze_df(spark, [make_bronze_row(f"{i:06x}", 0) for i in range(30_000)])
    )
    assert len(sketches_df.first().sketch) < 2**14 + 100
    assert sketches.estimate_distinct_aircraft(
        sketches_df
    ).first().aircraft_day == pytest.approx(30_000, rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    values = defaultdict(list)
    for row in records(dataset.silver(spark, data_dir).filter("NOT on_ground")):
        for metric in ("altitude_ft", "velocity_kmh"):
            if row[metric] is not None and math.isfinite(row[metric]):
                values[row["origin_country"], metric].append(row[metric])
    actual = to_sorted_tuples(estimates.approx_flight_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in actual) == dict.fromkeys(values, 6)
    for country, metric, percentile, count, estimate in actual:
        group_values = values[country, metric]
        assert count == len(group_values) and estimate in group_values
        assert (
            sum(value < estimate for value in group_values)
            <= (percentile + 1) / 100 * count + 1
        )
        assert (
            sum(value <= estimate for value in group_values)
            >= (percentile - 1) / 100 * count - 1
        )


def assert_frequent_items_within_error(
    actual: list[tuple], exact_counts: Counter, error: int
) -> None:
    assert [row[0] for row in actual] == list(range(1, min(20, len(exact_counts)) + 1))
    assert actual == sorted(actual, key=lambda row: (-row[2], row[1]))
    assert all(
        abs(count - exact_counts[callsign]) <= error and total == exact_counts.total()
        for _, callsign, count, total in actual
    )
    top_callsigns = {row[1] for row in actual}
    max_omitted_count = max(
        (
            count
            for callsign, count in exact_counts.items()
            if callsign not in top_callsigns
        ),
        default=0,
    )
    assert (
        max_omitted_count
        <= min(exact_counts[callsign] for callsign in top_callsigns) + 2 * error
    )


def test_frequent_callsigns(spark, data_dir):
    trimmed_callsigns = (
        (row["callsign"] or "").strip(" ")
        for row in records(dataset.bronze(spark, data_dir))
    )
    exact_counts = Counter(filter(None, trimmed_callsigns))
    actual = to_sorted_tuples(estimates.approx_frequent_callsigns(spark, data_dir))
    assert_frequent_items_within_error(
        actual, exact_counts, error=math.ceil(exact_counts.total() / 2000)
    )


@pytest.mark.parametrize("flood", [0, 6000], ids=["even", "flooded"])
def test_frequent_callsigns_with_long_tail(spark, flood):
    rng = random.Random(5)
    callsigns = [f"ONCE{i}" for i in range(12_000)] + [
        f"DEFAULT{rng.randrange(25)}" for _ in range(flood)
    ]
    rng.shuffle(callsigns)
    top_callsigns_df = sketches.get_top_callsigns(
        create_bronze_df(
            spark,
            [make_bronze_row("a1", 0, callsign=callsign) for callsign in callsigns],
        )
    )
    assert_frequent_items_within_error(
        to_sorted_tuples(top_callsigns_df), Counter(callsigns), error=0
    )
