"""Tests for query plan properties that matter at scale and for code paths that only large inputs trigger."""

import math
import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.clock import SECONDS_PER_DAY
from airtraffic.operators import clean, decode, metrics, timeline
from airtraffic.operators.boxes import BoxIndex
from airtraffic.operators.encounters import close_encounters
from airtraffic.operators.relational import materialize_lookup
from airtraffic.queries.catalog import discover_queries, get_query_sql
from airtraffic.queries.maps import CLOSE_ENCOUNTERS_SQL
from airtraffic.sources import dataset
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.rows import timestamp_at, write_data_dir, make_silver_row, silver


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_decode_parses_payload_once_without_shuffle_or_python_udf(
    spark, sample_dir, plan_of
):
    plan = plan_of(decode.to_bronze(dataset.responses(spark, sample_dir)))
    assert plan.count("regexp_replace(payload") == 1
    assert plan.count("from_json(ArrayType(StringType") == 1
    assert set(parse_plan_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Filter",
        "Generate",
    }


def test_strict_load_has_no_shuffle_or_checkpoint(spark, sample_dir, plan_of):
    responses_df = dataset.responses(spark, sample_dir)
    for df in (
        decode.filter_well_formed_states(
            decode.decode_and_validate(responses_df, strict=True)
        ),
        decode.get_strict_load_outcomes(responses_df),
    ):
        plan = plan_of(df)
        assert (
            set(parse_plan_operators(plan))
            <= {"Scan", "ColumnarToRow", "Project", "Filter", "Generate"}
            and "RDD" not in plan
        )


def test_position_jumps_shuffles_once_before_aggregating(spark, sample_dir, plan_of):
    operators = parse_plan_operators(
        plan_of(discover_queries()["position_jumps"](spark, sample_dir))
    )
    assert [op for op in operators if op.endswith(("Aggregate", "Exchange"))][:2] == [
        "Exchange",
        "SortAggregate",
    ]


@pytest.mark.parametrize("name", ["position_jumps", "holding_detection"])
def test_sorted_scans_are_independent_of_arrow_batch_boundaries(
    spark, awkward_dir, setting, name
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    query = discover_queries()[name]
    assert_same_rows(
        query(spark, awkward_dir), run_sql(awkward_dir, get_query_sql(query))
    )


def test_build_silver_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(clean.build_silver(dataset.bronze(spark, sample_dir)))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(latitude,-90.0\)", plan)
    assert "sensors" not in plan
    assert parse_plan_operators(plan).count("Exchange") == 1
    assert parse_plan_operators(plan).index("WindowGroupLimit") < parse_plan_operators(
        plan
    ).index("Exchange")


@pytest.mark.parametrize(
    "aggregate",
    [metrics.country_traffic, metrics.altitude_bands, metrics.traffic_by_snapshot],
)
def test_gold_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, sample_dir, plan_of, aggregate
):
    plan = plan_of(aggregate(dataset.silver(spark, sample_dir)))
    assert "icao24" not in plan and "latitude" not in plan
    agg_and_exchange_ops = [
        op
        for op in parse_plan_operators(plan)
        if op.endswith(("Aggregate", "Exchange"))
    ]
    assert agg_and_exchange_ops == ["HashAggregate", "Exchange", "HashAggregate"]


def test_latest_ingested_avoids_global_sort(spark, sample_dir, plan_of):
    operators = parse_plan_operators(
        plan_of(discover_queries()["latest_ingested"](spark, sample_dir))
    )
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators


def test_small_box_index_uses_broadcast_join_without_shuffle(
    spark, sample_dir, plan_of
):
    operators = parse_plan_operators(
        plan_of(
            BoxIndex(dataset.read_boxes(spark, sample_dir)).matches(
                dataset.silver(spark, sample_dir)
            )
        )
    )
    assert "BroadcastHashJoin" in operators and "Exchange" not in operators


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "box_traffic",
        "airfield_movements",
        "zone_visits",
        "close_encounters",
        "duplicate_contacts",
        "address_groups",
    ],
)
def test_joins_match_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, plan_of, name
):
    query = discover_queries()[name]
    result_df = query(spark, awkward_dir)
    assert not [
        op
        for op in parse_plan_operators(plan_of(result_df))
        if op.startswith(("Broadcast", "Cartesian"))
    ]
    assert_same_rows(result_df, run_sql(awkward_dir, get_query_sql(query)))


@pytest.mark.usefixtures("no_broadcasts")
def test_skew_join_splits_hot_key_when_lookup_is_not_broadcast(spark, setting, plan_of):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(25_000))
    )
    joined_df = skewed_df.join(
        materialize_lookup(skewed_df.groupBy("key").count()), "key"
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


def test_skewed_address_is_split_into_daily_slices_with_lookback(spark):
    reports_df = silver(
        spark,
        [
            make_silver_row("000001", second)
            for second in range(0, 5 * SECONDS_PER_DAY, 600)
        ],
    )
    slice_sizes_df = (
        timeline.assign_time_slices(reports_df, look_back=1800)
        .groupBy("icao24", "slice")
        .count()
    )
    assert max(to_sorted_tuples(slice_sizes_df, "count")) == (
        (SECONDS_PER_DAY + 1800) // 600,
    )


def test_splitting_dense_cells_into_blocks_preserves_all_pairs(spark, awkward_dir):
    encounters_df = close_encounters(dataset.silver(spark, awkward_dir), block_spots=2)
    assert_same_rows(encounters_df, run_sql(awkward_dir, CLOSE_ENCOUNTERS_SQL))


def test_pairs_at_same_position_are_counted_without_enumeration(spark):
    same_position_df = silver(spark, [make_silver_row("", 0)]).withColumn(
        "icao24", F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    )
    assert to_sorted_tuples(close_encounters(same_position_df)) == [
        (timestamp_at(0), 200_000 * 199_999 // 2, 200_000, 0.0)
    ]


def test_encounter_self_join_reuses_exchange(spark, sample_dir, plan_of):
    encounters_df = close_encounters(dataset.silver(spark, sample_dir))
    assert encounters_df.collect()
    assert re.search(
        r"\) ReusedExchange .*\nOutput .*latitude#\d+, longitude#",
        plan_of(encounters_df),
    )


@pytest.mark.parametrize("block_spots", [5, 150, 1000])
def test_pairs_across_tile_boundaries_are_counted_once_regardless_of_density(
    spark, tmp_path, block_spots
):
    # Tile boundaries lie at the equator, prime meridian and 32,000 ft. Offset the points to fill the tiles unevenly.
    rng = random.Random(3)
    reports = [
        make_silver_row(
            f"a{rng.randrange(150)}",
            second,
            polled=0,
            latitude=rng.randint(-3, 8) / 40,
            longitude=rng.randint(-3, 8) / 40,
            altitude_ft=32_000 + 500.0 * rng.randint(-3, 3),
        )
        for second in range(400)
    ]
    expected = run_sql(
        write_data_dir(tmp_path, silver_history=reports), CLOSE_ENCOUNTERS_SQL
    )
    assert_same_rows(
        close_encounters(silver(spark, reports), block_spots=block_spots), expected
    )


@pytest.mark.parametrize("block_spots", [1, 1000])
def test_incomplete_and_duplicate_reports_give_same_counts_in_dense_and_sparse_tiles(
    spark, block_spots
):
    reports = [
        *(make_silver_row(address, 0) for address in ("a1", "a1", "a2")),
        *(make_silver_row(address, 1) for address in ("a1", "a1")),
        *(make_silver_row(address, 2) for address in ("a1", None)),
        *(
            make_silver_row(address, 3, altitude_ft=altitude)
            for address, altitude in (("a1", 0.0), (None, 1.0), (None, 2.0))
        ),
        *(
            make_silver_row(address, 4, latitude=latitude)
            for address in ("a1", "a2")
            for latitude in (None, math.nan)
        ),
        *(
            make_silver_row(address, 5, altitude_ft=altitude)
            for address in ("", "A1")
            for altitude in (None, math.inf, 1e23, 1e300)
        ),
        *(
            make_silver_row(
                f"a{altitude % 2}", 6, snapshot_ts=None, altitude_ft=float(altitude)
            )
            for altitude in range(3)
        ),
    ]
    assert_same_rows(
        close_encounters(silver(spark, reports), block_spots=block_spots),
        [
            (timestamp_at(0), 2, 2, 0.0),
            (timestamp_at(2), 1, 0, None),
            (timestamp_at(3), 3, 1, 0.0),
            (timestamp_at(5), 2, 2, 0.0),
            (None, 3, 2, 0.0),
        ],
    )
