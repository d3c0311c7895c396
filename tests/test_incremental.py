"""Test that incremental jobs match a full rebuild regardless of batch order, replays and failures."""

from datetime import date

import pytest

from airtraffic.functions.clock import SECONDS_PER_DAY
from airtraffic.operators.clean import build_silver
from airtraffic.operators.decode import to_bronze
from airtraffic.plans import (
    dashboard,
    incremental,
    maintenance,
    medallion,
    running_gold,
)
from airtraffic.plans.gold import GOLD_TABLES, rebuild_gold
from airtraffic.plans.layers import (
    BRONZE,
    SILVER,
    SILVER_BY_EVENT_DATE,
    SILVER_BY_SNAPSHOT_DATE,
    SILVER_CORRECTIONS,
)
from airtraffic.sources.landing import land_responses
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.failures import cut_off_at
from tests.rows import (
    BASE_EPOCH_SECONDS,
    timestamp_at,
    create_bronze_df,
    make_poll_response,
    make_bronze_row,
    make_silver_row,
    create_responses_df,
    silver,
)

# The late batch replaces the only row for a country, an altitude band and a snapshot, plus a row with a null event time.
ON_TIME_ROWS = [
    make_bronze_row("a1", -SECONDS_PER_DAY),
    make_bronze_row(
        "a2", 10, polled=600, origin_country="Southland", baro_altitude=None
    ),
    make_bronze_row("a3", None, polled=300),
    make_bronze_row("a4", 20, polled=300),
]
LATE_ROWS = [
    make_bronze_row("a2", 10, polled=300, origin_country=None),
    make_bronze_row("a3", None, polled=-300, velocity=None),
    make_bronze_row("a4", 20, polled=900),
    make_bronze_row("A4", 20, polled=900, on_ground=None),
    make_bronze_row("a5", 2 * SECONDS_PER_DAY),
    make_bronze_row("a5", 2 * SECONDS_PER_DAY),
    make_bronze_row("a6", 30, latitude=91.0),
]


def assert_matches_full_rebuild(namespace, full_bronze_df):
    expected_silver_df = build_silver(full_bronze_df)
    assert_same_rows(incremental.read_silver(namespace), expected_silver_df)
    for table in GOLD_TABLES:
        assert_same_rows(
            namespace.table(table.spec).read(), table.aggregate(expected_silver_df)
        )


def list_partition_files(table, partition_date: str) -> set[str]:
    return {path for path in table.read().inputFiles() if f"={partition_date}/" in path}


def test_merge_returns_change_counts_and_skips_unaffected_partitions(spark, namespace):
    table = namespace.table(SILVER_BY_EVENT_DATE)
    assert incremental.merge_into_silver(
        namespace, create_bronze_df(spark, ON_TIME_ROWS)
    ) == {"inserted": 4, "replaced": 0}
    unaffected_files = list_partition_files(table, "2024-03-01")
    assert incremental.merge_into_silver(
        namespace, create_bronze_df(spark, LATE_ROWS)
    ) == {"inserted": 2, "replaced": 2}
    assert list_partition_files(table, "2024-03-01") == unaffected_files != set()

    all_files = set(table.read().inputFiles())
    assert incremental.merge_into_silver(
        namespace, create_bronze_df(spark, LATE_ROWS)
    ) == {"inserted": 0, "replaced": 0}
    assert set(table.read().inputFiles()) == all_files


def test_merge_reads_batch_once(spark, namespace):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    incremental.merge_into_silver(namespace, create_bronze_df(spark, ON_TIME_ROWS))
    late_df = create_bronze_df(spark, LATE_ROWS)
    incremental.merge_into_silver(
        namespace, late_df.mapInArrow(count_rows, late_df.schema)
    )
    assert rows_read.value == len(LATE_ROWS)


def test_merge_handles_null_keys_duplicates_and_empty_batches_in_new_and_existing_partitions(
    spark, namespace
):
    existing_rows = [
        *[make_silver_row("a1", 10, polled=600)] * 2,
        *[make_silver_row("a2", 10)] * 2,
        make_silver_row(None, 10),
    ]
    namespace.table(SILVER_BY_EVENT_DATE).append(silver(spark, existing_rows))
    new_partition_rows = [
        make_bronze_row("", offset, polled=poll_offset)
        for offset in (None, SECONDS_PER_DAY)
        for poll_offset in (300, 0, 0)
    ]
    mixed_rows = [
        make_bronze_row("a1", 10, polled=300),
        make_bronze_row("", None, polled=-300),
        make_bronze_row("a3", 10),
        make_bronze_row("a3", 2 * SECONDS_PER_DAY),
    ]
    cases = [
        ([], 0, 0),
        ([make_bronze_row(None, SECONDS_PER_DAY)], 0, 0),
        (new_partition_rows, 2, 0),
        (new_partition_rows, 0, 0),
        (mixed_rows, 2, 1),
    ]
    for batch, inserted, replaced in cases:
        counts = incremental.merge_into_silver(
            namespace, create_bronze_df(spark, batch)
        )
        assert counts == {"inserted": inserted, "replaced": replaced}
    added_rows = [
        make_silver_row("", None, polled=-300),
        make_silver_row("", SECONDS_PER_DAY, polled=0),
        make_silver_row("a3", 10),
        make_silver_row("a3", 2 * SECONDS_PER_DAY),
    ]
    assert_same_rows(
        incremental.read_silver(namespace), silver(spark, existing_rows + added_rows)
    )


@pytest.mark.parametrize(
    "batches", [(ON_TIME_ROWS, LATE_ROWS, LATE_ROWS), (LATE_ROWS, [], ON_TIME_ROWS)]
)
def test_gold_updates_are_order_independent_and_idempotent(spark, namespace, batches):
    for batch_id, batch in enumerate(batches):
        running_gold.update_gold(
            namespace, create_bronze_df(spark, batch), str(batch_id)
        )
    assert_matches_full_rebuild(
        namespace, create_bronze_df(spark, ON_TIME_ROWS + LATE_ROWS)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_merge_without_broadcast_matches_full_rebuild(spark, namespace):
    for batch in (ON_TIME_ROWS, LATE_ROWS):
        incremental.merge_into_silver(namespace, create_bronze_df(spark, batch))
    assert_same_rows(
        incremental.read_silver(namespace),
        build_silver(create_bronze_df(spark, ON_TIME_ROWS + LATE_ROWS)),
    )


@pytest.mark.parametrize(
    ("table", "method"),
    [
        ("gold_altitude_bands", "replace"),
        (SILVER_BY_EVENT_DATE.name, "append"),
        (SILVER_CORRECTIONS.name, "append"),
    ],
)
def test_retry_after_partial_failure_applies_batch_exactly_once(
    spark, namespace, table, method
):
    incremental.merge_into_silver(namespace, create_bronze_df(spark, ON_TIME_ROWS))
    running_gold.init_gold(namespace)
    with cut_off_at(table, method):
        running_gold.update_gold(namespace, create_bronze_df(spark, LATE_ROWS), "late")
    running_gold.update_gold(namespace, create_bronze_df(spark, LATE_ROWS), "late")
    assert_matches_full_rebuild(
        namespace, create_bronze_df(spark, ON_TIME_ROWS + LATE_ROWS)
    )


def test_incremental_refresh_bootstraps_from_history_and_resumes_after_compaction(
    spark, namespace, tmp_path
):
    history_df = create_bronze_df(spark, ON_TIME_ROWS)
    responses_df = create_responses_df(
        spark,
        [
            make_poll_response(1, 0, LATE_ROWS),
            make_poll_response(
                2, SECONDS_PER_DAY, [make_bronze_row("a7", SECONDS_PER_DAY)]
            ),
        ],
    )
    namespace.table(BRONZE).append(history_df)
    land_responses(responses_df.filter("response_id = 1"), str(tmp_path))
    medallion.refresh_incrementally(namespace, str(tmp_path))
    maintenance.compact_bronze(namespace)
    land_responses(responses_df.filter("response_id = 2"), str(tmp_path))
    medallion.refresh_incrementally(namespace, str(tmp_path))
    assert_matches_full_rebuild(namespace, history_df.union(to_bronze(responses_df)))


def test_rebuild_repairs_inconsistent_tables_and_allows_further_updates(
    spark, namespace
):
    namespace.table(BRONZE).append(create_bronze_df(spark, ON_TIME_ROWS))
    running_gold.update_gold(
        namespace,
        create_bronze_df(
            spark,
            [*ON_TIME_ROWS[1:], make_bronze_row("never loaded", 3 * SECONDS_PER_DAY)],
        ),
        "damaged",
    )
    running_gold.rebuild_from_bronze(namespace)
    running_gold.update_gold(namespace, create_bronze_df(spark, LATE_ROWS), "late")
    assert_matches_full_rebuild(
        namespace, create_bronze_df(spark, ON_TIME_ROWS + LATE_ROWS)
    )


def test_replacing_contact_writes_one_correction_and_defers_partition_rewrite_to_compaction(
    spark, namespace
):
    table = namespace.table(SILVER_BY_EVENT_DATE)
    corrections_table = namespace.table(SILVER_CORRECTIONS)
    rows = [make_bronze_row("a1", offset, polled=5000) for offset in range(-1, 5000)]
    incremental.merge_into_silver(namespace, create_bronze_df(spark, rows))
    original_files = set(table.read().inputFiles())
    unaffected_files = list_partition_files(table, "2024-03-01")
    for correction_count, poll_offset in enumerate((300, 100), 1):
        rows.append(make_bronze_row("a1", 7, polled=poll_offset))
        assert incremental.merge_into_silver(
            namespace, create_bronze_df(spark, rows[-1:])
        ) == {"inserted": 0, "replaced": 1}
        assert (set(table.read().inputFiles()), corrections_table.read().count()) == (
            original_files,
            correction_count,
        )
    assert_same_rows(
        incremental.read_silver(namespace), build_silver(create_bronze_df(spark, rows))
    )

    incremental.compact_corrections(namespace)
    assert_same_rows(table.read(), build_silver(create_bronze_df(spark, rows)))
    assert (
        corrections_table.read().isEmpty()
        and list_partition_files(table, "2024-03-01") == unaffected_files
    )


def test_full_refresh_incremental_refresh_and_metrics_share_silver_table(
    spark, namespace, tmp_path
):
    responses = [
        make_poll_response(0, 900, ON_TIME_ROWS[:1]),
        make_poll_response(1, 600, ON_TIME_ROWS),
        make_poll_response(2, 0, LATE_ROWS),
        make_poll_response(
            3, SECONDS_PER_DAY, [make_bronze_row("a7", SECONDS_PER_DAY)]
        ),
    ]
    for run_index, job in enumerate(
        [medallion.refresh, medallion.refresh_incrementally] * 2
    ):
        land_responses(
            create_responses_df(spark, [responses[run_index]]), str(tmp_path)
        )
        job(namespace, str(tmp_path))
        if run_index == 1:
            assert rebuild_gold(namespace) == {"silver_rows": 4, "airborne_rows": 4}
        if run_index == 2:
            assert ("a5",) in to_sorted_tuples(
                dashboard.flight_map(namespace), "icao24"
            )
    assert_matches_full_rebuild(
        namespace, to_bronze(create_responses_df(spark, responses))
    )
    assert not spark.catalog.tableExists(namespace.table(SILVER).name)


def test_backfill_preserves_pre_epoch_dates_and_filters_to_batch_event_dates(
    spark, namespace
):
    existing_rows = [
        make_silver_row("a1", -BASE_EPOCH_SECONDS - 100_000),
        make_silver_row("a1", 5 - BASE_EPOCH_SECONDS),
        make_silver_row("a1", 0),
        make_silver_row("a1", None),
    ]
    namespace.table(SILVER_BY_SNAPSHOT_DATE).append(silver(spark, existing_rows))
    assert to_sorted_tuples(
        incremental.backfill_silver(
            namespace,
            create_bronze_df(
                spark, [make_bronze_row("a2", -BASE_EPOCH_SECONDS - 100_000)]
            ),
        )
    ) == [
        (date(1969, 12, 30), 1, 1, 2, True),
        (date(1970, 1, 1), 1, 0, 1, False),
        (date(2024, 3, 2), 2, 0, 2, False),
    ]
    filtered_df = silver(spark, existing_rows).filter(
        incremental._event_date_predicate(silver(spark, existing_rows[:3:2]))
    )
    assert_same_rows(filtered_df, silver(spark, existing_rows[:3:2]))


def test_upsert_updates_position_only_for_strictly_newer_report(spark, namespace):
    existing_rows = [
        make_silver_row("same", 10),
        make_silver_row("older", 10),
        make_silver_row("newer", 10),
        make_silver_row("timeless", None),
    ]
    offsets_by_icao24 = {
        "same": 10,
        "older": 9,
        "newer": 11,
        "timeless": 0,
        "unknown": None,
    }
    batch_df = create_bronze_df(
        spark,
        [
            make_bronze_row(icao24, offset, latitude=1.0)
            for icao24, offset in offsets_by_icao24.items()
        ],
    )
    expected = [
        ("same", timestamp_at(10), 40.0),
        ("older", timestamp_at(10), 40.0),
        ("newer", timestamp_at(11), 1.0),
        ("timeless", timestamp_at(0), 1.0),
        ("unknown", None, 1.0),
    ]
    incremental.init_latest_positions(namespace, silver(spark, existing_rows))
    for expected_counts in (
        {"inserted": 1, "updated": 2, "kept": 2},
        {"inserted": 0, "updated": 0, "kept": 5},
    ):
        assert incremental.upsert_latest_positions(namespace, batch_df) == {
            "rows": 5,
            **expected_counts,
        }
        positions_df = namespace.table(incremental.LATEST_POSITIONS).read()
        assert_same_rows(
            positions_df.select("icao24", "event_time", "latitude"), expected
        )


def test_backfill_inserts_missing_contacts_once_and_skips_unaffected_partitions(
    spark, namespace
):
    table = namespace.table(SILVER_BY_SNAPSHOT_DATE)
    table.append(
        silver(
            spark,
            [
                make_silver_row("a1", -10, polled=0),
                make_silver_row("a2", None, polled=SECONDS_PER_DAY + 300),
            ],
        )
    )
    unaffected_files = list_partition_files(table, "2024-03-02")
    cross_partition_duplicates = [
        make_bronze_row("a1", -10),
        make_bronze_row("a2", None, polled=-5),
    ]
    missing_rows = [
        make_bronze_row("a3", -20),
        make_bronze_row("a3", -20, polled=0),
        make_bronze_row("a4", SECONDS_PER_DAY + 300),
    ]
    late_df = create_bronze_df(
        spark,
        [
            *cross_partition_duplicates,
            *missing_rows,
            make_bronze_row("too new", SECONDS_PER_DAY + 301),
        ],
    )

    assert to_sorted_tuples(incremental.backfill_silver(namespace, late_df)) == [
        (date(2024, 3, 1), 0, 1, 1, True),
        (date(2024, 3, 2), 1, 0, 1, False),
        (date(2024, 3, 3), 1, 1, 2, True),
    ]
    assert list_partition_files(table, "2024-03-02") == unaffected_files != set()
    assert (
        to_sorted_tuples(incremental.backfill_silver(namespace, late_df), "rows_added")
        == [(0,)] * 3
    )
