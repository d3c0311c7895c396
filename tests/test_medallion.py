"""Tests for the scheduled medallion job and its tasks: reruns, failures and restarts."""

from pathlib import Path

import pytest

from airtraffic.functions.geo import NORTH_AMERICA
from airtraffic.plans import dashboard, gold, medallion
from airtraffic.plans.bronze import (
    load_responses,
    load_responses_strict,
    quarantine_responses,
)
from airtraffic.plans.layers import (
    BRONZE,
    GOLD_ALTITUDE_BANDS,
    GOLD_COUNTRY_TRAFFIC,
    INGEST_QUARANTINE,
    SILVER,
)
from airtraffic.plans.silver import quarantine_rows, rebuild_silver
from airtraffic.sources.landing import land_responses
from airtraffic.sources.tables import Namespace
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.failures import cut_off_at
from tests.rows import (
    make_payload,
    make_poll_response,
    make_bronze_row,
    make_response,
    create_responses_df,
    state,
)

# Five state vectors load, including one invalid row and one duplicate. The second payload is deliberately truncated.
POLL_RESPONSES = [
    make_poll_response(
        1,
        0,
        [
            make_bronze_row("a1", -5),
            make_bronze_row("a2", -4, latitude=10.0, on_ground=True),
            make_bronze_row(None, -3),
        ],
    ),
    make_response(2, '{"time": 1, "sta'),
    make_response(
        3,
        make_payload(
            300,
            [
                state(make_bronze_row("a1", -5)),
                state(make_bronze_row("a1", 295)),
                ["too short"],
            ],
        ),
        fetched=300,
    ),
]
EXPECTED_ROW_COUNTS = [
    ("bronze_flights", 5, 4),
    ("silver_flights", 3, 2),
    ("gold_country_traffic", 1, 2),
    ("gold_altitude_bands", 1, 2),
    ("gold_traffic_by_snapshot", 2, 2),
]


@pytest.fixture
def landing(spark, tmp_path):
    land_responses(create_responses_df(spark, POLL_RESPONSES), str(tmp_path))
    return str(tmp_path)


def simulate_process_restart(namespace: Namespace) -> Namespace:
    """Drop the namespace's tables from the catalog, keeping their data files, and return a new Namespace."""
    for table in namespace.spark.catalog.listTables(namespace.name):
        namespace.spark.sql(f"DROP TABLE {namespace.name}.{table.name}")
    return Namespace(namespace.spark, namespace.name, namespace.location)


def test_load_counts_rejects_and_is_idempotent_per_load_id(spark, namespace):
    responses_df = create_responses_df(spark, POLL_RESPONSES)
    expected_counts = {
        "appended_rows": 5,
        "rejected_responses": 1,
        "rejected_states": 1,
    }
    for load_id, expected_bronze_count in (("first", 5), ("first", 5), (None, 10)):
        assert load_responses(namespace, responses_df, load_id) == expected_counts
        assert namespace.table(BRONZE).read().count() == expected_bronze_count


def test_strict_load_writes_no_rows_from_failed_responses(spark, namespace):
    outcomes_df = load_responses_strict(
        namespace, create_responses_df(spark, POLL_RESPONSES)
    )
    assert to_sorted_tuples(outcomes_df, "response_id", "loaded", "rows_appended") == [
        (1, True, 3),
        (2, False, 0),
        (3, False, 0),
    ]
    assert_same_rows(
        namespace.table(BRONZE).read().select("icao24"), [("a1",), ("a2",), (None,)]
    )


def test_quarantine_tables_are_overwritten_on_each_run(spark, namespace):
    load_responses(namespace, create_responses_df(spark, POLL_RESPONSES))
    for _ in range(2):
        quarantine_responses(namespace, create_responses_df(spark, POLL_RESPONSES))
        counts = quarantine_rows(namespace)
    assert to_sorted_tuples(namespace.table(INGEST_QUARANTINE).read(), "raw_text") == [
        ('["too short"]',),
        ('{"time": 1, "sta',),
    ]
    assert counts == {
        "rows": 1,
        "missing_id": 1,
        "missing_position": 0,
        "bad_latitude": 0,
        "bad_longitude": 0,
    }


def test_rebuild_is_idempotent_and_logs_row_counts(spark, namespace, job_log):
    def rebuild_and_collect():
        rebuild_silver(namespace)
        assert gold.rebuild_gold(namespace) == {"silver_rows": 3, "airborne_rows": 2}
        return to_sorted_tuples(namespace.table(SILVER).read()), to_sorted_tuples(
            gold.union_gold_tables(namespace)
        )

    load_responses(namespace, create_responses_df(spark, POLL_RESPONSES))
    assert rebuild_and_collect() == rebuild_and_collect()
    assert "'total_rows': 5, 'valid_rows': 4, 'rejected_rows': 1" in job_log.text


def test_inconsistent_gold_counts_raise_error():
    counts = {
        table.spec.name: {"airborne_reports": index}
        for index, table in enumerate(gold.GOLD_TABLES)
    }
    with pytest.raises(RuntimeError, match="disagree"):
        gold.validate_gold_consistency(counts)


def test_refresh_loads_incrementally_and_duplicates_leave_gold_unchanged(
    spark, namespace, landing
):
    medallion.refresh(namespace, landing)
    initial_gold_rows = to_sorted_tuples(gold.union_gold_tables(namespace))
    medallion.refresh(namespace, landing)
    land_responses(create_responses_df(spark, POLL_RESPONSES[:1]), landing)
    medallion.refresh(namespace, landing)

    assert to_sorted_tuples(gold.union_gold_tables(namespace)) == initial_gold_rows
    runs = to_sorted_tuples(
        medallion.run_summary(namespace),
        "run_number",
        "appended_rows",
        "bronze_rows",
        "silver_rows",
    )
    assert runs == [(1, 5, 5, 3), (2, 0, 5, 3), (3, 3, 8, 3)]


@pytest.mark.parametrize(
    ("table", "method", "after_writing"),
    [
        (BRONZE.name, "replace_partitions", True),
        (medallion.RUN_LOG.name, "append", False),
        (SILVER.name, "replace", False),
        (GOLD_COUNTRY_TRAFFIC.name, "replace", True),
    ],
)
def test_restart_after_failure_matches_uninterrupted_run(
    namespace, landing, table, method, after_writing
):
    with cut_off_at(table, method, after_writing):
        medallion.refresh(namespace, landing)
    assert not namespace.table(GOLD_ALTITUDE_BANDS).exists()

    restarted_namespace = simulate_process_restart(namespace)
    medallion.refresh(restarted_namespace, landing)
    assert_same_rows(medallion.table_summary(restarted_namespace), EXPECTED_ROW_COUNTS)
    assert to_sorted_tuples(
        medallion.run_summary(restarted_namespace), "run_number", "appended_rows"
    ) == [(1, 5)]


def test_bounding_box_filters_dashboard_data(namespace, landing):
    medallion.refresh(namespace, landing, NORTH_AMERICA)
    assert to_sorted_tuples(dashboard.flight_map(namespace), "icao24") == [("a1",)]
    assert to_sorted_tuples(dashboard.country_chart(namespace)) == [
        (1, "Northland", 2, 1.0, 1.0)
    ]
    assert to_sorted_tuples(dashboard.altitude_chart(namespace)) == [
        ("10-20k ft", 2, 2)
    ]
    assert [row["grounded"] for row in records(dashboard.traffic_chart(namespace))] == [
        0,
        0,
    ]


def test_corrupt_landing_file_is_counted_without_failing_the_run(
    namespace, landing, job_log
):
    # Simulate a file that a poller only partially wrote.
    Path(landing, "cut-off.json").write_text(
        '{"response_id": 9, "fetched_at": "2024-03-0'
    )
    medallion.refresh(namespace, landing, stop_after=BRONZE.name)
    assert "'appended_rows': 5, 'rejected_responses': 2" in job_log.text
    assert not namespace.table(SILVER).exists()
