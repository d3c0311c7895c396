"""Tests that streaming results match batch results regardless of arrival order, restarts and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

from airtraffic.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from airtraffic.operators.clean import build_silver, project_silver, valid_rows
from airtraffic.plans.layers import (
    BRONZE,
    GOLD_TRAFFIC_BY_SNAPSHOT,
    SILVER_BY_EVENT_DATE,
)
from airtraffic.plans.maintenance import compact_bronze
from airtraffic.queries import streams
from airtraffic.schemas import CONTACT_KEYS
from airtraffic.sources import dataset
from airtraffic.sources.landing import land_responses
from airtraffic.streaming import layers, monitors
from airtraffic.streaming.ingest import ingest_new_snapshots
from airtraffic.streaming.replay import replay
from airtraffic.streaming.runner import follow
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.failures import cut_off_at
from tests.rows import (
    BASE_EPOCH_SECONDS,
    timestamp_at,
    make_box,
    create_boxes_df,
    create_bronze_df,
    make_poll_response,
    make_bronze_row,
    make_silver_row,
    create_responses_df,
    silver,
)


def test_each_landed_file_is_ingested_once(spark, namespace, tmp_path):
    landing_dir, load_metrics = str(tmp_path), []

    def run_ingest():
        query = ingest_new_snapshots(
            namespace,
            landing_dir,
            batch_bytes=1,
            on_load=lambda counts, _: load_metrics.append(counts),
        )
        query.awaitTermination()

    for i in range(2):
        land_responses(
            create_responses_df(
                spark, [make_poll_response(i, 0, [make_bronze_row("a1", 0)])]
            ).coalesce(1),
            landing_dir,
        )
    run_ingest()
    run_ingest()
    assert [metrics["appended_rows"] for metrics in load_metrics] == [1, 1]
    assert namespace.table(BRONZE).read().count() == 2


def test_stream_stays_active_with_processing_time_trigger(spark, namespace, tmp_path):
    query = ingest_new_snapshots(namespace, str(tmp_path), every="200 milliseconds")
    try:
        land_responses(
            create_responses_df(
                spark, [make_poll_response(1, 0, [make_bronze_row("a1", 0)])]
            ),
            str(tmp_path),
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert namespace.table(BRONZE).read().count() == 1


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_streaming_silver_deduplicates_to_one_source_row_per_contact(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    bronze_df = dataset.bronze(spark, data_dir)
    streamed_df = streams.stream_silver_clean(spark, data_dir)
    assert_same_rows(
        streamed_df.select(*CONTACT_KEYS), build_silver(bronze_df).select(*CONTACT_KEYS)
    )
    assert streamed_df.exceptAll(project_silver(valid_rows(bronze_df))).isEmpty()


def test_micro_batch_retry_is_idempotent(spark, namespace, tmp_path):
    job = partial(layers.clean_new_rows, namespace)
    with cut_off_at(SILVER_BY_EVENT_DATE.name, "append", after_writing=True):
        replay(
            [
                create_bronze_df(
                    spark, [make_bronze_row("a1", 0), make_bronze_row("a1", None)]
                )
            ],
            str(tmp_path),
            job,
        )
    replay(
        [
            create_bronze_df(
                spark,
                [make_bronze_row("a1", None, polled=-300), make_bronze_row("a2", 0)],
            )
        ],
        str(tmp_path),
        job,
    )
    expected_df = silver(
        spark,
        [
            make_silver_row("a1", 0),
            make_silver_row("a1", None),
            make_silver_row("a2", 0),
        ],
    )
    assert_same_rows(namespace.table(SILVER_BY_EVENT_DATE).read(), expected_df)


def test_late_arriving_duplicate_reassigns_contact_to_earlier_snapshot(
    spark, namespace, tmp_path
):
    polls = [
        make_poll_response(1, 300, [make_bronze_row("a1", -5)]),
        make_poll_response(2, 0, [make_bronze_row("a1", -5, on_ground=True)]),
    ]
    replay(
        [create_responses_df(spark, [poll]) for poll in polls],
        str(tmp_path),
        partial(layers.count_new_traffic, namespace),
    )
    assert to_sorted_tuples(namespace.table(GOLD_TRAFFIC_BY_SNAPSHOT).read()) == [
        (timestamp_at(0), 1, 0, 1)
    ]


def test_late_arriving_report_retracts_alert(spark, namespace, tmp_path):
    def replay_and_get_alerts(*reports):
        replay(
            [silver(spark, reports)],
            str(tmp_path),
            partial(monitors.track_signals, namespace),
        )
        return to_sorted_tuples(
            monitors.signal_alerts(namespace), "icao24", "lost_at", "heard_again_at"
        )

    assert (
        replay_and_get_alerts(
            make_silver_row("a1", -600), make_silver_row("clock", 300, on_ground=True)
        )
        == []
    )
    assert replay_and_get_alerts(make_silver_row("clock", 301, on_ground=True)) == [
        ("a1", timestamp_at(-600), None)
    ]
    assert replay_and_get_alerts(make_silver_row("a1", 1200)) == [
        ("a1", timestamp_at(-600), timestamp_at(1200))
    ]
    assert replay_and_get_alerts(make_silver_row("a1", 300)) == []


@pytest.mark.parametrize(
    ("source", "job", "table", "sql"),
    [
        (
            dataset.bronze,
            monitors.track_live_map,
            monitors.LIVE_MAP,
            streams.STREAM_LIVE_MAP_SQL,
        ),
        (
            dataset.bronze,
            monitors.count_sector_load,
            monitors.SECTOR_LOAD,
            streams.STREAM_SECTOR_LOAD_SQL,
        ),
    ],
    ids=["map", "sectors"],
)
def test_live_tables_tolerate_out_of_order_data_and_failure(
    spark, namespace, awkward_dir, tmp_path, source, job, table, sql
):
    source_df = source(spark, awkward_dir)
    first_batch, second_batch = (
        source_df.filter(F.pmod(F.hash(*source_df.columns), F.lit(2)) == bucket)
        for bucket in range(2)
    )
    job_kwargs = (
        {"boxes": dataset.read_boxes(spark, awkward_dir)}
        if table is monitors.SECTOR_LOAD
        else {}
    )
    start_query = partial(job, namespace, **job_kwargs)
    with cut_off_at(table.name, "replace_partitions"):
        replay([first_batch], str(tmp_path), start_query)
    replay([second_batch], str(tmp_path), start_query)
    assert_same_rows(namespace.table(table).read(), run_sql(awkward_dir, sql))


def split_by_hash(df, num_buckets):
    return [
        df.filter(F.pmod(F.hash(*df.columns), F.lit(num_buckets)) == bucket)
        for bucket in range(num_buckets)
    ]


def get_written_hours(table, action):
    """Run `action` and return the hourly partitions with new files, as hour offsets from `BASE_EPOCH_SECONDS`."""
    existing_files = set(table.read().inputFiles())
    action()
    partition_values = {
        path.split("=")[1].split("/")[0]
        for path in set(table.read().inputFiles()) - existing_files
    }
    return {
        int(value) - BASE_EPOCH_SECONDS // SECONDS_PER_HOUR
        for value in partition_values
        if value.isdigit()
    }


def test_traffic_windows_tolerate_out_of_order_data_and_failure(
    spark, namespace, awkward_dir
):
    source_table, (first_batch, second_batch) = namespace.table(
        SILVER_BY_EVENT_DATE
    ), split_by_hash(dataset.silver(spark, awkward_dir), 2)
    source_table.append(first_batch)
    with cut_off_at(
        monitors.TRAFFIC_WINDOWS.name, "replace_partitions", after_writing=True
    ):
        monitors.roll_traffic_windows(
            namespace, source_table.stream()
        ).awaitTermination()
    source_table.append(second_batch)
    monitors.roll_traffic_windows(namespace, source_table.stream()).awaitTermination()
    expected = run_sql(awkward_dir, streams.STREAM_TRAFFIC_WINDOWS_SQL)
    assert_same_rows(namespace.table(monitors.TRAFFIC_WINDOWS).read(), expected)


def test_alerts_tolerate_out_of_order_data_duplicates_and_failure(
    spark, namespace, awkward_dir, tmp_path
):
    first_batch, *remaining_batches = split_by_hash(
        dataset.silver(spark, awkward_dir), 4
    )
    start_query = partial(monitors.track_signals, namespace)
    with cut_off_at(monitors.SILENCES.name, "replace_partitions", after_writing=True):
        replay([first_batch], str(tmp_path), start_query)
    replay([*remaining_batches, first_batch], str(tmp_path), start_query)
    assert_same_rows(
        monitors.signal_alerts(namespace),
        run_sql(awkward_dir, streams.STREAM_SIGNAL_LOSS_SQL),
    )


def test_small_batch_overwrites_only_affected_hourly_partitions(
    spark, namespace, tmp_path
):
    source_table = namespace.table(SILVER_BY_EVENT_DATE)
    sectors_df = create_boxes_df(spark, [make_box(1, "sector", 35, 45, -105, -95)])

    def run_traffic_windows(seconds):
        source_table.append(
            silver(spark, [make_silver_row("a1", second) for second in seconds])
        )
        monitors.roll_traffic_windows(
            namespace, source_table.stream()
        ).awaitTermination()

    def run_sector_load(seconds):
        job = partial(monitors.count_sector_load, namespace, boxes=sectors_df)
        replay(
            [
                create_bronze_df(
                    spark, [make_bronze_row("a1", second) for second in seconds]
                )
            ],
            f"{tmp_path}/raw",
            job,
        )

    def run_signal_tracking(seconds):
        job = partial(monitors.track_signals, namespace)
        replay(
            [silver(spark, [make_silver_row("a1", second) for second in seconds])],
            f"{tmp_path}/clean",
            job,
        )

    jobs = (
        (run_traffic_windows, monitors.TRAFFIC_WINDOWS),
        (run_sector_load, monitors.SECTOR_LOAD),
        (run_signal_tracking, monitors.SILENCES),
    )
    for (run_job, spec), expected_hours in zip(jobs, ({11, 12}, {12}, {12})):
        run_job(range(0, SECONDS_PER_DAY, 2400))
        assert (
            get_written_hours(
                namespace.table(spec), partial(run_job, [12 * SECONDS_PER_HOUR + 1200])
            )
            == expected_hours
        )


def test_running_stream_reads_rows_appended_after_compaction(spark, namespace):
    table = namespace.table(BRONZE)
    for address in ("a1", "a2"):
        table.append(create_bronze_df(spark, [make_bronze_row(address, 0)]))
    query = layers.clean_new_rows(namespace, table.stream(), every="200 milliseconds")
    try:
        query.processAllAvailable()
        compact_bronze(namespace)
        table.append(create_bronze_df(spark, [make_bronze_row("a3", 0)]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(namespace.table(SILVER_BY_EVENT_DATE).read(), "icao24") == [
        ("a1",),
        ("a2",),
        ("a3",),
    ]


def test_running_stream_restarts_when_source_table_is_replaced(spark, namespace):
    source_table = namespace.table(SILVER_BY_EVENT_DATE)
    queries = []

    def start_query(stream_df):
        queries.append(
            monitors.roll_traffic_windows(
                namespace, stream_df, every="200 milliseconds"
            )
        )
        return queries[-1]

    def wait_until_caught_up(expected_starts):
        deadline = time.monotonic() + 120
        while len(queries) < expected_starts and time.monotonic() < deadline:
            time.sleep(0.1)
        queries[expected_starts - 1].processAllAvailable()

    source_table.append(silver(spark, [make_silver_row("a1", 0)]))
    with ThreadPoolExecutor(1) as pool:
        follow_future = pool.submit(
            follow, [source_table], start_query, check_seconds=1
        )
        try:
            wait_until_caught_up(1)
            source_table.replace(silver(spark, [make_silver_row("a1", 0)]))
            source_table.append(silver(spark, [make_silver_row("a2", 0)]))
            wait_until_caught_up(2)
        finally:
            queries[-1].stop()
        follow_future.result()
    assert (
        to_sorted_tuples(namespace.table(monitors.TRAFFIC_WINDOWS).read(), "reports")
        == [(2,)] * 4
    )
