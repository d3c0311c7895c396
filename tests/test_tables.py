"""Tests for table append and replace operations."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airtraffic.functions.clock import SECONDS_PER_DAY
from airtraffic.plans.layers import BRONZE, SILVER, SILVER_BY_EVENT_DATE
from airtraffic.sources import dataset, files, scratch
from airtraffic.sources.landing import land_responses, read_responses
from airtraffic.sources.tables import NULL_PARTITION, MissingTableError, Namespace
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.rows import (
    timestamp_at,
    create_bronze_df,
    make_bronze_row,
    make_silver_row,
    make_response,
    create_responses_df,
    silver,
)


def test_read_does_not_create_table_and_new_table_is_empty(spark, namespace):
    table = namespace.table(BRONZE)
    for read in (table.read, table.stream):
        with pytest.raises(MissingTableError, match="bronze_flights"):
            read()
    assert not table.exists()
    assert_same_rows(table.created().read(), create_bronze_df(spark, []))


def test_append_preserves_existing_files(spark, namespace):
    table = namespace.table(BRONZE)
    df = create_bronze_df(
        spark,
        [
            make_bronze_row("a1", 0),
            make_bronze_row("a1", SECONDS_PER_DAY, sensors=[1, None]),
        ],
    )
    table.append(df)
    existing_files = set(table.read().inputFiles())
    assert table.append(df) == {"rows": 2}
    assert existing_files < set(table.read().inputFiles())
    assert_same_rows(table.read(), df.union(df))


def test_append_ignores_uncommitted_files_from_killed_job(spark, namespace):
    table = namespace.table(SILVER)
    df = silver(spark, [make_silver_row("a1", 0)])
    table.append(df)
    # Simulate orphaned task output from a job that was killed before it could commit.
    table_dir = table.read().inputFiles()[0].rpartition("/")[0]
    df.write.parquet(f"{table_dir}/_temporary/0/task_202403020000_0001_m_000000")
    table.append(df)
    assert table.read().count() == 2


def test_replace_overwrites_rows_and_schema(spark, namespace):
    table = namespace.table(SILVER)
    df = silver(spark, [make_silver_row("a1", 0)])
    table.replace(spark.range(3))
    table.replace(df)
    assert_same_rows(spark.table(f"{namespace.name}.silver_flights"), df)


def test_failed_replace_preserves_existing_table(spark, namespace):
    table = namespace.table(SILVER)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 99, "made-up fault").isNull()
            )
        )
    assert_same_rows(table.read(), spark.range(3))
    assert namespace.superseded() == []


def test_read_during_first_replace_does_not_hide_new_version(spark, namespace):
    table = namespace.table(SILVER)
    table.replace(
        spark.range(3), check=lambda _: assert_same_rows(table.created().read(), [])
    )
    assert_same_rows(table.read(), spark.range(3))


def test_superseded_versions_are_listed_but_not_deleted(spark, namespace):
    table = namespace.table(SILVER)
    for row_count in (1, 2, 3):
        table.replace(spark.range(row_count))
        assert spark.table(table.name).count() == row_count
    assert [
        spark.read.parquet(version_dir).count()
        for version_dir in namespace.superseded()
    ] == [1, 2]


def test_replace_partitions_overwrites_only_input_partitions(spark, namespace):
    table = namespace.table(SILVER_BY_EVENT_DATE)
    table.append(
        silver(
            spark,
            [
                make_silver_row("old", -1),
                make_silver_row("old", 0),
                make_silver_row("old", None),
            ],
        )
    )
    table.replace_partitions(silver(spark, [make_silver_row("new", 5)]))
    assert_same_rows(
        table.read().select("icao24", "event_time"),
        [("old", timestamp_at(-1)), ("new", timestamp_at(5)), ("old", None)],
    )
    assert table.stored_partitions() == {NULL_PARTITION, "2024-03-01", "2024-03-02"}
    assert table.read([NULL_PARTITION, "2024-03-01"]).count() == 2


def test_append_preserves_rows_with_out_of_range_timestamps(spark, namespace):
    table = namespace.table(BRONZE)
    df = create_bronze_df(
        spark,
        [
            make_bronze_row("a1", 0, snapshot_time=epoch_seconds)
            for epoch_seconds in (-5, 2**62)
        ],
    )
    table.append(df)
    assert table.stored_partitions() == {"1969-12-31", NULL_PARTITION}
    assert_same_rows(table.read(table.stored_partitions()), df)


@pytest.mark.parametrize(
    ("file_format", "spec"), [("parquet", SILVER), ("orc", SILVER_BY_EVENT_DATE)]
)
def test_table_is_recovered_after_catalog_entry_is_dropped(
    spark, tmp_path, file_format, spec
):
    def get_table():
        return Namespace(
            spark,
            f"spark_catalog.kept_{file_format}",
            f"{tmp_path}/it's here",
            file_format,
        ).table(spec)

    df = silver(
        spark, [make_silver_row("a1", 0), make_silver_row("a2", SECONDS_PER_DAY)]
    )
    get_table().append(df.limit(1))
    get_table().replace(df)
    assert_same_rows(get_table().read(), df)
    spark.sql(f"DROP TABLE {get_table().name}")
    assert_same_rows(get_table().read(), df)


def test_mounted_table_is_read_only(spark, namespace, awkward_dir):
    namespace.mount(BRONZE, dataset.path(awkward_dir, "bronze_flights"))
    table = namespace.table(BRONZE)
    for write in (table.append, table.replace, table.replace_partitions):
        with pytest.raises(ValueError, match="read-only"):
            write(create_bronze_df(spark, []))


def test_user_created_table_keeps_layout_and_survives_failed_replace(spark, namespace):
    table = namespace.table(SILVER)
    df = silver(spark, [make_silver_row("a1", 0)])
    df.write.saveAsTable(table.name, "orc", partitionBy="origin_country")
    assert table.append(df) == {"rows": 1}
    assert all(
        "origin_country=Northland" in path and path.endswith(".orc")
        for path in table.read().inputFiles()
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 99, "made-up fault").isNull()
            )
        )
    assert_same_rows(table.read().select(*df.columns), df.union(df))


def test_namespace_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError, match="not a namespace name"):
        Namespace(spark, "flights LOCATION '/'")


def test_landed_responses_round_trip(spark, tmp_path):
    payloads = [None, "", 'two\nlines, "quoted" and \\ é\u2028']
    responses_df = create_responses_df(
        spark,
        [
            make_response(i, payload, 0.000001, http_status=None)
            for i, payload in enumerate(payloads)
        ],
    )
    land_responses(responses_df, str(tmp_path))
    assert_same_rows(read_responses(spark, str(tmp_path)), responses_df)


def test_intermediate_results_are_checkpointed_under_scratch_root(spark):
    materialized_df, metrics = scratch.materialize_with_metrics(
        spark.range(4), total=F.sum("id")
    )
    assert (to_sorted_tuples(materialized_df), metrics) == (
        [(0,), (1,), (2,), (3,)],
        {"total": 6},
    )
    assert spark.sparkContext.getCheckpointDir().startswith(
        files.qualify_path(spark, scratch.get_scratch_root(spark))
    )


def test_get_scratch_root_raises_on_cluster_without_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=fake_context, conf={}))
