"""Tests that compaction and clustering preserve a table's rows."""

from datetime import date

import pytest

from airtraffic.plans import maintenance
from airtraffic.plans.layers import BRONZE, SILVER_BY_SNAPSHOT_DATE
from airtraffic.queries import upkeep
from airtraffic.sources import dataset, tables
from airtraffic.sources.tables import Table
from tests.compare import assert_same_rows, records, run_sql, to_sorted_tuples
from tests.rows import create_bronze_df, make_bronze_row, make_silver_row, silver


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_compaction_writes_one_file_per_low_volume_day(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily_summary = upkeep.bronze_compaction(spark, data_dir).toArrow()
    assert_same_rows(
        daily_summary.drop_columns("file_count"),
        run_sql(data_dir, upkeep.BRONZE_DAYS_SQL),
    )
    assert set(daily_summary["file_count"].to_pylist()) == {1}


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, namespace, awkward_dir
):
    table = namespace.table(BRONZE)
    bronze_df = dataset.bronze(spark, awkward_dir)
    table.append(bronze_df.repartition(12))
    initial_file_count = len(table.read().inputFiles())
    maintenance.compact_bronze(namespace, target_file_bytes=30_000)
    assert_same_rows(table.read(), bronze_df)
    assert max(
        to_sorted_tuples(maintenance.summarize_bronze_by_day(namespace), "file_count")
    ) > (1,)
    assert len(table.read().inputFiles()) < initial_file_count / 2


def test_compaction_splits_highly_compressible_rows_across_files(spark, namespace):
    table = namespace.table(BRONZE)
    target_file_bytes = 2**20
    bronze_df = spark.range(0, 60_000, numPartitions=60).crossJoin(
        create_bronze_df(spark, [make_bronze_row("a1", 0)]).hint("broadcast")
    )
    bronze_df = bronze_df.withColumn("last_contact", bronze_df["id"] % 100).drop("id")
    table.append(bronze_df)
    maintenance.compact_bronze(namespace, target_file_bytes)
    rows_per_file = [
        count
        for count, in to_sorted_tuples(
            table.scan().groupBy("_metadata.file_path").count(), "count"
        )
    ]
    assert (
        len(rows_per_file) == 4
        and max(rows_per_file) <= target_file_bytes / maintenance.MIN_ROW_BYTES
    )
    assert sum(rows_per_file) == 60_000 and bronze_df.exceptAll(table.read()).isEmpty()


def test_compaction_rewrites_only_days_with_small_files_and_is_idempotent(
    spark, namespace
):
    table = namespace.table(BRONZE)
    single_file_df = create_bronze_df(spark, [make_bronze_row("a1", 0)])
    edge_dates_df = create_bronze_df(
        spark,
        [make_bronze_row("a1", 0, snapshot_time=time) for time in (-100_000, 5, 2**62)],
    )
    table.append(single_file_df)
    untouched_files = set(table.read().inputFiles())
    table.append(edge_dates_df)
    table.append(edge_dates_df)
    maintenance.compact_bronze(namespace)
    files_after_compaction = set(table.read().inputFiles())
    maintenance.compact_bronze(namespace)
    assert untouched_files < files_after_compaction == set(table.read().inputFiles())
    expected = [
        (date(1969, 12, 30), 2, 1),
        (date(1970, 1, 1), 2, 1),
        (date(2024, 3, 2), 1, 1),
        (None, 2, 1),
    ]
    assert (
        to_sorted_tuples(
            maintenance.summarize_bronze_by_day(namespace),
            "snapshot_date",
            "row_count",
            "file_count",
        )
        == expected
    )
    assert len(namespace.superseded()) == 6


def test_superseded_loads_are_excluded_when_catalog_is_stale_or_missing(
    spark, namespace, monkeypatch
):
    table = namespace.table(BRONZE)
    bronze_df = create_bronze_df(spark, [make_bronze_row("a1", 0)])
    table.append(bronze_df)
    table.append(bronze_df)
    maintenance.compact_bronze(namespace)
    table.append(bronze_df)
    # Inject a failure after the new files are in place but before the catalog is updated.
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(tables, "_partition_clause", None)
        maintenance.compact_bronze(namespace)
    assert table.read().count() == 3
    spark.sql(f"DROP TABLE {table.name}")
    assert (table.read().count(), len(table.read().inputFiles())) == (3, 1)


def test_compaction_aborts_when_output_differs_from_source(
    spark, namespace, monkeypatch
):
    table = namespace.table(BRONZE)
    bronze_df = create_bronze_df(
        spark, [make_bronze_row("a1", 0, true_track=1.0, vertical_rate=None)]
    )
    table.append(bronze_df)
    table.append(bronze_df)
    # Simulate corruption that shifts a value into the adjacent null column.
    column_swap = {
        "true_track": "spare",
        "vertical_rate": "true_track",
        "spare": "vertical_rate",
    }
    monkeypatch.setattr(
        Table,
        "sorted_within_files",
        lambda _, df, *__: df.withColumnsRenamed(column_swap),
    )
    with pytest.raises(RuntimeError, match="differ"):
        maintenance.compact_bronze(namespace)
    assert_same_rows(table.read(), bronze_df.union(bronze_df))


def test_concurrent_append_during_compaction_is_not_lost(spark, namespace, monkeypatch):
    table = namespace.table(BRONZE)
    bronze_df = create_bronze_df(spark, [make_bronze_row("a1", 0)])
    table.append(bronze_df)
    table.append(bronze_df)

    def simulate_concurrent_append(_table, df, *_columns):
        table.append(bronze_df)
        return df

    monkeypatch.setattr(Table, "sorted_within_files", simulate_concurrent_append)
    with pytest.raises(RuntimeError, match="during compaction"):
        maintenance.compact_bronze(namespace)
    assert table.read().count() == 3


def test_clustering_preserves_rows(spark, namespace, awkward_dir):
    silver_df = dataset.silver(spark, awkward_dir)
    maintenance.cluster_silver(namespace, silver_df)
    assert_same_rows(namespace.table(SILVER_BY_SNAPSHOT_DATE).read(), silver_df)


def test_clustering_splits_skewed_location_across_files(spark, namespace):
    maintenance.cluster_silver(
        namespace,
        silver(spark, [make_silver_row("a1", second) for second in range(800)]),
    )
    assert max(
        to_sorted_tuples(maintenance.get_silver_file_extents(namespace), "row_count")
    ) < (200,)


def test_small_bounding_box_overlaps_few_clustered_files(spark, sample_dir):
    extents = records(upkeep.silver_spatial_layout(spark, sample_dir))
    overlapping_files = [
        file
        for file in extents
        if file["lat_min"] <= 36
        and file["lat_max"] >= 35
        and file["lon_min"] <= -100
        and file["lon_max"] >= -101
    ]
    assert 0 < len(overlapping_files) <= len(extents) / 2
    assert (
        sum(file["row_count"] for file in extents)
        == dataset.silver(spark, sample_dir).count()
    )
