"""Tests for reconciling the stored Silver table against a rebuild from Bronze."""

import math
import re

from airtraffic.operators.clean import (
    build_silver,
    compare_silver,
    dedup_contacts,
    project_silver,
    valid_rows,
)
from airtraffic.plans.layers import BRONZE, SILVER
from airtraffic.plans.silver import reconcile_silver
from airtraffic.queries.upkeep import silver_reconciliation
from airtraffic.sources import dataset
from airtraffic.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.rows import (
    BASE_EPOCH_SECONDS,
    timestamp_at,
    create_bronze_df,
    make_bronze_row,
    make_silver_row,
    silver,
)

UNIX_EPOCH_OFFSET = -BASE_EPOCH_SECONDS


def test_each_table_is_shuffled_once_with_unused_columns_pruned(
    spark, sample_dir, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr("airtraffic.plans.silver.materialize", explain_and_materialize)
    silver_reconciliation(spark, sample_dir)
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert len(shuffle_inputs) == 2
    stored_columns, rebuilt_columns = shuffle_inputs
    assert "ingested_at" not in stored_columns and "altitude_ft" not in rebuilt_columns
    assert re.search(r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", plan)


def test_reconciliation_classifies_and_counts_null_keys_duplicates_and_edge_values(
    spark, namespace, job_log
):
    silver_rows = [
        make_silver_row(
            "agrees",
            None,
            true_track=math.nan,
            vertical_rate=-0.0,
            ingested_at=timestamp_at(99),
        ),
        make_silver_row("timeless", None),
        make_silver_row(None, 1),
        *[make_silver_row("twice", 2, callsign="")] * 2,
        make_silver_row("twice", 2),
        make_silver_row(
            "units", None, altitude_ft=1.0, velocity_kmh=None, snapshot_ts=None
        ),
    ]
    bronze_rows = [
        *[make_bronze_row("agrees", None, true_track=math.nan, vertical_rate=0.0)] * 2,
        make_bronze_row("agrees", None, polled=300),
        make_bronze_row("timeless", UNIX_EPOCH_OFFSET, polled=0),
        make_bronze_row("", 1),
        make_bronze_row(None, 1),
        make_bronze_row("twice", 2),
        make_bronze_row("units", None),
    ]
    namespace.table(SILVER).append(silver(spark, silver_rows))
    namespace.table(BRONZE).append(create_bronze_df(spark, bronze_rows))
    assert_same_rows(
        reconcile_silver(namespace),
        [
            ("timeless", None, "lost", None, timestamp_at(0), None),
            (
                "timeless",
                timestamp_at(UNIX_EPOCH_OFFSET),
                "added",
                None,
                None,
                timestamp_at(0),
            ),
            (None, timestamp_at(1), "lost", None, timestamp_at(1), None),
            ("", timestamp_at(1), "added", None, None, timestamp_at(1)),
            *[
                (
                    "twice",
                    timestamp_at(2),
                    "changed",
                    "callsign",
                    timestamp_at(2),
                    timestamp_at(2),
                )
            ]
            * 2,
            (
                "units",
                None,
                "changed",
                "altitude_ft,velocity_kmh,snapshot_ts",
                None,
                timestamp_at(0),
            ),
        ],
    )
    assert job_log.records[-1].args == {
        "added": 2,
        "lost": 2,
        "changed": 3,
        "agreeing": 2,
    }


def test_comparison_is_null_safe_on_icao24(spark):
    stored_df, rebuilt_df = (
        silver(spark, [make_silver_row(None, None, latitude=latitude)])
        for latitude in (1.0, 2.0)
    )
    assert_same_rows(
        compare_silver(stored_df, rebuilt_df),
        [(None, None, "changed", "latitude", timestamp_at(0), timestamp_at(0))],
    )


def test_deduplicating_before_or_after_unit_conversion_gives_same_rows(
    spark, awkward_dir
):
    bronze_df = dataset.bronze(spark, awkward_dir)
    assert_same_rows(
        build_silver(bronze_df), dedup_contacts(project_silver(valid_rows(bronze_df)))
    )
