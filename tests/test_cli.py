"""CLI tests that run commands against the shared test SparkSession."""

import pytest

from airtraffic import cli
from airtraffic.sources.landing import land_responses
from airtraffic.sources.tables import MissingTableError
from airtraffic.streaming.monitors import TRAFFIC_WINDOWS
from tests.compare import to_sorted_tuples
from tests.rows import (
    make_payload,
    create_bronze_df,
    make_poll_response,
    make_bronze_row,
    make_response,
    create_responses_df,
    state,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv) -> str:
        args = cli.build_parser().parse_args(list(map(str, argv)))
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def tables(namespace):
    return "--namespace", namespace.name, "--location", namespace.location


@pytest.fixture
def landing(run, tmp_path):
    payload_dir = tmp_path / "bodies"
    payload_dir.mkdir()
    states = [
        state(make_bronze_row("a1", -5)),
        state(make_bronze_row("a2", 1000, latitude=10.0, origin_country="Southland")),
    ]
    (payload_dir / "first.json").write_text(
        make_payload(1000, states).replace("[[", "[\n[")
    )
    # Synthetic error response.
    (payload_dir / "second.json").write_text("Too many requests")
    run("land", payload_dir, "--landing", tmp_path / "landing")
    return "--landing", tmp_path / "landing"


@pytest.mark.parametrize(
    "mode", [(), ("--incremental",)], ids=["rebuild", "incremental"]
)
def test_refresh_populates_dashboard_from_saved_payloads(run, tables, landing, mode):
    run("refresh", *tables, *landing, "--bbox", 25, 50, -125, -65, *mode)
    assert "Northland" in run("show", "countries", *tables)
    flight_map = run("show", "map", *tables)
    assert "|a1 " in flight_map and "|a2 " not in flight_map


def test_tasks_run_individually(run, tables, landing, tmp_path):
    run("ingest", *tables, *landing)
    run("land", tmp_path / "bodies", *landing)
    run("ingest", *tables, *landing)
    run("quarantine", *tables, *landing)
    for task in ("compact", "clean", "metrics"):
        run(task, *tables)
    assert "Southland" in run("show", "countries", *tables)
    assert (
        run("superseded", *tables).count(
            "/bronze_flights/v00000000/snapshot_date=2024-03-02/load_id="
        )
        == 2
    )


def test_task_with_missing_input_fails_without_creating_tables(
    spark, run, tables, namespace
):
    for task, missing_table in (
        ("clean", "bronze_flights"),
        ("metrics", "silver_flights"),
        ("rebuild", "bronze_flights"),
    ):
        with pytest.raises(MissingTableError, match=missing_table):
            run(task, *tables)
    assert (
        spark.sql(f"SHOW TABLES IN {namespace.name}")
        .filter("NOT isTemporary")
        .isEmpty()
    )


def test_strict_refresh_writes_to_existing_tables_in_requested_format(
    spark, run, tables, namespace, tmp_path
):
    create_bronze_df(spark, [make_bronze_row("old", 0)]).write.saveAsTable(
        f"{namespace.name}.bronze_flights", "orc"
    )
    spark.range(1).write.saveAsTable(f"{namespace.name}.silver_flights", "parquet")
    # The second response deliberately contains a state vector that is too short.
    responses = [
        make_poll_response(1, 0, [make_bronze_row("whole", 0)]),
        make_response(2, make_payload(0, [state(make_bronze_row("spoiled", 0)), []])),
    ]
    land_responses(create_responses_df(spark, responses), str(tmp_path))
    run("refresh", *tables, "--landing", tmp_path, "--format", "orc", "--strict")
    for table_name in ("bronze_flights", "silver_flights"):
        assert to_sorted_tuples(
            spark.table(f"{namespace.name}.{table_name}"), "icao24"
        ) == [("old",), ("whole",)]
    for table_name in ("bronze_flights", "silver_flights", "gold_altitude_bands"):
        assert all(
            path.endswith(".orc")
            for path in spark.table(f"{namespace.name}.{table_name}").inputFiles()
        )


def test_incremental_tables_can_be_rebuilt(run, tables, landing):
    run("ingest", *tables, *landing)
    run("rebuild", *tables)
    assert "|silver_by_event_date    |2 " in run("show", "tables", *tables)


def test_signals_stream_consumes_silver_stream_output(run, tables, landing):
    run("ingest", *tables, *landing)
    for job in ("silver", "signals"):
        run("stream", job, *tables)
    assert "|a1 " in run("show", "alerts", *tables)


def test_traffic_windows_count_each_report_once_after_rebuild(
    spark, run, tables, landing, namespace
):
    run("refresh", *tables, *landing, "--incremental")
    for _ in range(2):
        run("stream", "traffic-windows", *tables)
        assert (
            to_sorted_tuples(namespace.table(TRAFFIC_WINDOWS).read(), "reports")
            == [(1,)] * 8
        )
        run("rebuild", *tables)


def test_query_writes_full_result_regardless_of_row_limit(
    spark, run, awkward_dir, tmp_path
):
    run(
        "query",
        "altitude_distribution",
        awkward_dir,
        "--rows",
        1,
        "--output",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_queries_are_listed_with_descriptions(capsys):
    cli.main(["queries"])
    assert (
        "latest_positions           Each aircraft's newest known position."
        in capsys.readouterr().out
    )


@pytest.mark.parametrize("box", ["50 25 -125 -65", "25 50", "north"])
def test_invalid_bbox_raises_usage_error(capsys, box):
    with pytest.raises(SystemExit):
        cli.main(["refresh", "--landing", "inbox", "--bbox", *box.split()])
    assert "argument --bbox" in capsys.readouterr().err
