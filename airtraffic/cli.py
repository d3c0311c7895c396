"""The command line: the jobs that keep a namespace's tables, and the queries over a data folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airtraffic.functions.geo import BoundingBox
from airtraffic.plans import (
    bronze,
    dashboard,
    gold,
    incremental,
    layers,
    maintenance,
    medallion,
    running_gold,
    silver,
)
from airtraffic.queries.catalog import discover_queries
from airtraffic.session import start_session
from airtraffic.sources import landing
from airtraffic.sources.tables import Namespace
from airtraffic.streaming import monitors
from airtraffic.streaming.ingest import ingest_new_snapshots
from airtraffic.streaming.layers import clean_new_rows
from airtraffic.streaming.runner import follow

VIEWS = {
    "map": dashboard.flight_map,
    "countries": dashboard.country_chart,
    "altitudes": dashboard.altitude_chart,
    "traffic": dashboard.traffic_chart,
    "alerts": monitors.signal_alerts,
    "runs": medallion.run_summary,
    "tables": medallion.table_summary,
}

# Each stream, and the table that feeds it.
STREAMS = {
    "silver": (clean_new_rows, layers.BRONZE),
    "live-map": (monitors.track_live_map, layers.BRONZE),
    "traffic-windows": (monitors.roll_traffic_windows, layers.SILVER_BY_EVENT_DATE),
    "signals": (monitors.track_signals, layers.SILVER_BY_EVENT_DATE),
}

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    if options.command == "queries":
        for name, function in discover_queries().items():
            print(f"{name:27}{_get_docstring_summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("airtraffic").setLevel(logging.INFO)
    with start_session(options.master) as spark:
        options.run(spark, options)


def refresh(spark: SparkSession, options: Options) -> None:
    """Run the whole job: append new responses to Bronze, then bring Silver and Gold up to date."""
    job = medallion.refresh_incrementally if options.incremental else medallion.refresh
    job(
        _build_namespace(spark, options),
        options.landing,
        options.bbox,
        strict=options.strict,
    )


def land(spark: SparkSession, options: Options) -> None:
    """Add a folder of saved response bodies, one per file, to the landing folder."""
    landing.land_responses(
        landing.read_raw_payloads(spark, options.bodies), options.landing
    )


def ingest(spark: SparkSession, options: Options) -> None:
    """Append to Bronze the responses that have landed since the last run."""
    namespace = _build_namespace(spark, options)
    loading = ingest_new_snapshots(
        namespace, options.landing, options.bbox, options.every, strict=options.strict
    )
    loading.awaitTermination()
    bronze.log_profile(namespace)


def clean(spark: SparkSession, options: Options) -> None:
    """Rebuild Silver from Bronze."""
    silver.rebuild_silver(_build_namespace(spark, options))


def metrics(spark: SparkSession, options: Options) -> None:
    """Rebuild the three Gold tables from Silver."""
    gold.rebuild_gold(_build_namespace(spark, options))


def rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild the incrementally kept Silver and Gold tables from all of Bronze."""
    running_gold.rebuild_from_bronze(_build_namespace(spark, options))


def quarantine(spark: SparkSession, options: Options) -> None:
    """Rebuild the tables of what could not be loaded and of what failed validation."""
    namespace = _build_namespace(spark, options)
    bronze.quarantine_responses(
        namespace, landing.read_responses(spark, options.landing)
    )
    silver.quarantine_rows(namespace)


def compact(spark: SparkSession, options: Options) -> None:
    """Rewrite Bronze's many small loads into few files per day, and fold Silver's corrections in."""
    namespace = _build_namespace(spark, options)
    incremental.compact_corrections(namespace)
    maintenance.compact_bronze(namespace, options.file_mb * 2**20)


def stream(spark: SparkSession, options: Options) -> None:
    """Bring one of the live tables up to date with the table that feeds it."""
    namespace, (job, source) = _build_namespace(spark, options), STREAMS[options.job]
    sources = [namespace.table(source)]
    if source is layers.SILVER_BY_EVENT_DATE and sources[0].exists():
        sources.append(namespace.table(layers.SILVER_CORRECTIONS).created())
    follow(sources, lambda rows: job(namespace, rows, options.every))


def superseded(spark: SparkSession, options: Options) -> None:
    """List the folders that the tables no longer use, which can be deleted once nobody reads them."""
    for folder in _build_namespace(spark, options).superseded():
        print(folder)


def show(spark: SparkSession, options: Options) -> None:
    """Show a dashboard dataset, or the state of the job."""
    _write_or_show(VIEWS[options.view](_build_namespace(spark, options)), options)


def query(spark: SparkSession, options: Options) -> None:
    """Run one query on a data folder."""
    _write_or_show(discover_queries()[options.name](spark, options.data_dir), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airtraffic", description=__doc__)
    parser.add_argument(
        "--master",
        help="where Spark runs, such as local[8]; by default spark-submit decides",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        run: Callable[[SparkSession, Options], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__,
            parents=shared,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
        )
        command.set_defaults(run=run)
        return command

    tables, inbox, loading, trigger, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    tables.add_argument(
        "--namespace",
        default="flights",
        help="schema or catalog.schema (default: %(default)s)",
    )
    tables.add_argument(
        "--location", help="folder of the tables; by default the catalog decides"
    )
    tables.add_argument(
        "--format",
        default="parquet",
        help="storage format of the tables (default: %(default)s)",
    )
    inbox.add_argument("--landing", required=True, help="folder of landed responses")
    edges = ("LAT_MIN", "LAT_MAX", "LON_MIN", "LON_MAX")
    loading.add_argument(
        "--bbox",
        nargs=4,
        type=float,
        action=_StoreBox,
        metavar=edges,
        help="load only this area",
    )
    loading.add_argument(
        "--strict", action="store_true", help="load each response whole or not at all"
    )
    trigger.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of stopping",
    )
    result.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
    )
    result.add_argument(
        "--output", help="write all rows to this new Parquet folder instead of printing"
    )

    add(refresh, tables, inbox, loading).add_argument(
        "--incremental",
        action="store_true",
        help="merge only the new rows instead of rebuilding",
    )
    add(land, inbox).add_argument("bodies", help="folder of response bodies")
    add(ingest, tables, inbox, loading, trigger)
    add(clean, tables)
    add(metrics, tables)
    add(rebuild, tables)
    add(quarantine, tables, inbox)
    add(compact, tables).add_argument(
        "--file-mb", type=int, default=128, help="file size (default: %(default)s)"
    )
    add(stream, tables, trigger).add_argument("job", choices=STREAMS)
    add(superseded, tables)
    add(show, tables, result).add_argument("view", choices=VIEWS)
    one_query = add(query, result)
    one_query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that `queries` lists",
    )
    one_query.add_argument("data_dir", help="folder that holds the input tables")
    commands.add_parser("queries", help="List the queries and what each is for.")
    return parser


class _StoreBox(argparse.Action):
    def __call__(
        self,
        parser: argparse.ArgumentParser,
        options: Options,
        edges: list[float],
        flag: str = "",
    ) -> None:
        try:
            setattr(options, self.dest, BoundingBox(*edges))
        except ValueError as error:
            raise argparse.ArgumentError(self, str(error)) from error


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_namespace(spark: SparkSession, options: Options) -> Namespace:
    return Namespace(spark, options.namespace, options.location, options.format)


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)
