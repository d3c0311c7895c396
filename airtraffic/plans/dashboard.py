"""Dashboard datasets, read from the tables maintained by the scheduled job."""

from pyspark.sql import DataFrame

from airtraffic.operators import charts, maps
from airtraffic.plans import layers
from airtraffic.plans.incremental import read_silver
from airtraffic.sources.tables import Namespace


def flight_map(namespace: Namespace) -> DataFrame:
    """Return each aircraft's latest position. Reads Silver because no Gold table has coordinates."""
    return maps.get_latest_positions(read_silver(namespace))


def country_chart(namespace: Namespace) -> DataFrame:
    return charts.rank_countries_by_traffic(
        namespace.table(layers.GOLD_COUNTRY_TRAFFIC).read()
    )


def altitude_chart(namespace: Namespace) -> DataFrame:
    return namespace.table(layers.GOLD_ALTITUDE_BANDS).read().orderBy("band_order")


def traffic_chart(namespace: Namespace) -> DataFrame:
    return charts.build_traffic_series(
        namespace.table(layers.GOLD_TRAFFIC_BY_SNAPSHOT).read()
    )
