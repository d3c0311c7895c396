"""Airfield analytics: movements, trips, the route network, and detection of airfields from ground reports."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_QUARTER_HOUR,
    period_start,
    seconds_between,
    utc_date,
)
from airtraffic.operators.boxes import BoxIndex
from airtraffic.operators.graph import connected_components, page_rank
from airtraffic.operators.relational import materialize_lookup, broadcast_if_small
from airtraffic.operators.timeline import with_neighbours
from airtraffic.schemas import CONTACT_KEYS
from airtraffic.sources.scratch import materialize, materialize_with_metrics

ROUTE_KEYS = ("origin_box_id", "destination_box_id")


def airfield_movements(
    silver: DataFrame, boxes: DataFrame, max_gap: int = 900
) -> DataFrame:
    """Count take-offs and landings per airfield and day. Movements outside every airfield have a null `box_id`.

    A movement is a change in `on_ground` between consecutive reports. The ground report gives its position and date.
    """
    reports = silver.filter(F.isnotnull("on_ground")).select(
        *CONTACT_KEYS, "on_ground", "latitude", "longitude"
    )
    movements = (
        with_neighbours(reports, max_gap, before=["on_ground"], after=["on_ground"])
        .withColumns(
            {
                "lands": ~F.col("before.on_ground"),
                "takes_off": ~F.col("after.on_ground"),
            }
        )
        .filter(F.col("on_ground") & (F.col("lands") | F.col("takes_off")))
    )
    return (
        BoxIndex(boxes, "airfield")
        .first_match(movements, "left")
        .groupBy("box_id", utc_date("event_time").alias("movement_date"))
        .agg(
            F.count_if("takes_off").alias("takeoffs"),
            F.count_if("lands").alias("landings"),
            F.count_distinct("icao24").alias("aircraft"),
        )
    )


def airfield_occupancy(
    silver: DataFrame, boxes: DataFrame, window_seconds: int = SECONDS_PER_QUARTER_HOUR
) -> DataFrame:
    """Count the time windows with aircraft on the ground per airfield and day, and find the earliest peak window."""
    window_start = period_start("snapshot_ts", window_seconds).alias("window_start")
    ground_reports = silver.filter(F.col("on_ground")).select(
        "icao24", "latitude", "longitude", window_start
    )
    return (
        BoxIndex(boxes, "airfield")
        .first_match(ground_reports)
        .groupBy("box_id", "window_start")
        .agg(F.count_distinct("icao24").alias("aircraft"))
        .groupBy("box_id", utc_date("window_start").alias("snapshot_date"))
        .agg(
            F.count("*").alias("occupied_windows"),
            F.max("aircraft").alias("peak_aircraft"),
            F.min_by(
                "window_start", F.struct(-F.col("aircraft"), "window_start")
            ).alias("peak_at"),
        )
    )


def detect_trips(
    silver: DataFrame, boxes: DataFrame, max_seconds: int = 8 * SECONDS_PER_HOUR
) -> DataFrame:
    """Return one row per trip: an aircraft on the ground at one airfield and next at another, with the same callsign."""
    return detect_trips_with_callsign(silver, boxes, max_seconds).drop("callsign")


def detect_trips_with_callsign(
    silver: DataFrame, boxes: DataFrame, max_seconds: int = 8 * SECONDS_PER_HOUR
) -> DataFrame:
    """Return the same trips as `detect_trips`, including the `callsign` column."""
    ground_reports = silver.filter(F.col("on_ground") & F.isnotnull("callsign"))
    airfield_reports = BoxIndex(boxes, "airfield").first_match(
        ground_reports.select(*CONTACT_KEYS, "callsign", "latitude", "longitude")
    )
    return (
        with_neighbours(
            airfield_reports, max_seconds, after=["box_id"], keys=("icao24", "callsign")
        )
        .filter(F.col("after.box_id") != F.col("box_id"))
        .select(
            "icao24",
            "callsign",
            F.col("box_id").alias("origin_box_id"),
            F.col("after.box_id").alias("destination_box_id"),
            F.col("event_time").alias("departed_at"),
            F.col("after.event_time").alias("arrived_at"),
        )
    )


def route_matrix(trips: DataFrame) -> DataFrame:
    """Compute the trip count, distinct aircraft and exact median duration per origin-destination pair.

    The exact median keeps one counter per distinct duration. Durations are bounded whole seconds, which limits memory.
    """
    return trips.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("trips"),
        F.count_distinct("icao24").alias("aircraft"),
        F.median(seconds_between("departed_at", "arrived_at")).alias("median_seconds"),
    )


def trip_delays(trips: DataFrame) -> DataFrame:
    """Add each trip's delay in seconds relative to its route's median duration, and the route's trip count."""
    materialized_trips = materialize(trips)
    route_stats = materialize_lookup(
        route_matrix(materialized_trips).select(
            *ROUTE_KEYS, F.col("trips").alias("route_trips"), "median_seconds"
        )
    )
    delay = seconds_between("departed_at", "arrived_at") - F.col("median_seconds")
    return materialized_trips.join(route_stats, list(ROUTE_KEYS)).select(
        *trips.columns, delay.alias("delay_seconds"), "route_trips"
    )


def rank_airfields(trips: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each airfield's departures, arrivals and PageRank in the route network."""
    routes = trips.groupBy(*ROUTE_KEYS).count().toDF("source", "target", "weight")
    return page_rank(routes, iterations).toDF(
        "box_id", "departures", "arrivals", "score"
    )


def find_earliest_connections(
    trips: DataFrame, transfer_seconds: int = 1800
) -> DataFrame:
    """Find the earliest arrival and the minimum number of trips from the busiest airfield to each reachable one.

    Iteration n extends the journeys improved in iteration n - 1 by one trip, until convergence. The iteration that
    first reaches an airfield therefore gives its minimum trip count, though a journey with more trips may arrive sooner.
    """
    timetable = materialize(trips.drop("icao24"))
    busiest = (
        timetable.groupBy("origin_box_id")
        .count()
        .orderBy(F.desc("count"), "origin_box_id")
        .first()
    )
    source = F.lit(busiest.origin_box_id if busiest else None).cast("bigint")
    candidate_trips = timetable.filter(F.col("destination_box_id") != source)

    journeys = _get_arrivals(
        candidate_trips.filter(F.col("origin_box_id") == source), trip_count=1
    )
    for trip_count in count(1):
        best, metrics = materialize_with_metrics(
            _select_earliest_journeys(journeys, trip_count),
            improved=F.count_if("improved"),
        )
        if not metrics["improved"]:
            return best.select(
                "box_id",
                source.alias("source_box_id"),
                "earliest_arrival",
                "fewest_trips",
            )
        frontier = best.filter("improved").select(
            F.col("box_id").alias("origin_box_id"), "earliest_arrival"
        )
        connections = candidate_trips.join(
            broadcast_if_small(frontier, metrics["improved"]), "origin_box_id"
        ).filter(seconds_between("earliest_arrival", "departed_at") >= transfer_seconds)
        journeys = best.drop("improved").unionByName(
            _get_arrivals(connections, trip_count + 1)
        )


def _get_arrivals(last_trips: DataFrame, trip_count: int) -> DataFrame:
    """Return the destination and arrival time of each journey of `trip_count` trips."""
    return last_trips.select(
        F.col("destination_box_id").alias("box_id"),
        F.col("arrived_at").alias("earliest_arrival"),
        F.lit(trip_count).alias("fewest_trips"),
    )


def _select_earliest_journeys(journeys: DataFrame, trip_count: int) -> DataFrame:
    """Return one row per airfield, flagged `improved` if `trip_count` trips give an earlier arrival than fewer trips."""
    earliest = F.min("earliest_arrival")
    previous_earliest = F.min(
        F.when(F.col("fewest_trips") < trip_count, F.col("earliest_arrival"))
    )
    return journeys.groupBy("box_id").agg(
        earliest.alias("earliest_arrival"),
        F.min("fewest_trips").alias("fewest_trips"),
        (~earliest.eqNullSafe(previous_earliest)).alias("improved"),
    )


def ground_sites(
    silver: DataFrame, cells_per_degree: int = 128, min_reports: int = 2
) -> DataFrame:
    """Infer airfields as connected components of adjacent grid cells with at least `min_reports` ground reports each.

    No airfield reference table is needed. Each site is identified by the coordinates of its lowest-ID cell.
    """
    visits = materialize(
        silver.filter(F.col("on_ground"))
        .groupBy(
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("y"),
            F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("x"),
            "icao24",
        )
        .agg(
            F.count("*").alias("reports"),
            F.sum("latitude").alias("lat_sum"),
            F.sum("longitude").alias("lon_sum"),
        )
        .withColumn("node", _cell_id(F.col("y"), F.col("x")))
    )
    dense_cells = (
        visits.groupBy("node")
        .agg(F.sum("reports").alias("reports"))
        .filter(F.col("reports") >= min_reports)
    )
    dense_cells, metrics = materialize_with_metrics(
        dense_cells.select("node"), cells=F.count("*")
    )
    # Adjacency is symmetric, so four of the eight directions are enough to find every pair of adjacent cells.
    offsets = (
        _cell_id(F.lit(north), F.lit(east))
        for north, east in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    neighbours = dense_cells.withColumn(
        "peer", F.explode(F.array(*(F.col("node") + offset for offset in offsets)))
    )
    components = connected_components(
        neighbours.join(dense_cells.toDF("peer"), "peer", "left_semi")
    )
    sites = dense_cells.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("site")
    )
    return (
        visits.join(broadcast_if_small(sites, metrics["cells"]), "node")
        .groupBy("site")
        .agg(
            F.min("y").alias("site_y"),
            F.min_by("x", "node").alias("site_x"),
            F.count_distinct("node").alias("cells"),
            F.sum("reports").alias("reports"),
            F.count_distinct("icao24").alias("aircraft"),
            (F.sum("lat_sum") / F.sum("reports")).alias("latitude"),
            (F.sum("lon_sum") / F.sum("reports")).alias("longitude"),
        )
        .drop("site")
    )


def _cell_id(y: Column, x: Column) -> Column:
    """Encode a cell as an ID that sorts by `y`, then `x`. It is linear, so adding an offset's ID gives the neighbour."""
    return y.cast("bigint") * 2**32 + x
