"""Detect close encounters between aircraft with a grid-based spatial self-join.

The grid has three Earth-centred Cartesian axes, so the poles and the antimeridian need no special handling, and one
altitude axis. A row is replicated to the next cell on each axis where it lies within the separation threshold of that
cell. Two close rows then always share a cell, and exactly one in which they are not both replicas along the same axis.

The same holds for tiles, which are cubes of many cells and need far less replication. Most tiles hold few reports,
which are compared pairwise.

Only dense tiles and tiles with incomplete reports fall back to a cell-level join. There, reports with identical
position and altitude, such as a default that many transponders send, are first aggregated into one weighted point.
Their pairs are counted by multiplication and never enumerated.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.columns import all_of, is_finite, sum_of
from airtraffic.functions.geo import (
    AXES,
    chord_to_arc_km,
    arc_to_chord_km,
    get_position,
    to_cartesian,
)
from airtraffic.operators.clean import filter_airborne
from airtraffic.operators.relational import materialize_lookup, broadcast_if_small
from airtraffic.sources.scratch import materialize, materialize_with_metrics

POSITION_COLUMNS = (*AXES, "altitude_ft")
POINT_KEYS = (*POSITION_COLUMNS, "snapshot_ts")
# Cell side length, in multiples of the separation threshold. Larger cells mean less replication but more comparisons.
CELL_SIDE = 4
# A tile is 2**3 cells wide. On average a row is assigned to 1.13 tiles, compared with 2.44 cells.
TILE_LEVEL = 3
# Cell indices wrap at this value so that four can be packed into one key. Cells with colliding keys are far apart.
CELLS_PER_AXIS = 2**15
MAX_POINTS_PER_BLOCK = 1000


def close_encounters(
    silver: DataFrame,
    radius_km: float = 9.26,
    height_ft: float = 1000.0,
    block_spots: int = MAX_POINTS_PER_BLOCK,
) -> DataFrame:
    """Return the pair count, distinct aircraft and minimum distance of close encounters per snapshot.

    An encounter is a pair of airborne reports closer than both thresholds. Pairs with the same address are excluded.
    """
    max_chord_km = arc_to_chord_km(radius_km)
    airborne = filter_airborne(silver).filter(is_finite("altitude_ft"))
    reports = _explode_to_grid(
        _with_cartesian_coordinates(airborne), max_chord_km, height_ft, TILE_LEVEL
    ).select(
        _grid_key(
            (F.col(f"{axis}_cell") for axis in POSITION_COLUMNS), "snapshot_ts"
        ).alias("tile"),
        *("snapshot_ts", "visiting", "altitude_ft", "latitude", "longitude", "icao24"),
    )
    fallback_tiles = materialize_lookup(_find_fallback_tiles(reports, block_spots))
    endpoints = _find_pair_endpoints_by_tile(
        reports.join(fallback_tiles, "tile", "left_anti"), max_chord_km, height_ft
    ).unionByName(
        _find_pair_endpoints_by_cell(
            materialize(reports.join(fallback_tiles, "tile", "left_semi")),
            max_chord_km,
            height_ft,
            block_spots,
        )
    )
    encounters = endpoints.groupBy("snapshot_ts").agg(
        F.sum("pairs").alias("pairs"),
        F.count_distinct("icao24").alias("aircraft"),
        chord_to_arc_km(F.sqrt(F.min("squared_chord"))).alias("nearest_km"),
    )
    return encounters.filter(F.col("pairs") > 0)


def _find_fallback_tiles(reports: DataFrame, max_reports: int) -> DataFrame:
    """Return tiles with too many reports to compare pairwise, or with a report missing its time, address or position."""
    is_complete = all_of(
        [*map(F.isnotnull, ("snapshot_ts", "icao24")), *map(is_finite, get_position())]
    )
    needs_fallback = (F.count("*") > max_reports) | ~F.bool_and(is_complete)
    return (
        reports.groupBy("tile")
        .agg(needs_fallback.alias("is_crowded"))
        .filter("is_crowded")
        .select("tile")
    )


def _find_pair_endpoints_by_tile(
    reports: DataFrame, max_chord_km: float, height_ft: float
) -> DataFrame:
    """Return both endpoints of each close pair. Only one of them counts the pair in `pairs`.

    Both sides of the join reuse the same shuffle, which carries two coordinates instead of three.
    """
    join_keys = ["tile", "snapshot_ts"]
    value_columns = (*POSITION_COLUMNS, "icao24", "visiting")
    left = _with_cartesian_coordinates(_repartition_by_keys(reports, join_keys)).select(
        *join_keys, *value_columns
    )
    right = left.toDF(*join_keys, *(f"other_{name}" for name in value_columns))
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(
            _proximity_join_condition(max_chord_km, height_ft)
            & (F.col("icao24") != _other_col("icao24"))
        )
        .select(
            "snapshot_ts",
            "icao24",
            _squared_chord_distance().alias("squared_chord"),
            (F.col("icao24") < _other_col("icao24")).cast("bigint").alias("pairs"),
        )
    )


def _find_pair_endpoints_by_cell(
    fallback_reports: DataFrame, max_chord_km: float, height_ft: float, block_spots: int
) -> DataFrame:
    """Return both endpoints of each pair of close points. Only one of them carries the `pairs` count.

    Same-address pairs are found by the same join and subtracted: when an address occurs more than once in a
    snapshot's tile, its reports are joined a second time with that address as their `owner`.
    """
    reports = _with_cartesian_coordinates(fallback_reports).select(
        *POINT_KEYS, "tile", "icao24"
    )
    points, metrics = materialize_with_metrics(
        _aggregate_points(reports), shared=F.count_if(F.isnull("sole_address"))
    )

    addresses_differ = F.coalesce(
        F.col("sole_address") != _other_col("sole_address"), F.lit(True)
    )
    is_same_point = all_of(F.col(name) == _other_col(name) for name in POSITION_COLUMNS)
    pair_count = F.when(
        is_same_point, F.expr("reports * (reports - 1) DIV 2")
    ).otherwise(F.col("reports") * _other_col("reports"))
    left_endpoint = F.struct(
        F.col("sole_address").alias("address"), pair_count.alias("pairs")
    )
    right_endpoint = F.struct(
        _other_col("sole_address").alias("address"),
        F.lit(0).cast("bigint").alias("pairs"),
    )
    endpoints = (
        _find_close_point_pairs(points, max_chord_km, height_ft, block_spots)
        .filter(pair_count > 0)
        .select("*", F.inline(F.array(left_endpoint, right_endpoint)))
        .select(
            "snapshot_ts",
            F.when(addresses_differ, F.col("address")).alias("icao24"),
            F.when(addresses_differ, _squared_chord_distance()).alias("squared_chord"),
            (F.when(F.isnull("owner"), 1).otherwise(-1) * F.col("pairs")).alias(
                "pairs"
            ),
        )
    )
    if metrics["shared"]:
        # Addresses at the same point always form an encounter, regardless of other nearby points.
        shared_points = broadcast_if_small(
            points.filter(F.isnull("sole_address")).select(*POINT_KEYS),
            metrics["shared"],
        )
        colocated = reports.join(shared_points, list(POINT_KEYS), "left_semi").select(
            "snapshot_ts", "icao24"
        )
        endpoints = endpoints.unionByName(colocated, allowMissingColumns=True)
    return endpoints


def _aggregate_points(reports: DataFrame) -> DataFrame:
    """Aggregate to one row per point, tile and `owner`, with the report count and the address if there is only one.

    Rows with a null `owner` cover all addresses.
    """
    address_keys = ["snapshot_ts", "tile", "icao24"]
    duplicate_keys = materialize_lookup(
        reports.groupBy(*address_keys).count().filter(F.col("count") > 1)
    )
    owner_reports = reports.join(duplicate_keys, address_keys, "left_semi").withColumn(
        "owner", F.col("icao24")
    )
    sole_address = F.when(F.min("icao24") == F.max("icao24"), F.min("icao24"))
    return (
        reports.unionByName(owner_reports, allowMissingColumns=True)
        .groupBy(*POINT_KEYS, "tile", "owner")
        .agg(F.count("*").alias("reports"), sole_address.alias("sole_address"))
    )


def _find_close_point_pairs(
    points: DataFrame, max_chord_km: float, height_ft: float, block_spots: int
) -> DataFrame:
    """Return each pair of close points within a snapshot and owner once, including self-pairs.

    The second point's columns are prefixed with `other_`. To mitigate skew, a cell with more than `block_spots` points
    is split into blocks of about that size. Each block is joined only to itself and later blocks, with a separate join
    key per block pair, so no single task runs all the comparisons of a dense cell.
    """
    cell_indices = [F.col(f"{axis}_cell") for axis in POSITION_COLUMNS]
    parent_tile = _grid_key(
        (F.shiftright(index, TILE_LEVEL) for index in cell_indices), "snapshot_ts"
    )
    cell_points = _explode_to_grid(points, max_chord_km, height_ft).filter(
        parent_tile == F.col("tile")
    )
    cell_points = cell_points.withColumn(
        "cell", _grid_key(cell_indices, "snapshot_ts", "owner")
    )
    block_counts = cell_points.groupBy("cell").agg(
        F.ceil(F.count("*") / block_spots).alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.col("block")
    salted = cell_points.join(
        materialize_lookup(block_counts.filter(F.col("blocks") > 1)), "cell", "left"
    )
    salted = salted.withColumn(
        "block", F.pmod(F.xxhash64(*POSITION_COLUMNS), num_blocks)
    )
    salted = salted.withColumn("grid", F.struct("snapshot_ts", "owner"))

    join_keys = ["cell", "grid", "lower_block", "upper_block"]
    value_columns = (*POSITION_COLUMNS, "reports", "sole_address", "visiting")

    def build_join_side(
        prefix: str, lower_block: Column, upper_block: Column
    ) -> DataFrame:
        df = salted.select("cell", "grid", lower_block, upper_block, *value_columns)
        return _repartition_by_keys(
            df.toDF(*join_keys, *(prefix + name for name in value_columns)), join_keys
        )

    left = build_join_side("", block, F.explode(F.sequence(block, num_blocks - 1)))
    right = build_join_side("other_", F.explode(F.sequence(F.lit(0), block)), block)
    is_ordered = F.struct(*POSITION_COLUMNS) <= F.struct(
        *(_other_col(name).alias(name) for name in POSITION_COLUMNS)
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .select("*", "grid.*")
        .filter(_proximity_join_condition(max_chord_km, height_ft))
        .filter((F.col("lower_block") < F.col("upper_block")) | is_ordered)
    )


def _explode_to_grid(
    df: DataFrame, max_chord_km: float, height_ft: float, level: int = 0
) -> DataFrame:
    """Replicate each row to its assigned grid cubes, each 2**`level` cells wide, adding `<axis>_cell` indices.

    `visiting` is a bitmask of the axes along which the row was replicated to the next cube.
    """
    exploded, replica_bits = df, []
    for axis_index, (axis, threshold) in enumerate(
        {**dict.fromkeys(AXES, max_chord_km), "altitude_ft": height_ft}.items()
    ):
        cells = (
            F.floor((F.col(axis) + offset) / (CELL_SIDE * threshold))
            for offset in (0, threshold)
        )
        first_index, last_index = (F.shiftright(cell, level) for cell in cells)
        exploded = exploded.withColumn(
            f"{axis}_cell", F.explode(F.sequence(first_index, last_index))
        )
        replica_bits.append((F.col(f"{axis}_cell") - first_index) * 2**axis_index)
    return exploded.withColumn("visiting", sum_of(replica_bits))


def _grid_key(indices: Iterable[Column], *group_columns: str) -> Column:
    """Build a numeric cell or tile key from its packed per-axis indices and a hash of `group_columns`."""
    packed = sum_of(
        F.pmod(index, F.lit(CELLS_PER_AXIS)) * CELLS_PER_AXIS**axis
        for axis, index in enumerate(indices)
    )
    return packed.bitwiseXOR(F.xxhash64(*group_columns))


def _with_cartesian_coordinates(reports: DataFrame) -> DataFrame:
    return reports.withColumns(dict(zip(AXES, to_cartesian(get_position()))))


def _repartition_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce partitions that are small but costly to join."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _proximity_join_condition(max_chord_km: float, height_ft: float) -> Column:
    """Match rows within both thresholds, in only one of their shared cells or tiles to avoid duplicate pairs."""
    return (
        (F.abs(F.col("altitude_ft") - _other_col("altitude_ft")) < height_ft)
        & (F.col("visiting").bitwiseAND(_other_col("visiting")) == 0)
        & (_squared_chord_distance() < max_chord_km**2)
    )


def _other_col(name: str) -> Column:
    return F.col(f"other_{name}")


def _squared_chord_distance() -> Column:
    """Return the squared Euclidean distance between two points, which can be compared without trigonometry."""
    return sum_of(
        delta * delta for delta in (F.col(axis) - _other_col(axis) for axis in AXES)
    )
