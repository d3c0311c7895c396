"""Table maintenance: compaction and clustering that optimize the file layout without changing the data."""

import logging
import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from airtraffic import schemas
from airtraffic.functions.columns import sum_of, total
from airtraffic.operators.relational import broadcast_if_small, null_safe_join
from airtraffic.plans.layers import BRONZE, SILVER_BY_SNAPSHOT_DATE
from airtraffic.sources.scratch import materialize_with_metrics
from airtraffic.sources.tables import Namespace, partition_label

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
# A single task sorts each file, using about 300 bytes of memory per row regardless of compression. Assuming this
# minimum row size when planning files caps sort memory at about five times the target file size.
MIN_ROW_BYTES = 64


def compact_bronze(
    namespace: Namespace, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the Bronze date partitions whose file count can be at least halved. Other partitions are not read.

    The compacted files are committed only if they contain the same rows and no concurrent load occurred. Compaction
    discards load IDs, so finish any interrupted load first. Rows that compress to less than `MIN_ROW_BYTES` produce
    files below the target size.
    """
    table = namespace.table(BRONZE)
    if table.is_foreign():
        raise ValueError(
            f"{table.name} is not laid out by these jobs, so they cannot compact it"
        )
    plan_df, plan_metrics = materialize_with_metrics(
        _plan_compaction(table.scan(), target_file_bytes),
        labels=F.collect_list(partition_label(F.col("snapshot_date"))),
        files=total("files"),
        new_files=total("new_files"),
    )
    partitions = list(plan_metrics["labels"])
    if not partitions:
        return
    original_stats = _compute_count_and_checksum(table.scan(partitions))

    def validate_compaction(written_df: DataFrame) -> None:
        if table.scan(partitions).count() != original_stats.rows:
            raise RuntimeError(
                f"{table.name} was written during compaction and is left as it is"
            )
        if _compute_count_and_checksum(written_df) != original_stats:
            raise RuntimeError(
                f"the compacted files differ from {table.name}, which is left as it was"
            )

    # Salt the hash with the source file path so that even heavily duplicated rows spread across the partition's files.
    output_file_id = F.col("first_file") + F.pmod(
        F.xxhash64("file", *schemas.BRONZE), "new_files"
    )
    source_df = table.scan(partitions).withColumn("file", F.col("_metadata.file_path"))
    compacted_df = (
        null_safe_join(
            source_df, broadcast_if_small(plan_df, len(partitions)), ["snapshot_date"]
        )
        .select(
            *schemas.BRONZE,
            "snapshot_date",
            output_file_id.cast("int").alias("new_file"),
        )
        .repartitionById(plan_metrics["new_files"], "new_file")
        .drop("new_file")
    )
    table.consolidate(
        table.sorted_within_files(compacted_df, "snapshot_time", "icao24"),
        validate_compaction,
    )
    log.info(
        "compacted %d days from %d files into at most %d",
        len(partitions),
        plan_metrics["files"],
        plan_metrics["new_files"],
    )


def _plan_compaction(df: DataFrame, target_file_bytes: int) -> DataFrame:
    """Return one row per partition worth compacting, with its input and output file counts and first output file ID."""
    estimated_bytes = F.greatest(F.sum("file_size"), F.sum("count") * MIN_ROW_BYTES)
    return (
        df.groupBy("snapshot_date", "_metadata.file_path", "_metadata.file_size")
        .count()
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("files"),
            F.ceil(estimated_bytes / target_file_bytes).alias("new_files"),
        )
        .filter(F.col("files") >= 2 * F.col("new_files"))
        .withColumn(
            "first_file",
            F.sum("new_files").over(Window.orderBy("snapshot_date"))
            - F.col("new_files"),
        )
    )


def _compute_count_and_checksum(df: DataFrame) -> Row:
    return df.agg(F.count("*").alias("rows"), _checksum().alias("checksum")).first()


def _checksum() -> Column:
    """Return an aggregate that sums 64-bit row hashes. It is sensitive to duplicates but independent of row order."""
    # xxhash64 skips nulls, so hash a null flag per column too. Casting `sensors` to string captures its null elements.
    null_flags = map(F.isnull, schemas.BRONZE)
    return F.sum(
        F.xxhash64(*schemas.BRONZE, *null_flags, F.col("sensors").cast("string")).cast(
            "decimal(28)"
        )
    )


def summarize_bronze_by_day(namespace: Namespace) -> DataFrame:
    """Count the rows, distinct aircraft, loads and data files in Bronze for each snapshot date."""
    bronze_df = namespace.table(BRONZE).scan()
    aircraft_counts_df = bronze_df.groupBy("snapshot_date").agg(
        F.count_distinct("icao24").alias("aircraft")
    )
    storage_stats_df = (
        bronze_df.groupBy("snapshot_date", "ingested_at", "_metadata.file_path")
        .count()
        .groupBy("snapshot_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("ingested_at").alias("loads"),
            F.count_distinct("file_path").alias("file_count"),
        )
    )
    summary_df = null_safe_join(storage_stats_df, aircraft_counts_df, ["snapshot_date"])
    return summary_df.select(
        "snapshot_date", "row_count", "aircraft", "loads", "file_count"
    )


def cluster_silver(
    namespace: Namespace,
    silver_df: DataFrame,
    rows_per_file: int = 4_000_000,
    files_per_day: int = 8,
) -> None:
    """Write Silver partitioned by snapshot date, with each partition's files covering disjoint Z-order ranges.

    Queries that filter on date and bounding box can then prune partitions and skip most files using min/max
    statistics. Files have equal row counts, so they cover smaller areas where traffic is dense, and a single hot spot
    is split by time. Even a small table gets an average of `files_per_day` files per day.
    """
    table = namespace.table(SILVER_BY_SNAPSHOT_DATE)
    rows_by_day = table.footprint(silver_df)
    num_files = max(
        1,
        files_per_day * len(rows_by_day),
        math.ceil(sum(rows_by_day.values()) / rows_per_file),
    )
    sort_keys = ("snapshot_date", "z_order", "snapshot_ts", "icao24")
    keyed_df = silver_df.withColumns(
        {"snapshot_date": table.partition_value(), "z_order": _z_order()}
    )
    write_metrics = table.replace(
        keyed_df.repartitionByRange(num_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("z_order")
    )
    log.info(
        "clustered %s into %d tiles: %s", table.spec.name, num_files, write_metrics
    )


def _z_order() -> Column:
    """Compute the Z-order value by interleaving latitude and longitude bits on a square grid with 16 bits per axis."""
    # Parsing a byte's binary digits as base 4 inserts a zero bit between adjacent bits.
    bit_spread_lookup = F.expr(
        f"array({', '.join(str(int(f'{byte:b}', 4)) for byte in range(256))})"
    )
    cells_per_degree = (2**16 - 1) / 360
    grid_coords = (
        ((F.col(name) + 180) * cells_per_degree).cast("int")
        for name in ("latitude", "longitude")
    )
    return sum_of(
        F.shiftleft(
            bit_spread_lookup[F.shiftright(coord, 8 * byte).bitwiseAND(255)].cast(
                "bigint"
            ),
            16 * byte + offset,
        )
        for offset, coord in enumerate(grid_coords)
        for byte in range(2)
    )


def get_silver_file_extents(namespace: Namespace) -> DataFrame:
    """Return the bounding box and time range of each data file in the Silver table partitioned by snapshot date."""
    extents_df = (
        namespace.table(SILVER_BY_SNAPSHOT_DATE)
        .scan()
        .groupBy("snapshot_date", "_metadata.file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("latitude").alias("lat_min"),
            F.max("latitude").alias("lat_max"),
            F.min("longitude").alias("lon_min"),
            F.max("longitude").alias("lon_max"),
            F.min("snapshot_ts").alias("first_snapshot"),
            F.max("snapshot_ts").alias("last_snapshot"),
        )
    )
    file_number = F.row_number().over(
        Window.partitionBy("snapshot_date").orderBy("file_name")
    )
    return extents_df.withColumn("file_name", file_number).withColumnRenamed(
        "file_name", "file_number"
    )
