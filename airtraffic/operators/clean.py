"""Bronze-to-Silver cleaning: validate, convert, and deduplicate to one row per contact."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtraffic import schemas
from airtraffic.functions import units, validity
from airtraffic.functions.callsigns import normalize_callsign
from airtraffic.functions.clock import from_epoch
from airtraffic.functions.geo import NORTH_AMERICA, BoundingBox, get_position
from airtraffic.operators.relational import first_per_key, null_safe_join
from airtraffic.schemas import CONTACT_KEYS

# Contact keys with the time first, so that deduplicated rows are written to files in time order.
TIME_FIRST_CONTACT_KEYS = ("event_time", "icao24")
# The non-null version of the same keys, as produced by `fill_null_keys`.
NULL_SAFE_CONTACT_KEYS = (*TIME_FIRST_CONTACT_KEYS, "null_keys")


def valid_rows(bronze: DataFrame) -> DataFrame:
    return bronze.filter(validity.is_valid())


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that `valid_rows` drops, with the first failed validation rule as `reason`."""
    return bronze.withColumn("reason", validity.rejection_reason()).filter(
        F.isnotnull("reason")
    )


def filter_by_bbox(df: DataFrame, box: BoundingBox = NORTH_AMERICA) -> DataFrame:
    """Keep the rows inside a bounding box. Rows with a null or NaN coordinate are dropped."""
    return df.filter(box.holds(get_position()))


def filter_airborne(df: DataFrame) -> DataFrame:
    """Keep the rows where `on_ground` is false. A null flag counts as neither airborne nor on the ground."""
    return df.filter(~F.col("on_ground"))


def project_silver(bronze: DataFrame) -> DataFrame:
    """Project Bronze rows to the Silver schema, normalising callsigns and converting to timestamps, feet and km/h."""
    derived_cols = {
        "callsign": normalize_callsign("callsign"),
        **_unit_conversion_columns(),
        "event_time": from_epoch("last_contact"),
        "snapshot_ts": from_epoch("snapshot_time"),
    }
    return bronze.withColumns(derived_cols).select(*schemas.SILVER)


def _unit_conversion_columns() -> dict[str, Column]:
    return {
        "altitude_ft": units.altitude_ft("baro_altitude"),
        "velocity_kmh": units.velocity_kmh("velocity"),
    }


def fill_null_keys(reports: DataFrame) -> DataFrame:
    """Replace null contact keys with sentinel values and list the affected columns in `null_keys`. Idempotent."""
    if "null_keys" in reports.columns:
        return reports
    null_keys = F.concat_ws(",", *(F.when(F.isnull(key), key) for key in CONTACT_KEYS))
    return reports.withColumn("null_keys", null_keys).withColumns(
        {
            "icao24": F.coalesce("icao24", F.lit("")),
            "event_time": F.coalesce("event_time", from_epoch(F.lit(0))),
        }
    )


def dedup_sort_order(columns: Collection[str] = schemas.SILVER) -> list[Column]:
    """Return the sort order for deduplication: earliest snapshot, then earliest ingestion, then lowest values.

    This is a total order, so the result is independent of row order and batch boundaries, and a later poll never
    changes the counts of an earlier snapshot.
    """
    arrival_cols = ("snapshot_ts", "ingested_at")
    tiebreak_cols = (
        name
        for name in schemas.SILVER
        if name in columns and name not in CONTACT_KEYS + arrival_cols
    )
    return [F.asc_nulls_last(name) for name in (*arrival_cols, *tiebreak_cols)]


def dedup_contacts(
    reports: DataFrame, keys: Sequence[str] = TIME_FIRST_CONTACT_KEYS
) -> DataFrame:
    return first_per_key(reports, keys, dedup_sort_order(reports.columns))


def build_silver(bronze: DataFrame, filled_keys: bool = False) -> DataFrame:
    """Validate, convert and deduplicate Bronze rows in a single shuffle.

    With `filled_keys`, `fill_null_keys` is applied too, and a later join on those keys does not reshuffle the rows.
    """
    reports = project_silver(valid_rows(bronze))
    keys = TIME_FIRST_CONTACT_KEYS
    if filled_keys:
        reports = fill_null_keys(reports)
        keys = NULL_SAFE_CONTACT_KEYS
    # Feet and km/h derive from earlier sort columns and never break a tie, so compute them after the shuffle.
    converted_cols = _unit_conversion_columns()
    return (
        dedup_contacts(reports.drop(*converted_cols), keys)
        .withColumns(converted_cols)
        .select(*reports.columns)
    )


def compute_silver_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the changes from upserting `incoming` into `stored`: `sign` is 1 for added rows, -1 for replaced rows.

    `replaces` is true on both rows of a replacement. `stored` has one row per contact; `incoming` may have duplicates.
    Ties keep the stored row, so the merge is idempotent. It takes a single shuffle, to which each task writes at most
    two rows per contact.
    """
    combined = stored.withColumn("sign", F.lit(-1)).unionByName(
        incoming.withColumn("sign", F.lit(1))
    )
    candidates = first_per_key(
        combined, TIME_FIRST_CONTACT_KEYS, [F.asc("sign"), *dedup_sort_order()], count=2
    )
    is_top_ranked = (
        F.row_number().over(
            Window.partitionBy(*TIME_FIRST_CONTACT_KEYS).orderBy(
                *dedup_sort_order(), "sign"
            )
        )
        == 1
    )
    has_stored_row = (
        F.min("sign").over(Window.partitionBy(*TIME_FIRST_CONTACT_KEYS)) < 0
    )
    flagged = candidates.withColumns(
        {"wins": is_top_ranked, "replaces": has_stored_row}
    )
    return flagged.filter(F.col("wins") == (F.col("sign") == 1)).drop("wins")


def compare_silver(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Diff two Silver tables, returning one row per contact with a `finding` of added, lost, changed, or null if equal.

    `changed_columns` lists the columns that differ, ignoring `ingested_at`. Either input may already have had
    `fill_null_keys` applied.
    """
    rebuilt_nested = fill_null_keys(rebuilt).select(
        *NULL_SAFE_CONTACT_KEYS, F.struct(*schemas.SILVER, "null_keys").alias("rebuilt")
    )
    compared_cols = (
        name for name in schemas.SILVER if name not in (*CONTACT_KEYS, "ingested_at")
    )
    diff_exprs = (
        F.when(~F.col(name).eqNullSafe(F.col("rebuilt")[name]), name)
        for name in compared_cols
    )
    is_stored = F.isnotnull("null_keys")
    is_rebuilt = F.isnotnull("rebuilt")
    changed_columns = F.when(
        is_stored & is_rebuilt, F.nullif(F.concat_ws(",", *diff_exprs), F.lit(""))
    )
    finding = F.when(~is_stored, "added").when(~is_rebuilt, "lost")
    coalesced_keys = {
        key: F.coalesce(key, f"rebuilt.{key}") for key in NULL_SAFE_CONTACT_KEYS
    }
    return (
        null_safe_join(
            fill_null_keys(stored), rebuilt_nested, NULL_SAFE_CONTACT_KEYS, "full"
        )
        .withColumn("changed_columns", changed_columns)
        .select(
            *(
                F.when(
                    ~coalesced_keys["null_keys"].contains(key), coalesced_keys[key]
                ).alias(key)
                for key in CONTACT_KEYS
            ),
            finding.when(F.isnotnull("changed_columns"), "changed").alias("finding"),
            "changed_columns",
            F.col("snapshot_ts").alias("stored_snapshot_ts"),
            F.col("rebuilt.snapshot_ts").alias("rebuilt_snapshot_ts"),
        )
    )
