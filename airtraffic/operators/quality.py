"""Reports on what the raw layer holds and on what cleaning takes out of it."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic import schemas
from airtraffic.functions.clock import from_epoch, utc_date
from airtraffic.functions.columns import any_of, total
from airtraffic.functions.validity import VALIDATION_RULES, is_valid, rejection_reason
from airtraffic.operators.clean import valid_rows
from airtraffic.operators.relational import prefilter_by_keys
from airtraffic.sources.scratch import materialize_with_metrics

BRONZE_CONTACT_KEYS = ("icao24", "last_contact")
# Copies of a contact conflict if they differ in one of these.
COMPARED_READINGS = ("latitude", "longitude", "baro_altitude", "velocity", "on_ground")


def profile_bronze(bronze: DataFrame) -> DataFrame:
    """One row: rows, exact distinct aircraft and the latest load time."""
    return bronze.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("icao24").alias("distinct_aircraft"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def get_latest_rows(rows: DataFrame, time: str, count: int = 20) -> DataFrame:
    """The newest rows by `time`, null times last. The other columns break ties, so every run shows the same rows.

    The time column alone is searched first. Whole rows are then read only from the files that reach that time.
    """
    times = rows.select(time).dropna().orderBy(F.desc(time)).limit(count)
    found, oldest = times.agg(F.count("*"), F.unix_micros(F.min(time))).first()
    recent = (
        rows.filter(F.col(time) >= F.timestamp_micros(F.lit(oldest)))
        if found == count
        else rows
    )

    def ascending(name: str, kind: str) -> Column:
        if kind.startswith("array"):
            return F.transform(
                name, lambda element: F.struct(element.isNull(), element)
            ).asc_nulls_last()
        return F.asc_nulls_last(name)

    tie_breakers = (ascending(name, kind) for name, kind in rows.dtypes if name != time)
    return recent.orderBy(F.desc_nulls_last(time), *tie_breakers).limit(count)


def count_rows_by_rule(bronze: DataFrame) -> DataFrame:
    """One row: total, valid and rejected rows, each reject charged to the first rule that it breaks."""
    by_reason = bronze.groupBy(rejection_reason().alias("reason")).agg(
        F.count("*").alias("rows")
    )
    return by_reason.agg(*_rule_count_aggregates())


def compute_quality_counts(bronze: DataFrame) -> DataFrame:
    """`rule_counts`, with the valid rows divided into duplicates and those that Silver keeps. One scan."""
    contact = (
        F.when(is_valid(), F.col(name)).alias(name) for name in BRONZE_CONTACT_KEYS
    )
    groups = bronze.groupBy(rejection_reason().alias("reason"), *contact).agg(
        F.count("*").alias("rows")
    )
    return groups.agg(
        *_rule_count_aggregates(),
        total(F.when(F.isnull("reason"), F.col("rows") - 1)).alias("duplicate_rows"),
        F.count_if(F.isnull("reason")).alias("silver_rows"),
    )


def _rule_count_aggregates() -> list[Column]:
    reason = F.col("reason")
    conditions = {
        "total_rows": F.lit(True),
        "valid_rows": reason.isNull(),
        "rejected_rows": reason.isNotNull(),
        **{rule.reason: reason == rule.reason for rule in VALIDATION_RULES},
    }
    return [
        total(F.when(condition, F.col("rows"))).alias(name)
        for name, condition in conditions.items()
    ]


def expectations_report(bronze: DataFrame) -> DataFrame:
    """Passed and failed rows per load and rule. Each rule is judged on its own, so a row can fail several."""
    failures = (
        F.struct(
            F.lit(rule.expectation).alias("expectation"),
            F.count_if(rule.broken()).alias("failed"),
        )
        for rule in VALIDATION_RULES
    )
    loads = bronze.groupBy("ingested_at").agg(
        F.count("*").alias("rows"), F.array(*failures).alias("failures")
    )
    return loads.select("ingested_at", "rows", F.inline("failures")).select(
        "ingested_at",
        "expectation",
        (F.col("rows") - F.col("failed")).alias("passed"),
        "failed",
        (F.col("failed") / F.col("rows")).alias("failed_share"),
    )


def column_completeness(bronze: DataFrame) -> DataFrame:
    """Nulls and exact distinct values per day and state field.

    Fields of one type are stacked into one column, so each is read once and compared as its own type.
    """
    dated = bronze.withColumn("snapshot_date", utc_date("snapshot_time"))

    def profile(kind: str) -> DataFrame:
        fields = [name for name in schemas.STATE if schemas.STATE[name] == kind]
        stacked = dated.select(
            "snapshot_date", F.posexplode(F.array(*fields)).alias("field", "value")
        )
        frequencies = stacked.groupBy("snapshot_date", "field", "value").count()
        return (
            frequencies.groupBy("snapshot_date", "field")
            .agg(
                F.get(F.lit(fields), "field").alias("column_name"),
                total("count").alias("row_count"),
                total(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
                F.count("value").alias("distinct_values"),
            )
            .drop("field")
        )

    return reduce(
        DataFrame.unionByName, map(profile, dict.fromkeys(schemas.STATE.values()))
    )


def duplicate_contacts(bronze: DataFrame) -> DataFrame:
    """The contacts with several valid rows, where their copies came from, and whether they disagree.

    Most contacts have one copy. They are sorted out by their key alone, before anything else is gathered.
    """
    rows = valid_rows(bronze)
    repeated, found = materialize_with_metrics(
        rows.groupBy(*BRONZE_CONTACT_KEYS).count().filter(F.col("count") > 1),
        contacts=F.count("*"),
    )
    return (
        prefilter_by_keys(rows, repeated, BRONZE_CONTACT_KEYS, found["contacts"])
        .groupBy(*BRONZE_CONTACT_KEYS)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("snapshot_time").alias("snapshots"),
            F.count_distinct("ingested_at").alias("loads"),
            F.min("snapshot_time").alias("first_snapshot"),
            F.max("snapshot_time").alias("last_snapshot"),
            _has_conflicting_readings().alias("conflicting"),
        )
        .filter(F.col("copies") > 1)
    )


def _has_conflicting_readings() -> Column:
    """Aggregate: some reading has two values in the group, where null is a value of its own."""
    return any_of(
        (F.count(name) > 0)
        & ((F.count(name) < F.count("*")) | (F.min(name) != F.max(name)))
        for name in COMPARED_READINGS
    )


def snapshot_undercount(bronze: DataFrame) -> DataFrame:
    """Per snapshot, the contacts that it saw against those that Gold counts for it because it saw them first."""
    rows = valid_rows(bronze)
    seen = (
        rows.select("snapshot_time", *BRONZE_CONTACT_KEYS)
        .distinct()
        .groupBy("snapshot_time")
        .agg(
            F.count_distinct("icao24").alias("aircraft_seen"),
            F.count("*").alias("contacts_seen"),
        )
    )
    first_sightings = rows.groupBy(*BRONZE_CONTACT_KEYS).agg(
        F.min("snapshot_time").alias("snapshot_time")
    )
    counted = F.zeroifnull("count")
    return seen.join(
        first_sightings.groupBy("snapshot_time").count(), "snapshot_time", "left"
    ).select(
        from_epoch("snapshot_time").alias("snapshot_ts"),
        "aircraft_seen",
        "contacts_seen",
        counted.alias("contacts_counted"),
        (F.col("contacts_seen") - counted).alias("carried_over"),
    )
