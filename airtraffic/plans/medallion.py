"""The scheduled job: append new responses to Bronze, rebuild Silver, rebuild the Gold tables.

Each task is named after its target table and is recorded in the run log on completion. An interrupted task is safe
to retry: the Bronze task ingests each landed file exactly once, and the other tasks publish their table only after it
is fully written.
"""

import json
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.columns import total
from airtraffic.functions.geo import BoundingBox
from airtraffic.operators.metrics import count_layer_reports
from airtraffic.plans.gold import (
    GOLD_TABLES,
    validate_gold_consistency,
    summarize_gold_tables,
    rebuild_gold_table,
)
from airtraffic.plans.incremental import read_silver
from airtraffic.plans.layers import (
    BRONZE,
    GOLD_TRAFFIC_BY_SNAPSHOT,
    SILVER,
    get_active_silver_table,
)
from airtraffic.plans.silver import rebuild_silver
from airtraffic.sources.tables import Namespace, TableSpec
from airtraffic.streaming.ingest import ingest_new_snapshots
from airtraffic.streaming.layers import merge_new_rows

# One entry per completed task, plus one with a `load_id` for each batch loaded by the Bronze task.
RUN_LOG = TableSpec(
    "run_log",
    {
        "run_number": "int",
        "task": "string",
        "load_id": "string",
        "counts": "map<string,bigint>",
        "finished_at": "timestamp",
    },
)
TASKS = (BRONZE.name, SILVER.name, *(gold.spec.name for gold in GOLD_TABLES))


def refresh(
    namespace: Namespace,
    landing: str,
    bbox: BoundingBox | None = None,
    stop_after: str | None = None,
    strict: bool = False,
) -> None:
    """Run the job once, or resume the last run if it was interrupted.

    Tasks run sequentially, and a failure blocks downstream tasks. `stop_after` stops the run after the named task;
    the next call resumes from there. With `strict`, each response is loaded in full or not at all.
    """
    if stop_after not in (None, *TASKS):
        raise ValueError(f"no such task: {stop_after!r}")
    run_number, completed_tasks = _start_or_resume_run(namespace)
    record_task = partial(_record_task, namespace, run_number)

    def load_bronze() -> dict[str, int]:
        on_load = partial(record_task, BRONZE.name)
        ingest_new_snapshots(
            namespace, landing, bbox, on_load=on_load, strict=strict
        ).awaitTermination()
        return {}

    task_fns = (
        load_bronze,
        partial(rebuild_silver, namespace),
        *(partial(rebuild_gold_table, namespace, gold) for gold in GOLD_TABLES),
    )
    for task, task_fn in zip(TASKS, task_fns):
        if task not in completed_tasks:
            completed_tasks[task] = task_fn()
            record_task(task, completed_tasks[task])
        if task == stop_after:
            break
    if len(completed_tasks) == len(TASKS):
        validate_gold_consistency(completed_tasks)


def refresh_incrementally(
    namespace: Namespace,
    landing: str,
    bbox: BoundingBox | None = None,
    strict: bool = False,
) -> None:
    """Produce the same Gold tables as `refresh`, at a cost that scales with the new rows rather than the full history.

    Silver is partitioned by event date. The first run backfills all of Bronze. An interrupted run resumes on the next
    call.
    """
    ingest_new_snapshots(namespace, landing, bbox, strict=strict).awaitTermination()
    merge_new_rows(namespace, namespace.table(BRONZE).stream()).awaitTermination()


def _start_or_resume_run(namespace: Namespace) -> tuple[int, dict[str, dict[str, int]]]:
    """Return the run number to start or resume, and the counts recorded by its completed tasks."""
    tasks_df = namespace.table(RUN_LOG).created().read().filter(F.isnull("load_id"))
    latest_entries = tasks_df.orderBy(F.desc("run_number")).take(len(TASKS))
    last_run = latest_entries[0].run_number if latest_entries else 0
    completed_tasks = {
        entry.task: entry.counts
        for entry in latest_entries
        if entry.run_number == last_run
    }
    return (
        (last_run, completed_tasks)
        if 0 < len(completed_tasks) < len(TASKS)
        else (last_run + 1, {})
    )


def _record_task(
    namespace: Namespace,
    run: int,
    task: str,
    counts: dict[str, int],
    load_id: str | None = None,
) -> None:
    entry_df = namespace.spark.range(0, 1, numPartitions=1).select(
        F.lit(run).alias("run_number"),
        F.lit(task).alias("task"),
        F.lit(load_id).alias("load_id"),
        F.from_json(F.lit(json.dumps(counts)), RUN_LOG.columns["counts"]).alias(
            "counts"
        ),
        F.current_timestamp().alias("finished_at"),
    )
    namespace.table(RUN_LOG).append(entry_df)


def run_summary(namespace: Namespace) -> DataFrame:
    """Return each run's appended row count and resulting layer sizes. Metrics of incomplete tasks are null."""
    traffic_task = GOLD_TRAFFIC_BY_SNAPSHOT.name
    metric_sources = {
        "appended_rows": (BRONZE.name, "appended_rows"),
        "bronze_rows": (SILVER.name, "total_rows"),
        "valid_rows": (SILVER.name, "valid_rows"),
        "rejected_rows": (SILVER.name, "rejected_rows"),
        "silver_rows": (SILVER.name, "silver_rows"),
        "airborne_rows": (traffic_task, "airborne_reports"),
        "snapshots": (traffic_task, "rows"),
    }
    agg_exprs = (
        F.sum(F.when(F.col("task") == task, F.col("counts")[count_key])).alias(name)
        for name, (task, count_key) in metric_sources.items()
    )
    run_log_df = (
        namespace.table(RUN_LOG)
        .read()
        .dropDuplicates(["run_number", "task", "load_id"])
    )
    return (
        run_log_df.groupBy("run_number")
        .agg(*agg_exprs)
        .fillna({"appended_rows": 0})
        .orderBy("run_number")
    )


def table_summary(namespace: Namespace) -> DataFrame:
    """Return the row count and airborne report count of each table that the job writes."""
    summary_df = summarize_gold_tables(namespace)
    silver_spec = get_active_silver_table(namespace).spec
    for spec, df in (
        (BRONZE, namespace.table(BRONZE).read()),
        (silver_spec, read_silver(namespace)),
    ):
        summary_df = summary_df.unionByName(
            count_layer_reports(df).withColumn("table_name", F.lit(spec.name))
        )
    return summary_df


def build_catalog_report(namespace: Namespace) -> DataFrame:
    """Look up the job's five tables in the Spark catalog and report their existence, storage format and size."""
    spark = namespace.spark
    airborne_exprs = {gold.spec.name: total(gold.airborne) for gold in GOLD_TABLES}

    def describe_table(table_name: str) -> DataFrame:
        full_name = f"{namespace.name}.{table_name}"
        if not spark.catalog.tableExists(full_name):
            return spark.range(1).select(
                F.lit(table_name), F.lit(False), *[F.lit(None)] * 4
            )
        df = spark.table(full_name)
        provider = (
            spark.sql(f"DESCRIBE EXTENDED {full_name}")
            .filter(F.col("col_name") == "Provider")
            .first()
            .data_type
        )
        metadata_exprs = map(
            F.lit, (table_name, True, provider.lower(), len(df.columns))
        )
        return df.agg(
            *metadata_exprs,
            F.count("*"),
            airborne_exprs.get(table_name, F.count_if(~F.col("on_ground"))),
        )

    columns = (
        "table_name",
        "table_exists",
        "storage_format",
        "column_count",
        "row_count",
        "airborne_reports",
    )
    return reduce(DataFrame.union, map(describe_table, TASKS)).toDF(*columns)
