"""Full rebuilds of Silver and its quarantine table from Bronze, and dry-run reconciliation of a rebuild."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airtraffic.functions.validity import VALIDATION_RULES
from airtraffic.operators.clean import build_silver, compare_silver, rejected_rows
from airtraffic.operators.quality import count_rows_by_rule
from airtraffic.plans import running_gold
from airtraffic.plans.incremental import read_silver
from airtraffic.plans.layers import (
    BRONZE,
    SILVER,
    SILVER_QUARANTINE,
    get_active_silver_table,
)
from airtraffic.sources.scratch import materialize
from airtraffic.sources.tables import Namespace

log = logging.getLogger(__name__)


def rebuild_silver(namespace: Namespace) -> dict[str, int]:
    """Overwrite Silver, and return the total, valid, rejected and final row counts.

    If Silver is maintained incrementally, rebuild that table along with the running sums to keep them consistent.
    """
    bronze_df = namespace.table(BRONZE).read()
    # Count in a separate three-column scan. Metrics observed before the shuffle would double-count on executor loss.
    counts = count_rows_by_rule(bronze_df).first().asDict()
    table = get_active_silver_table(namespace)
    if table.spec is SILVER:
        counts["silver_rows"] = table.replace(build_silver(bronze_df))["rows"]
    else:
        incremental_tables = [
            gold for gold in running_gold.ALL_TABLES if gold.sums(namespace).exists()
        ]
        counts["silver_rows"] = running_gold.rebuild_from_bronze(
            namespace, incremental_tables
        )
    log.info("rebuilt %s: %s", table.spec.name, counts)
    return counts


def reconcile_silver(namespace: Namespace) -> DataFrame:
    """Return the contacts that a Silver rebuild would add, change or remove, without modifying Bronze or Silver."""
    comparison_df = compare_silver(
        read_silver(namespace),
        build_silver(namespace.table(BRONZE).read(), filled_keys=True),
    )
    status = F.coalesce("finding", F.lit("agreeing"))
    observation = Observation()
    count_exprs = (
        F.count_if(status == name).alias(name)
        for name in ("added", "lost", "changed", "agreeing")
    )
    diff_df = materialize(
        comparison_df.observe(observation, *count_exprs).filter(F.isnotnull("finding"))
    )
    log.info("a rebuild of Silver would leave: %s", observation.get)
    return diff_df


def quarantine_rows(namespace: Namespace) -> dict[str, int]:
    """Overwrite the quarantine table with the Bronze rows that fail validation, and return row counts by reason."""
    count_exprs = {
        rule.reason: F.count_if(F.col("reason") == rule.reason)
        for rule in VALIDATION_RULES
    }
    counts = namespace.table(SILVER_QUARANTINE).replace(
        rejected_rows(namespace.table(BRONZE).read()), **count_exprs
    )
    log.info("replaced %s: %s", SILVER_QUARANTINE.name, counts)
    return counts
