"""Load responses into the append-only Bronze table."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from airtraffic.functions.geo import BoundingBox
from airtraffic.operators import decode
from airtraffic.operators.clean import filter_by_bbox
from airtraffic.operators.quality import profile_bronze
from airtraffic.plans.layers import BRONZE, INGEST_QUARANTINE
from airtraffic.sources.tables import Namespace

log = logging.getLogger(__name__)


def load_responses(
    namespace: Namespace,
    responses: DataFrame,
    load_id: str | None = None,
    bbox: BoundingBox | None = None,
    strict: bool = False,
) -> dict[str, int]:
    """Append the well-formed states of `responses` to Bronze and count the rejects, in one pass without a shuffle.

    Reloading the same responses with the same `load_id` is idempotent, unless Bronze is a user-managed table, which is
    not partitioned by load. With `bbox`, only states inside it are kept. With `strict`, one malformed state rejects
    its whole response.
    """
    reject_observation = Observation()
    reject_aggregates = (
        expr.alias(name) for name, expr in _reject_count_aggregates().items()
    )
    states = decode.filter_well_formed_states(
        decode.decode_and_validate(responses, strict)
        .drop("raw_text")
        .observe(reject_observation, *reject_aggregates)
    )
    appended_count = _append_states(
        namespace, filter_by_bbox(states, bbox) if bbox else states, load_id
    )
    counts = {"appended_rows": appended_count, **reject_observation.get}
    log.info("loaded %s: %s", BRONZE.name, counts)
    return counts


def load_responses_strict(
    namespace: Namespace, responses: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Append only responses with no malformed states, and return the load outcome of every response."""
    load_responses(namespace, responses, load_id, strict=True)
    return decode.get_strict_load_outcomes(responses)


def log_profile(namespace: Namespace) -> None:
    """Log Bronze's row count, distinct aircraft count and latest load time."""
    log.info(
        "%s holds %s",
        BRONZE.name,
        profile_bronze(namespace.table(BRONZE).read()).first().asDict(),
    )


def quarantine_responses(namespace: Namespace, responses: DataFrame) -> dict[str, int]:
    """Overwrite the quarantine table with rejected responses and states, including raw text, and return the counts."""
    counts = namespace.table(INGEST_QUARANTINE).replace(
        decode.get_rejected_records(responses), **_reject_count_aggregates()
    )
    log.info("replaced %s: %s", INGEST_QUARANTINE.name, counts)
    return counts


def _append_states(namespace: Namespace, states: DataFrame, load_id: str | None) -> int:
    """Write states to partitions exclusive to this load, and return the row count."""
    table = namespace.table(BRONZE)
    bronze_df = decode.add_ingestion_timestamp(states)
    if load_id is None or table.is_foreign():
        return table.append(bronze_df)["rows"]
    return table.replace_partitions(bronze_df.withColumn("load_id", F.lit(load_id)))[
        "rows"
    ]


def _reject_count_aggregates() -> dict[str, Column]:
    is_rejected = F.isnotnull("reason")
    return {
        "rejected_responses": F.count_if(is_rejected & F.isnull("state_index")),
        "rejected_states": F.count_if(is_rejected & F.isnotnull("state_index")),
    }
