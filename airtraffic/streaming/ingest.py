"""Streaming Bronze ingestion that loads each landed file exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtraffic.functions.geo import BoundingBox
from airtraffic.plans.bronze import load_responses
from airtraffic.plans.layers import BRONZE
from airtraffic.sources.landing import stream_responses
from airtraffic.sources.tables import Namespace
from airtraffic.streaming.runner import start_stream


def ingest_new_snapshots(
    namespace: Namespace,
    landing_path: str,
    bbox: BoundingBox | None = None,
    every: str | None = None,
    batch_bytes: int | None = None,
    on_load: Callable[[dict[str, int], str], None] | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Append responses that have landed since the last run to Bronze.

    `on_load` receives each batch's counts and ID before the batch is committed, so it runs at least once per batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        counts = load_responses(namespace, batch_df, batch_id, bbox, strict)
        if on_load:
            on_load(counts, batch_id)

    namespace.table(BRONZE).created()
    responses = stream_responses(namespace.spark, landing_path, batch_bytes)
    return start_stream(namespace, BRONZE.name, responses, write_batch, every)
