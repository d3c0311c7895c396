"""Run streaming queries that write each micro-batch with an idempotent batch job."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtraffic.sources.tables import Namespace, Table

# Local property on the stream's thread that holds the query ID, which is stable for the life of the checkpoint.
QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_stream(
    namespace: Namespace,
    stream_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and its unique ID.

    After a failure, Spark retries the uncommitted batch with the same rows and ID. IDs are never reused for other
    batches, even when the stream starts from a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = namespace.spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
        write_batch(batch_df, f"{query_id}-{batch_number}")

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", namespace.progress_folder(stream_name)
    ).start()


def follow(
    tables: Sequence[Table],
    start: Callable[[DataFrame], StreamingQuery],
    check_seconds: int = 5,
) -> None:
    """Run a streaming job over `tables` until it terminates, restarting it whenever one of them is rebuilt.

    A file stream is bound to one version directory. Switching to a new version redelivers all of its rows.
    """
    while True:
        versions = [table.version() for table in tables]
        query = start(
            reduce(DataFrame.unionByName, (table.stream() for table in tables))
        )
        while versions == [table.version() for table in tables]:
            if query.awaitTermination(check_seconds):
                return
        # Drain the query so the checkpoint has no uncommitted batch that refers to the old directory.
        query.processAllAvailable()
        query.stop()
