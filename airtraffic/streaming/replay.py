"""Replay historical data through a streaming job in arrival order, to backfill a new table or test a change."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtraffic.functions.clock import to_epoch

NUM_REPLAY_BATCHES = 3


def split_at_cutoffs(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split `df` by arrival time into `len(cutoffs) + 1` batches, with each cutoff as an exclusive upper bound.

    `arrival_col` must name a timestamp column without nulls.
    """

    def filter_interval(start: datetime | None, end: datetime | None) -> DataFrame:
        filtered_df = df if start is None else df.filter(F.col(arrival_col) >= start)
        return (
            filtered_df if end is None else filtered_df.filter(F.col(arrival_col) < end)
        )

    return [
        filter_interval(start, end) for start, end in pairwise([None, *cutoffs, None])
    ]


def split_into_equal_intervals(
    df: DataFrame, arrival_col: str, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split `df` into batches covering equal time intervals between the first and last arrival."""
    start, end = df.agg(
        *(F.zeroifnull(to_epoch(agg_fn(arrival_col))) for agg_fn in (F.min, F.max))
    ).first()
    cutoffs = [
        datetime.fromtimestamp(start + (end - start) * i // num_batches, UTC)
        for i in range(1, num_batches)
    ]
    return split_at_cutoffs(df, arrival_col, cutoffs)


def replay(
    batches: Sequence[DataFrame],
    landing_path: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Append each batch to `landing_path` and run the stream until it has caught up.

    The stream stops after each batch and restarts from its checkpoint alone.
    """
    for batch_df in batches:
        batch_df.write.mode("append").parquet(landing_path)
        start_query(
            batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(
                landing_path
            )
        ).awaitTermination()
