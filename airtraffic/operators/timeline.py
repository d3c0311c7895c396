"""Skew-resistant time series operations that avoid sending a key's full history to one task.

A default ICAO address shared by many aircraft can account for a large share of all reports, so windows over reports
are never partitioned by address alone. Histories are split into slices of one UTC day. Silver has at most one row per
address per second, which caps a slice at 86,400 rows regardless of skew. Slicing does not change the results.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtraffic.functions.clock import (
    SECONDS_PER_DAY,
    period_index,
    seconds_between,
    to_epoch,
)
from airtraffic.functions.columns import ColumnOrName
from airtraffic.sources.scratch import materialize

AIRCRAFT_KEYS = ("icao24",)

# An aggregate function that can merge its own partial results, such as `F.sum`, `F.min` or `F.max`, and its input.
Measure = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def assign_time_slices(
    df: DataFrame, look_back: int = 0, look_ahead: int = 0, time: str = "event_time"
) -> DataFrame:
    """Add the `slice` and `at_home` columns, and drop rows with a null timestamp.

    Rows near midnight are replicated into the adjacent slice, so that each row's own slice contains all rows from
    `look_back` seconds before it to `look_ahead` seconds after it. `at_home` is false for the replicas.
    """
    epoch_seconds = to_epoch(time)
    slice_ids = F.sequence(
        period_index(epoch_seconds - look_ahead, SECONDS_PER_DAY),
        period_index(epoch_seconds + look_back, SECONDS_PER_DAY),
    )
    sliced_df = df.filter(F.isnotnull(time)).withColumn("slice", F.explode(slice_ids))
    return sliced_df.withColumn(
        "at_home", F.col("slice") == period_index(time, SECONDS_PER_DAY)
    )


def slice_window(
    keys: Sequence[str] = AIRCRAFT_KEYS, time: ColumnOrName = "event_time"
) -> WindowSpec:
    return Window.partitionBy(*keys, "slice").orderBy(time)


def with_neighbours(
    df: DataFrame,
    max_gap: int,
    before: Sequence[str] | None = None,
    after: Sequence[str] | None = None,
    keys: Sequence[str] = AIRCRAFT_KEYS,
) -> DataFrame:
    """Add `slice` and, if requested, the `before` and `after` structs.

    Each struct holds `event_time` and the named columns of the key's previous or next row. It is null if that row is
    more than `max_gap` seconds away.
    """
    window, neighbours = slice_window(keys), {}
    for name, columns, offset_fn in (
        ("before", before, F.lag),
        ("after", after, F.lead),
    ):
        if columns is not None:
            fields = [
                offset_fn(column).over(window).alias(column)
                for column in ("event_time", *columns)
            ]
            neighbours[name] = F.struct(*fields)
    sliced_df = assign_time_slices(
        df,
        look_back=0 if before is None else max_gap,
        look_ahead=0 if after is None else max_gap,
    )
    neighbours_within_gap = {
        name: F.when(
            F.abs(seconds_between("event_time", f"{name}.event_time")) <= max_gap,
            F.col(name),
        )
        for name in neighbours
    }
    return (
        sliced_df.withColumns(neighbours)
        .filter("at_home")
        .drop("at_home")
        .withColumns(neighbours_within_gap)
    )


def summarize_runs(
    df: DataFrame, keys: Sequence[str], starts: Column, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate each run of consecutive rows into its keys, a 1-based `run_number` in time order, and the measures.

    `df` comes from `with_neighbours`, and `starts` is true on the first row of each run. Runs are partially aggregated
    within each slice, then offset by the number of starts in earlier slices so all parts of a run get the same number.
    """
    running_window = slice_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_runs = materialize(
        df.withColumn("starts_in_slice", F.count_if(starts).over(running_window))
        .groupBy(*keys, "slice", "starts_in_slice")
        .agg(
            *(agg_fn(column).alias(name) for name, (agg_fn, column) in measures.items())
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partial_runs.groupBy(*keys, "slice")
        .agg(F.max("starts_in_slice").alias("starts"))
        .select(
            *keys,
            "slice",
            F.zeroifnull(F.sum("starts").over(preceding_window)).alias(
                "earlier_starts"
            ),
        )
    )
    return (
        partial_runs.join(offsets, [*keys, "slice"])
        .groupBy(
            *keys,
            (F.col("earlier_starts") + F.col("starts_in_slice")).alias("run_number"),
        )
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()))
    )


def with_series_position(df: DataFrame, time: str) -> DataFrame:
    """Add a 1-based `series_position` and the previous row, regardless of age, as `before`. Timestamps must be unique.

    Each day is sorted separately. Only one summary row per day is sorted globally.
    """
    row_struct = F.struct(time, *(name for name in df.columns if name != time))
    dated_df = materialize(df.withColumn("day", period_index(time, SECONDS_PER_DAY)))
    global_window = Window.orderBy("day")
    daily_offsets = (
        dated_df.groupBy("day")
        .agg(F.count("*").alias("rows"), F.max(row_struct).alias("last_row"))
        .select(
            "day",
            (F.sum("rows").over(global_window) - F.col("rows")).alias("earlier_rows"),
            F.lag("last_row").over(global_window).alias("last_earlier_row"),
        )
    )
    day_window = Window.partitionBy("day").orderBy(time)
    return dated_df.join(daily_offsets, "day").select(
        *df.columns,
        (F.col("earlier_rows") + F.row_number().over(day_window)).alias(
            "series_position"
        ),
        F.coalesce(F.lag(row_struct).over(day_window), "last_earlier_row").alias(
            "before"
        ),
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, measures: Mapping[str, Measure]
) -> DataFrame:
    """Merge each key's spans (`started_at` to `ended_at`) that overlap or are at most `max_gap` seconds apart.

    All spans of a key are shuffled to one task, so they must be pre-aggregated to a small number: see `sessionize`.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    aggregates = (agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items())
    return (
        spans.withColumn("silence", seconds_between(max_previous_end, "started_at"))
        .withColumn(
            "session", F.count_if(F.col("silence") > max_gap).over(running_window)
        )
        .groupBy(*keys, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *aggregates,
        )
        .drop("session")
    )


def preaggregate_spans(
    df: DataFrame, keys: Sequence[str], max_gap: int, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate each key's rows into buckets of `max_gap` seconds, which are too short to contain a session break."""
    aggregates = (
        agg_fn(column).alias(name) for name, (agg_fn, column) in measures.items()
    )
    return (
        df.filter(F.isnotnull("event_time"))
        .groupBy(*keys, period_index("event_time", max_gap).alias("period"))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            *aggregates,
        )
        .drop("period")
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], max_gap: int, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return one row per key and session, starting a new session after a gap of more than `max_gap` seconds.

    Unlike Spark's `session_window`, this aggregates before the shuffle, so the number of rows per key sent to one task
    is bounded by the length of the history rather than by traffic volume.
    """
    return merge_spans(
        preaggregate_spans(df, keys, max_gap, measures), keys, max_gap, measures
    )
