"""Helpers for reading corpus tables, selecting documents and materializing intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtraffic.operators import relational
from airtraffic.sources import dataset
from airtraffic.sources.scratch import materialize, materialize_with_metrics

Materializer = Callable[[DataFrame], DataFrame]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(dataset.path(data_dir, table))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize `df` and release its shuffle files, which Spark would otherwise keep until garbage collection."""
    materialized = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return materialized


@contextmanager
def interim_results(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize_and_release` wrapper whose checkpoints are deleted on exit and must not be read later."""
    checkpoint_ids = []

    def materialize_and_track(df: DataFrame) -> DataFrame:
        materialized = materialize_and_release(df)
        checkpoint_ids.append(materialized._jdf.queryExecution().analyzed().rdd().id())
        return materialized

    yield materialize_and_track
    cleaner = spark.sparkContext._jsc.sc().cleaner()
    if cleaner.isDefined():
        for checkpoint_id in checkpoint_ids:
            cleaner.get().doCleanCheckpoint(checkpoint_id)


def materialize_with_ids(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize `df` and return it along with its `doc_id`s, hinted for a semi or anti join.

    The ids are broadcast if the row count is within the limit, to avoid shuffling the text of all other documents.
    """
    materialized, metrics = materialize_with_metrics(df, rows=F.count("*"))
    ids = materialized.select("doc_id")
    return materialized, (
        F.broadcast(ids)
        if metrics["rows"] <= relational.BROADCAST_HASHES
        else ids.hint("merge")
    )
