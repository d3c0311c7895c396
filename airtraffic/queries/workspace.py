"""Isolated namespaces for individual query runs."""

import uuid

from pyspark.sql import SparkSession

from airtraffic.plans.layers import BRONZE, SILVER
from airtraffic.sources import dataset
from airtraffic.sources.scratch import new_scratch_path
from airtraffic.sources.tables import Namespace


def create_empty_workspace(
    spark: SparkSession, file_format: str = "parquet"
) -> Namespace:
    return Namespace(
        spark,
        f"flights_{uuid.uuid4().hex}",
        new_scratch_path(spark, "flights"),
        file_format,
    )


def create_bronze_workspace(spark: SparkSession, data_dir: str) -> Namespace:
    """Create a workspace whose Bronze table reads `bronze_flights` in place from `data_dir`."""
    namespace = create_empty_workspace(spark)
    namespace.mount(BRONZE, dataset.path(data_dir, "bronze_flights"))
    return namespace


def create_silver_workspace(spark: SparkSession, data_dir: str) -> Namespace:
    """Create a workspace whose Silver table reads `silver_history` in place from `data_dir`."""
    namespace = create_empty_workspace(spark)
    namespace.mount(SILVER, dataset.path(data_dir, "silver_history"))
    return namespace


def get_landing_path(namespace: Namespace) -> str:
    """Return the landing directory for a workspace's input files."""
    return f"{namespace.location}/inbox"
