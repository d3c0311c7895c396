"""Readers for a data directory with one Parquet file or directory per input table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from airtraffic import schemas

TABLE_SCHEMAS = {
    "api_responses": schemas.RESPONSE,
    "bronze_flights": schemas.BRONZE,
    "silver_history": schemas.SILVER,
    "bounding_boxes": schemas.BOX,
}


def path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[table])).parquet(
        path(data_dir, table)
    )


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API responses that have not been ingested yet."""
    return _read_table(spark, data_dir, "api_responses")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw Bronze history, with one row per aircraft state per load."""
    return _read_table(spark, data_dir, "bronze_flights")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned Silver history, with one row per contact."""
    return _read_table(spark, data_dir, "silver_history")


def read_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bounding boxes of the regions, sectors, airfields and zones that users poll or monitor."""
    return _read_table(spark, data_dir, "bounding_boxes")
