"""I/O for the landing directory, where a poller writes JSON Lines files with one response per line."""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtraffic import schemas
from airtraffic.sources.files import stream_reader

# Spark's default format would truncate `fetched_at` to milliseconds.
MICROSECOND_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land_responses(responses_df: DataFrame, landing_path: str) -> None:
    """Append responses to the landing directory as new files."""
    output_df = responses_df.select(*schemas.RESPONSE)
    output_df.write.mode("append").json(
        landing_path, timestampFormat=MICROSECOND_TIMESTAMP
    )


def read_responses(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read all landed responses. Malformed lines are read as nulls, then rejected and counted during decoding."""
    return spark.read.schema(schemas.to_ddl(schemas.RESPONSE)).json(landing_path)


def stream_responses(
    spark: SparkSession, landing_path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read landed responses as a stream. `batch_bytes` splits a large backlog into micro-batches of about that size."""
    return (
        stream_reader(spark, batch_bytes)
        .schema(schemas.to_ddl(schemas.RESPONSE))
        .json(landing_path)
    )


def read_raw_payloads(spark: SparkSession, directory: str) -> DataFrame:
    """Read each raw API payload file as one response, using the file's modification time as `fetched_at`."""
    return spark.read.text(directory, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("box_id"),
        F.lit(HTTPStatus.OK.value).alias("http_status"),
        F.col("value").alias("payload"),
    )
