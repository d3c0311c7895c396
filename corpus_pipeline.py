"""Corpus preprocessing: toxicity filtering, near-duplicate and substring deduplication, source mixing, tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the previous stage's full
output. All stages but the last preserve their input columns, regardless of name. See each stage's operator for how it
handles nulls, duplicate rows and empty tables.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtraffic.llm import corpus, minhash, mixing, passages, queries, toxicity
from airtraffic.llm.batches import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING
from airtraffic.sources.scratch import new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to lower the session's Arrow batch size, which must stay set until its result is written."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@with_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as non-toxic by a model trained on the labelled documents in `sf_dir`."""
    model = toxicity.fit_toxicity(
        corpus.read(spark, sf_dir, "documents"),
        queries.read_training_labels(spark, sf_dir),
    )
    return toxicity.drop_toxic(docs, model)


@with_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID in each cluster."""
    return minhash.drop_near_duplicates(docs)


@with_small_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage, update `n_chars` and drop documents that become empty."""
    deduped_df = passages.remove_repeated_passages(
        docs.select(
            "doc_id", "text", F.struct(*_non_text_columns(docs)).alias("others")
        )
    )
    is_modified = F.col("removed_words") > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    columns = [
        F.col("text") if name == "text" else F.col("others")[name].alias(name)
        for name in docs.columns
    ]
    return deduped_df.filter(~is_modified | (F.col("text") != "")).select(*columns)


@with_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source mixing weight, emitting each zero to three times."""
    return mixing.mix_documents(docs, queries.alternating_weights)


@with_small_batches
def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs, plus digests of the IDs and the decoded text."""
    return queries.round_trip_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, then restore the session configuration.

    Each stage's output is written as Parquet to the shared scratch directory and read back.
    """
    docs = corpus.read(spark, sf_dir, "documents")
    scratch_path = new_scratch_path(spark, "corpus")
    original_batch_bytes = spark.conf.get(ARROW_BATCH_SETTING)
    try:
        for name, stage in STAGES:
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{scratch_path}/{name}")
            docs = spark.read.schema(result_df.schema).parquet(f"{scratch_path}/{name}")
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, original_batch_bytes)
    return docs


def _non_text_columns(docs: DataFrame) -> list[str]:
    return [
        "`" + name.replace("`", "``") + "`" for name in docs.columns if name != "text"
    ]
