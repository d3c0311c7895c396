"""Queries that run each corpus operator on a full table in a data directory, with equivalent SQL where possible."""

from collections.abc import Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtraffic.llm import (
    embedding_dedup,
    html_text,
    minhash,
    mixing,
    neighbours,
    passages,
    pieces,
    sharding,
    toxicity,
)
from airtraffic.llm.corpus import read
from airtraffic.llm.words import word_count
from airtraffic.operators.relational import materialize_lookup, null_safe_join
from airtraffic.sources.scratch import materialize, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_MODULUS = 50
HOLDOUT_MODULUS = 5


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted = html_text.extract_main_text(read(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    return round_trip_tokens(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("token_ids")


def round_trip_tokens(docs: DataFrame) -> DataFrame:
    """Replace `text` with packed `token_ids`, the token count, and SHA-256 digests of the ids and decoded text."""
    model = pieces.PieceModel(pieces.get_model_path())
    digests = {
        "n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        pieces.encode_and_decode(docs, model)
        .withColumns(digests)
        .drop("text", "decoded")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-bounded shards, then read back each document's shard and that shard's size."""
    sharded = sharding.assign_shards(read(spark, data_dir, "documents"))
    path = new_scratch_path(spark, "shards")
    sharding.write_shards(sharded, path)
    written = spark.read.schema(
        sharded.select("doc_id", "n_bytes", "shard").schema
    ).parquet(path)
    sizes = written.groupBy("shard").agg(
        F.count("*").alias("shard_documents"), F.sum("n_bytes").alias("shard_bytes")
    )
    return written.join(materialize_lookup(sizes), "shard").select(
        *written.columns, "shard_documents", "shard_bytes"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix, with its source's size and target."""
    docs = materialize(
        read(spark, data_dir, "documents").select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    plan = mixing.plan_mix(docs, alternating_weights)
    sources = pa.table(
        {
            "source": pa.array(plan.targets.keys(), pa.string()),
            "source_size": pa.array(
                [plan.source_sizes[source] for source in plan.targets], pa.int64()
            ),
            "target": pa.array(plan.targets.values(), pa.float64()),
        }
    )
    mix = null_safe_join(
        mixing.select_documents(docs, plan),
        F.broadcast(spark.createDataFrame(sources)),
        ["source"],
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def alternating_weights(sources: Sequence[mixing.Source]) -> dict[mixing.Source, int]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (word bigram Jaccard similarity >= 0.8) and flag one per group to keep."""
    return minhash.find_near_duplicate_groups(
        read(spark, data_dir, "documents"), minhash.MinHash(shingle_words=2)
    )


MINHASH_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS next_word, len(words) AS n_words FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM places WHERE next_word IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id, b.doc_id AS peer, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT pairs.doc_id, peer FROM pairs JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = peer
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT links.doc_id, target FROM links JOIN reached ON reached.doc_id = peer
)
SELECT doc_id, n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report what was removed."""
    cleaned = passages.remove_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("has_repeats", F.col("removed_words") > 0)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector by cosine similarity."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_MODULUS == 0), vectors, k=5
    )


_USABLE_VECTORS_SQL = """
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)"""

NEAREST_VECTORS_SQL = f"""
WITH {_USABLE_VECTORS_SQL}, scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % {QUERY_MODULUS} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors (same label, cosine similarity >= 0.98) and flag one per group to keep."""
    return embedding_dedup.find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), similarity=0.98
    )


VECTOR_GROUPS_SQL = f"""
WITH RECURSIVE {_USABLE_VECTORS_SQL}, links AS (
    SELECT a.vec_id, b.vec_id AS peer FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached(vec_id, target) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT links.vec_id, target FROM links JOIN reached ON reached.vec_id = peer
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(target) AS component_id, min(target) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels from training."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~_is_holdout())


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)
