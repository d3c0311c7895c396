"""Run one corpus operator from a Parquet table to a new Parquet folder."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtraffic.llm import (
    chat,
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
from airtraffic.llm.batches import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING
from airtraffic.session import start_session

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    with start_session(
        options.master, {ARROW_BATCH_SETTING: str(ARROW_BATCH_BYTES)}
    ) as spark:
        run(spark, options)


def run(spark: SparkSession, options: Options) -> None:
    options.command(spark.read.parquet(options.input), options)


def format_chats(records: DataFrame, options: Options) -> None:
    """Write conversations as training text with a loss mask. A record of no known layout is an error."""
    turns = chat.normalize_turns(records)
    if (
        stray := turns.filter(F.isnull("layout"))
        .select("conv_id", "fingerprint")
        .first()
    ):
        raise ValueError(
            f"conversation {stray['conv_id']} has a record of the unknown layout {stray['fingerprint']}"
        )
    chat.format_conversations(turns).write.parquet(options.output)


def extract(pages: DataFrame, options: Options) -> None:
    """Replace each page's `html` by the `text` of its article."""
    labelled = (
        pages.sparkSession.read.parquet(options.labelled) if options.labelled else None
    )
    extracted = html_text.extract_main_text(
        pages, html_text.fit_block_classifier(labelled)
    )
    extracted.drop("html").write.parquet(options.output)


def drop_toxic(docs: DataFrame, options: Options) -> None:
    """Learn from the labelled documents, and keep all that score as clean."""
    model = toxicity.fit_toxicity(docs, docs.sparkSession.read.parquet(options.labels))
    toxicity.drop_toxic(docs, model, options.threshold).write.parquet(options.output)


def drop_copies(docs: DataFrame, options: Options) -> None:
    """Keep one document of each group of near duplicates."""
    method = minhash.MinHash(options.shingle_words, options.similarity)
    minhash.drop_near_duplicates(docs, method).write.parquet(options.output)


def cut_passages(docs: DataFrame, options: Options) -> None:
    """Cut the long passages that an earlier document has too."""
    method = passages.Passages(
        options.min_words, options.shingle_words, options.similarity
    )
    passages.remove_repeated_passages(docs, method).write.parquet(options.output)


def mix(docs: DataFrame, options: Options) -> None:
    """Repeat and leave out documents until the sources have the given weights."""
    mixed = mixing.mix_documents(
        docs, dict(options.weights), options.share, options.max_epochs, options.seed
    )
    mixed.write.parquet(options.output)


def encode(docs: DataFrame, options: Options) -> None:
    """Replace each `text` by its SentencePiece `token_ids`."""
    pieces.encode(docs, pieces.PieceModel(options.model)).drop("text").write.parquet(
        options.output
    )


def decode(rows: DataFrame, options: Options) -> None:
    """Replace SentencePiece `token_ids` by their `text`."""
    pieces.decode(rows, pieces.PieceModel(options.model), output="text").drop(
        "token_ids"
    ).write.parquet(options.output)


def shard(docs: DataFrame, options: Options) -> None:
    """Write the documents as shards of bounded size."""
    sharding.write_shards(
        sharding.assign_shards(docs, options.max_bytes, options.seed), options.output
    )


def search(vectors: DataFrame, options: Options) -> None:
    """Find the vectors with the largest cosine to each query."""
    queries = vectors.sparkSession.read.parquet(options.queries)
    neighbours.find_nearest_neighbours(queries, vectors, options.k).write.parquet(
        options.output
    )


def group_vectors(vectors: DataFrame, options: Options) -> None:
    """Group the near-duplicate vectors of each label, and mark the one to keep."""
    embedding_dedup.find_near_duplicate_vectors(
        vectors, options.similarity
    ).write.parquet(options.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m airtraffic.llm", description=__doc__
    )
    parser.add_argument(
        "--master",
        help="where Spark runs, such as local[8]; by default spark-submit decides",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        function: Callable[[DataFrame, Options], None], **defaults: float
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(function)
        command = commands.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        command.set_defaults(command=function)
        command.add_argument("input", help="Parquet table to read")
        command.add_argument("output", help="folder to write, which must not exist yet")
        for name, value in defaults.items():
            flag = "--" + name.replace("_", "-")
            command.add_argument(
                flag, type=type(value), default=value, help="default: %(default)s"
            )
        return command

    shingling = {
        "shingle_words": minhash.MinHash.shingle_words,
        "similarity": minhash.MinHash.similarity,
    }
    add(format_chats)
    add(extract).add_argument(
        "--labelled",
        help="table of `html` and `main_text` to learn a site's layout from",
    )
    add(drop_toxic, threshold=0.5).add_argument(
        "--labels", required=True, help="table of `doc_id` and `toxic`"
    )
    add(drop_copies, **shingling)
    add(cut_passages, min_words=passages.Passages.min_words, **shingling)
    add(mix, share=1.0, max_epochs=3, seed=0).add_argument(
        "weights", nargs="+", type=weight, metavar="SOURCE=WEIGHT"
    )
    for function in (encode, decode):
        add(function).add_argument(
            "--model", required=True, help="SentencePiece model file"
        )
    add(shard, max_bytes=sharding.SHARD_BYTES, seed=0)
    add(search, k=5).add_argument(
        "--queries", required=True, help="table of `vec_id` and `embedding`"
    )
    add(group_vectors, similarity=0.98)
    return parser


def weight(argument: str) -> tuple[mixing.Source, float]:
    """Read `SOURCE=WEIGHT`, where an empty name stands for the documents without a source."""
    source, value = argument.rsplit("=", 1)
    return source or None, float(value)
