"""Synthetic texts and vectors for the tests, and plain Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "bucket",
    "hash",
    "slot",
    "pattern",
    "lot",
    "block",
    "variant",
    "spans",
    "count",
    "node",
    "a.b",
)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("other") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def generate_words(num_words: int, seed: int) -> list[str]:
    """Generate random words that are almost all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 12)))
        for _ in range(num_words)
    ]


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            generate_words(num_edits, seed + 1_000_000),
        )
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
