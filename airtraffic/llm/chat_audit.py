"""Round-trip validation of formatted conversations, parsing the text and loss mask as a downstream consumer would."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airtraffic.llm.chat import (
    TURNS_PER_PART,
    ChatTemplate,
    normalize_turns,
    format_conversations,
)

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
DIGESTS_PER_BATCH = 4096


def compute_round_trip_digests(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the records, parse the output back, and return digests and counts for each conversation.

    `turns_sha256` hashes each turn's role and text, each followed by a newline; `loss_sha256` hashes the unescaped text
    in the loss spans. Lengths are in code points. Hashing is order-dependent, so the only shuffle is by `conv_id`; the
    parts are then streamed in order, keeping memory bounded regardless of conversation length.
    """
    formatted_df = format_conversations(
        normalize_turns(records).repartition("conv_id"), template, part_turns
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "loss": template.masked_text(F.col("formatted"), "loss_spans"),
        }
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts_df = parsed_df.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    ).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.size("turns").alias("n_turns"),
        F.array_join(serialized_turns, "").cast("binary").alias("turns"),
        F.length("loss").alias("loss_chars"),
        F.col("loss").cast("binary").alias("loss"),
        F.length("formatted").alias("formatted_chars"),
    )
    return parts_df.mapInArrow(_digest_conversations, from_arrow_schema(DIGEST_SCHEMA))


def _digest_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"])
    )
    return (
        pa.RecordBatch.from_pylist(rows, DIGEST_SCHEMA)
        for rows in batched(digests, DIGESTS_PER_BATCH)
    )


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict[str, Any]]
) -> dict[str, Any]:
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
        totals = {name: total + part[name] for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
