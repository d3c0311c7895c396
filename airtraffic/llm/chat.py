"""Convert prompt, instruction and message datasets into training text with a loss mask.

Each record is fingerprinted by hashing its populated nested field paths. The fingerprint selects a declarative
`Layout`, which maps the record to normalized turns, so one table can mix layouts. A `ChatTemplate` then delimits the
turns and reversibly escapes control strings. Everything is implemented with column expressions.
"""

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations
from operator import getitem

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

TURNS_PER_PART = 1024
TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """One turn with a fixed `role` or one read from `role_path`. Non-empty text fields are joined with blank lines."""

    text_paths: tuple[str, ...]
    role: str | None = None
    role_path: str | None = None
    optional: bool = False

    @property
    def paths(self) -> set[str]:
        return {*self.text_paths, self.role_path} - {None}

    def turns(self, available_paths: set[str]) -> Column:
        def get_field_or_null(path: str | None) -> Column:
            return (F.col(path) if path in available_paths else F.lit(None)).cast(
                "string"
            )

        text = F.concat_ws(
            "\n\n",
            *(F.nullif(get_field_or_null(path), F.lit("")) for path in self.text_paths),
        )
        turn_array = F.array(
            F.struct(
                F.lit(self.role) if self.role else get_field_or_null(self.role_path),
                text,
            )
        ).cast(TURNS_SCHEMA)
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class Messages:
    """One turn for each element of the array at `path`, with roles remapped by `renamed`.

    Fields may be nested, as in `author.role`. Array values, as in `content[].text`, are joined with blank lines.
    """

    path: str
    role_field: str
    text_field: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> set[str]:
        return {f"{self.path}[].{name}" for name in (self.role_field, self.text_field)}

    def turns(self, available_paths: set[str]) -> Column:
        def to_turn(message: Column) -> Column:
            source_role = role = _extract_text(message, self.role_field)
            for old_role, new_role in self.renamed.items():
                role = F.when(source_role == old_role, new_role).otherwise(role)
            return F.struct(role, _extract_text(message, self.text_field))

        messages = (
            F.transform(self.path, to_turn)
            if self.paths <= available_paths
            else F.lit(None)
        )
        return F.coalesce(messages.cast(TURNS_SCHEMA), F.array().cast(TURNS_SCHEMA))


def _extract_text(value: Column, path: str) -> Column:
    field_path, array_marker, element_path = path.partition("[]")
    value = reduce(getitem, filter(None, field_path.split(".")), value)
    if array_marker:
        return F.array_join(
            F.transform(value, lambda element: _extract_text(element, element_path)),
            "\n\n",
        )
    return value.cast("string")


@dataclass(frozen=True)
class Layout:
    """An ordered mapping to turns, for records that populate all `required` paths and none outside the layout.

    `redundant` paths are allowed but ignored, since many datasets also include each example as preformatted text.
    """

    name: str
    required: set[str]
    parts: Sequence[Turn | Messages]
    redundant: set[str] = field(default_factory=set)

    @property
    def paths(self) -> set[str]:
        return set().union(self.required, *(part.paths for part in self.parts))

    def fingerprints(self) -> list[str]:
        optional = (self.paths | self.redundant) - self.required
        subsets = (
            subset
            for count in range(len(optional) + 1)
            for subset in combinations(optional, count)
        )
        return [schema_fingerprint(self.required.union(subset)) for subset in subsets]


SYSTEM_TURN = Turn(("system",), "system", optional=True)


def build_prompt_response_layout(
    name: str, prompt_fields: tuple[str, ...], response_field: str
) -> Layout:
    """Build a layout for a single prompt and response. Only the first of `prompt_fields` is required."""
    return Layout(
        name,
        {prompt_fields[0], response_field},
        [
            SYSTEM_TURN,
            Turn(prompt_fields, "user"),
            Turn((response_field,), "assistant"),
        ],
        {"text"},
    )


def build_messages_layout(name: str, messages: Messages) -> Layout:
    return Layout(name, messages.paths, [SYSTEM_TURN, messages], {"text", "prompt"})


LAYOUTS = (
    build_messages_layout("messages", Messages("messages", "role", "content")),
    build_messages_layout(
        "speakers",
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    build_prompt_response_layout(
        "instruction_output", ("instruction", "input"), "output"
    ),
    build_prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    build_prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    build_prompt_response_layout("prompt_response", ("prompt",), "response"),
    build_prompt_response_layout("question_answer", ("question", "context"), "answer"),
    build_messages_layout(
        "message_parts", Messages("messages", "role", "content[].text")
    ),
    Layout("turn_row", set(), [Turn(("text",), role_path="role")]),
)


def schema_fingerprint(paths: set[str]) -> str:
    return hashlib.md5(
        ",".join(sorted(paths)).encode(), usedforsecurity=False
    ).hexdigest()


def get_field_paths(data_type: DataType, prefix: str = "") -> set[str]:
    """Return the paths of the scalar leaf fields in a type, such as `messages[].role`."""
    if isinstance(data_type, StructType):
        child_paths = (
            get_field_paths(child.dataType, f"{prefix}.{child.name}")
            for child in data_type
            if "." not in child.name
        )
        return set().union(*child_paths)
    if isinstance(data_type, ArrayType):
        return get_field_paths(data_type.elementType, f"{prefix}[]")
    return set() if isinstance(data_type, MapType) else {prefix[1:]}


def build_record_schema(layouts: Sequence[Layout] = LAYOUTS) -> StructType:
    """Build the JSON read schema for the layouts. A field that is scalar in any layout is read as a string."""

    def infer_type(paths: list[list[str]]) -> DataType:
        if [] in paths:
            return StringType()
        field_names = sorted({path[0] for path in paths})
        child_types = {
            name: infer_type([path[1:] for path in paths if path[0] == name])
            for name in field_names
        }
        if "[]" in child_types:
            return ArrayType(child_types["[]"])
        struct = StructType()
        for name, data_type in child_types.items():
            struct.add(name, data_type)
        return struct

    return infer_type(
        [
            path.replace("[]", ".[]").split(".")
            for layout in layouts
            for path in layout.paths
        ]
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Normalize each record to `conv_id`, `turn`, `fingerprint`, `layout` and a `turns` array.

    The optional `turn` column orders records within a `conv_id`. Null roles and texts become empty strings. Only paths
    from layouts compatible with the input schema are fingerprinted, so other columns are ignored. A record that matches
    no layout, for example because it populates fields from two, gets a null `layout` and no turns.
    """
    available_paths = get_field_paths(records.schema)
    candidate_layouts = [
        layout
        for layout in layouts
        if layout.required <= available_paths and layout.paths & available_paths
    ]
    paths = sorted(
        available_paths & set().union(*(layout.paths for layout in candidate_layouts))
    )
    populated_paths = (
        F.when(F.col(path.partition("[]")[0]).isNotNull(), path) for path in paths
    )
    records = records.withColumn(
        "fingerprint", F.md5(F.concat_ws(",", *populated_paths))
    )

    layout_name = F.lit(None).cast("string")
    turns = F.array().cast(TURNS_SCHEMA)
    for layout in reversed(candidate_layouts):
        matches = F.col("fingerprint").isin(layout.fingerprints())
        layout_name = F.when(matches, layout.name).otherwise(layout_name)
        turns = F.when(
            matches, F.concat(*(part.turns(available_paths) for part in layout.parts))
        ).otherwise(turns)

    def fill_nulls(turn: Column) -> Column:
        return F.struct(
            *(F.coalesce(turn[key], F.lit("")).alias(key) for key in ("role", "text"))
        )

    turn_number = (
        (F.col("turn") if "turn" in available_paths else F.lit(0))
        .try_cast("long")
        .alias("turn")
    )
    turns = F.transform(turns, fill_nulls).alias("turns")
    return records.select(
        "conv_id", turn_number, "fingerprint", layout_name.alias("layout"), turns
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start`, role, `text_start`, text and `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each delimiter
    and `reserved` string. For example, `</s>` becomes `<\\/s>`, so content cannot terminate its turn or inject another.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]")
    trained_role: str = "assistant"
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no other's first one inside"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of (role, text) structs."""

        def parse_turn(rendered_turn: Column) -> Column:
            fields = F.split(
                F.substring_index(rendered_turn, self.turn_end, 1),
                re.escape(self.text_start),
            )
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return F.transform(
            F.filter(
                F.split(formatted, re.escape(self.turn_start)),
                lambda _, index: index > 0,
            ),
            parse_turn,
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Concatenate and unescape the text covered by the loss spans."""
        span_texts = F.transform(
            spans,
            lambda span: F.substring(formatted, span["start"] + 1, span["length"]),
        )
        return self.unescape(F.array_join(span_texts, ""))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the output of `normalize_turns` as `conv_id`, `part`, `formatted` text and `loss_spans`.

    Each span has a zero-based `start` and a `length`, in code points. To avoid having to fit a whole conversation in
    one task, it is split into parts of `turns_per_part` turn numbers; concatenating them in order gives the full text.
    Records that tie on `turn` are all kept and ordered by role and text, and null turn numbers sort last. Null IDs form
    one conversation. Empty input and conversations without turns produce no rows.
    """
    exploded_df = turns_df.select(
        "conv_id", "turn", F.posexplode("turns").alias("place", "said")
    ).select(
        "conv_id",
        "turn",
        "place",
        "said",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        F.concat(
            F.lit(template.turn_start),
            template.escape("said.role"),
            F.lit(template.text_start),
        ).alias("head"),
        F.concat(template.escape("said.text"), F.lit(template.turn_end)).alias("body"),
        (F.col("said.role") == template.trained_role).alias("trained"),
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "place", "said"
    )
    end_offset = F.sum(F.length("head") + F.length("body")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span_length = F.length("body") - (
        0 if template.train_on_turn_end else len(template.turn_end)
    )
    span = F.struct(
        (F.col("end") - F.length("body")).alias("start"), span_length.alias("length")
    )
    rendered_turn = F.struct("end", F.concat("head", "body").alias("text"))
    return (
        exploded_df.withColumn("end", end_offset.cast("int"))
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(F.sort_array(F.array_agg(rendered_turn))["text"], "").alias(
                "formatted"
            ),
            F.sort_array(F.array_agg(F.when(F.col("trained"), span))).alias(
                "loss_spans"
            ),
        )
    )
