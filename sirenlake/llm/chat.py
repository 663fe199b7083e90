"""Apply chat templates to conversations, producing training text and spans for loss masking."""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sirenlake.llm.corpus import text_or_empty
from sirenlake.llm.templates import (
    RenderResult,
    Scope,
    compile_chunked_template,
    compile_template,
)
from sirenlake.operators.frames import count_by
from sirenlake.operators.materialize import as_lookup

CONTROL_STRINGS = {
    "begin": "<s>",
    "user": "[INST]",
    "end_user": "[/INST]",
    "assistant": "[REPLY]",
    "end_assistant": "</s>",
    "role": "[ROLE]",
    "says": "[SAYS]",
    "end_role": "[/ROLE]",
}

DEFAULT_TEMPLATE = """
{{- begin }}
{%- for message in messages %}
    {%- set text = escape(message.text) %}
    {%- if message.role == "user" %}
        {{- user }}{{ text }}{{ end_user }}
    {%- elif message.role == "assistant" %}
        {{- assistant }}{% generation %}{{ text }}{% endgeneration %}{{ end_assistant }}
    {%- else %}
        {{- role }}{{ escape(message.role) }}{{ says }}{{ text }}{{ end_role }}
    {%- endif %}
{%- endfor %}
{%- if add_generation_prompt %}{{ assistant }}{% endif -%}
"""

_FORMATTED_SCHEMA = (
    "conv_id long, part long, text string, "
    "loss_spans array<struct<start long, end long>>, is_whole boolean"
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template over `messages` and the named control strings available to it.

    Control strings must be at least two characters long and must not contain a backslash.
    """

    template: str = DEFAULT_TEMPLATE
    controls: Mapping[str, str] = field(default_factory=CONTROL_STRINGS.copy)
    add_generation_prompt: bool = False

    def compile(self) -> Callable[[Scope], RenderResult]:
        """Compile the template, which may call `escape`, `strip`, `upper`, `lower` and `len`."""
        return compile_template(self.template, {"messages"}, self.constants())

    def constants(self) -> Scope:
        """Return the template globals: every name in scope except `messages`."""
        if any(
            len(control) < 2 or "\\" in control for control in self.controls.values()
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        prefix_patterns = [
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls.values()
        ]
        escape_pattern = re.compile("|".join([r"\\", *prefix_patterns]))

        def escape(text: str) -> str:
            """Double each backslash and insert one after each control string's first character."""
            return escape_pattern.sub(r"\g<0>\\", text)

        functions = {
            "escape": escape,
            "strip": str.strip,
            "upper": str.upper,
            "lower": str.lower,
        }
        flags = {"add_generation_prompt": self.add_generation_prompt}
        return {**functions, "len": len, **flags, **self.controls}


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    *,
    part_turns: int = 4096,
) -> DataFrame:
    """Render conversations from rows of `conv_id`, `turn`, `role` and `text`, ordered by turn.

    Returns `conv_id`, `part`, the formatted `text`, its `loss_spans` in code points, and `is_whole`
    (true for single-part conversations). Each part covers `part_turns` turn numbers, so a long
    conversation never has to fit in one task. Concatenating the parts in order gives exactly the
    full conversation text; span offsets are relative to their part. A template that uses `messages`
    beyond a single plain loop, such as `messages[0]`, needs all messages at once, so each
    conversation is then rendered as a single part 0.

    A null text or role is treated as empty. Rows with a null turn sort last, in a null part. Ties
    on turn are broken by role and text, and duplicates are kept. Rows with a null `conv_id` form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    render_full = chat_format.compile()
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))
    render_chunk = compile_chunked_template(
        chat_format.template, "messages", chat_format.constants()
    )

    def render_part(part: dict) -> RenderResult:
        if part["total"] is None:
            return render_full({"messages": part["messages"]})
        return render_chunk(part["messages"], part["offset"], part["total"])

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = [render_part(part) for part in batch.to_pylist()]
            texts = [out.text for out in outputs]
            spans = [out.generations for out in outputs]
            values = [
                batch["conv_id"],
                batch["part"],
                texts,
                spans,
                batch["total"].is_null(),
            ]
            yield pa.record_batch(values, schema=schema)

    role = F.coalesce("role", F.lit("")).alias("role")
    message = F.struct("turn", role, text_or_empty().alias("text"))
    part = (
        F.floor(F.col("turn") / part_turns) if render_chunk else F.lit(0).cast("long")
    )
    key = F.struct(F.col("conv_id").cast("long").alias("conv_id"), part.alias("part"))
    sortable_message = F.struct(F.isnull("turn"), message.alias("message"))
    keyed_df = turns_df.select(key.alias("key"), sortable_message.alias("ranked"))
    sorted_messages = F.sort_array(F.collect_list("ranked"))["message"].alias(
        "messages"
    )
    parts_df = (
        keyed_df.groupBy("key")
        .agg(sorted_messages)
        .join(as_lookup(_compute_part_offsets(keyed_df)), "key", "left")
    )
    return parts_df.select("key.*", "messages", "offset", "total").mapInArrow(
        render_batches, _FORMATTED_SCHEMA
    )


def _compute_part_offsets(keyed_df: DataFrame) -> DataFrame:
    """For multi-part conversations, return each part's message offset and the message total."""
    conv_window = Window.partitionBy("key.conv_id")
    running_total = F.sum("size").over(
        conv_window.orderBy(F.asc_nulls_last("key.part"))
    )
    offsets_df = count_by(keyed_df, "key", name="size").withColumns(
        {
            "offset": running_total - F.col("size"),
            "total": F.sum("size").over(conv_window),
        }
    )
    return offsets_df.where("size < total").drop("size")


def unescape(text: str) -> str:
    """Undo a template's `escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Parse text in the default chat format, yielding the role and text of each turn."""
    control_names = {control: name for name, control in CONTROL_STRINGS.items()}
    _, *tokens = re.split(
        f"({'|'.join(map(re.escape, control_names))})", formatted_text
    )
    role = ""
    for control, content in zip(tokens[::2], map(unescape, tokens[1::2])):
        if control_names[control] in ("user", "assistant"):
            yield control_names[control], content
        elif control_names[control] == "role":
            role = content
        elif control_names[control] == "says":
            yield role, content
