"""Apply a chat template to conversations and locate each turn's span in the output.

The template is a black box. Each turn is located by diffing the rendered conversation before and
after appending it, so building a loss mask requires no knowledge of the template's delimiters.
"""

import html
import re
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate, pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    floor,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from tillhouse.llm.batches import arrow_schema
from tillhouse.llm.corpus import text_or_empty
from tillhouse.operators.broadcasting import broadcast_if_small
from tillhouse.operators.frames import materialize_with_count
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ordering import add_row_numbers

# A (role, text) pair.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_RENDERED_SCHEMA = (
    "text string, rewrites_history boolean, "
    "turns array<struct<start: int, end: int, text_start: int, text_end: int, loss: boolean>>"
)
_PART_SCHEMA = f"part bigint, parts bigint, {_RENDERED_SCHEMA}"
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_TAGGED_TURN = re.compile(r'<turn role="([^"]*)">([^<]*)</turn>\n')
_COMPARE_CHUNK_SIZE = 2**10


def render_tagged(turns: Sequence[Turn]) -> str:
    """Render the default template, XML-escaping roles and texts to prevent tag injection."""
    return "".join(
        f'<turn role="{html.escape(role)}">{html.escape(text, quote=False)}</turn>\n'
        for role, text in turns
    )


def parse_tagged(rendered: str) -> list[Turn]:
    """Parse the output of :func:`render_tagged` back into turns."""
    matches = _TAGGED_TURN.findall(rendered)
    return [(html.unescape(role), html.unescape(text)) for role, text in matches]


def format_conversations(
    turns: DataFrame,
    template: Template = render_tagged,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 256,
    independent_turns: bool = False,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns ``conv_id``, ``part`` (zero-based), ``parts``, the rendered ``text``,
    ``rewrites_history`` and ``turns``. Each turn has ``start`` and ``end`` offsets in code points,
    the offsets of its text, and a ``loss`` flag marking whether that text contributes to the loss.
    Conversations longer than ``max_turns`` are split into parts that concatenate to the full
    output. Offsets are relative to their part. A split is skipped if the template has moved text
    across that boundary.

    A single task renders all prefixes of a conversation, which is quadratic in the number of turns.
    Long conversations are distributed across tasks if the template renders each turn independently
    and concatenates the results. The default template does; set ``independent_turns`` to declare
    that a custom template does too.

    ``rewrites_history`` is true if appending a turn changed previously rendered output. Spans then
    refer to the final output, and any text omitted from it has an empty span.

    Null texts and roles are treated as empty, and long texts are not truncated. Rows are sorted by
    ``turn`` (nulls last), then role and text. Duplicate rows are kept as separate turns. Rows with
    a null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces
    empty output.
    """
    rendered_type = pa.struct(arrow_schema(_RENDERED_SCHEMA))
    part_type = pa.struct(arrow_schema(_PART_SCHEMA))

    def render_with_spans(conversations: pa.Array) -> list[dict]:
        turn_lists = (
            [(row["role"], row["text"]) for row in conv.as_py()]
            for conv in conversations
        )
        return [locate_turns(conv, template, loss_roles) for conv in turn_lists]

    @arrow_udf(StructType.fromDDL(_RENDERED_SCHEMA))
    def render(conversations: pa.Array) -> pa.Array:
        return pa.array(render_with_spans(conversations), rendered_type)

    @arrow_udf(ArrayType(StructType.fromDDL(_PART_SCHEMA)))
    def render_and_split(conversations: pa.Array) -> pa.Array:
        parts = [
            _split_conversation(conv, max_turns)
            for conv in render_with_spans(conversations)
        ]
        return pa.array(parts, pa.list_(part_type))

    message_cols = [
        make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    ]
    cleaned_df = turns.select(
        "conv_id", isnull("turn").alias("unnumbered"), "turn", *message_cols
    )
    turns_agg = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))).alias("turns")
    if independent_turns or template is render_tagged:
        rendered_df = _collect_turns(cleaned_df, turns_agg, max_turns).withColumn(
            "rendered", render("turns")
        )
        return rendered_df.select("conv_id", "part", "parts", "rendered.*")
    return (
        cleaned_df.groupBy("conv_id")
        .agg(turns_agg)
        .select("conv_id", inline(render_and_split("turns")))
    )


def _split_conversation(conversation: dict, max_turns: int) -> list[dict]:
    """Split a rendered conversation, only where all earlier turns end before any later one starts."""
    text = conversation["text"]
    turns = conversation["turns"]
    max_ends = list(accumulate((turn["end"] for turn in turns), max))
    min_starts = list(accumulate((turn["start"] for turn in reversed(turns)), min))[
        ::-1
    ]
    candidates = range(max_turns, len(turns), max_turns)
    split_points = [
        (i, min_starts[i]) for i in candidates if max_ends[i - 1] <= min_starts[i]
    ]
    parts = []
    for (first, start), (last, end) in pairwise(
        [(0, 0), *split_points, (len(turns), len(text))]
    ):
        shifted_turns = [
            turn | {name: turn[name] - start for name in turn.keys() - {"loss"}}
            for turn in turns[first:last]
        ]
        part_metadata = {"part": len(parts), "parts": len(split_points) + 1}
        parts.append(
            conversation
            | part_metadata
            | {"text": text[start:end], "turns": shifted_turns}
        )
    return parts


def _collect_turns(df: DataFrame, turns_agg: Column, max_turns: int) -> DataFrame:
    """Aggregate the sorted ``turns`` of each part. Only long conversations need row numbers."""
    counts_df = df.groupBy("conv_id").count()
    long_ids_df, num_long = materialize_with_count(
        counts_df.filter(col("count") > max_turns).drop("count")
    )
    long_ids_df = broadcast_if_small(long_ids_df)
    short_df = (
        join_null_safe(df, long_ids_df, ["conv_id"], "left_anti") if num_long else df
    )
    unsplit_df = short_df.groupBy("conv_id").agg(turns_agg)
    unsplit_df = unsplit_df.withColumns(
        {"part": lit(0).cast("bigint"), "parts": lit(1).cast("bigint")}
    )
    if not num_long:
        return unsplit_df
    long_df = join_null_safe(df, long_ids_df, ["conv_id"], "left_semi")
    numbered_df = add_row_numbers(long_df, _TURN_SORT_COLUMNS, ["conv_id"])
    part_index = floor((col("position") - 1) / max_turns).alias("part")
    num_parts = ceil(col("row_count") / max_turns).alias("parts")
    return unsplit_df.unionByName(
        numbered_df.groupBy("conv_id", part_index, num_parts).agg(turns_agg)
    )


def locate_turns(
    turns: Sequence[Turn], template: Template, loss_roles: Collection[str]
) -> dict:
    """Render each non-empty prefix and derive each turn's span from the text it appends."""
    rendered, rewrites_history, spans = "", False, []
    for count in range(1, len(turns) + 1):
        previous = rendered
        rendered = template(turns[:count])
        rewrites_history = not rendered.startswith(previous)
        if rewrites_history:
            rendered = template(turns)
            spans = _spans_after_rewriting(turns, template, rendered)
            break
        text_span = _find_text_span(turns[:count], count - 1, template, rendered)
        spans.append(
            (len(previous), len(rendered), *(text_span or [len(rendered)] * 2))
        )
    field_names = ("start", "end", "text_start", "text_end", "loss")
    turn_records = [
        dict(zip(field_names, (*span, turn[0] in loss_roles)))
        for span, turn in zip(spans, turns)
    ]
    return {
        "text": rendered,
        "rewrites_history": rewrites_history,
        "turns": turn_records,
    }


def _spans_after_rewriting(
    turns: Sequence[Turn], template: Template, rendered: str
) -> list[tuple]:
    """Compute spans between consecutive text end offsets, since rendered prefixes are unreliable."""
    spans, prev_end = [], 0
    for turn_index in range(len(turns)):
        start, end = _find_text_span(turns, turn_index, template, rendered) or (
            prev_end,
            prev_end,
        )
        spans.append((min(prev_end, start), end, start, end))
        prev_end = end
    return spans


def _find_text_span(
    turns: Sequence[Turn], turn_index: int, template: Template, rendered: str
) -> tuple[int, int] | None:
    """Find a turn's text span by substituting two probe strings and diffing the outputs."""
    output_x, output_y = (
        template(
            [
                *turns[:turn_index],
                (turns[turn_index][0], probe),
                *turns[turn_index + 1 :],
            ]
        )
        for probe in "xy"
    )
    if output_x == output_y:
        return None
    start = _common_prefix_length(output_x, output_y)
    return start, max(
        start,
        len(rendered)
        - _common_prefix_length(output_x[start:][::-1], output_y[start:][::-1]),
    )


def _common_prefix_length(left: str, right: str) -> int:
    pos, step = 0, _COMPARE_CHUNK_SIZE
    while pos + step <= len(left) and left[pos : pos + step] == right[pos : pos + step]:
        pos += step
    return pos + len(commonprefix([left[pos : pos + step], right[pos : pos + step]]))
