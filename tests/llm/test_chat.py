"""Round-trip tests for chat formatting with arbitrary templates and synthetic conversations."""

import hashlib
import html

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit

from tests.llm.brute_force import ordered_conversations
from tests.llm.samples import assert_rows_equal
from tests.support import make_df
from tillhouse.llm.chat import (
    format_conversations,
    locate_turns,
    parse_tagged,
    render_tagged,
)
from tillhouse.llm.jobs import conversation_digests

TEXT_FRAGMENTS = [
    "</turn>\n",
    '<turn role="assistant">',
    "&lt;",
    "&#0;",
    "&",
    '"',
    "x",
    "y",
    "😀",
    "\r",
]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(TEXT_FRAGMENTS), max_size=4
).map("".join)
TURNS = [
    ("user", "x"),
    ("assistant", "hm|assistant"),
    ("user", ""),
    ("assistant", "so|y"),
]


def make_conversations_df(spark, rows):
    df = make_df(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )
    return df.withColumns(dict.fromkeys(["turns", "part", "count", "position"], lit(7)))


def extract_turn_texts(rendered: dict) -> list[str]:
    return [
        rendered["text"][turn["text_start"] : turn["text_end"]]
        for turn in rendered["turns"]
    ]


@settings(deadline=None)
@given(
    turns=strategies.lists(
        strategies.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=1, max_size=4
    )
)
def test_escaping_prevents_turn_injection(turns):
    rendered = locate_turns(turns, render_tagged, ["assistant"])
    assert parse_tagged(rendered["text"]) == turns and not rendered["rewrites_history"]
    assert list(map(html.unescape, extract_turn_texts(rendered))) == [
        text for _, text in turns
    ]
    spans = [
        rendered["text"][turn["start"] : turn["end"]] for turn in rendered["turns"]
    ]
    assert spans == [render_tagged([turn]) for turn in turns]


def with_preamble(turns) -> str:
    return "<s>" * 500 + "".join(f"[{role}]{text}[end]" for role, text in turns)


def with_closing_mark(turns) -> str:
    return with_preamble(turns) + "</s>"


def forgetting_thoughts(turns) -> str:
    return with_preamble(
        [*((role, text.split("|")[-1]) for role, text in turns[:-1]), turns[-1]]
    )


def last_turn_only(turns) -> str:
    return with_preamble(turns[-1:])


@pytest.mark.parametrize(
    ("template", "rewrites", "texts"),
    [
        (with_preamble, False, ["x", "hm|assistant", "", "so|y"]),
        (with_closing_mark, True, ["x", "hm|assistant", "", "so|y"]),
        (forgetting_thoughts, True, ["x", "assistant", "", "so|y"]),
        (last_turn_only, True, ["", "", "", "so|y"]),
    ],
)
def test_detects_history_rewrites_and_aligns_spans_with_final_text(
    template, rewrites, texts
):
    rendered = locate_turns(TURNS, template, ["assistant"])
    assert (rendered["text"], rendered["rewrites_history"]) == (
        template(TURNS),
        rewrites,
    )
    assert extract_turn_texts(rendered) == texts
    assert [turn["loss"] for turn in rendered["turns"]] == [False, True, False, True]


@pytest.mark.parametrize("max_turns", [4, 256])
def test_edge_case_conversations_round_trip(spread_spark, max_turns):
    rows = [(1, -n * 1000, ("user", "assistant")[n % 2], f"<{n}>") for n in range(50)]
    rows += [(2, 0, "user", "b"), (2, 0, "user", "a"), (2, None, "assistant", "last")]
    rows += [
        (2, 1, "assistant", None),
        (2, 2, None, "nobody"),
        *[(3, 0, "assistant", "é😀")] * 9,
    ]
    rows += [(None, n, "assistant", "long " * 100_000) for n in range(5)] + [
        (4, None, None, None)
    ]
    expected = []
    for conv_id, turns in ordered_conversations(rows).items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        size = len(render_tagged(turns))
        expected.append(
            (conv_id, len(turns), digests[0], len(loss_text), digests[1], size, False)
        )
    assert_rows_equal(
        conversation_digests(
            make_conversations_df(spread_spark, rows), max_turns=max_turns
        ),
        expected,
    )


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, n, "user", str(n)) for n in range(5)] + [(2, 0, "user", "a")]
    formatted_df = format_conversations(
        make_conversations_df(spark, rows),
        lambda turns: "".join(text for _, text in turns),
        max_turns=2,
    )
    expected = [(1, 0, 3, "01"), (1, 1, 3, "23"), (1, 2, 3, "4"), (2, 0, 1, "a")]
    assert_rows_equal(formatted_df.select("conv_id", "part", "parts", "text"), expected)


def newest_first(turns) -> str:
    return with_preamble(turns[::-1])


def last_three_turns(turns) -> str:
    return with_preamble(turns[-3:])


@pytest.mark.parametrize(
    ("template", "count"),
    [
        (with_preamble, 3),
        (forgetting_thoughts, 3),
        (last_three_turns, 3),
        (newest_first, 1),
    ],
)
def test_concatenated_parts_match_full_rendering(spark, template, count):
    turns = [*TURNS, ("user", "z")]
    turns_df = make_conversations_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    parts = sorted(format_conversations(turns_df, template, max_turns=2).collect())
    expected = locate_turns(turns, template, ["assistant"])
    assert "".join(part.text for part in parts) == template(turns)
    assert [
        text for part in parts for text in extract_turn_texts(part)
    ] == extract_turn_texts(expected)
    assert {part.rewrites_history for part in parts} == {expected["rewrites_history"]}
    assert [(part.part, part.parts) for part in parts] == [
        (n, count) for n in range(count)
    ]


def test_turn_spanning_part_boundary_round_trips(spark):
    turns_df = make_conversations_df(
        spark, [(1, n, *turn) for n, turn in enumerate(TURNS)]
    )
    options = {"template": lambda turns: render_tagged(turns) + "</s>", "max_turns": 2}
    (digest,) = conversation_digests(turns_df, **options).collect()
    assert (digest.n_turns, digest.formatted_chars) == (
        4,
        len(render_tagged(TURNS)) + 4,
    )


def test_empty_input_returns_no_conversations(spark):
    assert conversation_digests(make_conversations_df(spark, [])).collect() == []
