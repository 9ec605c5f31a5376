"""Tests for chat formatting. All chat turns are synthetic."""

import random

from kilocast.llm import queries, queries_sql
from kilocast.llm.chats import ChatTemplate, format_chats
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    collect_by_id,
    table,
    with_clashing_columns,
)
from tests.support import get_data_dir, get_query_plan, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("<", ">", ";")


def test_drops_duplicate_and_prefix_conversations(spark):
    rng = random.Random(0)
    chats = [tuple(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(150)]
    rows = [
        (conv_id, 5 * position + conv_id % 4, "user", text)
        for conv_id, chat in enumerate(chats)
        for position, text in enumerate(chat)
    ]
    maximal_chats = {
        chat
        for chat in chats
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }
    expected = [
        (
            chats.index(chat),
            start // 3,
            chats.count(chat),
            "".join(f"<user>{text};" for text in chat[start : start + 3]),
        )
        for chat in maximal_chats
        for start in range(0, len(chat), 3)
    ]
    result_df = format_chats(
        table(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))),
        SIMPLE_TEMPLATE,
        turns_per_part=3,
    )
    assert collect_rows(result_df, "conv_id", "part", "n_copies", "text") == sorted(
        expected
    )


def test_edge_case_turns_are_ordered_deterministically(spark):
    long_text = "é" * 1_000_000
    rows = [
        *[
            (1, None, None, "last"),
            (1, 0, "user", None),
            (1, 0, "user", None),
            (1, 0, "assistant", "😀 tie"),
        ],
        *[(2, -3, "user", "hi"), (2, 9, "assistant", long_text)],
        *[(3, 0, "system", "hi"), (4, 0, "use", "rhi"), (None, 0, "user", "nobody's")],
    ]
    rows_by_id = collect_by_id(
        format_chats(
            with_clashing_columns(table(spark, TURNS_SCHEMA, rows)), SIMPLE_TEMPLATE
        ),
        "conv_id",
    )
    assert {conv_id: row.text for conv_id, row in rows_by_id.items()} == {
        1: "<assistant>😀 tie;<user>;<unknown>last;",
        2: f"<user>hi;<assistant>{long_text};",
        3: "<system>hi;",
        4: "<use>rhi;",
    }
    trained_texts = {
        conv_id: [row.text[start:end] for start, end in row.trained_spans]
        for conv_id, row in rows_by_id.items()
    }
    assert trained_texts == {1: ["😀 tie;"], 2: [f"{long_text};"], 3: [], 4: []}


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, TURNS_SCHEMA, [])).collect() == []


def test_sample_data_matches_sql_without_python_udfs(spark):
    rendered_df = queries.rendered_chats(spark, get_data_dir("sf0.01"))
    assert not any(
        keyword in get_query_plan(rendered_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    assert_matches_corpus_sql(
        rendered_df.drop("trained_spans"),
        queries_sql.MAXIMAL_CHATS_SQL,
        get_data_dir("sf0.01"),
    )
