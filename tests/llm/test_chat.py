"""Test reply trees against a recursive traversal, and chat template round trips, on synthetic data."""

import hashlib
import math
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from offblock.llm import chat
from offblock.llm.queries import conversation_digests
from tests.llm.corpora import plan_of, table, add_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted_df):
    text = col("formatted")
    masked = chat.extract_masked_texts(text, col("loss_spans"))
    return formatted_df.withColumns(
        {"turns": chat.parse_turns(text), "masked": masked}
    ).collect()


def enumerate_paths(messages, parent_id):
    children = [message for message in messages if message[2] == parent_id]
    return [
        [child, *path]
        for child in children
        for path in enumerate_paths(messages, child[1]) or [[]]
    ]


@pytest.mark.parametrize("n_branches", [2, None])
def test_branches_match_recursive_traversal_and_round_trip_through_template(
    spark, n_branches
):
    rng = random.Random(11)
    messages = []
    expected = []
    fragments = [
        "#",
        "### assistant: ",
        "\\",
        "</turn>",
        "</turn>\n",
        "<",
        "/turn>",
        ": ",
        "😀",
        "$1",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "Assistant",
        "a: b",
        "###\\",
        "</turn>\n",
    ]
    for conv_id in range(12):
        ids = rng.sample(range(100), 3 * conv_id + 1)
        conv_messages = []
        for index, message_id in enumerate(ids):
            parent_id = rng.choice(ids[:index][-2:]) if index else None
            text = "".join(rng.choices(fragments, k=rng.randint(0, 6)))
            conv_messages.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    rng.choice(roles),
                    text,
                    rng.randint(0, 2),
                )
            )
        paths = enumerate_paths(conv_messages, None)
        paths.sort(
            key=lambda path: (
                -sum(m[5] for m in path) / len(path),
                -len(path),
                path[-1][1],
            )
        )
        messages = messages + conv_messages
        expected = expected + paths[:n_branches]

    rows = sorted(
        parse_formatted_chats(
            chat.format_reply_trees(table(spark, MESSAGES_SCHEMA, messages), n_branches)
        )
    )
    for row, path in zip(rows, expected, strict=True):
        assert (row.conv_id, row.leaf_id, row.n_turns) == (*path[-1][:2], len(path))
        assert row.turns == [message[3:5] for message in path]
        assert row.masked == [
            message[4] for message in path if message[3] == "assistant"
        ]
        assert row.formatted.count("###") == row.formatted.count("</turn>") == len(path)


def test_selects_best_path_in_deep_thread_with_side_replies(spark):
    """The 20,000 paths total 200 million turns, so only the selected path should be materialized."""
    depth = 20_000
    thread = [(1, n, n - 1, "assistant", f"{n} {'é' * 100}", 1.0) for n in range(depth)]
    side_replies = [(1, depth + n, n, "user", "aside", 0.0) for n in range(depth - 1)]
    (row,) = parse_formatted_chats(
        chat.format_reply_trees(table(spark, MESSAGES_SCHEMA, thread + side_replies))
    )
    assert (row.leaf_id, row.n_turns, row.score) == (depth - 1, depth, 1.0)
    assert row.masked == [message[4] for message in thread]


def test_loss_mask_preserves_byte_order_marks_and_replaces_invalid_bytes(spark):
    texts = ["\ufeffa", "\ufffe😀\0", "\ufeff"]
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, n, "assistant", text) for n, text in enumerate(texts)]
    )
    corrupted_df = spark.sql("SELECT 1L, 3L, 'assistant', string(X'61FF')")
    (row,) = parse_formatted_chats(
        chat.format_conversations(turns_df.union(corrupted_df))
    )
    assert row.masked == [*texts, "a\ufffd"]


def test_reply_trees_handle_duplicates_nulls_orphans_and_cycles(spark):
    messages = [
        (1, 1, None, "user", "Hi ##", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 2.0),
        (1, 3, 1, "assistant", "unrated", math.nan),
        (1, None, 2, "user", "no id", 9.0),
        (None, 1, 77, None, "orphan", None),
        (None, 2, 1, "assistant", None, None),
        *[
            (2, 1, 2, "user", "circle"),
            (2, 2, 1, "user", "circle"),
            (2, 3, 2, "user", "below it"),
        ],
        (3, 1, 1, "user", "answers itself"),
    ]
    input_df = add_conflicting_columns(
        table(spark, MESSAGES_SCHEMA, messages * 2), "node", "leaf", "formatted"
    )
    result_df = (
        chat.format_reply_trees(input_df)
        .orderBy("conv_id")
        .select("formatted", "loss_spans")
    )
    assert result_df.collect() == [
        ("### : orphan</turn>\n### assistant: </turn>\n", [(35, 35)]),
        ("### user: Hi #\\#</turn>\n### assistant: better</turn>\n", [(39, 45)]),
    ]


def expected_digests(conv_id, turns):
    plain = "".join(f"{role}\n{text}\n" for role, text in turns)
    masked = "".join(text for role, text in turns if role == "assistant")
    plain_sha, masked_sha = (
        hashlib.sha256(text.encode()).hexdigest() for text in (plain, masked)
    )
    return conv_id, len(turns), plain_sha, len(masked), masked_sha


def test_preserves_duplicate_null_and_very_long_turns(spark):
    long_text = "\\#<é" * 300_000
    turns = [
        (None, "user", "last"),
        (5, "user", "b"),
        (5, "user", "a"),
        (5, "user", "a"),
    ]
    turns += [(-1, None, None), (7, "assistant", long_text)]
    input_df = add_conflicting_columns(
        table(spark, TURNS_SCHEMA, [(1, *turn) for turn in turns]), "score", "id"
    )
    tied_turns = [("user", text) for text in "aab"]
    expected = [("", ""), *tied_turns, ("assistant", long_text), ("user", "last")]
    assert conversation_digests(input_df).first()[:5] == expected_digests(1, expected)


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(table(spark, TURNS_SCHEMA, [])).collect() == []


def test_conversations_round_trip_without_python_udfs(spark, medium_dir):
    turns_df = spark.read.parquet(f"{medium_dir}/conversations.parquet")
    result_df = conversation_digests(turns_df)
    assert not any(
        name in plan_of(result_df) for name in ("Python", "Pandas", "Arrow", "RDD")
    )
    assert [row[:5] for row in sorted(result_df.collect())] == [
        expected_digests(conv_id, [(row.role, row.text) for row in rows])
        for conv_id, rows in groupby(
            sorted(turns_df.collect()), lambda row: row.conv_id
        )
    ]
