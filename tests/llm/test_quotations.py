"""Tests for threading messages by quoted text and stripping the quotes. All messages are synthetic."""

import random

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_same_rows
from twofold.llm.quotations import format_conversations, link_quotations

MESSAGE_SCHEMA = "list string, sent int, role string, text string"


def run_link_quotations(spark, rows, schema: str = MESSAGE_SCHEMA):
    return link_quotations(create_documents_df(spark, rows, schema), ["sent"], ["list"])


def select_reply_links(linked_df):
    return linked_df.select("message.sent", "reply_to.message.sent", "position")


def test_links_branching_thread_with_nested_rewrapped_and_partial_quotes(spark):
    linked_df = run_link_quotations(
        spark,
        [
            ("help", 1, "user", "The kiln will not heat up. Is the fuse to blame?"),
            (
                "help",
                2,
                "expert",
                "On Monday, a user wrote:\r\n> the kiln will\r\n> not heat up!\r\nCheck the relay.",
            ),
            (
                "help",
                3,
                "user",
                ">> The kiln will not heat up.\n> Check the relay.\n\nThat was it, as I wrote:\n1 > 0",
            ),
            ("help", 4, None, "No, never.\n\n > Is the fuse to blame?"),
            ("other", 5, "user", "> Check the relay.\nWrong list."),
        ],
    )
    assert_same_rows(
        select_reply_links(linked_df),
        [(1, None, 0), (2, 1, 1), (3, 2, 2), (4, 1, 0), (5, None, 0)],
    )
    assert_same_rows(
        linked_df.select("message.sent", "quote_depth"),
        [(1, 0), (2, 1), (3, 2), (4, 1), (5, 1)],
    )
    question = "[user] The kiln will not heat up. Is the fuse to blame? "
    assert_same_rows(
        format_conversations(linked_df, "[%s] %s ").select("transcript"),
        [
            (
                f"{question}[expert] Check the relay. [user] That was it, as I wrote:\n1 > 0 ",
            ),
            (f"{question}[unknown] No, never. ",),
            ("[user] Wrong list. ",),
        ],
    )


def test_selects_best_matching_parent_message(spark):
    signature = "Sent from a rather small phone"
    texts = [
        f"First topic here.\n{signature}",
        f"Second topic here.\n{signature}",
        f"Third topic here.\n{signature}",
        f"> Second topic here.\n> {signature}\nA shared signature counts for little.",
        "> > First topic here.\n> A message that the archive lost.\nThe next level is used.",
        "> Written only later.\nNothing earlier matches.",
        "Written only later.",
        "> > First topic here. Second topic here.\n> Third topic here.\nThe shallowest level wins.",
    ]
    linked_df = run_link_quotations(
        spark, [("list", sent, "user", text) for sent, text in enumerate(texts)]
    )
    expected = [(sent, None, 0) for sent in (0, 1, 2, 5, 6)] + [
        (3, 1, 1),
        (4, 0, 1),
        (7, 2, 1),
    ]
    assert_same_rows(select_reply_links(linked_df), expected)


def test_handles_long_reply_chain_and_skewed_parent(spark, as_on_a_cluster):
    chain = [
        (None, sent, "user", f"> Note {sent - 1}.\nNote {sent}.") for sent in range(100)
    ]
    replies = [
        (None, sent, "user", f"> Note 0.\nReply {sent}.") for sent in range(100, 150)
    ]
    linked_df = run_link_quotations(
        spark, random.Random(10).sample(chain + replies, 150)
    )
    expected = [(0, None, 0), *((sent, sent - 1, sent) for sent in range(1, 100))]
    assert_same_rows(
        select_reply_links(linked_df),
        expected + [(sent, 0, 0) for sent in range(100, 150)],
    )
    parts_df = format_conversations(linked_df, turns_per_part=40).select(
        "part", "turns.message.sent"
    )
    expected_parts = [
        (part, list(range(100))[40 * part : 40 * part + 40]) for part in range(3)
    ]
    assert_same_rows(
        parts_df, expected_parts + [(0, [0, sent]) for sent in range(100, 150)]
    )


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS[1:], "> one", "> " * 3000 + "deep"]
    rows = [(None, None, None, text, "old") for text in texts] * 2 + [
        ("list", None, "user", None, "old")
    ]
    linked_df = run_link_quotations(spark, rows, f"{MESSAGE_SCHEMA}, position string")
    assert_same_rows(
        select_reply_links(linked_df), [(None, None, 0)] * (len(texts) + 1)
    )
    assert format_conversations(linked_df).count() == len(texts) + 1


def test_handles_empty_input_without_scope_columns(spark):
    assert format_conversations(
        link_quotations(create_documents_df(spark, [], MESSAGE_SCHEMA), ["sent"])
    ).isEmpty()
