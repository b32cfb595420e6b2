"""Quotation linking on messages made up for these tests."""

from __future__ import annotations

import pytest

from starmart.llm.chat import conversations, first_messages

SCHEMA = "message_id long, mailbox long, role string, text string"


def linked(spark, rows):
    out = conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    return [(r.conversation, r.message_id, r.answers, r.text) for r in out]


def test_replies_join_the_message_they_quote_and_lose_the_quotes(spark):
    rows = [(1, 7, "user", "How do I sort a table?\nIt is large."),
            (2, 7, "assistant", "> how do  I sort a table?\n> It is large.\n\nUse an index."),
            (3, 7, "user", ">> How do I sort a table?\n> Use an index.\nThanks"),
            (4, 7, "user", "Something else"),
            (5, 8, "user", "> Use an index.\nother mailbox")]
    assert linked(spark, rows) == [
        (1, 1, None, "How do I sort a table?\nIt is large."), (1, 2, 1, "Use an index."), (1, 3, 2, "Thanks"),
        (4, 4, None, "Something else"), (5, 5, None, "other mailbox")]


def test_deeper_quotes_link_a_reply_whose_direct_message_is_missing(spark):
    rows = [(1, 7, "user", "How do I sort a table?"), (2, 7, "user", "Which index?"),
            (4, 7, "user", ">>> How do I sort a table?\n>> Which index?\n> a lost answer\nThanks"),
            (5, 7, "user", ">> How do I sort a table?\n>> a lost answer\n> Which index?\nAny")]
    assert linked(spark, rows) == [
        (1, 1, None, "How do I sort a table?"), (2, 2, None, "Which index?"), (2, 4, 2, "Thanks"), (2, 5, 2, "Any")]


def test_odd_messages(spark):
    rows = [(1, 7, "user", "same"), (2, 7, "user", "same"), (3, 7, None, "> same\nlatest writer"),
            (4, 7, "user", None), (5, 7, "user", ""), (None, 7, "user", "no key"), (6, None, "user", "> same\nno mailbox"),
            (8, 7, "user", "> never written\nx"), (9, 7, "user", ">\n> \nblank quote"), (9, 7, "user", "again")]
    got = linked(spark, rows)
    assert (2, 3, 2, "latest writer") in got
    assert (4, 4, None, None) in got and (5, 5, None, "") in got
    assert (6, 6, None, "no mailbox") in got and (8, 8, None, "x") in got
    assert sorted(r[3] for r in got if r[1] == 9) == ["again", "blank quote"]
    assert len(got) == len(rows) - 1
    assert linked(spark, []) == []


def test_messages_without_a_mailbox_are_never_linked(spark):
    rows = [(1, None, "user", "a shared line"), (2, None, "user", "> a shared line\nreply")]
    assert linked(spark, rows) == [(1, 1, None, "a shared line"), (2, 2, None, "reply")]


def test_only_blank_lines_are_trimmed(spark):
    rows = [(1, 7, "user", "\n  \n    def f():\n        return 1  \n\n \n"), (2, 7, "user", "   "), (3, 7, "user", "> x\n  y")]
    assert [r[3] for r in linked(spark, rows)] == ["    def f():\n        return 1  ", "", "  y"]


@pytest.mark.parametrize("length", [1, 2, 5, 37])
def test_long_chains_and_wide_answers_lead_to_the_first_message(spark, length):
    chain = [(i + 1, i) for i in range(1, length + 1)]
    wide = [(100 + i, 1 + i % 3 if length > 2 else 1) for i in range(20)]
    parent = dict(chain + wide)

    def root(node):
        return root(parent[node]) if node in parent else node

    got = first_messages(spark.createDataFrame(chain + wide, "node long, root long")).collect()
    assert sorted(map(tuple, got)) == sorted((n, root(n)) for n in parent)
