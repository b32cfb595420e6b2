"""Conversations rebuilt from messages that quote what they answer.

Quoted lines start with one ``>`` for each level.  Each is normalised,
hashed and joined to the earlier message of the same mailbox that wrote it;
the message a reply quotes most at the first level is the one it answers.  If
no message is found for that level, the next deeper one counts, so a reply to
a lost message still joins the conversation it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.workspace import materialize

QUOTE = r"^(?:[ \t]*>)+[ \t]?"


def _level(line: Column) -> Column:
    marks = F.regexp_extract(line, QUOTE, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def _passage(line: Column) -> Column:
    """A hash of the line's words in lower case; null for a line without any."""
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE, "")), r"\s+", " "))
    return F.when(words != "", F.sha2(words, 256))


def own_text(text: str) -> Column:
    """The text without its quoted lines and the blank lines around what is left, which keeps its indentation."""
    lines = F.filter(F.split(F.col(text), "\n"), lambda line: _level(line) == 0)
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+\z|^\s*\n|\n\s*\z", "")


def answered(messages: DataFrame, key: str, mailbox: str, text: str) -> DataFrame:
    """(node, root): each reply's key and the key of the message it answers.

    A passage written several times counts for the latest message before the
    reply.  Of the levels at which a reply quotes known messages only the
    lowest counts; ties between messages quoted equally often there go to the
    later one.
    Writers and quoters of a passage are put in one ordered row, not joined,
    so a passage that very many messages share makes no more rows than it has.
    """
    lines = (messages.select(F.col(key).alias("key"), F.col(mailbox).alias("mailbox"),
                             F.explode(F.split(F.col(text), "\n")).alias("line"))
                     .select("key", "mailbox", _level(F.col("line")).alias("level"),
                             _passage(F.col("line")).alias("passage"))
                     .where("passage is not null and mailbox is not null").distinct())
    before = (Window.partitionBy("mailbox", "passage").orderBy("key")
                    .rangeBetween(Window.unboundedPreceding, -1))
    writer = F.max(F.when(F.col("level") == 0, F.col("key"))).over(before)
    quoted = lines.withColumn("writer", writer).where("level > 0 and writer is not null")
    votes = quoted.groupBy("key", "level", "writer").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(-F.col("level"), "n", "writer"))["writer"]
    return votes.groupBy(F.col("key").alias("node")).agg(best.alias("root"))


def first_messages(replies: DataFrame) -> DataFrame:
    """(node, root) for every reply: the message that its chain of answers goes back to.

    ``replies`` holds one row per reply, which is later than what it answers.
    Each pass doubles how far back every open reply looks, so a chain of n
    answers takes log2(n) passes.
    """
    known = replies.select(F.col("node").alias("root"), F.lit(True).alias("further"))
    chains = materialize(replies.join(known, "root", "left")
                                .select("node", "root", F.coalesce("further", F.lit(False)).alias("open")), "chains")
    while not chains.where("open").isEmpty():
        back = chains.select(F.col("node").alias("root"), F.col("root").alias("further"), F.col("open").alias("on"))
        moved = (chains.where("open").join(back, "root")
                       .select("node", F.col("further").alias("root"), F.col("on").alias("open")))
        chains = materialize(moved.unionByName(chains.where("not open")), "chains")
    return chains.select("node", "root")


def conversations(messages: DataFrame, key: str = "message_id", mailbox: str = "mailbox", role: str = "role",
                  text: str = "text") -> DataFrame:
    """(conversation, key, answers, role, text) per message, without quotes, ordered by conversation and key.

    ``key`` is a long that grows with time, so every message comes after the
    one it answers, and a conversation is named by its first.  A message
    that quotes nothing known starts one, and so does each without a mailbox.
    Null texts stay null; rows with a null key are left out, and of rows that
    repeat a key each is returned.
    """
    known = messages.where(F.col(key).isNotNull())
    replies = materialize(answered(known, key, mailbox, text), "replies")
    first = first_messages(replies).select(F.col("node").alias("_node"), F.col("root").alias("conversation"))
    replies = replies.select(F.col("node").alias("_reply"), F.col("root").alias("answers"))
    rows = known.select(F.col(key).alias(key), F.col(role).alias("role"), own_text(text).alias("text"))
    return (rows.join(replies, rows[key] == F.col("_reply"), "left").join(first, rows[key] == F.col("_node"), "left")
                .select(F.coalesce("conversation", rows[key]).alias("conversation"), rows[key], "answers", "role", "text")
                .orderBy("conversation", key))
